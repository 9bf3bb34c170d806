"""A learned quality score from the words and character runs of a text.

Every word, every pair of neighbours and every run of three to five bytes within a word is hashed to
one of a fixed number of vectors. A text is the average of its vectors, and a softmax layer turns that into the chances of
the labels. Vectors and layer are learned together by stochastic gradient descent, one text at a
time. The layer is linear, so scoring needs only one number for each vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.tables import BASE, Words, blocks, documents, mix, pick, utf8

BUCKETS, WIDTH = 1 << 16, 8
RUNS = range(3, 6)
#: Expected number of labelled texts that are learnt from.
SAMPLE = 4000
#: Texts looked at in training, and the first step size, which falls to zero.
STEPS, RATE = 20_000, 0.5
GOOD = 0.7


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes * BASE) % np.uint64(BUCKETS)).astype(np.int64)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every feature: each text's own mark, its words, its pairs of neighbouring
    words, and the byte runs within words, the space before and after a word included.

    A pair is the same in either order, and a word that follows itself always makes the same pair,
    so repetition is learnt once for all words.
    """
    words = Words(texts)
    pair = np.flatnonzero(words.text[1:] == words.text[:-1])
    found = [
        (np.arange(len(texts)), np.zeros(len(texts), np.int64)),
        (words.text, bucket(words.hashes)),
        (words.text[pair], bucket(words.hashes[pair] ^ words.hashes[pair + 1])),
    ]
    data = np.frombuffer(b" " + b" ".join(texts) + b"      ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    data = np.where(space, 32, data).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    # Spaces before each byte tell whether a run has one inside.
    spaces = np.concatenate([[0], np.cumsum(space)])
    value = data[:-2] | data[1:-1] << np.uint64(8)
    for size in RUNS:
        last = data[size - 1 :]
        value = value[: len(last)] | last << np.uint64(8 * size - 8)
        at = np.arange(len(owner))
        at = at[spaces[at + size - 1] == spaces[at + 1]]
        found.append((owner[at], bucket(value[at])))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def counted(rows: DataFrame) -> DataFrame:
    """``key, label, bucket, share`` of rows (key, text, label): each text's different buckets and
    their shares of its features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                text, place = features(texts)
                slot, n = np.unique(text * BUCKETS + place, return_counts=True)
                ends = np.searchsorted(slot, np.arange(len(texts) + 1) * BUCKETS).astype(np.int32)
                share = n / np.bincount(text, minlength=len(texts))[slot // BUCKETS]
                taken = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([
                    taken.column("key"), taken.column("label"),
                    pa.ListArray.from_arrays(ends, (slot % BUCKETS).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, share.astype(np.float32)),
                ], ["key", "label", "bucket", "share"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "text", F.col("label").cast("int")).mapInArrow(
        run, f"key {kind}, label int, bucket array<int>, share array<float>")


def descend(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS,
            rate: float = RATE, seed: int = 1) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log odds of label 1, and the odds of a text without any.

    texts: buckets and shares of every text; labels: 0 or 1 for each.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps // len(texts)))])[:steps]
    for step, k in enumerate(order):
        own, share = texts[k]
        mean = share @ vectors[own]
        odds = np.exp(mean @ layer + bias - (mean @ layer + bias).max())
        slope = odds / odds.sum()
        slope[labels[k]] -= 1
        slope *= np.float32(rate * (1 - step / len(order)))
        back = layer @ slope
        layer -= np.outer(mean, slope)
        bias -= slope
        # A text's share of a bucket is small, so its vectors need longer steps than the layer.
        vectors[own] -= np.outer(share / share.max(), back)
    toward = layer[:, 1] - layer[:, 0]
    return vectors @ toward, float(bias[1] - bias[0])


def train(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """A model from labelled rows (key, text, label), for :func:`score`.

    About ``sample`` rows, chosen by a hash of their key, are learnt from, in the order of their
    keys. Rows with other labels than 0 and 1 teach nothing. Without any, all texts score 0.5.
    """
    labelled = labelled.where("label in (0, 1)")
    share = sample / max(labelled.select("key").count(), 1)
    chosen = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30) < share)
    rows = counted(chosen).toArrow().sort_by("key")
    if not rows.num_rows:
        return np.zeros(BUCKETS), 0.0
    texts = [
        tuple(x.values.to_numpy() for x in text)
        for text in zip(rows.column("bucket"), rows.column("share"), strict=True)
    ]
    return descend(texts, rows.column("label").to_numpy())


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``id, score`` of docs (id, text): the chance that a text is of label 1. Null texts are
    empty; texts without words have one score, learnt from all texts."""
    adds, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, texts in blocks(utf8(batch.column("text"))):
                text, place = features(texts)
                n = np.bincount(text, minlength=len(texts))
                out[first : first + len(texts)] = np.bincount(text, adds[place], len(texts)) / n
            chance = 1 / (1 + np.exp(-np.clip(out + bias, -300, 300)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chance)], ["id", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, score double")


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of them, by a hash of their id, is held out of the
    training."""
    docs = pick(documents(spark, data_dir), id="doc_id", text="text")
    labels = pick(spark.read.parquet(f"{data_dir}/labels.parquet"), key="doc_id", label="quality")
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 4 == 2
    known = labels.where(~held_out("key")).join(docs.withColumnRenamed("id", "key"), "key")
    return score(docs, train(known)).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
