"""Removes every byte string of a given length that occurs more than once in a corpus.

Looking at every position of every text would move far more data than the texts hold. Instead
each window of WINDOW bytes is assigned to an anchor near its start, chosen by content alone, so
equal windows have equal anchors. Only the anchors are exchanged, about one for every 30 bytes,
with a hash of the string that all their windows share and one of all they cover. Most anchors
are decided by that: strings that differ in the shared part have no equal window, strings that
agree in all have only equal ones. The rest, at the edges of repeated passages, is decided by
sorting the windows themselves as suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.suffix_runs import repeated_starts
from listing_forecast.llm.tables import (
    BASE,
    INVERSE,
    blocks,
    documents,
    mix,
    pick,
    powers,
    runs,
    store,
    utf8,
)

WINDOW = 400
#: An anchor lies among the first SPREAD bytes of its windows and is the start of the GRAM bytes
#: with the smallest hash there.
SPREAD, GRAM = 64, 12
U = np.uint64


class Hashes:
    """Hashes of any byte range of a block of texts."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum((data.astype(U) + U(1)) * powers(BASE, len(data)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = powers(INVERSE, len(self.sums))[start]
        return mix((self.sums[end] - self.sums[start]) * back)


def anchors(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, the first of its windows in it, their number, the hash of the
    string that they share, and the hash of all that they cover."""
    texts = [t + b"\0" for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes, size = Hashes(data), np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    place = np.arange(max(len(data) - GRAM, 0))
    bits = U(max(len(data), 2).bit_length())
    best = hashes.of(place, place + GRAM) >> bits << bits | place.astype(U)
    for step in (1, 2, 4, 8, 16, 32):  # minima of SPREAD neighbours
        best[:-step] = np.minimum(best[:-step], best[step:])
    start = runs(begin, np.maximum(size - window, 0))  # of windows that end within their text
    at = (best[start] & (U(1) << bits) - U(1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(np.append(first, len(at)))
    start, at = start[first], at[first]
    text = np.searchsorted(begin, start, side="right") - 1
    shared = hashes.of(at, at + window - SPREAD + 1)
    whole = mix(hashes.of(start, start + count - 1 + window) ^ (at - start).astype(U) * BASE)
    return text, start - begin[text], count, shared, whole


def covered(starts: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of bytes in any of the windows."""
    order = np.argsort(starts)
    start, end = starts[order], (starts + counts - 1 + window)[order]
    end = np.maximum.accumulate(end)
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(new)
    return start[first], end[np.append(first[1:], len(end)) - 1]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_sha256, spans`` of docs (id, text).

    A byte goes if any string of ``window`` bytes over it starts at another place as well, in
    this text or another; all strings are judged on the input. Spans are (start, end) in bytes.
    Null text is empty. Repeated rows are copies of each other.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("id", "text")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, texts in blocks(utf8(batch.column("text"))):
                text, start, count, shared, whole = anchors(texts, window)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[first + text]), pa.array(start.astype(np.int32)),
                    pa.array(count.astype(np.int32)), pa.array(shared.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ], ["row", "start", "count", "shared", "whole"])

    found = docs.where(F.octet_length("text") >= window).select("row", "text").mapInArrow(
        find, "row long, start int, count int, shared long, whole long"
    )
    groups = found.groupBy("shared").agg(
        F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")
    ).where("n > 1")
    repeated = store(
        found.join(groups, "shared").select("row", "start", "count", "whole",
                                            (F.col("low") == F.col("high")).alias("decided")),
        "repeated-anchors",
    )
    # Strings that agree in all they cover are repeated, whatever others share with them; one of
    # each stands for all when the rest is compared.
    edges = repeated.where("not decided").select("row", "start", "count", "whole")
    again = edges.groupBy("whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("one")
    ).where("n > 1")
    edges = store(
        edges.join(again, "whole", "left").select(
            "row", "start", "count", F.col("n").isNotNull().alias("decided"),
            (F.col("one").isNull() | (F.col("one") == F.struct("row", "start"))).alias("compared"),
        ),
        "edges",
    )
    some = repeated.select("row").distinct()
    texts = store(
        docs.join(some, "row", "left_semi").select("row", "text").dropDuplicates(["row"]),
        "texts-with-repeats",
    )

    listed = edges.where("compared").groupBy("row").agg(
        F.collect_list(F.struct("start", "count", "decided")).alias("runs")
    )
    total = edges.where("compared").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    single = repeated_starts(texts.join(listed, "row").select("row", "text", "runs"), window, total)
    every = repeated.where("decided").select("row", "start", "count").union(
        edges.where("decided").select("row", "start", "count")
    ).union(single.select("row", "start", F.lit(1))).groupBy("row").agg(
        F.collect_list(F.struct("start", "count")).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(utf8(batch.column("text")), batch.column("runs").to_pylist(),
                                   strict=True):
                at = np.array([(r["start"], r["count"]) for r in found], np.int64)
                spans = list(zip(*(x.tolist() for x in covered(at[:, 0], at[:, 1], window)),
                                 strict=True))
                kept, last = hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(text[last:start])
                    last = end
                kept.update(text[last:])
                out.append((sum(e - s for s, e in spans), kept.hexdigest(),
                            [{"start": s, "end": e} for s, e in spans]))
            removed, digest, spans = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(removed, pa.int64()), pa.array(digest, pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["row", "n_removed", "digest", "spans"])

    cuts = texts.join(every, "row").select("row", "text", "runs").mapInArrow(
        cut, "row long, n_removed long, digest string, spans array<struct<start: long, end: long>>"
    )
    base = docs.select("id", "row", F.octet_length("text").cast("long").alias("n_bytes"),
                       F.sha2("text", 256).alias("all"))
    return base.join(cuts, "row", "left").select(
        "id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.array_size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("digest", "all").alias("kept_sha256"), "spans",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings."""
    found = remove_repeats(pick(documents(spark, data_dir), id="doc_id", text="text"))
    return found.withColumnRenamed("id", "doc_id").drop("spans")
