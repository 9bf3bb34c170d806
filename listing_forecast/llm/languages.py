"""Language identification in two levels: the family first, then the language within it.

Both levels are decided by duels: one linear support vector machine for each pair of classes,
trained on letter n-gram frequencies. Close relatives thus meet in machines that learnt only
what tells them apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.tables import blocks, documents, pick

#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
FEATURES = 2048
#: Expected number of training texts of each language.
SAMPLE = 800
LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m[0].isalpha() for m in LETTER.finditer(text))


def features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed three-byte runs of each text, ignoring case."""
    data = np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8).astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    size = np.array([len(t) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts)), size)
    slot = owner * FEATURES + (code[: len(owner)] >> 21)
    counts = np.bincount(slot, minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / size[:, None]).astype(np.float32)


def featured(rows: DataFrame) -> DataFrame:
    """``lang, features`` of rows (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x or "").lower().encode() for x in batch.column("text").to_pylist()]
            for first, block in blocks(texts):
                yield pa.RecordBatch.from_arrays([
                    batch.column("lang").slice(first, len(block)),
                    pa.ListArray.from_arrays(
                        np.arange(len(block) + 1, dtype=np.int32) * FEATURES,
                        features(block).ravel(),
                    ),
                ], ["lang", "features"])

    return rows.select("lang", "text").mapInArrow(run, "lang string, features array<float>")


def separate(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    side: 1 or -1 for each row; both sides weigh the same. Accelerated gradient descent.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    side = side.astype(np.float32)
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1))
    share = share.astype(np.float32)
    rate = np.float32(1 / (2 * (share @ (x * x).sum(1)) + penalty))
    w = ahead = np.zeros(x.shape[1], np.float32)
    penalty = np.float32(penalty)
    for k in range(steps):
        short = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * side * short))
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w


class Duels:
    """Machines for pairs of classes; the class that wins most duels is the answer."""

    def __init__(self, classes: list[str]):
        self.classes, self.pairs, self.weights, self.bias = sorted(classes), [], [], []

    def fit(self, x: np.ndarray, names: np.ndarray) -> Duels:
        for a, b in combinations(self.classes, 2):
            own = (names == a) | (names == b)
            weights = separate(x[own], np.where(names[own] == a, 1.0, -1.0))
            self.pairs.append((self.classes.index(a), self.classes.index(b)))
            self.weights.append(weights[:-1])
            self.bias.append(weights[-1])
        return self

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number and confidence (0 to 1, of its narrowest win) of each row."""
        if not self.pairs:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        margin = x @ np.array(self.weights).T + self.bias
        sure = 1 / (1 + np.exp(-2 * np.clip(margin, -300, 300)))
        total = np.zeros((len(x), len(self.classes)))
        least = np.ones_like(total)
        for k, (a, b) in enumerate(self.pairs):
            for one, p in ((a, sure[:, k]), (b, 1 - sure[:, k])):
                total[:, one] += (p >= 0.5) + p / len(self.pairs) / 2
                least[:, one] = np.minimum(least[:, one], p)
        best = total.argmax(1)
        return best, least[np.arange(len(x)), best]


def train(labelled: DataFrame, sample: int = SAMPLE) -> dict:
    """Family duels and, by family, language duels, from labelled rows (key, text, lang).

    About ``sample`` texts of each language are learnt from, chosen by a hash of their key;
    rows without a language or a letter teach nothing.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, sample / n)))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    rows = featured(labelled.where(chance < share[F.col("lang")])).toArrow()
    lang = np.array(rows.column("lang").to_pylist(), object)
    x = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    family = np.array([FAMILY.get(k, k) for k in lang], object)
    model = {"": Duels(list(set(family))).fit(x, family)}
    for name in set(family):
        model[name] = Duels(list(set(lang[family == name]))).fit(x[family == name], lang[family == name])
    return model


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``id, lang_pred, score`` of docs (id, text).

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the
    model learnt no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [bool(model) and has_letter(x) for x in texts]
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            for first, block in blocks((x or "").lower().encode() for x in texts):
                x = features(block)
                at = np.flatnonzero(known[first : first + len(block)])
                if not len(at):
                    continue
                family, sure = model[""].decide(x[at])
                for k in np.unique(family):
                    duels, own = model[model[""].classes[k]], at[family == k]
                    lang, less = duels.decide(x[own])
                    names[first + own] = np.array(duels.classes, object)[lang]
                    scores[first + own] = np.minimum(sure[family == k], less)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                ["id", "lang_pred", "score"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of their id, is held
    out of the training."""
    docs = pick(documents(spark, data_dir), key="doc_id", text="text", lang="lang")
    held_out = F.crc32(F.col("key").cast("string")) % 4 == 2
    found = identify(docs.withColumnRenamed("key", "id"), train(docs.where(~held_out)))
    return found.withColumnRenamed("id", "key").select(
        F.col("key").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score"
    )
