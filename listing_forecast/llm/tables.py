"""Reading input tables, keeping intermediate ones, and hashing words in whole batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.session import fresh_path

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Texts are hashed in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 21


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under the operator's own names."""
    return df.select(*(F.col(f"`{old}`").alias(new) for new, old in columns.items()))


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to shared storage and reads it back: lineage ends there, and a lost
    executor takes nothing with it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The longest run of powers computed so far, by base.
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; a worker keeps those that it has computed."""
    if len(_powers.get(int(base), ())) < n:
        out = np.full(n + n // 8, base, np.uint64)
        out[0] = 1
        _powers[int(base)] = np.multiply.accumulate(out)
    return _powers[int(base)][:n]


def runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (size[0] numbers), then those of first[1], and so on."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def blocks(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of about BLOCK_BYTES, each with its first position."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append(text)
        size += len(text) + 1
        if size >= BLOCK_BYTES:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


class Words:
    """The words (runs of characters other than ASCII white space) of a block of texts.

    hashes: 64-bit hash per word; text: position of its text in the block; start, end: byte
    offsets within that text.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = edge[::2], edge[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        self.hashes = mix((sums[end] - sums[start]) * powers(INVERSE, len(data))[start])
        first = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(first, start, side="right") - 1
        self.start, self.end = start - first[self.text], end - first[self.text]
        self.first_word = np.searchsorted(self.text, np.arange(len(texts) + 1))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, and the text of each. A text with fewer words
        is one shingle, one without words none."""
        h, n = self.hashes, np.diff(self.first_word)
        runs = np.maximum(n - size + 1, (n > 0).astype(np.int64))
        text = np.repeat(np.arange(len(n)), runs)
        at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + self.first_word[text]
        out = np.zeros(len(at), np.uint64)
        last = self.first_word[text + 1]
        for k in range(size):
            inside = at + k < last
            value = np.where(inside, h[np.minimum(at + k, max(len(h) - 1, 0))], 0) if len(h) else 0
            out = (out ^ value) * BASE + np.uint64(k + 1)
        return mix(out), text
