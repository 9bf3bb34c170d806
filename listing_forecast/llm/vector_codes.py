"""Short codes for vectors: each of several equal parts is replaced by the number of the nearest
entry in that part's codebook.

Nearest entries are found by Orchard's search. Every entry keeps a list of all others by distance.
A search walks the list of the best entry so far and jumps to the list of any better one; it stops
where the list is farther than twice the current distance, since by the triangle inequality no entry
beyond can be nearer. So the result is exact while most entries are never looked at.

All arithmetic is on whole numbers, which makes codes and codebooks the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.tables import pick, store

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: A component x counts as floor(SCALE * x), and as LIMIT beyond it, so that squares fit 64 bits.
SCALE, LIMIT = 256, 1 << 24
#: Vectors searched at once, which bounds a task's memory.
BLOCK = 2000


class Codebook:
    """The entries (rows of whole numbers) of one part, with each one's neighbours by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row and its squared distance; ties go to the lower
        number."""
        best, place = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = ((x - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(x), len(self.entries)), bool)
        seen[:, 0] = True
        at = np.arange(len(x))
        while len(at):
            # Squared distances: twice as far is four times as much. An entry exactly as far may tie.
            at = at[place[at] < len(self.entries)]
            at = at[self.gaps[best[at], place[at]] <= 4 * distance[at]]
            entry = self.neighbours[best[at], place[at]]
            place[at] += 1
            new = ~seen[at, entry]
            row, entry = at[new], entry[new]
            seen[row, entry] = True
            far = ((x[row] - self.entries[entry]) ** 2).sum(1)
            better = (far < distance[row]) | ((far == distance[row]) & (entry < best[row]))
            row = row[better]
            best[row], distance[row], place[row] = entry[better], far[better], 0
        return best, distance


def whole(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(SCALE * x), -LIMIT, LIMIT).astype(np.int64)


def searched(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple]:
    """For each block of the batch's rows: its rows, whole numbers (rows, parts, width), nearest
    entries and squared distances (rows, parts). books: entries (parts, entries, width)."""
    codebooks = [Codebook(entries) for entries in books]
    for first in range(0, batch.num_rows, BLOCK):
        rows = batch.slice(first, BLOCK)
        x = whole(rows.column("vector")).reshape(rows.num_rows, len(books), -1)
        found = [book.nearest(x[:, part]) for part, book in enumerate(codebooks)]
        yield rows, x, *(np.stack(y, 1) for y in zip(*found, strict=True))


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry becomes the floor of the mean of its parts.

    Tasks add up the parts of each entry themselves; what reaches the driver is one row per entry.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, x, code, _ in searched(batch, books):
                entry = (code + np.arange(parts) * entries).ravel()
                np.add.at(sums, entry, x.reshape(-1, width))
                counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(used), pa.array(counts[used]),
            pa.FixedSizeListArray.from_arrays(sums[used].ravel(), width).cast(pa.list_(pa.int64())),
        ], ["entry", "n", "total"])

    totals = vectors.select("vector").mapInArrow(run, "entry long, n long, total array<long>")
    found = totals.select("entry", "n", F.posexplode("total").alias("place", "x")).groupBy(
        "entry", "place").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).toArrow()
    entry, place, n, x = (found.column(c).to_numpy() for c in ("entry", "place", "n", "x"))
    new = books.reshape(-1, width).copy()
    new[entry, place] = x // n
    return new.reshape(books.shape)


def learned_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                      rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts, entries, width) of vectors (id, vector), all of one length.

    They start as the parts of the vectors with the smallest ids and improve in ``rounds`` rounds
    over all vectors. With fewer vectors than entries, there are as many entries as vectors.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    x = whole(first.column("vector").combine_chunks())
    if x.shape[1] % parts:
        raise ValueError(f"vectors of {x.shape[1]} components have no {parts} equal parts")
    books = np.ascontiguousarray(x.reshape(len(x), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        books = improved(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``id, label, code, error`` of vectors (id, vector, label), all of the codebooks' length.

    code: numbers of the nearest entries by part, as hexadecimal digits, two or more for each;
    error: sum of the squared distances to them.
    """
    digits = max(2, len(f"{books.shape[1] - 1:x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{k:0{digits}x}" for k in range(books.shape[1])])
        for batch in batches:
            for rows, _, code, distance in searched(batch, books):
                yield pa.RecordBatch.from_arrays([
                    rows.column("id"), rows.column("label"),
                    pa.array(["".join(x) for x in names[code]], pa.string()), pa.array(distance.sum(1)),
                ], ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("id", "label", "vector").mapInArrow(
        run, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (id, vector, label) as in :func:`encode`, and the codebooks learned.

    Vectors that are null or hold null or non-finite components are left out. So are those of
    another length than most, which no common codebook can describe. Repeated rows are coded alike.
    A table without usable vectors gives no rows and no codebooks.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sized = vectors.where(F.col("vector").isNotNull() & ~odd & (F.size("vector") > 0))
    length = sized.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return encode(sized.where("false"), np.zeros((parts, 1, 0), np.int64)), np.zeros((parts, 0, 0), np.int64)
    kept = sized.where(F.size("vector") == length["size"])
    books = learned_codebooks(kept, parts, entries, rounds)
    return encode(kept, books), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes, books = compress(pick(table, id="vec_id", vector="embedding", label="label"))
    codes = store(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(fingerprint(books)).alias("codebooks_sha256"),
    )
