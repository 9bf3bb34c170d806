"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

A vector is rotated at random (sign flips and a fast Hadamard transform, three times) and hashed
to its nearest signed axis, a corner of the cross-polytope. Each table joins two such hashes into
a bucket. A vector is stored under its own bucket and also looks into those it nearly fell into,
so few tables find nearly all close pairs. The cosine of every candidate is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.components import connected_components
from listing_forecast.llm.tables import BASE, mix, pick, store

COSINE = 0.98
TABLES, PROBES = 12, 3
U = np.uint64


def rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A pseudo-random rotation of the rows; their length is a power of two."""
    size = x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pair = x.reshape(len(x), -1, 2, half)
            x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2)
            x = x.reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def buckets(x: np.ndarray) -> np.ndarray:
    """64-bit buckets of unit vectors, as (rows, TABLES, 1 + PROBES), the own bucket first."""
    width = max(4, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, out = np.random.default_rng(x.shape[1]), np.empty((len(x), TABLES, 1 + PROBES), U)
    rows = np.arange(len(x))[:, None]
    for table in range(TABLES):
        axes, far = [], []
        for _ in range(2):
            y = rotate(x, rng)
            best = np.argsort(-np.abs(y), axis=1)[:, :3]
            value = y[rows, best]
            axes.append((2 * best + (value < 0)).astype(U))
            far.append(np.abs(value[:, :1]) - np.abs(value))
        # Pairs of axes by how much the vector had to move to get there.
        a, b = np.divmod(np.arange(9), 3)
        order = np.argsort(far[0][:, a] ** 2 + far[1][:, b] ** 2, axis=1, kind="stable")
        order = order[:, : 1 + PROBES]
        key = mix(axes[0][rows, a[order]] * BASE + U(table))
        out[:, table] = mix((key ^ axes[1][rows, b[order]]) * BASE + U(width))
    return out


def unit(vector: list | None) -> np.ndarray | None:
    """The vector at length one in double precision; None if it has no direction."""
    if not vector or None in vector:
        return None
    x = np.array(vector, np.float64)
    top = np.abs(x).max()
    if not np.isfinite(top) or not top:
        return None
    x /= top
    return x / np.sqrt(x @ x)


def hashed(vectors: DataFrame) -> DataFrame:
    """``id, vector`` (unit length), ``copy`` (equal for equal rows) and ``own``, ``near``
    buckets of every vector that can link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [unit(x) for x in batch.column("vector").to_pylist()]
            for size in {len(x) for x in units if x is not None}:
                at = [k for k, x in enumerate(units) if x is not None and len(x) == size]
                for first in range(0, len(at), 2000):
                    part = at[first : first + 2000]
                    x = np.stack([units[k] for k in part])
                    keys = buckets(x).view(np.int64)
                    lists = lambda y: pa.ListArray.from_arrays(
                        np.arange(len(y) + 1, dtype=np.int32) * y[0].size, y.ravel())
                    taken = batch.take(pa.array(part))
                    yield pa.RecordBatch.from_arrays([
                        taken.column("id"), taken.column("label"), lists(x),
                        pa.array([row.tobytes() for row in x], pa.binary()),
                        lists(np.ascontiguousarray(keys[:, :, 0])),
                        lists(np.ascontiguousarray(keys[:, :, 1:])),
                    ], ["id", "label", "vector", "copy", "own", "near"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.where("label is not null and id is not null").select(
        "id", "label", "vector"
    ).mapInArrow(
        run, f"id {kinds['id']}, label {kinds['label']}, vector array<double>, copy binary, "
        "own array<long>, near array<long>",
    )


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of vectors (id, vector, label).

    Vectors link if they have the same label and a cosine of ``cosine`` or more. Those that are
    null, zero, or hold null or non-finite components, and those without a label, link with
    nothing. Equal vectors are compared once and counted as often as they occur. Ids are unique.
    """
    rows = store(hashed(vectors), "vectors")
    copies = store(
        rows.groupBy("label", "copy").agg(F.min("id").alias("first"), F.count("*").alias("n")),
        "copies",
    )
    once = rows.join(copies.select(F.col("first").alias("id"), "n"), "id")
    stored = once.select("label", F.explode("own").alias("bucket"), F.col("id").alias("a"))
    looking = once.select(
        "label", F.explode(F.concat("own", "near")).alias("bucket"), F.col("id").alias("b")
    )
    pairs = stored.join(looking, ["label", "bucket"]).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1)
                        for c in ("x", "y"))
                good = np.einsum("ij,ij->i", x, y) >= cosine
                yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(good))

    kind = vectors.schema["id"].dataType.simpleString()
    side = lambda c, v: once.select(
        F.col("id").alias(c), F.col("vector").alias(v), F.col("n").alias(f"n_{c}"))
    links = store(
        pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
        .where(F.size("x") == F.size("y")).select("a", "b", "n_a", "n_b", "x", "y")
        .mapInArrow(close, f"a {kind}, b {kind}, n_a long, n_b long"),
        "vector-links",
    )
    others = links.select(F.col("a").alias("first"), F.col("n_b").alias("n")).union(
        links.select("b", "n_a")
    ).groupBy("first").agg(F.sum("n").alias("others"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "first")
    found = copies.join(others, "first", "left").join(groups, "first", "left").select(
        "label", "copy", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    named = rows.select("id", "label", "copy").join(found, ["label", "copy"]).select(
        "id", "n_links", "component_id"
    )
    return vectors.select("id").join(named, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col("id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = similar_vectors(pick(table, id="vec_id", vector="embedding", label="label"))
    return found.withColumnRenamed("id", "vec_id")
