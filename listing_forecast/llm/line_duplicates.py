"""Near-duplicate lines: a similarity join under edit distance, and its use to drop repeats.

A line is cut into one segment more than the allowed number of edits, so every similar line
holds one of the segments unchanged. Segments are indexed by the line's length, the segment's
number and its text; each line then probes, for every length it may match, only those of its
substrings whose position leaves enough edits for both sides. Candidates are verified with an
edit-distance automaton whose states are the bits of a narrow band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.components import connected_components
from listing_forecast.llm.tables import blocks, documents, pick, store

EDITS = 2
#: Characters a line needs for each edit it may differ by; shorter lines must be equal.
CHARS_PER_EDIT = 20


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and end of ``parts`` segments of nearly equal size."""
    cuts = [length * k // parts for k in range(parts + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """The substrings with which a line of ``length`` looks for lines not longer than itself:
    indexed length, segment number, start and end."""
    out = []
    for other in range(length - edits, length + 1):
        shift = length - other
        for k, (start, end) in enumerate(segments(other, edits + 1)):
            # At most k edits before the segment, and edits - k after it.
            low = max(start - k, start + shift - (edits - k), 0)
            high = min(start + k, start + shift + (edits - k), length - (end - start))
            out += [(other, k, at, at + end - start) for at in range(low, high + 1)]
    return out


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of ``a`` and ``b`` is at most ``edits``.

    states[e] has a bit for every diagonal of the band that e edits reach; reading a character
    of ``b`` moves all of them at once.
    """
    while a[:64] == b[:64] and a and b:
        a, b = a[64:], b[64:]
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (k + edits)
    band = (1 << (2 * edits + 1)) - 1
    states = [band & ((1 << (edits + e + 1)) - (1 << edits)) for e in range(edits + 1)]
    for j, c in enumerate(b):
        equal, before, new = places.get(c, 0) >> j & band, 0, []
        for e, state in enumerate(states):
            now = state & equal
            if e:
                now |= before | before >> 1 | new[-1] << 1
            new.append(now & band)
            before = state
        states = new
        if not states[-1]:
            return False
    return bool(states[-1] >> (len(a) - len(b) + edits) & 1)


def parities(lines: list[bytes]) -> np.ndarray:
    """For lines in UTF-32, which characters, in 64 groups, occur an odd number of times, as bits;
    an edit changes two at most."""
    codes = np.frombuffer(b"".join(lines), np.uint32)
    owner = np.repeat(np.arange(len(lines)), [len(x) // 4 for x in lines])
    odd = np.bincount(owner * 64 + (codes & 63), minlength=64 * len(lines)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def lines_of(docs: DataFrame) -> DataFrame:
    """``id, line_no, line, line_hash`` of every line with a character other than white space."""
    return docs.select(
        "id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")
    ).where(F.col("line").rlike("[^ \\t-\\r]")).withColumn("line_hash", F.xxhash64("line"))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs ``a < b`` of line_hash whose lines differ, by at most ``edits`` edits and at most
    one per CHARS_PER_EDIT characters of the shorter line.

    lines: line, line_hash; repeated lines count once.
    """
    long_enough = lines.where(F.length("line") >= CHARS_PER_EDIT).select("line_hash", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[int, tuple] = {}
        sent: set[int] = set()
        for batch in batches:
            owner, keys, sizes, wides = [], [], [], []
            if len(sent) > 1_000_000:
                sent.clear()
            for name, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name in sent:
                    continue
                sent.add(name)
                length = len(line)
                if length not in plans:
                    own = [(length, k, *x) for k, x in enumerate(segments(length, edits + 1))]
                    plans[length] = (len(own), [
                        (n * (edits + 1) + k, 4 * start, 4 * end)
                        for n, k, start, end in own + probes(length, edits)
                    ])
                indexed, parts = plans[length]
                wide = line.encode("utf-32-le")
                keys += [xxhash.xxh3_64_intdigest(wide[s:e], seed) for seed, s, e in parts]
                owner.append(name)
                wides.append(wide)
                sizes.append((indexed, len(parts)))
            if owner:
                sizes = np.array(sizes)
                odd = np.concatenate([parities(x) for _, x in blocks(wides)])
                at = np.arange(sizes[:, 1].sum())
                at -= np.repeat(np.cumsum(sizes[:, 1]) - sizes[:, 1], sizes[:, 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(np.repeat(np.array(owner, np.int64), sizes[:, 1])),
                    pa.array(np.repeat(odd, sizes[:, 1])),
                    pa.array(at < np.repeat(sizes[:, 0], sizes[:, 1])),
                ], ["key", "line_hash", "odd", "indexed"])

    keys = store(
        long_enough.mapInArrow(run, "key long, line_hash long, odd long, indexed boolean"),
        "segments",
    )
    index = keys.where("indexed").select("key", F.col("line_hash").alias("a"), F.col("odd").alias("x"))
    probe = keys.where("not indexed").select(
        "key", F.col("line_hash").alias("b"), F.col("odd").alias("y"))
    few = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= 2 * edits
    pairs = index.dropDuplicates(["key", "a"]).join(
        probe, (index["key"] == probe["key"]) & (F.col("a") != F.col("b")) & few
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = store(pairs, "line-pairs")
    # Stored, so that Spark knows its size before it decides whether all lines must be shuffled.
    named = store(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")).distinct(), "similar")
    texts = store(
        long_enough.join(named, "line_hash", "left_semi").dropDuplicates(["line_hash"]), "lines"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("line_a", "line_b"))
            good = [
                within(x, y, min(edits, min(len(x), len(y)) // CHARS_PER_EDIT))
                for x, y in zip(left, right, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(
        texts.select(F.col("line_hash").alias("a"), F.col("line").alias("line_a")), "a"
    ).join(
        texts.select(F.col("line_hash").alias("b"), F.col("line").alias("line_b")), "b"
    ).select("a", "b", "line_a", "line_b").mapInArrow(verify, "a long, b long")


def line_classes(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``id, line_no, chars, class_id, n_links, kept`` for every non-blank line of docs (id, text).

    n_links counts the other texts linked to the line's text; equal lines share a class without
    links. A class holds all lines linked directly or through others, and its first line, by id
    and position, is kept. Null and empty texts have no lines; repeated rows repeat their lines.
    """
    lines = lines_of(docs)
    links = store(similar_lines(lines, edits), "line-links")
    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count("*").alias("n_links")
    )
    groups = connected_components(links).join(counts, "node").withColumnRenamed("node", "line_hash")
    classed = lines.select("id", "line_no", F.length("line").alias("chars"), "line_hash").join(
        groups, "line_hash", "left"
    ).select(
        "id", "line_no", "chars", F.coalesce("component", "line_hash").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    classed = store(classed, "line-classes")
    first = classed.groupBy("class_id").agg(F.min(F.struct("id", "line_no")).alias("first"))
    return classed.join(first, "class_id").withColumn(
        "kept", F.struct("id", "line_no").eqNullSafe(F.col("first"))
    ).select("id", "line_no", "chars", "class_id", "n_links", "kept")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, number of links and verdict of every line of every document."""
    found = line_classes(pick(documents(spark, data_dir), id="doc_id", text="text"))
    return found.withColumnRenamed("id", "doc_id")


def drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Keeps one line of each class, in the first document that has it; the columns stay.

    Lines shorter than CHARS_PER_EDIT characters stay, as they recur in unrelated texts.
    Documents left without any line go, for all they said is kept elsewhere; those without a
    line before stay.
    """
    found = line_classes(pick(docs, id="doc_id", text="text"))
    gone = found.where(~F.col("kept") & (F.col("chars") >= CHARS_PER_EDIT)).groupBy(
        F.col("id").alias("_id")
    ).agg(F.collect_set("line_no").alias("_gone"))
    text = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda _, k: ~F.array_contains("_gone", k)), "\n"
    )
    out = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]), "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text)
    ).where(F.col("_gone").isNull() | F.col("text").rlike("[^ \\t-\\r]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
