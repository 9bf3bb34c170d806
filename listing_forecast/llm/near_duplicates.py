"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Signatures are BagMinHash: each shingle has Poisson processes over its weight, cut into ranges
that double in size; a point of a process hits one of the signature's slots at some time, and a
slot keeps the earliest. Two texts share a slot's point with a probability equal to the weighted
Jaccard similarity of their shingle counts, for any weights, at a cost that grows with the
logarithm of a weight.

Bands of slots give candidates. The members of a band's bucket are compared with a few leaders, at a
cost that grows with their number only. Two members that are similar to each other, but not both to
a leader, share shingles that the leader lacks; they meet again in smaller buckets of such shingles.
Every candidate pair is verified on the texts' own shingle counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_forecast.llm.components import connected_components
from listing_forecast.llm.tables import BASE, Words, blocks, documents, mix, pick, store, utf8

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 4
#: Texts that lead a bucket, and how much longer they may be than its shortest text.
LEADERS, LONGER = 4, 1.1
#: If at most this many texts of a bucket are outside its largest component, all of them are compared
#: with all others. The number grows fourfold in each round, which ends the search.
FEW = 8
U = np.uint64


def uniform(x: np.ndarray) -> np.ndarray:
    return ((mix(x) >> U(11)).astype(np.float64) + 0.5) / 2.0**53


def shingle_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle, ordered by text."""
    shingle, text = Words(texts).shingles(SHINGLE)
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int,
               slots: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags, as an array (n, slots) of arrival times.

    text, element, weight: bag, 64-bit hash and whole weight of each element.
    """
    # Ranges of weight: [0, 1), [1, 2), [2, 4), [4, 8), ...
    ranges = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), ranges)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    size = np.maximum(low, 1)
    share = (weight[owner] - low) / size  # points above it belong to larger weights only
    bag, seed = text[owner], mix(element[owner] + level.astype(U) * BASE)
    time, out, latest = np.zeros(len(bag)), np.full(n * slots, np.inf), np.full(n, np.inf)
    step = 0
    while len(bag):
        step += 1
        draw = mix(seed + U(step))
        time = time - np.log(uniform(draw ^ U(1))) / size
        hit = uniform(draw ^ U(2)) < share
        slot = bag * slots + (draw % U(slots)).astype(np.int64)
        np.minimum.at(out, slot[hit], time[hit])
        if step < 8 or step % 8 == 0:
            bags = np.unique(bag)
            latest[bags] = out.reshape(n, slots)[bags].max(1)
        go = time < latest[bag]
        bag, seed, time, size, share = (x[go] for x in (bag, seed, time, size, share))
    return out.reshape(n, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of it."""
    parts = signature.view(U).reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U), parts.shape[:2])
    for k in range(ROWS):
        key = mix(key * BASE ^ parts[:, :, k])
    return key.view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """``id, size, bands`` of every text with a word; size is its number of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                text, shingle, count = shingle_counts(texts)
                ids, text = np.unique(text, return_inverse=True)
                keys = band_keys(signatures(text, shingle, count, len(ids)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                    pa.array(keys.ravel()),
                )
                size = np.bincount(text, count, len(ids)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(ids + first)), pa.array(size), lists],
                    ["id", "size", "bands"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, size long, bands array<long>")


class Pairs:
    """Shingle counts of pairs of texts: ``total`` of both texts, as (pairs, 2), and how many
    shingles they share, counting repeats.

    text, shingle, count: entries of all texts, where text 2p and 2p + 1 are pair p; common: how many
    of an entry's shingles the other text has too.
    """

    def __init__(self, texts: list[bytes]):
        text, shingle, count = shingle_counts(texts)
        order = np.lexsort((text, shingle, text // 2))
        self.text, self.shingle, self.count = text[order], shingle[order], count[order]
        twin = np.flatnonzero(
            (self.text[1:] // 2 == self.text[:-1] // 2) & (self.shingle[1:] == self.shingle[:-1]))
        self.common = np.zeros(len(order), np.int64)
        self.common[twin] = self.common[twin + 1] = np.minimum(self.count[twin], self.count[twin + 1])
        self.total = np.bincount(self.text, self.count, len(texts)).reshape(-1, 2)
        self.shared = np.bincount(self.text, self.common, len(texts))[::2]

    def similar(self, least: float) -> np.ndarray:
        """Whether each pair's weighted Jaccard similarity is ``least`` or more."""
        return self.shared >= least * (self.total.sum(1) - self.shared) - 1e-9


def pair_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Pairs]]:
    """The batch's pairs (text_a, text_b) in blocks that bound a task's memory."""
    left, right = utf8(batch.column("text_a")), utf8(batch.column("text_b"))
    size = np.cumsum([len(a) + len(b) for a, b in zip(left, right, strict=True)])
    cuts = np.flatnonzero(np.diff(size // (1 << 21))) + 1 if len(size) else []
    for first, last in zip([0, *cuts], [*cuts, len(left)], strict=True):
        if last > first:
            both = [x for pair in zip(left[first:last], right[first:last], strict=True) for x in pair]
            yield batch.slice(first, last - first), Pairs(both)


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``text_a, text_b``. One text may lead very many pairs, so it is first copied
    to several parts of them."""
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(32)))
    leading = pairs.select("a", "part").distinct().join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return pairs.join(leading, ["a", "part"]).drop("part").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")


def verified(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose weighted Jaccard similarity is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in pair_blocks(batch):
                yield part.select(["a", "b"]).filter(pa.array(found.similar(least)))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def lacked_by_leader(pairs: DataFrame, least: float) -> DataFrame:
    """``a, b, size, listed, unsure, shorter, shingles`` for pairs (a, b, smallest, text_a, text_b):
    the shingles of member b that its leader a lacks, and whether b is shorter than a. smallest: size
    of the shortest text in b's buckets.

    Let two members be similar, one of them not to the leader. They have at least
    ``least / (1 + least)`` of their summed sizes in common, and the leader holds no more of that than
    it shares with either. The rest are shingles that it lacks. So if each member lists its own in any
    one order, it need not go beyond the first ``listed``. If the leader could hold all they have in
    common, one of them is ``unsure`` and the other is shorter than the leader.
    """
    share = least / (1 + least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in pair_blocks(batch):
                lead, size = found.total.T
                own = np.flatnonzero((found.text % 2 == 1) & (found.count > found.common))
                own = own[np.argsort(found.text[own], kind="stable")]
                more = (found.count - found.common)[own]
                # The second copy of a shingle is another element than the first.
                copy = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
                element = mix(np.repeat(found.shingle[own], more) + BASE * (
                    np.repeat(found.common[own], more) + copy).astype(U))
                n = np.bincount(np.repeat(found.text[own] // 2, more), minlength=len(size))
                # Of these, at least so many are shared with any similar member.
                needed = np.ceil(share * (size + part.column("smallest").to_numpy()) - found.shared - 1e-6)
                unsure = (needed <= 0) & ~found.similar(least)
                yield pa.RecordBatch.from_arrays([
                    part.column("a"), part.column("b"), pa.array(size.astype(np.int64)),
                    pa.array((n + 1 - np.maximum(needed, 1)).astype(np.int64)), pa.array(unsure),
                    pa.array(size < lead), pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(n)]).astype(np.int32), element.view(np.int64)),
                ], ["a", "b", "size", "listed", "unsure", "shorter", "shingles"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "smallest", "text_a", "text_b").mapInArrow(
        run, f"a {kind}, b {kind}, size long, listed long, unsure boolean, shorter boolean, "
        "shingles array<long>")


def smaller_buckets(members: DataFrame) -> DataFrame:
    """``bucket, id, size, wanted``: a bucket for each shingle that members list, the rarest of a
    leader's members first, and one for texts shorter than the leader and those unsure of them."""
    each = members.select("a", "b", "size", "listed", F.size("shingles").alias("n"),
                          F.explode("shingles").alias("shingle"))
    often = each.groupBy("a", "shingle").agg(F.count("*").alias("often")).where("often > 1")
    # All shingles that only one member has come before these.
    own = Window.partitionBy("a", "b")
    ranked = each.join(often, ["a", "shingle"]).withColumn(
        "place", F.col("n") - F.count("*").over(own)
        + F.row_number().over(own.orderBy("often", "shingle")))
    return ranked.where("place <= listed").select(
        F.xxhash64("a", "shingle").alias("bucket"), F.col("b").alias("id"), "size",
        F.lit(True).alias("wanted"),
    ).union(members.where("shorter or unsure").select(F.xxhash64("a"), "b", "size", "unsure"))


def leaders(rest: DataFrame) -> DataFrame:
    """``bucket, leaders`` for buckets (bucket, id, size, n, smallest): texts that meet many others
    over all their buckets, such as the original of many copies. Buckets that share members get the
    same leaders, so that a text is compared with few."""
    met = rest.groupBy("id").agg(F.sum("n").alias("met"))
    fits = lambda size: size <= LONGER * F.col("smallest")
    rank = F.struct("met", "id", "size")
    classes = range(LEADERS)
    centres = rest.where(fits(F.col("size"))).join(met, "id").groupBy("bucket").agg(*(
        F.max(F.when(F.pmod(F.xxhash64("id"), F.lit(LEADERS)) == k, rank)).alias(f"c{k}") for k in classes))
    best = rest.select("bucket", "id").join(centres, "bucket").groupBy("id").agg(
        *(F.max(f"c{k}").alias(f"c{k}") for k in classes))
    return rest.select("bucket", "id", "smallest").join(best, "id").groupBy("bucket").agg(F.array_compact(F.array(*(
        F.max(F.when(fits(F.col(f"c{k}.size")), F.col(f"c{k}"))) for k in classes))).alias("best")
    ).select("bucket", F.col("best.id").alias("leaders"))


def linked_texts(docs: DataFrame, buckets: DataFrame, least: float) -> DataFrame:
    """``node, component`` of the texts that links of similarity ``least`` or more connect, among
    those that share a bucket (bucket, id, size); docs: id, text.

    In each round every bucket's members are compared with its leaders. Those of buckets that are not
    linked by then meet again in smaller buckets of shingles that the leader with most links lacks.
    """
    kind = docs.schema["id"].dataType.simpleString()
    groups = docs.sparkSession.createDataFrame([], f"node {kind}, component {kind}")

    def mixed(rows: DataFrame, name: str) -> DataFrame:
        """Rows of buckets that hold several components, with their number, the bucket's shortest text
        and largest component (main), and how many texts are outside it."""
        rows = rows.join(groups, F.col("id") == F.col("node"), "left").withColumn(
            "component", F.coalesce("component", "id")).drop("node")
        counts = rows.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("smallest"), F.max("wanted").alias("wanted"))
        apart = counts.groupBy("bucket").agg(
            F.sum("n").alias("n"), F.min("smallest").alias("smallest"), F.count("*").alias("components"),
            F.max(F.struct("n", "component")).alias("most"), F.max("wanted").alias("any"),
        ).where("components > 1 and any").select(
            "bucket", "n", "smallest", (F.col("n") - F.col("most.n")).alias("outside"),
            F.col("most.component").alias("main"))
        return store(rows.join(apart, "bucket"), name)

    rest, texts, few = buckets.withColumn("wanted", F.lit(True)), None, FEW
    while True:
        rest = mixed(rest, "mixed-buckets")
        if rest.isEmpty():
            return groups
        large = rest.where(F.col("outside") > few)
        led = store(leaders(large), "leaders")
        others = rest.where((F.col("outside") <= few) & (F.col("component") != F.col("main"))).select(
            "bucket", F.col("id").alias("other"), F.col("component").alias("own"))
        pairs = store(
            rest.join(others, "bucket").where("component != own")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
            .union(
                # A text's buckets mostly have the same leaders.
                large.join(led, "bucket").select("leaders", "id").distinct()
                .select(F.explode("leaders").alias("leader"), "id").where("id != leader")
            ).distinct(),
            "pairs",
        )
        if texts is None:  # later pairs are of the same texts
            named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            texts = store(docs.join(named, "id", "left_semi").groupBy("id").agg(
                F.max("text").alias("text")), "texts")
        links = store(verified(with_texts(pairs, texts), least), "links")
        groups = connected_components(
            links.union(groups.select(F.col("component").alias("a"), F.col("node").alias("b"))))
        linked = links.groupBy(F.col("a").alias("leader")).agg(F.count("*").alias("linked"))
        chosen = led.select("bucket", F.explode("leaders").alias("leader")).join(linked, "leader", "left").groupBy("bucket").agg(
            F.max(F.struct(F.coalesce("linked", F.lit(0)), "leader")).getField("leader").alias("leader"))
        apart = mixed(large.select("bucket", "id", "size", "wanted").join(chosen, "bucket").where(
            "id != leader"), "unlinked-buckets")
        members = apart.groupBy(F.col("leader").alias("a"), F.col("id").alias("b")).agg(
            F.min("smallest").alias("smallest"))
        rest = smaller_buckets(store(lacked_by_leader(with_texts(members, texts), least), "lacked"))
        few *= 4


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``id, class_id, kept`` for every distinct id in ``docs`` (id, text).

    A class holds documents linked by a similarity of ``similarity`` or more, directly or through
    others; its id, and the one document kept, is the smallest id. Exact copies are one text to
    all further steps. Texts without words (null, empty, blank) are classes of their own. Rows
    with a null id are left out; of rows that repeat an id, one text counts.
    """
    docs = docs.where("id is not null")
    keyed = store(
        docs.select(
            "id", F.when(F.col("text").rlike("[^ \\t-\\r]"), F.sha2("text", 256)).alias("copy")
        ).groupBy("id").agg(F.max("copy").alias("copy")),
        "copies",
    )
    first = keyed.where("copy is not null").groupBy("copy").agg(F.min("id").alias("first"))
    texts = docs.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    buckets = store(sign(texts).select("id", "size", F.explode("bands").alias("bucket")), "bands")
    groups = linked_texts(docs, buckets, similarity)
    first = first.join(groups, F.col("first") == F.col("node"), "left").select(
        "copy", F.coalesce("component", "first").alias("class_id")
    )
    return keyed.join(first, "copy", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id")
    ).withColumn("kept", F.col("id") == F.col("class_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    found = near_duplicate_classes(pick(documents(spark, data_dir), id="doc_id", text="text"))
    return found.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class; rows with a null doc_id stay."""
    gone = near_duplicate_classes(pick(docs, id="doc_id", text="text")).where("not kept")
    return docs.join(gone.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(
        *docs.columns
    )
