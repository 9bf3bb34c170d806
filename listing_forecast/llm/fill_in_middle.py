"""Rearranges texts so that a model learns to fill in a middle part.

A text is cut at two random places between words into prefix, middle and suffix, which are written
in another order behind the marks ``<P>``, ``<S>`` and ``<M>``. A wavelet matrix over the classes of
a text's characters answers how many units end before any place; bisection on those counts finds
where a given number of units ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.llm.tables import blocks, documents, pick, utf8

#: Share of the texts that is rearranged, and of those the share that starts with the suffix.
RATE, SUFFIX_FIRST = 50, 80
SEED = 42
#: Character classes: all others, the last of a word, of a sentence, and of the text.
OTHER, WORD_END, SENTENCE_END, TEXT_END = range(4)
#: The first class that ends a unit.
UNITS = {"word": WORD_END, "sentence": SENTENCE_END}


class WaveletMatrix:
    """A sequence of small numbers that counts any of them before any place.

    One bit vector for each binary digit, the highest first; after each, the numbers with a 0 are
    moved before those with a 1. A count follows its place through the digits.
    """

    def __init__(self, values: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bit = values >> digit & 1
            # Ones before every word of 64 bits, and the words themselves.
            words = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, np.uint8)), bitorder="little")
            words = words.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((digit, words, before, len(bit) - before[-1]))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def count(self, value: int, place: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each place."""
        first, last = np.zeros_like(place), place
        for digit, words, before, zeros in self.levels:
            ones = [
                before[x >> 6] + np.bitwise_count(
                    words[x >> 6] & (np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1))
                for x in (first, last)
            ]
            first, last = (
                (zeros + n if value >> digit & 1 else x - n)
                for x, n in zip((first, last), ones, strict=True)
            )
        return last - first


class Units:
    """The units of a block of texts: every unit is a word or sentence with the white space before
    it; white space at the end of a text is one more."""

    def __init__(self, texts: list[bytes], unit: str = "word"):
        data = np.frombuffer(b"".join(texts), np.uint8)
        start = np.cumsum([0, *map(len, texts)])
        letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        #: Where each text starts, in characters of the block.
        self.start = letters[start]
        data = data[data & 0xC0 != 0x80]
        space = (data == 32) | ((data >= 9) & (data <= 13))
        kind = np.zeros(len(data), np.uint8)
        kind[:-1] = ~space[:-1] & space[1:]
        kind[(kind == WORD_END) & np.isin(data, list(b".!?"))] = SENTENCE_END
        kind[self.start[1:][np.diff(self.start) > 0] - 1] = TEXT_END
        self.matrix, self.ends = WaveletMatrix(kind, 2), range(UNITS[unit], TEXT_END + 1)
        self.size = np.diff(self.before(self.start))

    def before(self, place: np.ndarray) -> np.ndarray:
        """Units that end before each place of the block."""
        return sum(self.matrix.count(kind, place) for kind in self.ends)

    def end_of(self, n: np.ndarray) -> np.ndarray:
        """Characters in the first ``n[t]`` units of every text t."""
        low, high = self.start[:-1], self.start[1:]
        target = self.before(low) + n
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.before(middle) >= target
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low - self.start[:-1]


def cuts(unit: str = "word"):
    """A function of a text and two whole numbers, for Spark: the text's number of units ``n``, and
    the characters before the first and the second cut. The cuts lie after as many units as the
    numbers leave when divided by n + 1, the smaller first."""

    @F.arrow_udf("n long, first long, second long")
    def run(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        draws = np.stack([one.to_numpy(False), other.to_numpy(False)]).astype(np.int64)
        out = np.zeros((3, len(text)), np.int64)
        for first, texts in blocks(utf8(text)):
            own = slice(first, first + len(texts))
            units = Units(texts, unit)
            places = np.sort(draws[:, own] % (units.size + 1), axis=0)
            out[:, own] = units.size, units.end_of(places[0]), units.end_of(places[1])
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n", "first", "second"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE,
                   suffix_first: int = SUFFIX_FIRST, unit: str = "word") -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, output`` of every row of docs (id, text).

    n: units of the text. form ``plain``: the text as it is; ``psm``: ``<P>`` prefix ``<S>`` suffix
    ``<M>`` middle; ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. ``rate`` percent of the
    texts are rearranged, ``suffix_first`` percent of them as spm. All choices come from a hash of
    the seed and the id, so they don't change between runs; rows with equal ids are cut alike, and a
    null id counts as empty. Null texts are empty. Empty texts, and those that contain a mark
    already, stay plain and have null lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("id", text.alias("text"), F.when(
        (text == "") | text.rlike("<[PSM]>") | (draw[2] % 100 >= rate), "plain",
    ).when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"), *(
        x.alias(name) for x, name in zip(draw[:2], ("one", "other"), strict=True)
    )).withColumn("cut", cuts(unit)("text", "one", "other"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    moved = F.col("form") != "plain"
    return rows.select(
        "id", "cut.n", "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(
            F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)  # the first is empty
    one, other, middle = (F.get(parts, k) for k in (1, 2, 3))
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(one, middle, other)).otherwise(F.concat(other, middle, one))


def middle_filling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cuts and form, with hashes of its rearranged and its restored text."""
    made = fill_in_middle(pick(documents(spark, data_dir), id="doc_id", text="text"))
    return made.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
