"""Packs tokenized documents into sequences of a fixed length, with as few sequences as it can.

Lengths are whole numbers up to the capacity, so the number of pieces of each length says all
that packing needs. A plan is made from those counts: take the longest piece left, look up a
single, pair or triple of lengths that fills its gap exactly, repeat that combination as often
as the counts allow, and give gaps without an exact filling the longest piece that fits. Every
piece then finds its place from its rank among the pieces of its length, on all executors at
once; the plan's size depends on the capacity, never on the number of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_forecast.llm.tables import Words, blocks, documents, pick, runs, store, utf8

CAPACITY = 2048
END = np.uint32(0).tobytes()
CACHE_WORDS = 600_000
#: Ranks are counted per length and group; groups keep a very common length off a single task.
RANK_GROUPS = 512


class WordTokenizer:
    """Token ids of texts, remembering the ids of words.

    For tokenizers that ignore case, treat words between ASCII white space independently of each
    other, and split a punctuation mark from the letter or digit before it.
    """

    MARKS = b".,!?;:"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.ends = np.zeros(self.model.get_vocab_size(), bool)
        for token, k in self.model.get_vocab().items():
            self.ends[k] = token.endswith("</w>")
        self.forget()

    def forget(self) -> None:
        """known: number of each word; ids of word k are tokens[first[k] : first[k] + size[k]]."""
        self.known: dict[bytes, int] = {}
        self.stems: dict[str, tuple[int, int]] = {}
        self.tokens = np.zeros(0, np.uint32)
        self.first = self.size = np.zeros(0, np.int64)
        self.learn([bytes([m]) for m in self.MARKS])

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
        first = len(self.tokens) + np.cumsum(sizes) - sizes
        self.tokens = np.concatenate([self.tokens, ids])
        return list(zip(first.tolist(), sizes.tolist(), strict=True))

    def learn_stems(self, stems: list[str]) -> None:
        """Words of letters only are one unit to the tokenizer, whose last token shows where it
        ends, so many are encoded at once."""
        plain = [x for x in stems if x.isalpha()]
        rest = [x for x in stems if not x.isalpha()]
        joined = [" ".join(plain[k : k + 64]) for k in range(0, len(plain), 64)]
        found = [x.ids for x in self.model.encode_batch_fast(joined + rest,
                                                             add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found[: len(joined)]), np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        self.stems.update(zip(plain, self.add(ids, np.diff(ends, prepend=0)), strict=True))
        found = found[len(joined) :]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64)
        self.stems.update(zip(rest, self.add(ids, sizes), strict=True))

    def learn(self, words: list[bytes]) -> None:
        """Numbers new words. One that ends in a mark gets a copy of its stem's ids and the
        mark's."""
        # σ has no special end form. The tokenizer's own marks, such as the end of a text, count only
        # as they are written.
        stems = [x.decode() if b"<|" in x else x.decode().replace("Σ", "σ").lower() for x in words]
        marked = [len(x) > 1 and x[-1] in self.MARKS and y[-2].isalnum()
                  for x, y in zip(words, stems, strict=True)]
        stems = [x[:-1] if m else x for x, m in zip(stems, marked, strict=True)]
        self.learn_stems(list(set(stems).difference(self.stems)))
        place = np.array([self.stems[x] for x in stems], np.int64).reshape(-1, 2)
        again = np.flatnonzero(marked)
        if len(again):
            mark = np.array([self.stems[chr(words[k][-1])] for k in again], np.int64)
            both = np.stack([place[again], mark], 1).reshape(-1, 2)
            sizes = both[:, 1].reshape(-1, 2).sum(1)
            place[again] = self.add(self.tokens[runs(both[:, 0], both[:, 1])], sizes)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)),
                              strict=True))
        self.first = np.concatenate([self.first, place[:, 0]])
        self.size = np.concatenate([self.size, place[:, 1]])

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """32-bit ids of each UTF-8 text."""
        for _, block in blocks(texts):
            words = Words(block)
            # Each word once, at its first place; codes count up in order of appearance.
            which, _ = pd.factorize(words.hashes)
            one = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
            own = [block[t][s:e] for t, s, e in zip(
                *(x[one].tolist() for x in (words.text, words.start, words.end)), strict=True)]
            if len(self.known) > CACHE_WORDS:
                self.forget()
            if new := [x for x in own if x not in self.known]:
                self.learn(new)
            number = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))[which]
            size = self.size[number]
            ids = self.tokens[runs(self.first[number], size)]
            ends = np.concatenate([[0], np.cumsum(size)])[words.first_word]
            for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False):
                yield ids[a:b]


@cache
def tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, which keeps what it has learnt for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every text, each text ending with id 0.

    docs: doc_id, text; null text is empty and still has its closing id. Only longer texts are
    cut. Returns doc_id, piece, start, length, ids_crc32.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for k, ids in enumerate(tokenizer(tokenizer_path).encode(utf8(batch.column(1)))):
                ids = ids.tobytes() + END
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(k)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def filling(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths whose sum is ``gap``, longest first."""
    if left[gap]:
        return [gap]

    def two(total: int, most: int) -> list[int] | None:
        a = np.arange(min(most, total - 1), (total + 1) // 2 - 1, -1)
        hit = np.flatnonzero((left[a] > 0) & (left[total - a] > (a == total - a)))
        return [int(a[hit[0]]), int(total - a[hit[0]])] if len(hit) else None

    if pair := two(gap, gap):
        return pair
    for a in np.flatnonzero(left[:gap])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        rest = two(gap - int(a), int(a))
        left[a] += 1
        if rest:
            return [int(a), *rest]
    return None


def plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each.

    counts[n]: pieces of length n. All pieces are used; every combination fits the capacity.
    """
    left, out = counts.astype(np.int64).copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            taken, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                more = filling(left, gap)
                if more is None:
                    fits = np.flatnonzero(left[1 : gap + 1])
                    if not len(fits):
                        break
                    more = [int(fits[-1]) + 1]
                for n in more:
                    left[n] -= 1
                taken += more
                gap -= sum(more)
            used = np.bincount(taken, minlength=capacity + 1)
            hit = np.flatnonzero(used)
            times = int((left[hit] // used[hit]).min())
            left[hit] -= used[hit] * times
            out.append((taken, times + 1))
    return out


def places(combinations: list[tuple[list[int], int]]) -> pd.DataFrame:
    """Where runs of pieces go: from rank ``first`` on, the pieces of ``length`` take one place
    each in the sequences from ``sequence`` on, at ``offset``."""
    rows, seen, sequence = [], {}, 0
    for lengths, times in combinations:
        offset = 0
        for n in lengths:
            rows.append((n, seen.get(n, 0), sequence, offset))
            seen[n] = seen.get(n, 0) + times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces with doc_id, piece and length.

    Equal rows are packed as often as they occur. An empty table gives an empty one.
    """
    kept = store(
        pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))),
        "pieces",
    )
    counts = kept.groupBy("length", "_group").count().toPandas()
    counts = counts.sort_values(["length", "_group"])
    counts["before"] = counts.groupby("length")["count"].cumsum() - counts["count"]
    totals = np.zeros(capacity + 1, np.int64)
    np.add.at(totals, counts["length"].to_numpy(np.int64), counts["count"].to_numpy(np.int64))
    table = places(plan(totals, capacity)).sort_values(["length", "first"])
    # Length and rank in one sorted number each, to look up many pieces at once.
    wide = np.int64(1) << 50
    keys = table["length"].to_numpy(np.int64) * wide + table["first"].to_numpy(np.int64)
    sequence, offset = table["sequence"].to_numpy(np.int64), table["offset"].to_numpy(np.int64)
    first = table["first"].to_numpy(np.int64)
    before = np.zeros((capacity + 1) * RANK_GROUPS, np.int64)
    before[counts["length"].to_numpy(np.int64) * RANK_GROUPS
           + counts["_group"].to_numpy(np.int64)] = counts["before"].to_numpy(np.int64)

    names = [c for c in kept.columns if c != "_group"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(before), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            length = batch.column("length").to_numpy()
            key = length * RANK_GROUPS + batch.column("_group").to_numpy()
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            new = np.flatnonzero(np.diff(ordered, prepend=-1))
            size = np.diff(np.append(new, len(key)))
            rank = np.empty(len(key), np.int64)
            rank[order] = np.arange(len(key)) - np.repeat(new, size)
            rank += seen[key] + before[key]
            seen[ordered[new]] += size
            at = np.searchsorted(keys, length * wide + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names),
                 pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                [*names, "sequence_id", "offset"],
            )

    schema = T.StructType([
        *(kept.schema[c] for c in names),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    # All pieces of a group are ranked by one task, so ranks never repeat. They are sorted, for a
    # task that runs again must give the same ranks.
    return kept.repartition("_group").sortWithinPartitions("doc_id", "piece", "length").mapInArrow(
        run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenizes, cuts and packs documents (doc_id, text)."""
    return pack(token_pieces(docs, tokenizer_path, capacity), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(pick(documents(spark, data_dir), doc_id="doc_id", text="text"), path)
