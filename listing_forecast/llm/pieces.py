"""Subword encoding with a piece vocabulary, and decoding back to the same text.

A text is segmented into the pieces with the highest sum of log scores (Viterbi), found by
walking a double-array trie of all pieces. Spaces become a marker character, one more is put in
front, and characters without a piece become pieces of single bytes, so any text can be encoded
and decodes to itself.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from listing_forecast.llm.tables import BASE, INVERSE, blocks, documents, mix, pick, powers, runs, utf8

SPACE = "▁"  # the marker for a space
CACHE_CHUNKS = 600_000


class DoubleArray:
    """A trie in two arrays: the child of node n by byte c is base[n] + c, if its parent is n."""

    def __init__(self, words: dict[bytes, int]):
        children: dict[bytes, set[int]] = defaultdict(set)
        for word in words:
            for k, c in enumerate(word):
                children[word[:k]].add(c)
        self.base, self.parent, self.word = [0], [-1], [-1]
        hole, top, todo = 1, 1, [(b"", 0)]
        for prefix, node in todo:
            below = sorted(children.get(prefix, ()))
            if not below:
                continue
            # An only child fills the first hole; several go behind all others.
            self.grow(top + 256)
            while len(below) == 1 and self.parent[hole] != -2:
                hole += 1
                self.grow(hole)
            start = (hole if len(below) == 1 else top) - below[0]
            self.base[node] = start
            for c in below:
                self.parent[start + c] = node
                word = prefix + bytes([c])
                self.word[start + c] = words.get(word, -1)
                todo.append((word, start + c))
            top = max(top, start + below[-1] + 1)
        self.grow(top + 256)  # so that every child's place exists

    def grow(self, size: int) -> None:
        more = size + 1 - len(self.parent)
        if more > 0:
            self.base += [0] * more
            self.parent += [-2] * more
            self.word += [-1] * more


class Pieces:
    """Encoder and decoder of one vocabulary file.

    Scores of a unigram vocabulary are log probabilities already. A merge vocabulary only ranks
    its pieces; their log probability then follows from the rank by Zipf's law.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = [model.get_score(k) for k in ids]
        plain = [k for k in ids if not (
            model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
        ranked = all(float(scores[k]).is_integer() for k in plain)
        self.score = [-math.log(2 - s) if ranked else s for s in scores]
        self.byte, self.bytes = {}, [b""] * len(ids)
        for k in ids:
            if model.is_byte(k):
                value = int(model.id_to_piece(k)[3:-1], 16)
                self.byte[value], self.bytes[k] = k, bytes([value])
        texts = {k: model.id_to_piece(k) for k in plain}
        for k, text in texts.items():
            self.bytes[k] = text.replace(SPACE, " ").encode()
        # A piece with a space after another character would join what chunks keep apart.
        self.trie = DoubleArray({
            self.bytes[k]: k for k, text in texts.items() if SPACE not in text.lstrip(SPACE)
            and "\n" not in text and " " not in text
        })
        self.unknown = min(self.score[k] for k in plain) - 10
        self.length = np.array([len(x) for x in self.bytes])
        self.data = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.start = np.cumsum(self.length) - self.length
        self.forget()

    def forget(self) -> None:
        """known: number of each chunk; its ids are ids[first : first + size]."""
        self.known: dict[bytes, int] = {}
        self.ids, self.first, self.size = np.zeros(0, np.int32), *np.zeros((2, 0), np.int64)

    def segment(self, text: bytes) -> list[int]:
        """Ids of the best segmentation; spaces are plain bytes here."""
        base, parent, word, score = self.trie.base, self.trie.parent, self.trie.word, self.score
        n = len(text)
        best, via = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        for at in range(n):
            if 128 <= text[at] < 192:  # inside a character
                continue
            here, node = best[at], 0
            for end in range(at, n):
                child = base[node] + text[end]
                if child < 1 or parent[child] != node:
                    break
                node = child
                if word[node] >= 0 and here + score[word[node]] > best[end + 1]:
                    best[end + 1], via[end + 1] = here + score[word[node]], (at, word[node])
            end = at + 1
            while end < n and 128 <= text[end] < 192:
                end += 1
            if here + self.unknown > best[end]:
                best[end], via[end] = here + self.unknown, (at, -1)
        out, at = [], n
        while at:
            start, piece = via[at]
            out += [piece] if piece >= 0 else [self.byte[c] for c in reversed(text[start:at])]
            at = start
        return out[::-1]

    def learn(self, chunks: list[bytes]) -> None:
        found = [self.segment(x) for x in chunks]
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.int32)])
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)),
                              strict=True))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and the last end.

        Texts are cut before each run of spaces and around line breaks, which no piece crosses,
        and each different chunk is segmented once.
        """
        data = np.frombuffer(b" " + b" ".join([*texts, b""]), np.uint8)
        text_start = np.cumsum([0, *(len(t) + 1 for t in texts)])
        space, line = data == 32, data == 10
        cut = np.ones(len(data), bool)
        cut[1:] = space[1:] & ~space[:-1] | line[1:] | line[:-1]
        cut[text_start] = True
        start = np.flatnonzero(cut)
        start, end = start[:-1], start[1:]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        _, one, which = np.unique(
            mix((sums[end] - sums[start]) * powers(INVERSE, len(data))[start]),
            return_index=True, return_inverse=True,
        )
        whole = data.tobytes()
        own = [whole[s:e] for s, e in zip(start[one].tolist(), end[one].tolist(), strict=True)]
        if len(self.known) > CACHE_CHUNKS:
            self.forget()
        if new := [x for x in own if x not in self.known]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))[which]
        size = self.size[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[runs(self.first[number], size)], ends[np.searchsorted(start, text_start)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one encoded text, without the space put in front."""
        return self.data[runs(self.start[ids], self.length[ids])].tobytes()[1:]


@cache
def vocabulary(path: str) -> Pieces:
    """One per Python worker, which keeps what it has learnt for its next tasks."""
    return Pieces(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``id, ids, n_ids, round_trip`` of docs (id, text); null is the empty text.

    round_trip says whether the ids decode to the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                model = vocabulary(model_path)
                ids, ends = model.encode(texts)
                same = [model.decode(ids[a:b]) == text
                        for a, b, text in zip(ends, ends[1:], texts, strict=False)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(texts)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), ids),
                    pa.array(np.diff(ends)), pa.array(same, pa.bool_()),
                ], ["id", "ids", "n_ids", "round_trip"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        run, f"id {kind}, ids array<int>, n_ids long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``id, text`` of encoded texts (id, ids); null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if x is None else
                vocabulary(model_path).decode(np.array(x, np.int64)).decode(errors="replace")
                for x in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(run, f"id {kind}, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_pieces(pick(documents(spark, data_dir), id="doc_id", text="text"), path)
    return found.withColumnRenamed("id", "doc_id")
