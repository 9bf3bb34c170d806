"""Which strings of one length occur more than once: a distributed merge sort of suffix runs.

Every task sorts the strings that start in its texts into runs. A run is front-coded: each string
is kept as the number of bytes that it shares with the one before it, and the rest. Runs are cut at
common bounds and exchanged, and a loser tree merges the pieces of each range. The tree knows how
much each waiting string shares with the last one that left, so two strings are compared only if
they share equally much with it, and then only beyond that prefix.

Runs hold the first HEAD bytes of each string as they are. The rest only has to tell equal strings
from others, so a 128-bit digest of the whole string stands for it; with full strings, runs would
take many times the space of the texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_forecast.llm.tables import utf8

#: Bytes that a run keeps of a string, and those of its digest.
HEAD, DIGEST = 32, 16
#: Strings that a task sorts at a time, and those that one range of the merge should hold.
RUN, RANGE = 50_000, 100_000
#: Bounds come from every STEP-th string of one text in TEXTS; of fewer texts beyond SAMPLED
#: strings, so that the driver never holds more than a few megabytes of them.
STEP, TEXTS, SAMPLED = 64, 16, 1_000_000


def shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of one length."""
    return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], bytes]:
    """For sorted strings: what each shares with the one before it, and all that is new."""
    known = [0, *map(shared, strings, strings[1:])] if strings else []
    return known, b"".join(s[h:] for s, h in zip(strings, known, strict=True))


def merge(runs: list[tuple[list[int], bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """All strings of the front-coded runs in order, each as the length of the prefix shared with
    the string before it, its run, and its position there."""
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    head: list[bytes | None] = [b""] * len(runs) + [None] * (leaves - len(runs))
    place, read = [-1] * leaves, [0] * leaves

    def advance(run: int) -> int:
        """Reads the run's next string; returns what it shares with the one before."""
        place[run] += 1
        known, tails = runs[run]
        if place[run] == len(known):
            head[run] = None
            return 0
        keep, start = known[place[run]], read[run]
        read[run] = start + length - keep
        head[run] = head[run][:keep] + tails[start : read[run]]
        return keep

    def play(a: int, x: int, b: int, y: int) -> tuple[int, int, int, int]:
        """Winner and loser of runs a and b, whose strings share x and y bytes with the last
        output: the winner with that number, the loser with what it shares with the winner."""
        if head[b] is None or (head[a] is not None and x > y):
            return a, x, b, y
        if head[a] is None or y > x:
            return b, y, a, x
        both = x + shared(head[a][x:], head[b][x:])
        return (a, x, b, both) if head[a][both:] <= head[b][both:] else (b, y, a, both)

    losers = [(0, 0)] * leaves
    best = [(0, 0)] * leaves + [(k, advance(k) if k < len(runs) else 0) for k in range(leaves)]
    for node in range(leaves - 1, 0, -1):
        *best[node], lost, both = play(*best[2 * node], *best[2 * node + 1])
        losers[node] = lost, both
    run, same = best[1]
    while head[run] is not None:
        yield same, run, place[run]
        node, same = (run + leaves) // 2, advance(run)
        while node:
            run, same, *lost = play(run, same, *losers[node])
            losers[node] = tuple(lost)
            node //= 2


def repeated_starts(texts: DataFrame, length: int, total: int) -> DataFrame:
    """``row, start`` of the strings that also start elsewhere.

    texts: row, text, runs (array of start, count, decided): the strings of ``length`` bytes that
    start at these places of the text, ``total`` in all texts. Decided ones only serve as partners
    and are not returned. No texts give no rows.
    """
    head = min(HEAD, length)
    size = head + DIGEST

    def strings(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int, bool]]:
        found = batch.column("runs").to_pylist()
        for row, text, places in zip(batch.column("row").to_pylist(), utf8(batch.column("text")),
                                     found, strict=True):
            for r in places:
                for at in range(r["start"], r["start"] + r["count"]):
                    digest = xxhash.xxh3_128_digest(text[at : at + length])
                    yield text[at : at + head] + digest, row, at, r["decided"]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = [s for k, (s, *_) in enumerate(strings(batch)) if k % STEP == 0]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["string"])

    every = max(TEXTS, total // SAMPLED)
    drawn = texts.where(F.pmod(F.col("row"), F.lit(every)) == 0).mapInArrow(sample, "string binary")
    ordered = sorted({bytes(r.string) for r in drawn.collect()})
    ranges = min(total // RANGE + 1, len(ordered) + 1)
    bounds = [ordered[len(ordered) * k // ranges] for k in range(1, ranges)]

    def pieces(held: list[tuple[bytes, int, int, bool]]) -> pa.RecordBatch:
        """The sorted run of these strings, cut at the bounds. A string that occurs twice in the
        run is repeated, so only one of its places travels on, the rest are told at once."""
        held.sort(key=itemgetter(0))
        parts: dict[int, list] = {}
        told: list[tuple[int, int]] = []
        for string, equal in groupby(held, key=itemgetter(0)):
            places = list(equal)
            if len(places) > 1:
                told += [(row, at) for _, row, at, decided in places if not decided]
            parts.setdefault(bisect_left(bounds, string), []).append(
                (string, *places[0][1:3], places[0][3] or len(places) > 1))
        # Ranges below zero hold what is told already, and spread it over the tasks.
        out = [(~(told[0][0] & 0xFFFF), None, None, *map(list, zip(*told, strict=True)), None)
               ] if told else []
        for part, run in parts.items():
            texts_of, rows, starts, decided = map(list, zip(*run, strict=True))
            out.append((part, *front_code(texts_of), rows, starts, decided))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["part", "known", "tails", "rows", "starts", "decided"]
    types = [pa.int32(), pa.list_(pa.int16()), pa.binary(), pa.list_(pa.int64()),
             pa.list_(pa.int32()), pa.list_(pa.bool_())]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for one in strings(batch):
                held.append(one)
                if len(held) == RUN:
                    yield pieces(held)
                    held = []
        if held:
            yield pieces(held)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for k in range(len(b)) for r in b.slice(k, 1).to_pylist())
        for part, group in groupby(rows, key=itemgetter("part")):
            if part < 0:
                for r in group:
                    yield answer(r["rows"], r["starts"])
                continue
            runs = list(group)
            found, last = set(), None
            for same, *place in merge([(r["known"], r["tails"]) for r in runs], size):
                if same == size:
                    found |= {last, tuple(place)}
                last = tuple(place)
            found = [(runs[r], k) for r, k in found if not runs[r]["decided"][k]]
            yield answer([r["rows"][k] for r, k in found], [r["starts"][k] for r, k in found])

    def answer(rows: list[int], starts: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(starts, pa.int32())], ["row", "start"])

    runs = texts.mapInArrow(
        sort, "part int, known array<short>, tails binary, rows array<long>, starts array<int>, "
        "decided array<boolean>")
    exchanged = runs.repartition("part").sortWithinPartitions("part")
    return exchanged.mapInArrow(combine, "row long, start int")
