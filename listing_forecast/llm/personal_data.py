"""Finds and sanitises personal data, with the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Other words of the same texts
may identify the same person or account as well. How much a word tells is measured on the corpus:
the information it gives about a protected value (their pointwise mutual information), as a
share of all the information that the value carries. Words over one threshold are generalised,
over a higher one removed, wherever they stand in the texts that hold the value.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_forecast.llm.tables import documents, pick, store

KINDS = ("email", "ip", "card", "phone", "term")
#: Share of a protected value's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: A word must share this many different texts with the value to count as evidence: in a single text
#: every rare word goes with the value equally well.
MIN_TEXTS = 3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is read as a whole or not at all, so long runs cost no second look.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all personal data that the patterns find, in order."""
    out, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            out.append((start, 0, last := m.end()))
        at = text.find("@", at + 1)
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text) if text.count(".") > 2 else ():
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
                out.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def values(text: str, spans: list[tuple[int, int, int]]) -> list[str]:
    """The distinct protected values of a text, each with its kind, and the wider ones they belong
    to: an address's domain, the network of an IP, and the area of a phone number. Few people write
    from one domain, so a word that gives it away narrows down who is meant."""
    out = set()
    for start, kind, end in spans:
        value = text[start:end].lower()
        value = value if kind < 2 else "".join(DIGIT.findall(value))
        out.add(f"{KINDS[kind]}:{value}")
        if kind == 0:
            out.add("domain:" + value.rpartition("@")[2])
        elif kind == 1:
            out.add("network:" + value.rpartition(".")[0])
        elif kind == 3:
            out.add(f"area:{value[:-7]}")
    return sorted(out)


def other_words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int]]:
    """The words of a text outside its spans, in lower case, with start and end."""
    k, last = 0, 0
    for m in WORD.finditer(text):
        a, b = m.span()
        while k < len(spans) and spans[k][0] < b:
            last = max(last, spans[k][2])
            k += 1
        if a >= last:
            yield m[0].lower(), a, b


def scan(rows: DataFrame) -> DataFrame:
    """Base spans of each text, their counts by kind, its protected values, and the other words of
    texts that have any; rows: id, row, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, counts, held, ends, words = [], [], [], [0], []
            for text in batch.column("text").to_pylist():
                found = base_spans(text or "")
                spans.append(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in found))
                n = Counter(k for _, k, _ in found)
                counts.append([n[k] for k in range(4)])
                held.append(values(text, found) if found else [])
                words += other_words(text, found) if found else ()
                ends.append(len(words))
            columns = zip(*words, strict=True) if words else ((), (), ())
            parts = [pa.array(c, t) for c, t in
                     zip(columns, (pa.string(), pa.int32(), pa.int32()), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("row"), pa.array(spans, pa.string()),
                pa.array(counts, pa.list_(pa.int64())), pa.array(held, pa.list_(pa.string())),
                pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()),
                    pa.StructArray.from_arrays(parts, ["word", "start", "end"])),
            ], ["id", "row", "spans", "counts", "held", "words"])

    return rows.select("id", "row", "text").mapInArrow(run, T.StructType([
        rows.schema["id"],
        *T.StructType.fromDDL(
            "row string, spans string, counts array<long>, held array<string>, "
            "words array<struct<word: string, start: int, end: int>>"
        ),
    ]))


def word_documents(rows: DataFrame) -> DataFrame:
    """``word, n``: partial counts of the texts that hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(set(WORD.findall((text or "").lower())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                ["word", "n"],
            )

    return rows.select("text").mapInArrow(run, "word string, n long")


def disclosures(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``value, word, told``: words that share enough texts with a value, and the share of the
    value's information that they tell. Equal texts count once."""
    copy = F.substring_index("row", "/", -1).alias("copy")
    first = store(
        found.groupBy(copy).agg(F.min("row").alias("row"), F.count("*").alias("n")), "first-copies"
    )
    # Small tables are stored, so that Spark knows their size before it decides on shuffling texts.
    total, repeated = first.count(), store(first.where("n > 1"), "repeated-texts")
    held = found.select("row", F.explode("held").alias("value")).join(
        first, "row", "left_semi"
    ).distinct()
    often = store(held.groupBy("value").agg(F.count("*").alias("with_value")).where(
        F.col("with_value") >= MIN_TEXTS
    ), "values")
    held = store(held.join(often, "value", "left_semi"), "held-values")
    pairs = found.join(held, "row", "left_semi").dropDuplicates(["row"]).select(
        "row", F.array_distinct(F.col("words")["word"]).alias("words")
    ).join(held, "row").select("value", F.explode("words").alias("word")).groupBy(
        "value", "word"
    ).agg(F.count("*").alias("both")).where(F.col("both") >= MIN_TEXTS)
    single = rows.select("text", copy).join(repeated, "copy", "left_anti").select("text")
    shared = rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]).select("text")
    words = word_documents(single.union(shared)).groupBy("word").agg(F.sum("n").alias("with_word"))
    log = F.log(F.lit(float(max(total, 1))) / F.col("with_value"))
    return pairs.join(words, "word").join(often, "value").select(
        "value", "word",
        F.when(log > 0, 1 + F.log(F.least(F.col("both") / F.col("with_word"), F.lit(1.0))) / log)
        .otherwise(0.0).alias("told"),
    ).where(F.col("told") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables over docs (id, text): all texts with their base spans and counts, and
    ``row, terms``, the disclosing words of the texts that have any, as (start, end, told).

    ``row`` names a text by its id and content, so rows that share an id keep their own spans
    and equal rows have equal ones. Null text is empty and holds nothing.
    """
    rows = docs.withColumn("row", F.concat_ws("/", "id", F.xxhash64("text")))
    found = store(scan(rows), "personal-data")
    told = store(found.select("row", F.explode("held").alias("value")).join(
        store(disclosures(found, rows), "disclosures"), "value"
    ).groupBy("row", "word").agg(F.max("told").alias("told")), "told")
    terms = found.select("row", F.explode("words").alias("w")).select("row", "w.*").join(
        told, ["row", "word"]
    ).select("row", "start", "end", "told").distinct().groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "told"))).alias("terms")
    )
    return found.drop("held", "words"), terms


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing words of every document, as spans in code points."""
    found, terms = find_personal_data(pick(documents(spark, data_dir), id="doc_id", text="text"))
    words = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    every = F.filter(
        F.concat(F.split("spans", ","), F.coalesce(words, F.array().cast("array<string>"))),
        lambda x: x != "",
    )
    order = F.transform(every, lambda x: F.struct(
        F.split(x, ":")[1].cast("long").alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.split(x, ":")[0]).alias("kind"),
        x.alias("span"),
    ))
    return found.join(terms, "row", "left").select(
        F.col("id").alias("doc_id"),
        *(F.col("counts")[k].alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2("spans", 256).alias("base_sha256"),
        F.concat_ws(",", F.transform(F.sort_array(order), lambda x: x["span"])).alias("spans"),
        F.coalesce(F.array_size("terms"), F.lit(0)).cast("long").alias("n_term"),
    )


def sanitise(text: str, terms: list[dict] | None) -> str:
    """``text`` with personal data and disclosing words replaced by their kind in brackets;
    words that tell nearly everything are removed."""
    spans = [(s, e, f"[{KINDS[k]}]") for s, k, e in base_spans(text)]
    spans += [(t["start"], t["end"], "" if t["told"] >= REMOVE else "[term]") for t in terms or ()]
    out, last = [], 0
    for start, end, label in sorted(spans):
        if start >= last:
            out += [text[last:start], label]
        last = max(last, end)
    return "".join(out) + text[last:]


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """All documents (doc_id, text, ...) with sanitised texts; the columns stay as they are.

    Texts without a digit or an at sign hold nothing to replace and pass unread.
    """
    names = docs.columns
    _, terms = find_personal_data(pick(docs, id="doc_id", text="text"))
    may = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    row = F.concat_ws("/", "doc_id", F.xxhash64("text"))
    work = docs.where(may).withColumn("_row", row).join(
        terms.select(F.col("row").alias("_row"), F.col("terms").alias("_terms")), "_row", "left"
    ).select(*names, "_terms")
    at = names.index("text")
    count = names.index("n_chars") if "n_chars" in names else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            pairs = zip(columns[at].to_pylist(), batch.column("_terms").to_pylist(), strict=True)
            texts = [sanitise(*x) for x in pairs]
            columns[at] = pa.array(texts, pa.string())
            if count is not None:
                columns[count] = pa.array(map(len, texts), columns[count].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return work.mapInArrow(run, docs.schema).union(docs.where(~may))
