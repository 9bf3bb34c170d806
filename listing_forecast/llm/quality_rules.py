"""Line-first quality rules: clean each line, then judge the document by what is left.

Every line meets three rules: it must read as a sentence (punctuation), must not be a row of
menu entries (navigation) and must not be a stock phrase (boilerplate). Failing lines are
removed. A document that loses too much of its text that way, is too short, or mostly repeats
itself is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_forecast.llm.tables import documents, pick

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Stock phrases of page frames and notices.
BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed under|released under the|terms of (?:use|service)"
    r"|privacy policy|accept (?:all )?cookies|enable javascript|lorem ipsum|click here"
    r"|subscribe to our newsletter|skip to (?:main )?content|powered by",
    re.IGNORECASE,
)
MENU = re.compile(r"\s[|»>•·]\s?|\s?[|»>•·]\s")
SENTENCE_END = re.compile(r"[.!?…。！？؟]['\"”’»)\]]*\s*$")

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A document may lose this share of its characters to failing lines.
MAX_LOST = 0.5

MEASURES = T.StructType([
    *(T.StructField(n, T.LongType()) for n in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines")),
    T.StructField("lost_share", T.DoubleType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("clean_text", T.StringType()),
])


def line_fails(line: str) -> str | None:
    """The rule that a line with at least one word fails, or None."""
    words = line.split()
    if len(words) < 30 and BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) > 3 and 3 * len(MENU.findall(line)) >= len(words):
        return "navigation"
    marks = sum(map(line.count, SYMBOLS))
    shouts = line.count("!") + line.count("?")
    if 4 * marks > len(words) or len(words) > 3 and 2 * shouts > len(words):
        return "punctuation"
    if len(words) < 5 and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that the text holds twice or more."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    found, covered, total = Counter(runs), 0, 0
    for k, run in enumerate(runs):
        if found[run] > 1:
            total += k + 3 - max(covered, k)
            covered = k + 3
    return total


def measure(text: str | None) -> tuple:
    """All measures of one text, in the order of MEASURES."""
    if text is None:
        return 0, 0, 0, 0, 0, 0, 0.0, True, False, None
    words = text.encode().split()
    n, chars = len(words), len(text) - sum(map(text.count, SPACE))
    seen, repeats, good, lost, failed = set(), 0, [], 0, 0
    for line in text.split("\n"):
        if not line.strip(SPACE):
            good.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        if line_fails(line):
            failed += 1
            lost += len(line)
        else:
            good.append(line)
    again = repeated_words(words)
    base_failed = n < MIN_WORDS or again > MAX_REPEATED * n
    lost_share = lost / max(len(text), 1)
    return (n, chars, sum(map(text.count, SYMBOLS)), repeats, again, failed, lost_share,
            base_failed, not base_failed and lost_share <= MAX_LOST, "\n".join(good))


def assess(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the column ``quality``, a struct of MEASURES, to every row.

    Null text has no words and is rejected, as is an empty one. Rows are independent: repeated
    rows get equal results, other columns pass through, an empty table gives an empty one. A
    column already named ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    at = docs.columns.index(text_col)
    kind = pa.struct([
        pa.field(f.name, {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
                          "string": pa.string()}[f.dataType.simpleString()])
        for f in MEASURES
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*map(measure, batch.column(at).to_pylist()), strict=True)
            parts = [pa.array(x, f.type) for x, f in zip(found, kind, strict=False)]
            if batch.num_rows:
                quality = pa.StructArray.from_arrays(parts, fields=list(kind))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, quality], [*batch.schema.names, "quality"]
                )

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("quality", MEASURES)]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = assess(pick(documents(spark, data_dir), doc_id="doc_id", text="text"))
    return found.select("doc_id", "quality.*").drop("clean_text")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The kept documents, without their failing lines; the columns stay as they are."""
    names = docs.columns
    kept = assess(docs).where("quality.kept").withColumn("text", F.col("quality.clean_text"))
    if "n_chars" in names:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*names)
