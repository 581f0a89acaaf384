"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Every line is judged on its own by three rules: punctuation (it ends like a
sentence and is not full of symbols), navigation (it is not a row of menu
entries) and boilerplate (it holds no legal, cookie or script notice).  A long
line is a paragraph: it may break off if there are sentences in it, and may hold
a notice that is not most of it.  A document stays if it passes the document limits and its surviving lines still
hold enough of its text.  All of it is built-in Spark functions on one row, so
nothing is shuffled.

Null text counts as empty: no words, not kept.  Null ids, repeated rows and
extra columns pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
NOT_BLANK = "[^\\x20\\x09-\\x0D]"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"
SYMBOL = "[#*$%&|<>]"

# Notices that belong to a site, not to its text.
BOILERPLATE = (
    "\\b(?:all rights reserved|copyright ©|copyright \\(c\\)|privacy policy|cookie policy|terms of use"
    "|terms of service|terms and conditions|use of cookies|uses cookies|accept cookies|enable javascript"
    "|licensed under|spdx-license-identifier|permission is hereby granted|powered by wordpress"
    "|subscribe to our newsletter|sign up for our newsletter|click here to)"
)
WINDOW = 8
# Marks that end a sentence: of scripts that put a blank behind them, and of those that do not.
SPACED_END = ".!?…։؟۔܀।॥။።፧།។៕᠃"
SOLID_END = "。！？｡．"
CLOSING = "['\"”’»)\\]」』）】》]*"
# Thai and Lao end a sentence without a mark.
SENTENCE_END = f"(?:[{SPACED_END}{SOLID_END}:;：；؛]{CLOSING}|[\\p{{IsThai}}\\p{{IsLao}}])$"
SENTENCE_BREAK = f"(?:[{SPACED_END}]{CLOSING}[\\x20\\x09-\\x0D]+|[{SOLID_END}]{CLOSING})"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the documents they leave."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbol_percent: int = 10
    max_separators: int = 2
    max_lost_percent: int = 50
    min_long_line: int = 150
    max_sentence: int = 500


def _line_passes(line: Column, rules: LineRules) -> Column:
    trimmed = F.btrim(line, F.lit(BLANKS))
    length = F.length(trimmed)
    long = length >= rules.min_long_line
    broken_off = long & (F.regexp_count(trimmed, F.lit(SENTENCE_BREAK)) * rules.max_sentence >= length)
    punctuated = (F.right(trimmed, F.lit(4)).rlike(SENTENCE_END) | broken_off) & (
        F.regexp_count(trimmed, F.lit("[#*$%&|<>!]")) * 100 <= length * rules.max_symbol_percent
    )
    menu = F.regexp_count(trimmed, F.lit("[|›»•]")) > rules.max_separators
    lower = F.lower(trimmed)
    notices = F.filter(F.split(lower, SENTENCE_BREAK), lambda sentence: sentence.rlike(BOILERPLATE))
    notice = lower.rlike(BOILERPLATE) & (~long | (F.length(F.array_join(notices, "")) * 2 > length))
    return punctuated & ~menu & ~notice


def _with_next(table: DataFrame, step: int) -> DataFrame:
    """Replace each element of ``hashes`` by the hash of itself and the element ``step`` further on."""
    ahead = F.slice("hashes", step + 1, F.greatest("n_words", F.lit(1)))
    return table.withColumn("hashes", F.zip_with("hashes", ahead, lambda a, b: F.xxhash64(a, b)))


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 8-word windows that the text holds twice or more.

    Windows are compared by 64-bit hashes, built by joining hashes of pairs, then
    of fours.  Only texts with equal hashes among their sorted ones go on to place
    their windows and measure the union of the repeated ones.
    """
    hashed = measured.withColumn("hashes", F.col("words"))
    for step in (1, 2, 4):
        hashed = _with_next(hashed, step)
    ordered = hashed.withColumn("ordered", F.sort_array("hashes"))
    equal = F.exists(
        F.zip_with("ordered", F.slice("ordered", 2, F.greatest("n_words", F.lit(1))), lambda a, b: a == b),
        lambda same: F.coalesce(same, F.lit(False)),
    )
    whole = F.slice("hashes", 1, F.greatest((F.col("n_words") - (WINDOW - 1)).cast("int"), F.lit(0)))
    pairs = ordered.withColumn(
        "pairs",
        F.when(equal, F.sort_array(F.transform(whole, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    )
    neighbour = lambda i, step: F.get(F.col("pairs"), i + step)["h"]
    found = F.filter(
        "pairs",
        lambda p, i: F.coalesce(neighbour(i, -1) == p["h"], F.lit(False))
        | F.coalesce(neighbour(i, 1) == p["h"], F.lit(False)),
    )
    placed = pairs.withColumn(
        "places", F.when(F.size("pairs") > 0, F.sort_array(F.transform(found, lambda p: p["at"])))
    )
    covered = F.transform(
        "places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("places"), i + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def assess(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """One row per document: the input row as ``row``, its counts, cleaned text and verdict.

    Columns: row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lines_failed, lost_percent, clean_text, kept.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: line.rlike(NOT_BLANK)
    split = docs.select(
        F.struct("*").alias("row"),
        value.alias("value"),
        F.array_remove(F.split(value, BLANK_RUN), "").alias("words"),
        F.filter(F.split(value, "\n"), has_word).alias("lines"),
    )
    counted = split.select(
        "row",
        "words",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("value", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.filter("lines", lambda line: _line_passes(line, rules)).alias("good"),
    )
    measured = _repeated_words(counted)
    length = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, line: a + F.length(line))
    judged = measured.withColumn("clean_text", F.array_join("good", "\n")).select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (
            (F.col("n_words") < rules.min_words)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeated_percent)
        ).alias("base_failed"),
        (F.size("lines") - F.size("good")).cast("long").alias("lines_failed"),
        (F.lit(100.0) - F.try_divide(length(F.col("good")) * 100.0, length(F.col("lines")))).alias("lost_percent"),
        "clean_text",
    )
    enough = F.coalesce(F.col("lost_percent") <= rules.max_lost_percent, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & enough)


def quality_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Counts and verdict per document, without texts."""
    return assess(docs.select("doc_id", "text"), rules).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lines_failed",
        "lost_percent",
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their failed lines removed, in the columns of ``docs``."""
    # The row number keeps Spark from moving the filter below the columns it is computed from,
    # where it would compute all of them again for each use.
    numbered = assess(docs, rules).withColumn("number", F.monotonically_increasing_id())
    assessed = numbered.where(F.col("kept") & (F.col("number") >= 0))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return assessed.select(
        *(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns)
    )
