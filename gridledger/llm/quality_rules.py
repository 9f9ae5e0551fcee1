"""Line-first cleaning of web text, in Spark's own expressions.

Lines are judged before documents: those without closing punctuation, navigation bars,
symbol rows, shouting, boilerplate and repeats of an earlier line go.  A document that
loses too much of its text that way is rejected, as is one that is too short or mostly
repeated phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.columns import once

SEPARATOR = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: Phrases of page furniture, searched in lower case.
BOILERPLATE = (
    "accept cookies|cookie policy|privacy policy|terms of use|terms of service|all rights reserved|enable javascript|"
    "lorem ipsum|sign up for our newsletter|subscribe to our newsletter|share this article|skip to content|back to top"
)
#: Marks that end a sentence or a quotation, in the scripts that have any; Thai and Lao have none.
CLOSING = r".!?…:;。！？।॥۔؟؛።။។\"'”’»)\]"
UNMARKED = r"[\u0E01-\u0EDF]"
MIN_WORDS = 50
#: Largest share of a document's words in repeated three-word phrases.
MAX_REPEATED = 0.5
#: Smallest share of a document's characters in lines that pass.
MIN_KEPT = 0.5


def line_passes(line: Column) -> Column:
    """Does a line read like prose?  Each rule looks at the line alone."""
    size = F.length(line)
    # Prose ends its sentences; a long line may go on after one, into an address or a number.
    closed = line.rlike(rf"[{CLOSING}][\x20\x09-\x0D]*$") | ((size > 200) & line.rlike(r"(?U)\w[.!?。！？।۔؟።။។] ")) | line.rlike(UNMARKED)
    navigation = F.regexp_count(line, F.lit(r"[|•›»]( |$)")) * 30 >= size
    symbols = F.regexp_count(line, F.lit(SYMBOL)) * 20 > size
    shouting = (F.upper(line) == line) & (F.lower(line) != line) & (size > 20)
    # Prose may mention a privacy policy; a line is furniture if such phrases are a good part of it.
    lower = F.lower(line)
    boilerplate = (F.length(lower) - F.length(F.regexp_replace(lower, BOILERPLATE, ""))) * 4 >= size
    return closed & ~navigation & ~symbols & ~shouting & ~boilerplate


def _is_break(line: Column) -> Column:
    """Blank lines are kept as a line feed, which no line has, and their number, so that none counts as a repeat."""
    return line.startswith("\n")


def _joined(lines: Column) -> Column:
    """Lines as a text, with one blank line wherever there were some between two of them."""
    text = F.regexp_replace(F.concat(F.lit("\n"), F.array_join(lines, "\n")), r"(?:\n\n[0-9]++)++", "\n")
    return F.regexp_replace(text, r"^\n+|\n+$", "")


def _repeated(phrases: Column) -> Column:
    """Places of phrases that occur again, in order.  ``phrases`` are sorted (hash, place) pairs."""
    again = F.filter(
        F.transform(
            phrases,
            lambda p, i: F.when((p["hash"] == F.get(phrases, i - 1)["hash"]) | (p["hash"] == F.get(phrases, i + 1)["hash"]), p["at"]),
        ),
        lambda at: at.isNotNull(),
    )
    return F.sort_array(again)


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, ``base_failed``, ``kept`` and ``clean_text``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one) and ``n_repeat_words`` (words in three-word phrases that occur twice or more,
    told apart by 64-bit hashes).  Null texts count as empty; texts without a word are rejected.
    ``clean_text`` keeps paragraphs apart by one blank line.  A column of ``docs`` named ``quality`` is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.filter(F.split("text", SEPARATOR + "+"), lambda w: w != "")
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.when(x.rlike(r"[^\x20\x09-\x0D]"), x).otherwise(F.concat(F.lit("\n"), i)))
    split = rows.select("row", "text", words.alias("words"), lines.alias("lines"))
    phrase = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")),
    )
    sized = split.select("row", "text", "words", "lines", F.sort_array(phrase).alias("phrases"), F.array_distinct("lines").alias("distinct"))
    found = sized.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("distinct")).cast("long").alias("n_dup_lines"),
        once(_repeated(F.col("phrases"))).alias("again"),
        F.length(F.array_join(F.filter("lines", lambda x: ~_is_break(x)), "")).alias("size"),
        F.filter("distinct", lambda x: _is_break(x) | line_passes(x)).alias("passed"),
    )
    covered = F.transform("again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - at, F.lit(3))))
    counted = found.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    passed_size = F.length(F.array_join(F.filter("passed", lambda x: ~_is_break(x)), ""))
    kept = ~failed & (passed_size >= MIN_KEPT * F.col("size"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality = F.struct(*counts, failed.alias("base_failed"), kept.alias("kept"), _joined(F.col("passed")).alias("clean_text"))
    return counted.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "quality"), quality.alias("quality"))
