"""Counts over whole texts as Spark column expressions.

A word is a run of characters other than blanks, tabs and line breaks. Null
texts count as empty. Every step is its own projection, so that a value used
several times, such as the array of words, is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.size(words_of(text)), F.lit(0)).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))


def surface_counts(rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and per text: n_words, word_chars, n_symbols, n_upper, n_marks, n_lines, n_dup_lines, n_distinct.

    ``n_marks`` counts exclamation marks, ``n_distinct`` the different words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = rows.select(*keep, whole.alias("_text"), words_of(whole).alias("_words"),
                        lines_with_words(whole).alias("_lines"))
    return split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", BLANKS, "")).cast("long").alias("word_chars"),
        count_characters(F.col("_text"), SYMBOLS).alias("n_symbols"),
        count_characters(F.col("_text"), UPPER_CASE).alias("n_upper"),
        count_characters(F.col("_text"), "!").alias("n_marks"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        F.col("_words"),
    )


def with_repeated_words(rows: DataFrame, words: str = "_words") -> DataFrame:
    """Adds n_repeat_words: words inside five-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    sort their windows; the sorted order puts equal windows side by side.
    """
    keep = [c for c in rows.columns if c != words]
    n = F.size(words)
    window_hash = F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(WINDOW))))
    hashed = rows.select(*keep, F.when(n >= WINDOW, window_hash).alias("_windows"))
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    ordered = hashed.select(*keep, F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))).alias("_ordered"))
    same_as = lambda w, i: F.coalesce(F.get(F.col("_ordered"), i)["h"] == w["h"], F.lit(False))
    marked = F.transform("_ordered", lambda w, i: F.when(same_as(w, i - 1) | same_as(w, i + 1), w["at"]))
    starts = ordered.select(*keep, F.sort_array(F.array_compact(marked)).alias("_starts"))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda a, at: F.struct((a["words"] + F.least(F.lit(WINDOW), at - a["last"])).alias("words"), at.alias("last")),
        lambda a: a["words"])
    return starts.select(*keep, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
