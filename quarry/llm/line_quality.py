"""Quality rules that judge a document line by line.

Web text mixes prose with menus, tables of links, shouting and legal notices. The rules look at
each line on its own: lines that fail are removed, and a document is rejected only if too much of
its text went with them. Everything is a column expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import read_table

#: ASCII white space, which separates words.
SPACE = r"[ \t\n\x0b\f\r]+"
#: Characters that seldom occur in prose.
SYMBOLS = "[#*$%&|<>]"
#: Notices that pages repeat around their text.
BOILERPLATE = (
    "all rights reserved", "licensed under", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "click here", "read more", "sign up", "log in to", "subscribe to", "follow us", "share this", "enable javascript",
)
#: A line fails if such a notice makes up this share of its words.
NOTICE_SHARE = 0.3
#: A line of up to so many words also fails if it has such a notice and doesn't end like a sentence.
NOTICE_WORDS = 30
#: How sentences end.
SENTENCE_END = r"[.!?…。][\p{Pe}\p{Pf}\p{Pi}\"')]*\s*$"
#: Link separators of menus and tables.
SEPARATORS = "[|»›•·]"
#: Share of a line's words from which separators, symbols or exclamation marks make it fail.
SEPARATOR_SHARE, SYMBOL_SHARE, SHOUT_SHARE = 0.2, 0.2, 0.3
#: Share of words equal to the word before them from which a line of so many words fails.
STUTTER_SHARE, STUTTER_WORDS = 0.5, 10
#: Share of a document's characters in words that may be removed with failing lines.
MOST_REMOVED = 0.6
#: Base rules: least words, and most percent of words in repeated runs of five.
LEAST_WORDS, MOST_REPEATED = 10, 20


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often the expression uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def text_words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE, -1), "")


def count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^ \t\n\x0b\f\r]")))


def repeated_words(words: Column, run: int = 5) -> Column:
    """How many words lie in runs of ``run`` words that occur at least twice in the text."""

    def runs(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - run)
        return F.transform(first, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(run))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["run"] == b["run"], F.lit(False))

    def twice(sorted_runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours.
        found = F.filter(sorted_runs, lambda x, i: same(F.get(sorted_runs, i - 1), x) | same(F.get(sorted_runs, i + 1), x))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        # Each run adds its words up to the start of the next one.
        gains = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(run)), F.lit(run)))
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(let(placed, twice), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= run, 0).otherwise(let(let(hashes, runs), count)).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is a notice, a menu, a row of symbols, shouting or stutter instead of prose."""

    def notice(lower: Column) -> Column:
        """Words of the longest notice in the line, or 0."""
        return F.greatest(*(F.when(F.contains(lower, F.lit(phrase)), phrase.count(" ") + 1).otherwise(0) for phrase in BOILERPLATE))

    def fails(words: Column) -> Column:
        n = F.size(words)
        stutter = F.size(F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False))))
        return (
            let(let(F.lower(line), notice), lambda x: (x > 0) & ((x >= n * NOTICE_SHARE) | ((n <= NOTICE_WORDS) & ~F.regexp_like(line, F.lit(SENTENCE_END)))))
            | let(count_of(line, SEPARATORS), lambda x: (x >= 2) & (x >= n * SEPARATOR_SHARE))
            | let(count_of(line, SYMBOLS), lambda x: (x >= 3) & (x >= n * SYMBOL_SHARE))
            | let(count_of(line, "!"), lambda x: (x >= 3) & (x >= n * SHOUT_SHARE))
            | ((n >= STUTTER_WORDS) & (stutter >= n * STUTTER_SHARE))
        )

    return let(text_words(line), fails)


def assess_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each document, its cleaned text and the verdict.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words``, ``base_failed``, ``clean_text`` (the text without failing
    lines), ``removed_chars`` and ``kept``. Null and blank texts have no words and are rejected;
    repeated rows are judged alike. Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "removed_chars", "kept")
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c == text_col or c not in added))
    words = let(text_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).alias("repeated")))
    lines = lines_with_words(text)
    measured = kept.withColumns({
        "_words": words,
        "n_symbols": count_of(text, SYMBOLS).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~line_fails(line)), "\n"),
    })
    n, repeated = F.col("_words.n"), F.col("_words.repeated")
    judged = measured.withColumns({
        "n_words": n, "word_chars": F.col("_words.chars"), "n_repeat_words": repeated,
        "base_failed": (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n),
        "removed_chars": F.col("_words.chars") - F.length(F.regexp_replace("clean_text", SPACE, "")),
    }).drop("_words")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("removed_chars") <= MOST_REMOVED * F.col("word_chars")))


def run_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    judged = assess_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars")
