"""Quality rules as a short-circuit cascade of SQL expressions.

Each rule is a boolean expression that is true for a text to reject. The cost and the
selectivity of every rule are measured on a sample; the rules then run in the order of
rejections per second, and a text that one rule rejects never reaches the next.

Rules that relate something to the number of words count two characters as a word in
scripts that put no spaces between words, such as Chinese and Thai.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
LONGEST_MEAN_WORD = 25.0
UNSPACED_SCRIPTS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
MEASUREMENTS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Number of words that lie in a window of ``window`` words found twice or more in ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(hashes: Column) -> Column:
        tagged = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(tagged, lambda t: F.filter(F.transform(t, lambda x, k: F.when(
            (x["h"] == F.get(t, k - 1)["h"]) | (x["h"] == F.get(t, k + 1)["h"]), x["i"])), lambda i: i.isNotNull()))
        return _let(F.array_sort(repeated), lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - i, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) <= window, 0).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def stuttered_words(words: Column) -> Column:
    """Number of words equal to the word before them."""
    return F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))


def count_symbols(text: Column) -> Column:
    """Number of markup and currency symbols, which prose hardly has."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """``rejects`` takes the text and its words and is true for texts to reject."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _mean_length(text: Column, words: Column) -> Column:
    return F.length(text) / (F.size(words) + 1)


def word_count(text: Column, words: Column) -> Column:
    """Number of words; a text whose words seem too long is searched for scripts without spaces."""
    return F.when(_mean_length(text, words) <= LONGEST_MEAN_WORD, F.size(words).cast("double")).otherwise(
        F.size(words) + F.regexp_count(text, F.lit(UNSPACED_SCRIPTS)) / 2)


def _share_above(text: Column, pattern: str, words: Column, share: float) -> Column:
    found = F.regexp_count(text, F.lit(pattern))
    return (found > 5) & (found > share * word_count(text, words))


BULK_RULES = (
    QualityRule("no_words", lambda text, words: F.size(words) == 0),
    QualityRule("repeated_passages", lambda text, words: repeated_words(words) > F.greatest(F.lit(64), 0.5 * F.size(words))),
)
STYLE_RULES = (
    QualityRule("symbols", lambda text, words: _share_above(text, SYMBOLS, words, 0.1)),
    QualityRule("exclamations", lambda text, words: _share_above(text, "[!?]{2,}", words, 0.1)),
    QualityRule("capitals", lambda text, words: _share_above(text, r"(?<!\S)[^\p{Ll}\s]*\p{Lu}{2}[^\p{Ll}\s]*(?!\S)", words, 0.3)),
    QualityRule("repeated_lines", lambda text, words: repeated_lines(text) > F.greatest(F.lit(2), 0.3 * F.size(F.split(text, "\n")))),
    QualityRule("stuttering", lambda text, words: stuttered_words(words) > 0.2 * F.size(words)),
    QualityRule("few_letters", lambda text, words: _share_above(text, r"(?<!\S)[^\p{L}\s]+(?!\S)", words, 0.3)),
    QualityRule("word_length", lambda text, words: (_mean_length(text, words) < 2.5)
                | (F.length(text) / (word_count(text, words) + 1) > LONGEST_MEAN_WORD)),
)
DEFAULT_RULES = BULK_RULES + STYLE_RULES


def order_rules(docs: DataFrame, rules: tuple[QualityRule, ...], text_col: str = "text",
                sample_rows: int = 2000) -> list[QualityRule]:
    """Order ``rules`` by rejections per second, both measured on about ``sample_rows`` rows.

    A rule's cost is its shortest time of a few, less that of a rule that does nothing.
    The order changes the cost only, never which texts are rejected.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).sample(fraction, seed=7)
    sample = sample.withColumn("words", split_words(F.col("text"))).persist()

    def measure(rejects: Column) -> tuple[float, int]:
        """Shortest time of the measurements, in seconds, and the number of rejected rows."""
        times = []
        for _ in range(MEASUREMENTS):
            began = time.perf_counter()
            rejected = sample.where(rejects).count()
            times.append(time.perf_counter() - began)
        return min(times), rejected

    try:
        sample.count()
        idle, _ = measure(F.length("text") + F.size("words") < 0)
        measured = []
        for rule in rules:
            seconds, rejected = measure(rule.rejects(F.col("text"), F.col("words")))
            measured.append(((rejected + 0.5) / max(seconds - idle, 0.001), rule))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(measured, key=lambda m: -m[0])]


def first_rejection(text: Column, words: Column, rules: list[QualityRule]) -> Column:
    """Name of the first rule that rejects the text, null if none does; later rules are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        verdict = verdict.when(rule.rejects(text, words), F.lit(rule.name))
    return verdict


def keep_good_documents(docs: DataFrame, rules: tuple[QualityRule, ...] = DEFAULT_RULES,
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they are.

    A null or empty text has no words and is rejected by ``no_words``. Repeated rows
    are judged alike. An empty table gives an empty table.
    """
    ordered = order_rules(docs, rules, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.where(_let(split_words(text), lambda words: first_rejection(text, words, ordered).isNull()))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word statistics of every text and whether the quality rules keep it.

    One row per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``. ``base_failed`` marks texts of under 20 words or with over 30 % of words in repeated passages; they skip the cascade of style rules.
    Null and empty texts have zero counts and are rejected; other input columns are ignored.
    """
    ordered = order_rules(docs, STYLE_RULES, text_col)
    text, words = F.col("text"), F.col("words")
    stats = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("words", split_words(text))
        .select(
            "doc_id", "text", "words",
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_symbols(text).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )
    kept = F.when(F.col("base_failed"), False).otherwise(first_rejection(text, words, ordered).isNull())
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", kept.alias("kept"))
