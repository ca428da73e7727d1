"""Group the spellings of a word: which words are one letter apart, and which of them is the usual form.

Letters are hashed to a few symbols, so a word becomes a string over a small alphabet, which has few possible edits.
The strings within one edit of each reduced word are generated and joined with the reduced vocabulary. An edit of a
word edits its reduced string, or leaves it as it is, so no near pair is missed. Words that meet are compared letter by letter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The column ``word`` beside the other columns: one row per run of Latin letters, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _UPPER.lower()), F.lit(LETTER_RUN), F.lit(0))
    return docs.select(*(c for c in docs.columns if c not in (text_col, "word")), F.explode(runs).alias("word"))


def vocabulary(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words with their number of occurrences: ``word, n``."""
    return runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def symbols_for(n_words: int) -> int:
    """How many symbols keep reduced words of nine letters about as rare as the words themselves."""
    return max(3, math.ceil(n_words ** (1 / 9)))


def reduce_word(word: Column, symbols: int) -> Column:
    """A symbol (a digit or letter) for each letter, by its place in the alphabet."""
    names = [chr(97 + i) for i in range(symbols)]
    letters = _UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
    known = F.translate(word, letters, "".join(names[i % symbols] for i in range(len(letters))))
    return F.regexp_replace(known, f"[^a-{names[-1]}]", "a")


def one_edit_neighbours(word: Column, symbols: int) -> Column:
    """The reduced word itself, with one symbol deleted, and with one symbol replaced by a higher one.

    Of two neighbours, the longer one generates the shorter, and of two equally long ones the lower generates the
    higher. So each edit, insertions included, is generated from one of its two ends.
    """
    names = [chr(97 + i) for i in range(symbols)]

    def edits(i: Column) -> Column:
        before, after = F.substr(word, F.lit(1), i), F.substr(word, i + 2)
        higher = F.filter(F.array(*map(F.lit, names)), lambda s: s > F.substr(word, i + 1, F.lit(1)))
        return F.concat(F.array(F.concat(before, after)), F.transform(higher, lambda s: F.concat(before, s, after)))

    places = F.when(F.length(word) > 0, F.sequence(F.lit(0), F.length(word) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(word), F.flatten(F.transform(places, edits))))


def near_words(words: DataFrame, symbols: int | None = None) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, each in both directions: ``word, n, near, near_n``.

    ``words`` has distinct ``word, n``. ``symbols`` is the size of the reduced alphabet, by default one that fits the vocabulary.
    """
    symbols = symbols or symbols_for(words.count())
    short = words.select("word", "n", reduce_word(F.col("word"), symbols).alias("reduced"))
    asked = short.select("word", "n", F.explode(one_edit_neighbours(F.col("reduced"), symbols)).alias("edit"), "reduced")
    asked = asked.select("word", "n", F.xxhash64("edit").alias("key"), (F.col("edit") == F.col("reduced")).alias("same"))
    held = short.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("reduced").alias("key"))
    # Equal reduced words meet from both sides; one of the two meetings is enough.
    met = asked.join(held, "key").where((~F.col("same") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return met.select(F.inline(ways))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The usual form of every word of a vocabulary: ``word, form, root, n, n_near, form_n`` from distinct ``word, n``.

    A word's form is the most frequent word one letter apart, ties going to the first in code-point order, if it is at
    least ``ratio`` (2 or more) times as frequent; else null. ``root`` is where following the forms ends, the word itself
    without one. ``n_near`` counts all words one letter apart. An empty vocabulary gives an empty table. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    words = write_and_read(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best.near"))
    grouped = write_and_read(words.join(near, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(form.isNotNull(), -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every step to a form, which bounds the steps; each join doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = write_and_read(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
