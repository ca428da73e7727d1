"""I-Match fingerprints: hashes of a document's terms within randomised subsets of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a band: rarer terms are noise, more
frequent ones say nothing. Each subset of the lexicon gives one hash of the document's distinct terms in it,
in sorted order. Subsets come in several densities, so that short and long documents both find subsets that
hold a term or two; the likeness of two documents is the share of such subsets on which they agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read

#: Terms in at least one of 100 and at most one of 4 documents.
LEAST_SHARE, MOST_SHARE = 1 / 100, 1 / 4
#: A subset of density d holds one of 2^d terms of the lexicon.
DENSITIES = (2, 4, 6, 8)
SUBSETS = 16


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: F.xxhash64(t)))


def lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """One row with ``lexicon``, the hashes of all terms in the band of document frequency.

    It holds at most 1 / ``least`` times the distinct terms of an average document, however many documents there are.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.count()
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2.0, least * total), max(2.0, most * total)))
    return write_and_read(band.agg(F.sort_array(F.collect_list("term")).alias("lexicon")), "fingerprint-lexicon")


def _in_subset(mask: int) -> Callable[[Column], Column]:
    return lambda term: term.bitwiseAND(F.lit(mask)) == 0


def _subset_hashes(terms: Column) -> Column:
    """For each of the subsets, its hashes from the densest to the sparsest.

    A term is in subset k at density d if d bits of its hash from bit 3 k on are zero, so the sparser lie in the denser.
    """
    def narrow(terms: Column, k: int, densities: tuple[int, ...]) -> Column:
        if not densities:
            return F.array().cast("array<bigint>")
        held = F.filter(terms, _in_subset(((1 << densities[0]) - 1) << 3 * k))
        return _let(held, lambda x: F.concat(F.array(F.when(F.size(x) > 0, F.xxhash64(x)).otherwise(F.lit(0))), narrow(x, k, densities[1:])))

    return F.concat(*[narrow(terms, k, DENSITIES) for k in range(SUBSETS)])


def with_fingerprint(texts: DataFrame, text_col: str, lexicon: DataFrame, name: str) -> DataFrame:
    """Add ``name``: an array of a hash for each subset and density, 0 where a text has no term in the subset.

    A text without any term of the lexicon is hashed over all its terms instead.
    """
    hashed = texts.withColumn("_terms", _terms(F.col(text_col)))
    known = hashed.withColumn("_known", F.array_intersect("_terms", lexicon.scalar()))
    terms = F.sort_array(F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.col("_terms")))
    return known.withColumn(name, _let(terms, _subset_hashes)).drop("_terms", "_known")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicon subsets on which two fingerprints agree, from 0 to 1.

    It is read at the sparsest density at which half of the subsets hold a term of either text.
    """
    def counts(density: int) -> Column:
        pairs = [F.struct(F.get(a, F.lit(i)).alias("a"), F.get(b, F.lit(i)).alias("b")) for i in range(density, len(DENSITIES) * SUBSETS, len(DENSITIES))]
        return F.aggregate(F.array(*pairs), F.struct(F.lit(0).alias("used"), F.lit(0).alias("same")), lambda s, p: F.struct(
            (s["used"] + ((p["a"] != 0) | (p["b"] != 0)).cast("int")).alias("used"),
            (s["same"] + ((p["a"] == p["b"]) & (p["a"] != 0)).cast("int")).alias("same")))

    levels = F.array(*[counts(d) for d in reversed(range(len(DENSITIES)))])
    return F.when(a == b, 1.0).otherwise(_let(levels, lambda x: _let(
        F.coalesce(F.get(F.filter(x, lambda c: 2 * c["used"] >= SUBSETS), F.lit(0)), F.get(x, F.lit(len(DENSITIES) - 1))),
        lambda c: F.when(c["used"] > 0, c["same"] / c["used"]).otherwise(0.0))))


def _with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_mark`` of the document with the next id; the first follows the last.

    Documents are dealt by ranges of ids. The first document of each range also visits the range before it,
    so no range has to see another.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts), F.min("doc_id")).first()
    starts = sorted({*(row[0] or []), *([] if row[1] is None else [row[1]])})
    cuts = F.array(*[F.lit(s) for s in starts[1:]]).cast("array<bigint>")
    place = F.when(F.col("doc_id").isNull(), max(0, len(starts) - 1)).otherwise(F.size(F.filter(cuts, lambda s: s <= F.col("doc_id"))))
    first = F.col("doc_id").eqNullSafe(F.lit(row[1]))
    visits = F.when(first, max(0, len(starts) - 1)).when(F.array_contains(cuts, F.col("doc_id")), place - 1)
    seats = F.array_compact(F.array(F.struct(place.alias("part"), F.lit(False).alias("visitor")),
                                    F.when(visits.isNotNull(), F.struct(visits.alias("part"), F.lit(True).alias("visitor")))))
    order = Window.partitionBy("part").orderBy("visitor", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return docs.select("*", F.inline(seats)).select(
        "*", F.lead("text").over(order).alias("next_text"), F.lead("mark").over(order).alias("next_mark")).where("not visitor")


def fingerprint_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, with their likeness.

    The edited text has its last quarter replaced by as many characters from the start of the document with
    the next id. One row per input row: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null counts as empty; null ids follow all others; rows that repeat an id are
    ordered by their text. Other input columns are ignored.
    """
    known = lexicon(docs, text_col)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = _with_next(with_fingerprint(texts, "text", known, "mark"))
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next_text", F.lit(1), quarter))
    edited = marked.select("doc_id", length.cast("bigint").alias("n_chars"), "mark", "next_mark", edited.alias("edited"))
    compared = with_fingerprint(edited, "edited", known, "edited_mark")
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), _written("mark").alias("fingerprint"),
        _written("edited_mark").alias("edited_fingerprint"), likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def _written(mark: str) -> Column:
    """The low 16 bits of each subset hash in hexadecimal; subsets without a term are dots."""
    return F.array_join(F.transform(mark, lambda h: F.when(h == 0, ".").otherwise(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFF)))))), "-")
