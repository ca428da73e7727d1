"""Language identification: known words first, then ever shorter character n-grams.

A word that the training texts hold often enough is scored by its logarithmic frequency in each language.
An unseen word falls back to its longest character n-grams that are known in any language. A text gets the
language with the largest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.wordhash import mix, powers

#: At most about so many labelled texts are used for training; the model's size follows from it.
TRAINING_DOCUMENTS = 10_000
LONGEST_NGRAM = 5
LEAST_COUNT = 3
UNKNOWN = "und"
BATCH_CHARACTERS = 1 << 20
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_letters: list[np.ndarray] = []


class Letters(NamedTuple):
    """Words (runs of letters, in lower case) of several texts."""

    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    sums: np.ndarray    # prefix sums from which any run of characters can be hashed

    def hashes(self, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Hashes of character runs; ``length`` 0 marks whole words."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(_INVERSE, len(self.sums))[starts] + np.uint64(length))


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def find_words(texts: list[str]) -> Letters:
    joined = "".join(text.lower().replace("\0", " ") + "\0" for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    inside = np.concatenate([[False], _is_letter()[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(codes)), out=sums[1:])
    return Letters(starts, ends, np.searchsorted(np.flatnonzero(codes == 0), starts), sums)


def ngrams(words: Letters, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the chosen words, and which of these words each belongs to."""
    starts = words.starts[chosen]
    counts = np.maximum(words.ends[chosen] - starts - length + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), counts)
    at = np.arange(counts.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else starts, counts)
    return words.hashes(at, at + length, length), owner


def _text_batches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    batch: list[str] = []
    held = first = 0
    for row, text in enumerate(texts):
        batch.append(text.as_py() or "")
        held += len(batch[-1])
        if held >= BATCH_CHARACTERS or row == len(texts) - 1:
            yield first, batch
            batch, held, first = [], 0, row + 1


class LanguageModel(NamedTuple):
    languages: list[str]
    keys: np.ndarray      # sorted hashes of words and n-grams
    scores: np.ndarray    # logarithmic frequency, one column per language

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in the model, -1 if unknown."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability under the model."""
        words = find_words(texts)
        total = np.zeros((len(texts), len(self.languages)))

        def add(text_of: np.ndarray, rows: np.ndarray, weight: np.ndarray | None = None) -> None:
            for column in range(len(self.languages)):
                values = self.scores[rows, column]
                total[:, column] += np.bincount(text_of, values if weight is None else values * weight, len(texts))

        rows = self.look_up(words.hashes(words.starts, words.ends, 0))
        add(words.text_of[rows >= 0], rows[rows >= 0])
        unseen = np.flatnonzero(rows < 0)
        for length in range(LONGEST_NGRAM, 0, -1):
            hashes, owner = ngrams(words, unseen, length)
            rows = self.look_up(hashes)
            owner, rows = owner[rows >= 0], rows[rows >= 0]
            known = np.bincount(owner, minlength=len(unseen))
            add(words.text_of[unseen[owner]], rows, 1 / known[owner])
            unseen = unseen[known == 0]
        has_words = np.bincount(words.text_of, minlength=len(texts)) > 0
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        share = np.where(has_words, odds.max(axis=1) / odds.sum(axis=1), 0.0)
        return [self.languages[i] if known else UNKNOWN for i, known in zip(total.argmax(axis=1), has_words)], share


def train(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count words and n-grams per language over about ``documents`` labelled texts, chosen at random."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).where("text is not null and lang is not null")
    rows = rows.sample(min(1.0, documents / max(1, rows.count())), seed=11)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for language in sorted(set(languages)):
                texts = batch.column("text").filter(pa.array([x == language for x in languages]))
                for _, some in _text_batches(texts):
                    words = find_words(some)
                    every = np.arange(len(words.starts))
                    for length in range(LONGEST_NGRAM + 1):
                        hashes = ngrams(words, every, length)[0] if length else words.hashes(words.starts, words.ends, 0)
                        keys, counts = np.unique(hashes, return_counts=True)
                        yield pa.record_batch({"length": pa.array(np.full(len(keys), length, np.int32)), "key": pa.array(keys.view(np.int64)),
                                               "lang": pa.array([language] * len(keys), pa.string()), "n": pa.array(counts.astype(np.int64))})

    counted = rows.mapInArrow(count, "length int, key bigint, lang string, n bigint").groupBy("length", "key", "lang").agg(F.sum("n").alias("n"))
    kept = counted.groupBy("length", "key").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by_lang")).where(F.col("total") >= LEAST_COUNT)
    table = kept.select("length", "key", F.explode("by_lang").alias("c")).select("length", "key", "c.lang", "c.n").toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    keys, at = np.unique(table.column("key").to_numpy().view(np.uint64), return_inverse=True)
    lengths = np.zeros(len(keys), np.int32)
    lengths[at] = table.column("length").to_numpy()
    counts = np.zeros((len(keys), len(languages)))
    place = {language: i for i, language in enumerate(languages)}
    counts[at, [place[x] for x in table.column("lang").to_pylist()]] = table.column("n").to_numpy()
    scores = np.zeros_like(counts)
    for length in range(LONGEST_NGRAM + 1):
        own = lengths == length
        scores[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 0.5 * own.sum() + 0.5))
    return LanguageModel(languages, keys, scores.astype(np.float32))


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score``.

    The model learns from the rows where ``training`` holds and the language is known; predictions use the text
    only. ``lang_pred`` is ``und`` with score 0 for null texts and texts without a letter. Ties go to the first
    language in order. One row per input row, repeated rows included; other input columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(tuple(train(docs.where(training), text_col, language_col)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _text_batches(batch.column("text")):
                languages, scores = LanguageModel(*model.value).predict(texts)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, len(texts)), "lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores)})

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
