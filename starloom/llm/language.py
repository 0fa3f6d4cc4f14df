"""Word-based language identification with character n-gram backoff, based on HeLI (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word backs
off to its longest known n-grams. A text is assigned the language with the highest total score over its words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    log10,
    split,
)

from starloom.llm.batches import counts_to_offsets, map_slices, concat_ranges, slices
from starloom.llm.columns import empty_if_null
from starloom.llm.documents import select_keyed_documents
from starloom.operators.aggregates import summarize, with_group_aggregates
from starloom.operators.projection import project
from starloom.plans.scratch import materialized

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 6

_WHOLE_WORD_SIZE = 0
_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
# A feature unseen in a language scores this much below the rarest feature of the same size.
_UNSEEN_FEATURE_PENALTY = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Feature hashes and their log10 frequencies per language, for whole words (size 0) and each n-gram size."""

    languages: list[str]
    tables: dict[int, tuple[pd.Index, np.ndarray]]


def train_language_model(
    labelled_docs: DataFrame, max_documents: int = 20_000, max_weights: int = 2_000_000
) -> LanguageModel:
    """Train a model on word and n-gram counts from the full ``text`` of a sample of rows with a non-null ``lang``.

    The sample is the first ``max_documents`` documents in hash order, roughly balanced across languages.
    The model keeps the most frequent features, up to ``max_weights`` weights in total, which bounds the data that is
    collected and broadcast. If the labelled texts contain no letters, the model has no languages.
    """
    docs = select_keyed_documents(labelled_docs, col("lang").cast("string")).where(
        "lang IS NOT NULL AND text <> ''"
    )
    with materialized(
        _count_features(_sample_documents(docs, max_documents))
    ) as counts:
        totals = summarize(counts, ["lang", "size"], total=F.sum("count"))
        max_features = max_weights // max(totals.select("lang").distinct().count(), 1)
        weighted = counts.join(totals, ["lang", "size"]).withColumn(
            "weight", log10(col("count") / col("total"))
        )
        top_features = (
            weighted.drop("count", "total")
            .orderBy(desc("weight"), "size", "feature", "lang")
            .limit(max_features)
        )
        return _build_model(top_features.toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, predicted from the full ``text`` alone and without a shuffle.

    The score, from 0 to 1, is the mean per-word probability of the predicted language, so mixed-language text scores
    low. Ties are broken alphabetically. The result is ``UNDETERMINED`` with score 0 if the text is null or has no
    letters, or if the model has no languages. All rows and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.tables, _build_letter_table())
    )

    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, tables, letter_table = broadcast_model.value
        local_model = LanguageModel(languages, tables)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _predict_languages(texts[rows], local_model, letter_table)
                    for rows in slices(texts)
                ]
            )

    prediction = identify(empty_if_null("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _sample_documents(docs: DataFrame, max_documents: int) -> DataFrame:
    with materialized(docs.select("doc_key", "lang")) as keys:
        approx_rank = (col("doc_key") / 2.0**64 + 0.5) * col("count")
        # Prefilter on the approximate rank within each language, so few rows reach the single task that takes the top N.
        candidates = with_group_aggregates(keys, ["lang"], count=count("*")).where(
            approx_rank <= 2 * max_documents
        )
        ranked = candidates.orderBy(approx_rank, "doc_key")
        sampled_keys = docs.sparkSession.createDataFrame(
            ranked.select("doc_key").limit(max_documents).toArrow()
        )
    return docs.join(broadcast(sampled_keys), "doc_key", "left_semi").select(
        "lang", "text"
    )


def _count_features(sample: DataFrame) -> DataFrame:
    """Count each ``feature`` by language and ``size``. Words are padded with a space on both sides."""
    letter_table = sample.sparkSession.sparkContext.broadcast(_build_letter_table())

    def normalize_batch(batch: pa.RecordBatch) -> dict[str, object]:
        normalized = (
            letter_table.value[_code_points(text)] for text in batch["text"].to_pylist()
        )
        return {
            "lang": batch["lang"],
            "text": [
                code_points.tobytes().decode("utf-32-le") for code_points in normalized
            ],
        }

    words = project(
        map_slices(sample, normalize_batch, "lang string, text string"),
        "lang",
        word=explode(split("text", " ")),
    )
    words = (
        words.where("word <> ''")
        .groupBy("lang", "word")
        .count()
        .withColumn("word", expr("' ' || word || ' '"))
    )
    ngram_sql = "(size AS size, array_join(slice(letters, at, size), '') AS feature)"
    ngrams_of_size_sql = (
        f"transform(sequence(1, size(letters) - size + 1), at -> {ngram_sql})"
    )
    all_ngrams_sql = f"flatten(transform(sequence(1, least({MAX_NGRAM_SIZE}, size(letters))), size -> {ngrams_of_size_sql}))"
    features = inline(
        expr(
            f"array_append({all_ngrams_sql}, ({_WHOLE_WORD_SIZE} AS size, word AS feature))"
        )
    )
    exploded = words.withColumn("letters", split("word", "")).select(
        "lang", "count", features
    )
    return summarize(
        exploded.where("feature <> ' '"),
        ["lang", "size", "feature"],
        count=F.sum("count"),
    )


def _build_model(features: pa.Table) -> LanguageModel:
    languages = sorted(features["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        features["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    sizes = features["size"].to_numpy()
    weights = features["weight"].to_numpy()
    tables = {}
    for size in np.unique(sizes).tolist():
        size_mask = sizes == size
        feature_strings = features["feature"].filter(size_mask).to_pylist()
        offsets = counts_to_offsets([len(feature) for feature in feature_strings])
        hasher = _SubstringHasher(_code_points("".join(feature_strings)))
        hashes, feature_indices = np.unique(
            hasher.hashes(offsets[:-1], offsets[1:]), return_inverse=True
        )
        table = np.full(
            (len(languages), len(hashes)),
            weights[size_mask].min() - _UNSEEN_FEATURE_PENALTY,
            np.float32,
        )
        table[language_indices[size_mask], feature_indices] = weights[size_mask]
        tables[size] = (pd.Index(hashes), table)
    return LanguageModel(languages, tables)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, letter_table: np.ndarray
) -> pa.Array:
    labels = np.array([*model.languages, UNDETERMINED], object)
    predictions = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if model.languages:
        strings = texts.to_pylist()
        code_points = letter_table[_code_points(" ".join(["", *strings, ""]))]
        in_word = code_points != _SPACE
        starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 2
        offsets = np.searchsorted(
            starts, counts_to_offsets([len(string) + 1 for string in strings])
        )
        nonempty_docs = np.flatnonzero(np.diff(offsets))

        weights = _word_weights(_SubstringHasher(code_points), starts, ends, model)
        predictions[nonempty_docs] = np.add.reduceat(
            weights, offsets[nonempty_docs], axis=1, dtype=float
        ).argmax(axis=0)
        odds = np.exp((weights - weights.max(axis=0)) * np.float32(np.log(10)))
        prob_sums = np.add.reduceat(
            odds / odds.sum(axis=0), offsets[nonempty_docs], axis=1, dtype=float
        )
        scores[nonempty_docs] = (
            prob_sums[predictions[nonempty_docs], np.arange(len(nonempty_docs))]
            / np.diff(offsets)[nonempty_docs]
        )

        has_no_letters = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions[has_no_letters], scores[has_no_letters] = -1, 0
    return pa.StructArray.from_arrays(
        [pa.array(labels[predictions], pa.string()), pa.array(scores)],
        ["lang_pred", "score"],
    )


def _word_weights(
    hasher: _SubstringHasher, starts: np.ndarray, ends: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return a (languages, words) weight matrix. A word with no known features has equal weight in every language."""
    weights = np.zeros((len(model.languages), len(starts)), np.float32)
    unscored = np.arange(len(starts))
    if _WHOLE_WORD_SIZE in model.tables:
        vocabulary, table = model.tables[_WHOLE_WORD_SIZE]
        indices = vocabulary.get_indexer(hasher.hashes(starts, ends))
        weights = table.take(indices, axis=1)
        unscored = np.flatnonzero(indices < 0)
        weights[:, unscored] = 0
    for size in sorted(model.tables.keys() - {_WHOLE_WORD_SIZE}, reverse=True):
        vocabulary, table = model.tables[size]
        ngram_counts = np.maximum(ends[unscored] - starts[unscored] - size + 1, 0)
        ngram_starts = concat_ranges(starts[unscored], ngram_counts)
        indices = vocabulary.get_indexer(
            hasher.hashes(ngram_starts, ngram_starts + size)
        )
        hit_counts = np.diff(
            counts_to_offsets(indices >= 0)[counts_to_offsets(ngram_counts)]
        )
        sums = np.add.reduceat(
            table.take(indices[indices >= 0], axis=1),
            counts_to_offsets(hit_counts[hit_counts > 0])[:-1],
            axis=1,
        )
        weights[:, unscored[hit_counts > 0]] = sums / hit_counts[hit_counts > 0]
        unscored = unscored[hit_counts == 0]
    return weights


class _SubstringHasher:
    """Computes polynomial hashes of arbitrary substrings of a code point array."""

    def __init__(self, code_points: np.ndarray) -> None:
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ),
        "<u4",
    )
