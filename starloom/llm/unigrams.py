"""A word unigram model with add-one smoothing, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are broadcast, which
scores most tokens map-side and removes the hot keys from the join that looks up the rest.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit, log10, log2

from starloom.llm.batches import (
    BY_WHITESPACE_LOWER,
    Words,
    to_list_array,
    map_slices,
    slices,
)
from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    join_documents,
)
from starloom.operators.aggregates import summarize
from starloom.operators.projection import project
from starloom.plans.scratch import materialize

BROADCAST_WORDS = 200_000

_COUNT_SLICE_BYTES = 2**25


def unigram_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each distinct document using word counts from the rows where ``held_out`` is false or null.

    Text is split on ASCII whitespace, A-Z is lowercased, and words are identified by 64-bit hashes. One end token is
    appended; a null or empty text has only that token. Returns ``doc_id``, ``doc_key``, ``n_tokens``, ``n_known``,
    ``train_tokens`` (N) and ``base_score``: the sum of log10((count + 1) / (N + V + 1)) for V distinct training tokens.
    Training rows are not deduplicated. Other columns are ignored.
    """
    train_df = select_keyed_documents(docs.where(~held_out.eqNullSafe(True))).select(
        "text"
    )
    partial_counts = map_slices(
        train_df, _count_words, "word long, count long", max_bytes=_COUNT_SLICE_BYTES
    )
    counts = materialize(summarize(partial_counts, ["word"], count=F.sum("count")))
    num_end_tokens = train_df.count()
    vocab_size, total_words = counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    denominator = (
        (total_words + num_end_tokens) + (vocab_size + (num_end_tokens > 0)) + 1
    )

    partial_scores = materialize(
        _with_frequent_words(select_keyed_documents(docs), counts).dropDuplicates(
            list(DOCUMENT_KEY_COLUMNS)
        )
    )
    rare_df = project(partial_scores, *DOCUMENT_KEY_COLUMNS, word=explode("rare")).join(
        counts, "word"
    )
    rare_df = summarize(
        rare_df,
        DOCUMENT_KEY_COLUMNS,
        rare_known=count("*"),
        rare_logs=F.sum(log10(col("count") + 1)),
    )
    log_count_sum = (
        col("logs")
        + coalesce("rare_logs", lit(0))
        + float(np.log10(num_end_tokens + 1))
    )
    return project(
        join_documents(partial_scores, rare_df, "left"),
        *DOCUMENT_KEY_COLUMNS,
        "n_tokens",
        n_known=col("known") + coalesce("rare_known", lit(0)) + int(num_end_tokens > 0),
        train_tokens=lit(total_words + num_end_tokens).cast("long"),
        base_score=log_count_sum - col("n_tokens") * float(np.log10(denominator)),
    )


def _count_words(batch: pa.RecordBatch) -> dict[str, Any]:
    texts = batch["text"]
    hashes = np.concatenate(
        [Words.of(texts[rows], BY_WHITESPACE_LOWER).hashes() for rows in slices(texts)]
    )
    hashes.sort()
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    return {
        "word": hashes[is_boundary[:-1]].view(np.int64),
        "count": np.diff(np.flatnonzero(is_boundary)),
    }


def _select_frequent_words(counts: DataFrame) -> DataFrame:
    """Select up to ``BROADCAST_WORDS`` frequent words by histogram cutoff, as a top-k would end in a single task."""
    bucket = floor(4 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).agg(count("*")).collect(), reverse=True)
    cutoff_index = bisect_right(
        list(accumulate(num_words for _, num_words in histogram)), BROADCAST_WORDS
    )
    return (
        counts
        if cutoff_index == len(histogram)
        else counts.where(bucket > histogram[cutoff_index][0])
    )


def _with_frequent_words(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each row's number of frequent words (``known``), their log-count sum (``logs``) and its ``rare`` words."""
    top_words = _select_frequent_words(counts).toArrow()
    log_counts = np.append(np.log10(top_words["count"].to_numpy() + 1), 0)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(top_words["word"].to_numpy()), log_counts)
    )

    def score_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        frequent_words, frequent_logs = broadcast.value
        words = Words.of(batch["text"], BY_WHITESPACE_LOWER)
        hashes = words.hashes().view(np.int64)
        indices = frequent_words.get_indexer(hashes)
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, words.bounds)
        return {
            "doc_id": batch["doc_id"],
            "doc_key": batch["doc_key"],
            "n_tokens": words.counts + 1,
            "known": words.counts - np.diff(rare_offsets),
            "logs": np.bincount(
                np.repeat(np.arange(len(batch)), words.counts),
                frequent_logs[indices],
                len(batch),
            ),
            "rare": to_list_array(hashes[rare_positions], rare_offsets),
        }

    schema = "doc_id long, doc_key long, n_tokens long, known long, logs double, rare array<long>"
    return map_slices(docs, score_batch, schema)
