"""Document scoring with a self-attention language model trained on the corpus itself.

Texts are tokenized once and stored as token ids. Training runs for one epoch, split into a few rounds. Each round
hash-partitions its documents into shards of roughly equal size, trains on each shard from the current weights, and
averages the results in Spark. Every shard is thus a representative sample of the corpus, and the model depends only on
the documents, not on the file layout or the cluster. Only the weights and subword counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, posexplode, xxhash64
from tokenizers import Tokenizer

from starloom.llm import subwords
from starloom.llm.attention import (
    Adam,
    Architecture,
    Network,
    Vocabulary,
    Windows,
    initialize_weights,
)
from starloom.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_utf8_bytes,
    from_binary_array,
    map_slices,
    slices,
)
from starloom.llm.documents import select_keyed_documents
from starloom.operators.aggregates import summarize
from starloom.operators.slices import MAX_SLICES
from starloom.plans.scratch import materialize

# The hash buckets (out of 64) and learning rate of each training round. Early rounds are small, so that the shards
# converge on a shared representation before they train independently for longer.
_NUM_BUCKETS = 64
_TRAINING_SCHEDULE = ((range(0, 2), 0.02), (range(2, 12), 0.01), (range(12, 64), 0.003))

_TOKENS_PER_SHARD = 2**22
_MIN_SHARDS = 4
_WINDOWS_PER_BATCH = 128
_END_TOKEN = "<|endoftext|>"
# The byte-level vocabulary's encodings of space and newline, plus the punctuation that ends a word.
_WORD_START_PREFIXES = ("Ġ", "Ċ", ".", ",")


@dataclass(frozen=True)
class AttentionModel:
    """The architecture, vocabulary and weights needed to score documents."""

    architecture: Architecture
    vocabulary: Vocabulary
    weights: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to store token ids."""
        return _id_type(len(self.vocabulary.embedding))

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log10 probability, using overlapping windows that score each token once."""
        network = Network(self.architecture, self.weights)
        windows = Windows.of(
            ids,
            offsets,
            self.vocabulary,
            self.architecture.context,
            self.architecture.overlap,
        )
        batches = windows.batches(_WINDOWS_PER_BATCH)
        window_log_probs = np.concatenate(
            [network.log_probabilities(batch).sum(axis=1) for batch in batches]
        )
        within_class_log_probs = np.add.reduceat(
            self.vocabulary.within_class.take(ids), offsets[:-1]
        )
        return (
            np.bincount(windows.document, window_log_probs) + within_class_log_probs
        ) / np.log(10)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    architecture: Architecture = Architecture(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Train on every row for which ``held_out`` is not true, and score all rows.

    Returns ``doc_id``, ``doc_key``, ``held_out``, ``n_subwords`` (including one end token), ``score`` (the log10
    probability of the whole text) and ``perplexity`` per subword. A null or empty text is encoded as just the end
    token. Rows with null or duplicate ids are included; other columns are ignored. If there are no training rows, all
    subwords are equally likely.

    Up to float32 rounding, scores are independent of row order, partitioning and the number of cores.
    """
    definition = subwords.read_tokenizer(tokenizer_file)
    tokens = Tokenizer.from_str(definition).get_vocab()
    flagged = select_keyed_documents(docs, held_out.eqNullSafe(True).alias("held_out"))
    encoded = materialize(_tokenize_documents(flagged, definition, tokens))
    model = _train_model(encoded.filter("NOT held_out"), tokens, architecture)

    def score_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        ids, offsets = from_binary_array(batch["ids"], model.id_type)
        return {
            **_passthrough_columns(batch),
            "n_subwords": np.diff(offsets),
            "score": model.log10_probabilities(ids, offsets),
        }

    schema = (
        "doc_id long, doc_key long, held_out boolean, n_subwords long, score double"
    )
    return map_slices(encoded, score_batch, schema, "ids").withColumn(
        "perplexity", expr("pow(10, -score / n_subwords)")
    )


def _tokenize_documents(
    docs: DataFrame, definition: str, tokens: dict[str, int]
) -> DataFrame:
    encode = subwords.broadcast_encoder(docs.sparkSession, definition)
    id_type = _id_type(len(tokens))
    end_id = tokens[_END_TOKEN]

    def tokenize_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        ids, offsets = encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return {
            **_passthrough_columns(batch),
            "ids": to_binary_array(terminated_ids, offsets + np.arange(len(offsets))),
        }

    schema = "doc_id long, doc_key long, held_out boolean, ids binary"
    return map_slices(docs, tokenize_batch, schema, max_bytes=subwords.SLICE_BYTES)


def _train_model(
    training: DataFrame, tokens: dict[str, int], architecture: Architecture
) -> AttentionModel:
    is_word_start = np.zeros(len(tokens), bool)
    is_word_start[
        [
            token_id
            for token, token_id in tokens.items()
            if token.startswith(_WORD_START_PREFIXES)
        ]
    ] = True
    counts = _count_subwords(training, len(tokens))
    vocabulary = Vocabulary.of(counts, is_word_start, architecture)
    model = AttentionModel(
        architecture, vocabulary, initialize_weights(architecture, vocabulary)
    )
    for buckets, learning_rate in _TRAINING_SCHEDULE:
        model = _run_training_round(
            model, _build_shards(training, buckets, counts.sum()), learning_rate
        )
    return model


def _count_subwords(training: DataFrame, size: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for rows in slices(batch["ids"]):
                counts += np.bincount(
                    from_binary_array(batch["ids"][rows], _id_type(size))[0],
                    minlength=size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = training.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = summarize(partial_counts, ["id"], count=F.sum("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), size)


def _build_shards(
    training: DataFrame, buckets: range, total_tokens: float
) -> DataFrame:
    """Return ``shard`` and ``ids`` for the documents in ``buckets``, with each shard sorted within a single partition."""
    num_shards = max(
        math.ceil(total_tokens * len(buckets) / _NUM_BUCKETS / _TOKENS_PER_SHARD),
        _MIN_SHARDS,
    )
    round_docs = training.filter(
        pmod("doc_key", lit(_NUM_BUCKETS)).between(buckets[0], buckets[-1])
    )
    sharded = round_docs.select(
        pmod(xxhash64("doc_key"), lit(num_shards)).cast("int").alias("shard"),
        "doc_key",
        "ids",
    )
    partitioned = sharded.repartitionById(min(num_shards, MAX_SLICES), "shard")
    return partitioned.sortWithinPartitions("shard", "doc_key").drop("doc_key")


def _run_training_round(
    model: AttentionModel, shards: DataFrame, learning_rate: float
) -> AttentionModel:
    """Train ``model`` on each shard independently and average the resulting weights, weighted by token count."""

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_numpy(), to_utf8_bytes(batch["ids"]))
        )
        for _, shard in groupby(rows, itemgetter(0)):
            network = Network(model.architecture, model.weights, rough=True)
            optimizer = Adam(network.flat, learning_rate)
            num_tokens = 0
            for doc_batch in _rebatch_documents(ids for _, ids in shard):
                ids, offsets = from_binary_array(doc_batch, model.id_type)
                windows = Windows.of(
                    ids,
                    offsets,
                    model.vocabulary,
                    model.architecture.context,
                    overlap=0,
                )
                for batch in windows.shuffled(seed=num_tokens).batches(
                    _WINDOWS_PER_BATCH
                ):
                    optimizer.step(network.gradient(batch))
                num_tokens += len(ids)
            yield pa.record_batch({"tokens": [num_tokens], "weights": [network.flat]})

    shard_weights = shards.mapInArrow(train_shards, "tokens long, weights array<float>")
    exploded_weights = shard_weights.select(
        "tokens", posexplode("weights").alias("cell", "weight")
    )
    # Sum decimals rather than floats so that the result does not depend on aggregation order.
    weighted_mean = expr(
        "double(sum(CAST(weight AS decimal(16, 9)) * tokens)) / sum(tokens)"
    )
    means = summarize(exploded_weights, ["cell"], weight=weighted_mean).toArrow()
    weights = model.weights.copy()
    weights[means["cell"].to_numpy()] = means["weight"].to_numpy()
    return replace(model, weights=weights)


def _rebatch_documents(documents: Iterable[bytes]) -> Iterator[pa.Array]:
    """Group consecutive documents into batches of about ``SLICE_BYTES``, independent of Spark's batch boundaries."""
    batch, batch_bytes = [], 0
    for document in documents:
        batch.append(document)
        batch_bytes += len(document)
        if batch_bytes >= SLICE_BYTES:
            yield pa.array(batch)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch)


def _id_type(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size - 1)


def _passthrough_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: batch[name] for name in ("doc_id", "doc_key", "held_out")}
