"""Tests for tokenization and sequence packing against the underlying tokenizer and naive best-fit bin packing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import subwords
from starloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_layouts,
    tokenize_pieces,
)
from starloom.llm.queries import packing_manifest
from starloom.llm.subwords import SubwordEncoder, read_tokenizer
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_words

TEXT_FRAGMENTS = [
    *"   \n\n\t\r.,!?:;'\"-aB7éà😀\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
]
TEXT_FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder(read_tokenizer())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_to_lists(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch, tokenizer, encoder):
    monkeypatch.setattr(subwords, "MAX_REMEMBERED_WORDS", 50)
    text = " ".join(random_words(random.Random(0), 3_000))
    assert (
        encode_to_lists(encoder, [text])
        == encode_to_lists(encoder, [text])
        == [tokenizer.encode(text).ids]
    )


@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=24,
        )
        if best_fit < 24:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    layouts = plan_layouts(Counter(lengths), 24)
    assert [
        layout.free for layout in layouts for _ in range(layout.sequences)
    ] == sorted(remaining_capacities)


def test_packing_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    layouts = plan_layouts(histogram, 2048)
    packed_counts = Counter()
    for layout in layouts:
        packed_counts.update(
            {length: repeats * layout.sequences for length, repeats in layout.runs}
        )
    assert packed_counts == histogram and len(layouts) <= 4 * 2048


@pytest.mark.usefixtures("tiny_limits")
def test_sequences_contain_every_token_exactly_once(spark, tokenizer):
    rng = random.Random(0)
    rows = [
        (doc_id, " the" * rng.choice([5, 5, 5, 62, 63, 64, 127, rng.randrange(200)]))
        for doc_id in range(150)
    ]
    rows += EDGE_CASE_ROWS
    packed_df = pack_pieces(tokenize_pieces(make_documents_df(spark, rows), 64), 64)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }

    def expected_pieces(doc_id, text):
        ids = [*tokenizer.encode(text or "").ids, 0]
        boundaries = [0, *reversed(range(len(ids), 0, -64))]
        return [
            (doc_id, piece_index, start, ids[start:end])
            for piece_index, (start, end) in enumerate(pairwise(boundaries))
        ]

    packed_rows = packed_df.collect()
    spans_by_sequence = defaultdict(list)
    actual_pieces = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in packed_rows
    ]
    assert sort_rows(actual_pieces) == sort_rows(
        piece for row in rows for piece in expected_pieces(*row)
    )
    for piece in packed_rows:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for sequence_id, spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, len(sequences[sequence_id])] == list(
            accumulate(lengths, initial=0)
        ) and sum(lengths) <= 64
    assert len(sequences) <= 1.02 * sum(piece.length for piece in packed_rows) / 64 + 1


def test_manifest_has_checksums_and_is_independent_of_partitioning(spark, tokenizer):
    docs = make_documents_df(
        spark, [(doc_id, "Hello world" * (doc_id % 3)) for doc_id in range(40)]
    )
    manifest_df = packing_manifest(docs)
    assert collect_sorted(manifest_df) == collect_sorted(
        packing_manifest(docs.repartition(5))
    )
    ids = np.array([*tokenizer.encode("Hello world").ids, 0], "<u4")
    assert manifest_df.filter("doc_id = 1").first().ids_crc32 == zlib.crc32(
        ids.tobytes()
    )


def test_rejects_pieces_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(6).toDF("length"), 4)


def test_empty_input(spark):
    assert packing_manifest(make_documents_df(spark, [])).isEmpty()
