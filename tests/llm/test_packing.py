"""Tests that best-fit packing places every token once and picks the lowest-cost sequence length."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import doc, create_docs_df, make_edge_case_docs, generate_text
from tests.support.compare import assert_rows_equal
from tillwatch.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    pack_lengths,
    estimate_training_costs,
)
from tillwatch.llm.tokens import TextEncoder, default_tokenizer_file

COSTS = {4: 6, 10: 10, 20: 30}
END, PAD = 2, -1


def test_opens_bin_with_lowest_cost_per_token_then_downsizes_it():
    # Size 12 needs the largest bin, which also fits 7. Length 10 has the lowest cost per token.
    assert pack_best_fit([12, 7, 6, 3, 3], COSTS) == (
        [0, 0, 1, 1, 2],
        [0, 12, 0, 6, 0],
        [20, 10, 4],
    )
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == ([0, 1, 2], [0, 0, 0], [6, 6, 6])


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_matches_linear_scan_of_open_bins(sizes):
    free_space, expected_bins = [], []
    for i, size in enumerate(sizes):
        if not any(space >= size for space in free_space):
            lengths = [length for length in COSTS if length >= size]
            free_space.append(
                min(
                    lengths,
                    key=lambda length: COSTS[length] / min(length, sum(sizes[i:])),
                )
            )
        expected_bins.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected_bins[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0] == expected_bins


def _assert_contiguous_coverage(pieces: list, offset_col: str) -> int:
    """Assert that the pieces start at 0 with no gaps or overlaps, and return their total length."""
    end = 0
    for piece in sorted(pieces, key=lambda row: row[offset_col]):
        assert piece[offset_col] == end
        end += piece.n_tokens
    return end


def _assert_valid_packing(pieces: list, lengths: list[tuple]) -> float:
    """Assert that the packing is complete and valid, and return the padding ratio."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id, piece.version, piece.copy].append(piece)
        by_sequence[
            piece.sequence_id, piece.sequence_tokens, piece.sequence_length
        ].append(piece)
    packed_lengths = [
        (doc_id, _assert_contiguous_coverage(group, "doc_offset"))
        for (doc_id, *_), group in by_document.items()
    ]
    assert sorted(packed_lengths, key=repr) == sorted(lengths, key=repr)
    assert len(pieces) == sum(-(-n_tokens // 8192) for _, n_tokens in lengths)
    for (_, sequence_tokens, sequence_length), group in by_sequence.items():
        assert _assert_contiguous_coverage(group, "sequence_offset") == sequence_tokens
        assert sequence_length == min(
            length for length in estimate_training_costs() if length >= sequence_tokens
        )
    return 1 - sum(key[1] for key in by_sequence) / sum(key[2] for key in by_sequence)


def test_pools_have_low_padding_and_stay_balanced_under_skew(spark):
    rng = random.Random(0)
    lengths = [(i, int(rng.lognormvariate(6.5, 1.1)) + 1) for i in range(9000)]
    lengths += [(-1, 90)] * 5000
    invalid_lengths = [(-2, 0), (-3, None), (-4, -5)]
    lengths_df = spark.createDataFrame(
        lengths + invalid_lengths, "doc_id long, n_tokens long"
    )
    packed_df = pack_lengths(lengths_df, pieces_per_pool=2000)
    assert _assert_valid_packing(packed_df.collect(), lengths) < 0.01
    pool_key = packed_df.sequence_id.bitwiseAND(-(2**32))
    assert packed_df.groupBy(pool_key).count().filter("count > 2200").isEmpty()
    assert_rows_equal(
        pack_lengths(lengths_df.repartition(7), pieces_per_pool=2000), packed_df
    )


def test_packs_edge_case_documents_with_one_end_token_each(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    lengths = [
        (row["doc_id"], len(tokenizer.encode(row["text"] or "")) + 1)
        for row in make_edge_case_docs()
    ]
    _assert_valid_packing(
        pack_documents(
            create_docs_df(spark, make_edge_case_docs()), TextEncoder()
        ).collect(),
        lengths,
    )


def test_documents_with_duplicate_ids_have_separate_pieces(spark):
    lengths = [(7, 20_000), (7, 20_000), (7, 9_000)]
    lengths_df = spark.createDataFrame(lengths, "doc_id long, n_tokens long")
    _assert_valid_packing(pack_lengths(lengths_df).collect(), lengths)


def test_filled_sequences_contain_every_input_token(spark):
    duplicate_id_docs = [
        doc(20, "one two"),
        doc(20, "two one"),
        doc(7, generate_text(7, 9_000)),
    ]
    input_rows = [
        *make_edge_case_docs(),
        *duplicate_id_docs,
        *[doc(21, "again")] * 9_000,
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for row in input_rows:
        token_ids = (*tokenizer.encode(row["text"] or "").ids, END)
        expected.update(
            (row["doc_id"], token_ids[i : i + 8192])
            for i in range(0, len(token_ids), 8192)
        )

    docs_df = create_docs_df(spark, input_rows)
    encoder = TextEncoder()
    actual = Counter()
    for row in fill_sequences(
        docs_df, pack_documents(docs_df, encoder), encoder, END, PAD
    ).collect():
        assert len(row.input_ids) in estimate_training_costs()
        token_ids = iter(row.input_ids)
        actual.update(
            zip(row.doc_ids, [tuple(islice(token_ids, n)) for n in row.segment_lengths])
        )
        assert set(token_ids) <= {PAD}
    assert actual == expected


def test_empty_input_returns_no_sequences(spark):
    docs_df = create_docs_df(spark, [])
    encoder = TextEncoder()
    packed_df = pack_documents(docs_df, encoder)
    assert packed_df.isEmpty()
    assert fill_sequences(docs_df, packed_df, encoder, END).isEmpty()
