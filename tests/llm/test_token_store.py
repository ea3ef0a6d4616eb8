"""Tests that stored token IDs match the tokenizer output, both by key and in file order."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import doc, create_docs_df, make_edge_case_docs, generate_text
from tests.support.faults import settings
from tests.support.records import read_table_rows
from tillwatch.llm import perfect_hash, queries
from tillwatch.llm.token_store import TokenStore
from tillwatch.llm.tokens import TextEncoder, default_tokenizer_file
from tillwatch.storage.location import Location

EOS_TOKEN_ID = 2
_FRAGMENTS = [*" \n\t\r.,'a9é漢😀  \x85\x1c", "  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@hypothesis_settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 7, 100, 30_000])
def test_hash_is_minimal_and_perfect(n_keys):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(n_keys) * 1024 - 5)
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.compute_buckets(fingerprints, n_keys)
    ]
    assert sorted(perfect_hash.compute_slots(fingerprints, pilots, n_keys)) == list(
        range(n_keys)
    )


def _encode_docs(docs: list[dict]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = sorted(
        (row["doc_id"], row["text"] or "") for row in docs if row["doc_id"] is not None
    )
    return {
        doc_id: [*tokenizer.encode(text).ids, EOS_TOKEN_ID]
        for doc_id, text in sorted(dict(texts[::-1]).items())
    }


def test_lookup_returns_stored_documents_and_skips_unknown_keys(spark, tmp_path):
    docs = (
        make_edge_case_docs()
        + [doc(i * 7, generate_text(i, i)) for i in range(5, 60)]
        + [doc(5, "a tie")]
    )
    expected = _encode_docs(docs)
    store_dir = tmp_path / "a store"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        TokenStore.write(
            create_docs_df(spark, docs),
            Location(spark, store_dir),
            TextEncoder(),
            EOS_TOKEN_ID,
            2,
        )

    shards = sorted(store_dir.glob("shard-*.bin"))
    assert len(shards) > 1
    payload = np.frombuffer(b"".join(map(Path.read_bytes, shards)), "<u2")
    assert payload.tolist() == sum(expected.values(), [])

    store = TokenStore.open(str(store_dir))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(
        store.get(doc_id) is None
        for doc_id in range(-50, 500)
        if doc_id not in expected
    )
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    result_df = store.read(spark.range(0, 500, 2).toDF("doc_id")).select(
        "doc_id", "start", "ids"
    )
    matched_ids = [doc_id for doc_id in expected if doc_id in range(0, 500, 2)]
    assert sorted(result_df.collect()) == [
        (doc_id, offsets[doc_id], expected[doc_id]) for doc_id in matched_ids
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(
            create_docs_df(spark, docs),
            Location(spark, store_dir),
            TextEncoder(),
            EOS_TOKEN_ID,
        )


def test_widens_dtype_for_large_ids_and_encodes_special_tokens_as_text(spark, tmp_path):
    docs_df = create_docs_df(spark, [doc(1, "<|endoftext|>")])
    encoder = TextEncoder(special_as_text=True)
    *text_ids, eos_id = TokenStore.write(
        docs_df, Location(spark, tmp_path), encoder, 70_000
    ).get(1)
    assert len(text_ids) > 1 and eos_id == 70_000


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = TokenStore.write(
        create_docs_df(spark, []),
        Location(spark, tmp_path),
        TextEncoder(),
        EOS_TOKEN_ID,
    )
    assert store.get(0) is None and store.read(spark.range(3).toDF("doc_id")).isEmpty()


def test_stored_token_ids_query_matches_tokenizer(spark, sample_dir):
    expected = _encode_docs(read_table_rows(sample_dir, "documents"))
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert sorted(queries.stored_token_ids(spark, sample_dir).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(expected.items(), offsets)
    ]
