"""End-to-end tests that chain CLI commands through their input and output directories."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pytest
from tokenizers import Tokenizer

from tests.llm.support import SYLLABLES, doc, create_docs_df, generate_text, split_words
from tillwatch.llm import cli
from tillwatch.llm.token_store import TokenStore
from tillwatch.llm.tokens import default_tokenizer_file

CLEAN_DOCS = [
    doc(i, generate_text(i, 150, lang), lang, lang)
    for i, lang in enumerate(list(SYLLABLES) * 20, 100)
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the test SparkSession and resolves paths under ``tmp_path``."""

    def run_command(command_line: str) -> str:
        command, input_dir, output_dir, *options = command_line.split()
        with patch.object(cli, "build_session", lambda: spark):
            cli.main(
                [
                    command,
                    str(tmp_path / input_dir),
                    str(tmp_path / output_dir),
                    *options,
                ]
            )
        return str(tmp_path / output_dir)

    return run_command


def test_builds_training_sequences_from_raw_documents(spark, tmp_path, run):
    exact_dup = CLEAN_DOCS[0] | {"doc_id": 1}
    near_dup = doc(900, CLEAN_DOCS[0]["text"] + " ka")
    create_docs_df(
        spark, [*CLEAN_DOCS, exact_dup, near_dup, doc(2, None)]
    ).write.parquet(str(tmp_path / "raw"))
    run("keep-languages raw known --languages aa bb")
    run("drop-exact-copies known distinct")
    deduped_rows = spark.read.parquet(run("drop-near-copies distinct kept")).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [
        row["doc_id"] for row in CLEAN_DOCS if row["lang"] != "cc"
    ]

    mixed_rows = spark.read.parquet(
        run("mix kept mixed --weight aa 1 --weight bb 2")
    ).collect()
    assert Counter(row.source for row in mixed_rows for _ in split_words(row.text)) == {
        "aa": 2000,
        "bb": 4000,
    }

    packed_df = spark.read.parquet(
        run("pack mixed packed --lengths 256 1024 --end-id 2 --pad-id -1")
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter(
        token_id
        for row in mixed_rows
        for token_id in [*tokenizer.encode(row.text).ids, 2]
    )
    assert (
        Counter(
            token_id
            for row in packed_df.collect()
            for token_id in row.input_ids
            if token_id >= 0
        )
        == expected
    )


def test_quality_redaction_and_token_store_commands(spark, tmp_path, run):
    # The email address is synthetic test data.
    pii_doc = doc(1, "Write to ka@example.org <|endoftext|>")
    create_docs_df(spark, [*CLEAN_DOCS, pii_doc]).write.parquet(str(tmp_path / "raw"))
    assert spark.read.parquet(run("judge-quality raw judged")).filter(
        "kept"
    ).count() == len(CLEAN_DOCS)
    assert (
        spark.read.parquet(run("score-quality raw scored")).count()
        == len(CLEAN_DOCS) + 1
    )
    run("redact raw redacted")
    *token_ids, end_id = TokenStore.open(
        run("store-tokens redacted ids --end-id 50256")
    ).get(1)
    decoded = Tokenizer.from_file(default_tokenizer_file()).decode(token_ids)
    assert (decoded, end_id) == ("Write to [EMAIL] <|endoftext|>", 50256)


def test_formats_chats_and_refuses_to_overwrite_output(spark, tmp_path, run):
    # The chat is synthetic test data.
    records = [(1, 0, '{"prompt": "ka", "completion": "lo"}')]
    records_df = spark.createDataFrame(
        records, "conv_id long, position long, record string"
    )
    records_df.write.parquet(str(tmp_path / "raw"))
    (chat,) = spark.read.parquet(run("format-chats raw chats")).collect()
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == ["lo"]
    with pytest.raises(FileExistsError):
        run("format-chats raw chats")
