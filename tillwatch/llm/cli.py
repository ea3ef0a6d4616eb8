"""Run one corpus preparation step on a Parquet table and write the result to a new folder.

Steps that return documents preserve all input columns, so they can be chained.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwatch.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
)
from tillwatch.llm.chat.template import format_conversations
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.pii.detector import redact, train_detector
from tillwatch.llm.pii.examples import generate_synthetic_examples
from tillwatch.llm.token_store import TokenStore
from tillwatch.llm.tokens import TextEncoder
from tillwatch.session import (
    build_session,
    has_shuffle_partitions_setting,
    configure_shuffle_partitions,
)
from tillwatch.storage.location import Location

# A step returns the DataFrame to write, or None if it wrote its own files.
Step = Callable[[DataFrame, Namespace], DataFrame | None]


def _keep_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Train a language classifier on the lang column and keep confidently classified documents."""
    model = language.train_language_model(docs)
    unknown = set(options.languages or ()) - set(model.languages if model else ())
    if unknown:
        raise ValueError(f"No document is labelled {', '.join(sorted(unknown))}")
    return language.filter_by_language(docs, model, languages=options.languages)


def _judge_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Check each document against per-language quality profiles."""
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_profiles(docs))


def _score_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Score each document with a quality model trained on heuristic labels."""
    return quality_model.score_quality(docs, quality_model.train_quality_model(docs))


def _redact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace PII with its entity type."""
    return redact(docs, train_detector(generate_synthetic_examples(docs)))


def _drop_exact_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop exact duplicates, keeping the largest id for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def _drop_near_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(
        docs, MinHash(options.shingle_words, options.min_percent)
    )


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Downsample or upsample documents so each source's share of words matches its weight."""
    weight_rows = [(source, float(weight)) for source, weight in options.weight]
    weights_df = docs.sparkSession.createDataFrame(
        weight_rows, "source string, weight double"
    )
    return mixing.mix(
        docs, weights_df, options.total_share, options.max_epochs, options.seed
    )


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize documents and pack them into padded training sequences."""
    encoder = TextEncoder(options.tokenizer, special_as_text=True)
    placements = packing.pack_documents(
        docs, encoder, packing.estimate_training_costs(options.lengths)
    )
    return packing.fill_sequences(
        docs, placements, encoder, options.end_id, options.pad_id
    )


def _store_tokens(docs: DataFrame, options: Namespace) -> None:
    """Tokenize documents into binary shards that can be read by document id."""
    encoder = TextEncoder(options.tokenizer, special_as_text=True)
    TokenStore.write(
        docs, Location(docs.sparkSession, options.output), encoder, options.end_id
    )


def _format_chats(records: DataFrame, options: Namespace) -> DataFrame:
    """Render rows of conv_id, position and a JSON record as ChatML text with a loss mask."""
    return format_conversations(records, train_on_turn_end=options.train_on_turn_end)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tillwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="STEP")

    def add_step(name: str, handler: Step) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        return subparser

    add_step("keep-languages", _keep_languages).add_argument("--languages", nargs="+")
    add_step("judge-quality", _judge_quality)
    add_step("score-quality", _score_quality)
    add_step("redact", _redact)
    add_step("drop-exact-copies", _drop_exact_copies)
    near_dedup_parser = add_step("drop-near-copies", _drop_near_copies)
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=MinHash.shingle_words
    )
    near_dedup_parser.add_argument(
        "--min-percent", type=int, default=MinHash.min_percent
    )
    mix_parser = add_step("mix", _mix)
    mix_parser.add_argument(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    )
    mix_parser.add_argument(
        "--total-share", type=float, default=1.0, help="of the words of the corpus"
    )
    mix_parser.add_argument("--max-epochs", type=float, default=3.0)
    mix_parser.add_argument("--seed", type=int, default=0)
    pack_parser = add_step("pack", _pack)
    pack_parser.add_argument(
        "--lengths", nargs="+", type=int, default=packing.SEQUENCE_LENGTHS
    )
    pack_parser.add_argument("--pad-id", type=int, default=0)
    for step_parser in (pack_parser, add_step("store-tokens", _store_tokens)):
        step_parser.add_argument("--tokenizer", help="a file of the tokenizers library")
        step_parser.add_argument(
            "--end-id", type=int, required=True, help="follows each document"
        )
    add_step("format-chats", _format_chats).add_argument(
        "--train-on-turn-end", action="store_true"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one step, sizing shuffle partitions to the input unless set. Never overwrites output."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    if Location(spark, options.output).exists():
        raise FileExistsError(options.output)
    if not has_shuffle_partitions_setting(spark):
        configure_shuffle_partitions(spark, Location(spark, options.input).size())
    result = options.run(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)
