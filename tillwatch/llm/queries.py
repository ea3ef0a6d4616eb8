"""Run each operator with its production settings on a data directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillwatch.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
)
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.pii.detector import find_personal_data, train_detector
from tillwatch.llm.pii.examples import generate_synthetic_examples
from tillwatch.llm.pii.patterns import BASE_KINDS
from tillwatch.llm.token_store import TokenStore
from tillwatch.llm.tokens import TextEncoder
from tillwatch.storage.location import Location
from tillwatch.storage.scratch import create_scratch_folder

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as held out. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token positions in training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), TextEncoder())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(~_is_held_out()))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus base-span counts and digest."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_documents(spark, data_dir)
    spans_df = find_personal_data(
        docs, train_detector(generate_synthetic_examples(docs))
    )
    return spans_df.selectExpr("*", "filter(spans, s -> s.is_base) AS base").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it matches a language profile."""
    docs = read_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_profiles(docs))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).drop(
        "draw"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read_documents(spark, data_dir)
    return quality_model.score_quality(docs, quality_model.train_quality_model(docs))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of two-word shingles."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the token store, then read each document back and checksum its token ids."""
    docs = read_documents(spark, data_dir)
    folder = Location(spark, store_dir) if store_dir else create_scratch_folder(spark)
    store = TokenStore.write(docs, folder, TextEncoder(), END_OF_DOCUMENT_ID)
    return store.read(docs, as_bytes=True).select(
        "doc_id", "start", col("n_tokens").cast("long"), crc32("ids").alias("ids_crc32")
    )
