"""Small test corpora and helpers. All words, names and numbers are synthetic."""

from __future__ import annotations

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo ki lun ta".split(),
    "bb": "schü ber zwa ung pfe ich dro öck geh tz".split(),
    "cc": "жи ро вда ль ски нё пре ую что мы".split(),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key size draw kept digest label score found place count n_tokens spans _salt a.b"
).split()

_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(("text", "lang", "source"), pa.string())}
)


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language whose most frequent words have one syllable."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0]
        for _ in range(n_words)
    ]
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_docs() -> list[dict]:
    """Return docs with nulls in each column, empty, blank and huge texts, ties and duplicates."""
    return [
        doc(1, None),
        doc(2, ""),
        doc(3, " \t\r\n\v\f "),
        doc(4, "12 34 !?"),
        doc(5, generate_text(5), lang=None),
        doc(6, generate_text(6), source=None),
        doc(7, generate_text(7, 60_000)),
        doc(8, "x" * 200_000),
        doc(9, "ünï 😀 漢字 É\x00\x1c\x85 é\n\nÉ"),
        doc(10, generate_text(10)),
        doc(10, generate_text(10)),
        doc(11, generate_text(10)),
        doc(None, generate_text(12)),
        doc(None, None, None, None),
        doc(-(2**63), generate_text(13)),
        doc(2**63 - 1, "one"),
    ]


def create_docs_df(spark: SparkSession, docs: Iterable[dict]) -> DataFrame:
    """Create a documents DataFrame with ``n_chars`` and extra columns to expose name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(docs), _SCHEMA)).repartition(3)
    extra_cols = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, create_map(lit("extra"), lit(1))
    )
    return df.withColumns({"n_chars": length("text").cast("long"), **extra_cols})


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        result = connection.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
