"""Run vectorised Python UDFs over a text column in blocks small enough to fit in the CPU cache."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

import tillwatch
from tillwatch.llm.common.columns import text_or_empty
from tillwatch.storage.scratch import create_scratch_folder

BLOCK_BYTES = 2**18
# Fixed overhead added to each text's byte size, which caps the number of texts per block.
_TEXT_OVERHEAD = 128
_ARCHIVE_NAME = "tillwatch-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(tillwatch.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = create_scratch_folder(spark) / _ARCHIVE_NAME
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri)


def sanitized_text() -> Column:
    """Return a Python-safe ``text`` column: nulls become empty and invalid UTF-8 is replaced."""
    return make_valid_utf8(text_or_empty()).alias("text")


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive blocks of whole texts. Only a block's last text can overrun the limit."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _TEXT_OVERHEAD
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // block_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to :func:`sanitized_text` as an Arrow UDF, one block at a time.

    Only the text is sent to Python and only the result is returned. The function, along with any
    model bound to it, is broadcast once.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(block) for block in blocks(texts, block_bytes)]
        )

    return arrow_udf(apply_in_blocks, return_type)(sanitized_text())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
