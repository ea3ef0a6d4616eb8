"""Text file helpers for resolving a row's source file and writing one file per row."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, url_decode

from tillwatch.storage.location import Location


def get_relative_path(folder: Location, file_uri: Column | str) -> Column:
    """Convert a file URI reported by a scan to a decoded path relative to the folder."""
    depth = urlsplit(folder.uri).path.rstrip("/").count("/")
    encoded_path = regexp_extract(
        file_uri, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1
    )
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))


def write_files(files_df: DataFrame, folder: Location, *, replace: bool) -> None:
    """Write each (relative path, text) row as a file under the folder.

    Writes run on the executors. A file becomes visible only when complete, so task retries and
    speculative execution are safe.
    """
    uri = folder.uri.replace("s3a://", "s3://", 1)

    # Self-contained, so that executors do not need this package installed.
    def write_partition(batches):
        import uuid

        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for relative_path, text in zip(batch["path"].to_pylist(), batch["text"]):
                if relative_path.startswith("/") or ".." in relative_path.split("/"):
                    raise ValueError(f"{relative_path!r} does not lie below {root}")
                target_path = f"{root}/{relative_path}"
                if not replace and file_system.get_file_info(target_path).is_file:
                    continue
                parent = target_path.rpartition("/")[0]
                staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                file_system.move(staging_path, target_path)
            yield batch.select(["path"])

    paths_df = files_df.toDF("path", "text").mapInArrow(write_partition, "path string")
    paths_df.write.format("noop").mode("append").save()
