"""Extract archived source files, stored one per table row, into a directory of CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from acequia.runtime import make_scratch_path
from acequia.sources import files

# Extracted files are named after their file_id.
FILE_ID_PATTERN = r"\A(-?\d+)\.csv\z"


def extract_files(archive_df: DataFrame) -> str:
    """Write each row's raw ``content`` to a file in a new scratch directory, and return that directory.

    Executors write each file to a temporary path and then rename it, so task retries are idempotent.
    """
    output_dir = make_scratch_path(archive_df.sparkSession, "deliveries")
    files.make_dirs(archive_df.sparkSession, output_dir)
    uri = files.to_arrow_uri(archive_df.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{file_id}.csv")
            yield batch.select(["file_id"])

    archive_df.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    ).count()
    return output_dir
