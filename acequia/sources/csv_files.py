"""Read CSV files whose encoding, column order and headers differ from file to file.

Spark's CSV reader applies one schema and one encoding to all files, cannot distinguish a record with extra empty
fields from a valid one, and reads a file with quoted line breaks in a single task. Instead, files are scanned as bytes
or lines and split into chunks (see ``csv_pieces``), and each chunk is mapped to the requested columns by its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.csv_text import NULL_TOKENS, nullify_tokens, split_fields
from acequia.functions.numbers import inferred_type
from acequia.functions.text import normalize_header_array
from acequia.operators.profiling import cast_inferred_types
from acequia.runtime import checkpoint_df
from acequia.sources.csv_pieces import read_csv_chunks, kept_records

MAX_COLUMNS = 10_000


def parse_chunks(
    chunks_df: DataFrame,
    columns: Sequence[str],
    first_record_no: Column,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse chunks into one row per valid record, with ``file_id``, ``record_no`` and the requested columns.

    ``record_no`` starts at ``first_record_no`` in each chunk. Columns are matched by normalized header. Missing
    columns and the missing trailing fields of a short record are null. A source column named ``file_id`` or
    ``record_no`` gets an underscore appended.
    """
    normalized_df = chunks_df.withColumn(
        "names", normalize_header_array(F.col("header"))
    )
    column_indices = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    records_df = normalized_df.withColumns(
        {"places": column_indices, "first_no": first_record_no}
    ).select(
        "file_id",
        "places",
        "first_no",
        F.posexplode(kept_records()).alias("position", "fields"),
    )
    values = F.transform(
        "places", lambda index: nullify_tokens(F.get("fields", index), null_tokens)
    )
    numbered_df = records_df.select(
        "file_id",
        (F.col("first_no") + F.col("position")).alias("record_no"),
        values.alias("values"),
    )
    output_names = [
        f"{name}_" if name in ("file_id", "record_no") else name for name in columns
    ]
    output_columns = [
        F.col("values")[index].alias(name) for index, name in enumerate(output_names)
    ]
    return numbered_df.select("file_id", "record_no", *output_columns)


def _collect_column_names(chunks_df: DataFrame) -> list[str]:
    headers_df = chunks_df.select("header").distinct()
    names_df = headers_df.select(
        F.posexplode(normalize_header_array(F.col("header"))).alias("place", "name")
    )
    name_rows = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if not name_rows:
        raise FileNotFoundError("a CSV file with a header line")
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files have over {MAX_COLUMNS} different headers; name the columns to read."
        )
    return [row["name"] for row in name_rows]


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    id_pattern: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a CSV file or directory as string columns, adding ``file_id`` and a 1-based ``record_no`` per file.

    If ``columns`` is omitted, the union of all files' columns is read. A missing path raises FileNotFoundError.
    """
    chunks_df = read_csv_chunks(spark, path, id_pattern)
    first_record_no = F.col("kept_before").cast("bigint") + 1
    return parse_chunks(
        chunks_df,
        columns or _collect_column_names(chunks_df),
        first_record_no,
        null_tokens,
    )


def read_typed_csv(
    spark: SparkSession, path: str, id_pattern: str | None = None
) -> DataFrame:
    """Read like ``read_csv``, casting a column to bigint or double if all its values in all files fit that type."""
    raw_df = checkpoint_df(read_csv(spark, path, id_pattern=id_pattern))
    return cast_inferred_types(raw_df, raw_df.drop("file_id", "record_no").columns)


def count_records_per_file(chunks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each file's header fields and the records that the reader keeps, skips and pads."""
    field_counts_df = chunks_df.select(
        *keys,
        F.coalesce(F.array_size("header"), F.lit(0)).alias("header_fields"),
        F.transform(
            "records", lambda record: F.size(split_fields(record)) - F.size("header")
        ).alias("surplus"),
    )
    return field_counts_df.groupBy(*keys, "header_fields").agg(
        F.sum(
            F.size(F.filter("surplus", lambda extra_fields: extra_fields <= 0))
        ).alias("kept_records"),
        F.sum(F.size(F.filter("surplus", lambda extra_fields: extra_fields > 0))).alias(
            "skipped_records"
        ),
        F.sum(F.size(F.filter("surplus", lambda extra_fields: extra_fields < 0))).alias(
            "padded_records"
        ),
    )


def infer_column_types(chunks_df: DataFrame) -> DataFrame:
    """Return the column name, non-null count and inferred type for each file and header position."""
    # Prepend the column names as each chunk's first row, so a column without records is still reported.
    rows_df = chunks_df.withColumn(
        "names", normalize_header_array(F.col("header"))
    ).select(
        "file_id",
        F.posexplode(F.array_prepend(kept_records(), F.col("names"))).alias(
            "row", "fields"
        ),
    )
    cells_df = rows_df.select(
        "file_id", "row", F.posexplode("fields").alias("place", "field")
    )
    field = F.col("field")
    is_header = F.col("row") == 0
    value_counts_df = cells_df.groupBy(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        F.when(is_header, field).alias("name"),
        F.when(~is_header, nullify_tokens(field, NULL_TOKENS)).alias("value"),
    ).count()
    return value_counts_df.groupBy("file_id", "column_no").agg(
        F.max("name").alias("columna"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias(
            "non_null"
        ),
        inferred_type("value").alias("tipo"),
    )
