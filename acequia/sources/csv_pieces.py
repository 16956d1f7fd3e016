"""Split CSV files into chunks that tasks can parse independently.

A *chunk* is a row of ``file_id``, ``piece_no``, the file's ``header`` and a bounded array of complete ``records``. A
small file is one chunk and needs no shuffle; a large one is split so that it can be parsed in parallel. A file is
decoded as UTF-8, or entirely as Latin-1 if any of it is not valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acequia.functions.csv_text import (
    BYTE_ORDER_MARK,
    UNCLOSED_QUOTE_PATTERN,
    decode,
    is_utf8,
    split_fields,
    split_records,
)
from acequia.operators.skew import join_lookup, add_running_totals
from acequia.runtime import compute_scalar, checkpoint_df
from acequia.sources import files

WHOLE_FILE_BYTES = 8 * 1024 * 1024
PIECE_RECORDS = 10_000

# Spark starts a task for every 32 files, however small. These values pack more small files into each partition.
MAX_PARTITION_BYTES = 128 * 1024 * 1024
OPEN_COST_BYTES = 128 * 1024


def kept_records() -> Column:
    """Return a chunk's records as arrays of fields, dropping those with more fields than the header."""
    return F.filter(
        F.transform("records", split_fields),
        lambda fields: F.size(fields) <= F.size("header"),
    )


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def _parse_whole_files(contents_df: DataFrame) -> DataFrame:
    text = decode(F.col("content"), is_utf8(F.col("content")))
    decoded_df = contents_df.withColumn("text", text).drop("content")
    text = F.col("text")
    text_without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    records = F.col("records")
    return (
        decoded_df.withColumn("records", split_records(text_without_bom))
        .withColumns(
            {"header": split_fields(F.get(records, 0)), "records": _drop_first(records)}
        )
        .withColumn("piece_no", F.lit(0).cast("bigint"))
        .drop("text")
    )


def split_contents_into_chunks(contents_df: DataFrame) -> DataFrame:
    """Split files stored one per row, as ``file_id`` and binary ``content``, into chunks.

    Other columns are preserved. Every file yields at least one chunk; an empty file has a null header.
    """
    is_large = F.length("content") > WHOLE_FILE_BYTES
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), F.lit(PIECE_RECORDS)
    )
    slices = F.transform(
        chunk_starts, lambda start: F.slice("records", start, PIECE_RECORDS)
    )
    large_files_df = _parse_whole_files(contents_df.filter(is_large))
    large_chunks_df = large_files_df.select(
        *large_files_df.drop("piece_no", "records").columns,
        F.posexplode(slices).alias("piece_no", "records"),
    )
    return _parse_whole_files(contents_df.filter(~is_large)).unionByName(
        large_chunks_df.repartition("file_id", "piece_no")
    )


def _propagate_quote_state(
    steps: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Propagate the parser's in-quotes state across ordered steps (lines, or blocks of lines).

    ``exit_0`` and ``exit_1`` indicate whether a step ends inside quotes when it starts outside or inside them.
    They are replaced by their cumulative values through this step; ``entry_0`` and ``entry_1`` are added with
    the cumulative values before it. A step preserves the state, toggles it or resets it to a fixed value, so
    the current state is that of the last reset, adjusted for the toggles since.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_toggled = (
        F.count_if(F.col("exit_0") & ~F.col("exit_1")).over(running_window) % 2 == 1
    )
    reset_state = F.when(
        F.col("exit_0") == F.col("exit_1"), F.col("exit_0") != F.col("flipped")
    )
    state_df = steps.withColumn("flipped", is_toggled).withColumn(
        "settled", F.last(reset_state, True).over(running_window)
    )
    exit_states = {
        f"exit_{s}": F.coalesce("settled", F.lit(bool(s))) != F.col("flipped")
        for s in (0, 1)
    }
    entry_states = {
        f"entry_{s}": F.lag(f"exit_{s}", 1, bool(s)).over(ordered_window)
        for s in (0, 1)
    }
    return (
        state_df.withColumns(exit_states)
        .withColumns(entry_states)
        .drop("flipped", "settled")
    )


def _group_lines_by_block(text: DataFrame) -> DataFrame:
    """Return each scan block's lines with running counts of record starts, for both initial quote states."""
    line = F.col("value")
    lines_df = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("line_no"),
        line.cast("binary").alias("line"),
        line.isin("", "\r").alias("empty"),
        (line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN)).alias("exit_0"),
        (
            ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(UNCLOSED_QUOTE_PATTERN)
        ).alias("exit_1"),
    )
    running_window = (
        Window.partitionBy("path", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_counts = {
        f"begun_{s}": F.count_if(~F.col(f"entry_{s}") & ~F.col("empty")).over(
            running_window
        )
        for s in (0, 1)
    }
    is_first_line = (F.col("block") == 0) & (F.count("*").over(running_window) == 1)
    return _propagate_quote_state(lines_df, ["path", "block"], "line_no").withColumns(
        {**record_counts, "opens_file": is_first_line}
    )


def _build_chunks_from_lines(text: DataFrame) -> DataFrame:
    """Build chunks, keyed by ``path``, from large files that were scanned as lines in parallel blocks.

    Whether a block starts inside a quoted field is not known up front, so it is summarized for both cases.
    Propagating the state across the summaries, one row per block, then gives the actual case and the record offset.
    """
    lines_df = checkpoint_df(_group_lines_by_block(text))
    summaries_df = lines_df.groupBy("path", "block", "file_size").agg(
        F.sum(F.length("line") + 1).alias("bytes_seen"),
        F.bool_and(is_utf8(F.col("line"))).alias("utf8"),
        *[
            F.max_by(name, "line_no").alias(name)
            for name in ("exit_0", "exit_1", "begun_0", "begun_1")
        ],
    )
    record_count = F.when(F.col("in_quotes"), F.col("begun_1")).otherwise(
        F.col("begun_0")
    )
    file_window = Window.partitionBy("path")
    blocks_df = (
        _propagate_quote_state(summaries_df, ["path"], "block")
        .withColumnRenamed("entry_0", "in_quotes")
        .select(
            "path",
            "block",
            "in_quotes",
            F.bool_and("utf8").over(file_window).alias("utf8"),
            (F.sum("bytes_seen").over(file_window) < F.col("file_size")).alias(
                "had_mark"
            ),
            (
                F.sum(record_count).over(file_window.orderBy("block")) - record_count
            ).alias("begun_before"),
        )
    )

    numbered_df = join_lookup(lines_df, blocks_df, ["path", "block"]).withColumn(
        "record", F.col("begun_before") + record_count - 1
    )
    # The line reader strips the byte-order mark, but in a Latin-1 file those three bytes are data, so restore them.
    should_restore_bom = F.col("had_mark") & ~F.col("utf8") & F.col("opens_file")
    line = F.when(
        should_restore_bom, F.concat(F.lit(BYTE_ORDER_MARK.encode()), "line")
    ).otherwise(F.col("line"))
    decoded_line = F.struct(
        "block", "line_no", decode(line, F.col("utf8")).alias("text")
    )
    chunk_text = F.concat(
        F.array_join(F.sort_array(F.collect_list(decoded_line))["text"], "\n"),
        F.lit("\n"),
    )
    chunk_no = F.floor(F.col("record") / PIECE_RECORDS).alias("piece_no")
    chunks_df = checkpoint_df(
        numbered_df.filter("record >= 0")
        .groupBy("path", chunk_no)
        .agg(split_records(chunk_text).alias("records"))
    )

    is_first_chunk = F.col("piece_no") == 0
    records = F.col("records")
    headers_df = chunks_df.filter(is_first_chunk).select(
        "path", split_fields(F.get(records, 0)).alias("header")
    )
    data_df = chunks_df.withColumn(
        "records", F.when(is_first_chunk, _drop_first(records)).otherwise(records)
    )
    return join_lookup(data_df, headers_df, ["path"])


def read_csv_chunks(
    spark: SparkSession, path: str, id_pattern: str | None = None
) -> DataFrame:
    """Read a CSV file, or all files under a directory, as chunks with the count of valid records before each.

    ``file_id`` is extracted from the file name by the first capture group of ``id_pattern``. Without a
    pattern, files are numbered from 1 in path order.
    """
    files.require_exists(spark, path)
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    files_df = files_df.select(
        F.col("_metadata.file_path").alias("path"), "length", "content"
    )
    is_large = F.col("length") > WHOLE_FILE_BYTES
    scan_cost = F.sum(F.when(~is_large, F.col("length") + OPEN_COST_BYTES))
    small_bytes, has_large_files = compute_scalar(
        files_df, F.struct(scan_cost, F.bool_or(is_large))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (small_bytes or 0) // MAX_PARTITION_BYTES
    )
    small_files_df = files_df.filter(~is_large).drop("length").coalesce(num_partitions)
    chunks_df = _parse_whole_files(small_files_df).withColumn("kept_before", F.lit(0))
    if has_large_files:
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        large_chunks_df = _build_chunks_from_lines(
            text_df.filter(F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
        )
        chunk_sizes_df = large_chunks_df.select(
            "path", "piece_no", F.size(kept_records()).alias("kept")
        )
        offsets_df = add_running_totals(
            chunk_sizes_df, ["path"], "piece_no", ["kept"]
        ).drop("kept", "kept_total")
        chunks_df = chunks_df.unionByName(
            join_lookup(large_chunks_df, offsets_df, ["path", "piece_no"])
        )

    if id_pattern:
        file_id = F.regexp_extract(F.substring_index("path", "/", -1), id_pattern, 1)
        return chunks_df.withColumn("file_id", file_id.cast("bigint"))
    file_ranks_df = add_running_totals(
        files_df.select("path", F.lit(1).alias("files")), [], "path", ["files"]
    )
    return join_lookup(
        chunks_df,
        file_ranks_df.select("path", (F.col("files_before") + 1).alias("file_id")),
        ["path"],
    )
