"""Table profiling operators.

Most operators start from *value counts*: one row per ``columna`` and ``category`` with its ``row_count``.
A single scan produces these for any number of columns, and strings are then parsed once per distinct value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.functions.numbers import (
    inferred_type,
    loose_number,
    rounded_percentage,
    share,
)
from acequia.functions.text import column, matches_regex
from acequia.operators.aggregates import frequency_sort_key
from acequia.operators.cleaning import prevent_filter_pushdown, map_columns, union_all
from acequia.operators.quantiles import compute_distribution
from acequia.operators.sieve import split_duplicate_candidates
from acequia.operators.skew import join_lookup
from acequia.runtime import create_literal_df, compute_scalar, checkpoint_df

MISSING_LABEL = "NULO"
OTHER_LABEL = "OTROS"
INFINITY_PATTERN = r"(?i) *[+-]?inf(?:inity)? *"

NumberParser = Callable[[str], Column]


def get_text_columns(
    df: DataFrame,
    exclude_substrings: Sequence[str] = (),
    exclude_names: Sequence[str] = (),
) -> list[str]:
    """Return the string columns, except those whose lowercase name is excluded or contains an excluded substring."""
    names = [name for name, dtype in df.dtypes if dtype == "string"]
    names = [name for name in names if name.strip().lower() not in exclude_names]
    return [
        name
        for name in names
        if not any(substring in name.lower() for substring in exclude_substrings)
    ]


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    null_label: str | None = None,
    by_column: bool = False,
) -> DataFrame:
    """Count each column's values as strings. Nulls are counted too, under ``null_label`` if given.

    With ``by_column``, each column is scanned separately, so a task holds the distinct values of only one column.
    This adds no I/O for a Parquet table, but any other input would be recomputed once per column.
    """
    if not columns:
        return create_literal_df(
            df.sparkSession, [], "columna string, category string, row_count bigint"
        )
    strings_df = df.select(
        *[column(name).cast("string").alias(name) for name in columns]
    )
    scans = (
        [strings_df.select(column(name)) for name in columns]
        if by_column
        else [strings_df]
    )
    unpivoted_df = union_all(
        scan.unpivot([], None, "columna", "category") for scan in scans
    )
    unpivoted_df = (
        unpivoted_df
        if null_label is None
        else unpivoted_df.fillna({"category": null_label})
    )
    return unpivoted_df.groupBy("columna", "category").agg(
        F.count("*").alias("row_count")
    )


def label_nulls(counts_df: DataFrame) -> DataFrame:
    """Replace null with ``MISSING_LABEL`` in value counts. Only those two categories are re-aggregated."""
    is_missing = F.coalesce("category", F.lit(MISSING_LABEL)) == MISSING_LABEL
    agg_exprs = F.lit(MISSING_LABEL).alias("category"), F.sum("row_count").alias(
        "row_count"
    )
    missing_df = counts_df.filter(is_missing).groupBy("columna").agg(*agg_exprs)
    return missing_df.union(counts_df.filter(~is_missing).select(*missing_df.columns))


def _pad_column_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter the counts to ``columns`` and add a zero-count null row for each, so they appear even for an empty table."""
    padding_df = create_literal_df(
        counts_df.sparkSession,
        [(name, None, 0) for name in columns],
        counts_df.schema.toNullable(),
    )
    return counts_df.filter(F.col("columna").isin(list(columns))).unionByName(
        padding_df
    )


def summarize_columns(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's inferred type, non-null, null and distinct counts, and most frequent value.

    ``validez_simple`` is false for a column that contains an infinite value.
    """
    category = F.col("category")
    row_count = F.col("row_count")
    most_frequent = F.min(F.when(category.isNotNull(), frequency_sort_key("category")))
    summary_df = (
        _pad_column_counts(counts_df, columns)
        .groupBy("columna")
        .agg(
            inferred_type(category).alias("tipo"),
            F.sum(row_count).alias("n"),
            F.sum(F.when(category.isNull(), row_count)).alias("nulos"),
            F.count(category).alias("unicos"),
            most_frequent["category"].alias("top_value"),
            F.max(F.when(category.isNotNull(), row_count)).alias("top_count"),
            (F.count_if(matches_regex(category, INFINITY_PATTERN)) == 0).alias(
                "validez_simple"
            ),
        )
    )
    return summary_df.withColumns(
        {
            "non_null": F.col("n") - F.col("nulos"),
            "porcentaje": share("nulos", "n", per=100),
            "pct_nulos": rounded_percentage("nulos", "n"),
            "es_numerica": F.col("tipo") != "string",
        }
    )


def get_top_values(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return each column's most frequent values with their ``ranking``. Each task shuffles only its local top N."""
    window = Window.partitionBy("columna").orderBy(F.desc("row_count"), "category")
    ranked_df = counts_df.select(
        "columna", F.row_number().over(window).alias("ranking"), "category", "row_count"
    )
    return ranked_df.filter(F.col("ranking") <= limit)


def build_bar_chart_data(counts_df: DataFrame, max_bars: int = 10) -> DataFrame:
    """Return at most ``max_bars`` values per column; if there are more, the last bar sums the remainder."""
    counts_df = checkpoint_df(counts_df)
    totals_df = counts_df.groupBy("columna").agg(
        F.sum("row_count").alias("total"), F.count("*").alias("values")
    )
    top_df = get_top_values(counts_df, max_bars).join(totals_df, "columna")
    is_other = (F.col("ranking") == max_bars) & (F.col("values") > max_bars)
    remaining_count = F.col("total") - F.sum("row_count").over(
        Window.partitionBy("columna")
    )
    return top_df.select(
        "columna",
        "ranking",
        F.when(is_other, OTHER_LABEL).otherwise(F.col("category")).alias("category"),
        (F.col("row_count") + F.when(is_other, remaining_count).otherwise(0)).alias(
            "row_count"
        ),
    )


def compute_entropy(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's number of ``categories`` and their Shannon ``entropy`` in bits."""
    row_count = F.col("row_count")
    num_categories = F.count_if(F.col("row_count") > 0)
    raw_entropy = F.log2(F.sum(row_count)) - F.try_divide(
        F.sum(row_count * F.log2(row_count)), F.sum(row_count)
    )
    entropy = F.when(
        num_categories > 1, F.least(raw_entropy, F.log2(num_categories))
    ).otherwise(0.0)
    grouped = _pad_column_counts(counts_df, columns).groupBy("columna")
    return grouped.agg(num_categories.alias("categories"), entropy.alias("entropy"))


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Only these reach the unpartitioned window."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def rank_informative_columns(
    entropy_df: DataFrame, limit: int = 4, max_categories: int = 15
) -> DataFrame:
    """Rank columns for charting: low-cardinality ones by descending entropy, then the rest by ascending cardinality."""
    tier = F.when(F.col("categories") <= max_categories, 1).otherwise(2)
    candidates_df = entropy_df.filter("categories >= 2").select(
        "columna", tier.alias("tier"), "categories", "entropy"
    )
    # Round so that floating-point summation order cannot break ties between equal distributions.
    rounded_entropy = F.when(F.col("tier") == 1, F.round("entropy", 12))
    return get_top_rows(
        candidates_df, ["tier", rounded_entropy.desc(), "categories", "columna"], limit
    )


def compute_category_shares(counts_df: DataFrame, max_categories: int = 6) -> DataFrame:
    """Return the value counts of low-cardinality columns, with each category's ``percentage``."""
    top_df = get_top_values(counts_df, max_categories + 1)
    window = Window.partitionBy("columna")
    metrics = {
        "categories": F.count("*").over(window),
        "percentage": 100.0 * F.col("row_count") / F.sum("row_count").over(window),
    }
    return (
        top_df.withColumns(metrics)
        .filter(F.col("categories") <= max_categories)
        .drop("ranking", "categories")
    )


def compute_numeric_distribution(
    counts_df: DataFrame, parser: NumberParser
) -> DataFrame:
    """Return each column's distribution of the numbers that ``parser`` extracts from its strings."""
    keys = counts_df.drop("category", "row_count").columns
    parsed_df = prevent_filter_pushdown(
        counts_df.withColumn("number", parser("category")), ["number"]
    )
    return compute_distribution(parsed_df, keys, "number", "row_count")


def detect_numeric_columns(
    counts_df: DataFrame, parser: NumberParser = loose_number, min_ratio: float = 0.7
) -> DataFrame:
    """Return the fraction of each column's non-null values that parse as numbers, omitting all-null columns.

    ``converted`` is true when that fraction is at least ``min_ratio``.
    """
    parseable_count = F.sum(
        F.when(parser("category").isNotNull(), F.col("row_count")).otherwise(0)
    )
    grouped = counts_df.dropna(subset=["category"]).groupBy(
        *counts_df.drop("category", "row_count").columns
    )
    ratios_df = grouped.agg(
        (parseable_count / F.sum("row_count")).alias("ratio_parseable")
    )
    return ratios_df.withColumn("converted", F.col("ratio_parseable") >= min_ratio)


def compute_converted_distribution(
    counts_df: DataFrame, detection_df: DataFrame, parser: NumberParser = loose_number
) -> DataFrame:
    """Return the distribution of each column that ``detect_numeric_columns`` flagged as numeric."""
    converted_df = detection_df.filter("converted").drop("ratio_parseable", "converted")
    return compute_numeric_distribution(
        join_lookup(counts_df, converted_df, converted_df.columns, "left_semi"), parser
    )


def convert_numeric_columns(
    df: DataFrame, detection_df: DataFrame, parser: NumberParser = loose_number
) -> tuple[DataFrame, list[str]]:
    """Parse the columns flagged as numeric. Return the converted DataFrame and the names of those columns."""
    detected_cols = {
        row["columna"]
        for row in detection_df.filter("converted").select("columna").collect()
    }
    numeric_cols = [name for name in df.columns if name in detected_cols]
    return map_columns(df, numeric_cols, parser), numeric_cols


def cast_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns that contain only integers, or only decimal numbers, to their inferred type."""
    types = dict(
        zip(columns, compute_scalar(df, F.array(*map(inferred_type, columns))))
    )
    numeric_cols = [name for name in columns if types[name] != "string"]
    return map_columns(
        df, numeric_cols, lambda name: F.trim(column(name)).cast(types[name])
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``_copies``. Only duplicate candidates are grouped on all columns."""
    unique_df, candidates_df = split_duplicate_candidates(df, df.columns)
    counts_df = candidates_df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return counts_df.union(unique_df.select("*", F.lit(1)))


def shape(
    df: DataFrame, types: Sequence[str] = ("string", "double", "date")
) -> DataFrame:
    """Return a single row with the row count, column count, column count per type and duplicate row count."""
    dtypes = [dtype for _, dtype in df.dtypes]
    row_count = F.coalesce(F.sum("_copies"), F.lit(0))
    return count_row_occurrences(df).agg(
        row_count.alias("row_count"),
        F.lit(len(dtypes)).alias("column_count"),
        *[F.lit(dtypes.count(dtype)).alias(f"{dtype}_columns") for dtype in types],
        (row_count - F.count("*")).alias("duplicate_rows"),
    )


def summarize_null_patterns(df: DataFrame) -> DataFrame:
    """Return each observed combination of null columns, with its row count and share of the table."""
    names = sorted(df.columns)
    patterns_df = df.groupBy(
        *[column(name).isNull().alias(name) for name in names]
    ).agg(F.count("*").alias("_rows"))
    patterns_df = checkpoint_df(patterns_df)
    null_cols = F.array_compact(
        F.array(*[F.when(column(name), name) for name in names])
    )
    return patterns_df.select(
        F.array_join(null_cols, ",").alias("missing_columns"),
        F.size(null_cols).alias("missing_count"),
        F.col("_rows").alias("row_count"),
        share("_rows", F.lit(compute_scalar(patterns_df, F.sum("_rows")) or 0)).alias(
            "share"
        ),
    )


def preview_rows(
    df: DataFrame,
    order_col: str,
    head_size: int = 3,
    sample_size: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return the first rows by a unique ``order_col``, plus a random sample that is independent of partitioning."""
    sample_df = df.orderBy(F.xxhash64(F.lit(seed), order_col), order_col).limit(
        sample_size
    )
    head_df = get_top_rows(df, [order_col], head_size, "row_no").select(
        F.lit("first").alias("kind"), "*"
    )
    return head_df.union(
        get_top_rows(sample_df, [order_col], sample_size, "row_no").select(
            F.lit("random"), "*"
        )
    )
