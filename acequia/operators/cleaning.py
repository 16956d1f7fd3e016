"""Row-level cleaning: projections and filters that need no shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acequia.functions.ranges import RangeRule
from acequia.functions.text import all_of, any_of, column, normalize_header_name
from acequia.operators.skew import join_lookup


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns to lowercase ASCII. Raise ``ValueError`` if the normalized names collide."""
    names = [normalize_header_name(name) for name in df.columns]
    if duplicate_names := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"Several columns would be named {', '.join(duplicate_names)}")
    return df.toDF(*names)


def add_missing_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Add any schema columns missing from the DataFrame as typed nulls."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing_fields = [field for field in fields if field.name not in df.columns]
    return df.select(
        "*",
        *[
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ],
    )


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each listed column with the result of calling ``transform`` on its name."""
    return df.withColumns({name: transform(name) for name in columns})


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on these columns so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions. That is wasteful for
    parsed columns, which a scan cannot filter on anyway. A filter cannot be pushed below a generator.
    """
    other_cols = [column(name) for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *map(column, df.columns)
    )


def require_parsed(parsed: Column, is_required: Column, raw_col: str) -> Column:
    """Return the parsed value, failing the job with the raw text if a required value is null."""
    message = F.concat(F.lit(f"Unreadable {raw_col}: "), column(raw_col))
    return F.coalesce(parsed, F.when(is_required, F.raise_error(message)))


def drop_blank_rows(
    df: DataFrame, columns: Sequence[str], trim: bool = False
) -> DataFrame:
    """Drop rows where any listed column is null or empty. With ``trim``, space-only strings count as empty."""
    return df.filter(
        all_of((F.trim(name) if trim else column(name)) != "" for name in columns)
    )


def filter_domain(
    df: DataFrame, col_name: str, allowed: DataFrame | Sequence[str]
) -> DataFrame:
    """Keep rows whose value is in ``allowed``, either a list or a lookup table with the same column."""
    if isinstance(allowed, DataFrame):
        return join_lookup(df, allowed.select(col_name), [col_name], "left_semi")
    return df.filter(column(col_name).isin(list(allowed)))


def filter_date_range(
    df: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows dated between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(column(date_col).between(start_date, end_date))


def nullify_out_of_bounds_coordinates(
    df: DataFrame, bounding_box: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Set each coordinate outside the bounding box to null."""
    return map_columns(
        df,
        bounding_box,
        lambda name: F.when(column(name).between(*bounding_box[name]), column(name)),
    )


def propagate_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set all listed columns to null in rows where any of them is null."""
    all_non_null = all_of(column(name).isNotNull() for name in columns)
    return map_columns(df, columns, lambda name: F.when(all_non_null, column(name)))


def nullify_implausible_readings(
    df: DataFrame, parameter_col: str, value_col: str, rules: Iterable[RangeRule]
) -> DataFrame:
    """Set readings that violate a range rule to null. The rows are kept and flagged in ``implausible``."""
    violates_rule = F.coalesce(
        any_of(rule.broken(parameter_col, value_col) for rule in rules), F.lit(False)
    )
    return df.withColumn("implausible", violates_rule).withColumn(
        value_col, F.when(~F.col("implausible"), F.col(value_col))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_sources(sources: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(source_col), "*") for label, df in sources.items()
    )
