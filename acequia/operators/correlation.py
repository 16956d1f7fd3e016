"""Pearson correlation over pairwise-complete observations. The result is null if either variable is constant."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import column
from acequia.operators.aggregates import build_aggregate_report
from acequia.operators.skew import join_lookup
from acequia.runtime import checkpoint_df

# Maximum observations per dense matrix, to bound task memory.
MATRIX_ROWS = 2048
MOMENT_COLUMNS = (
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "squares_a",
    "squares_b",
    "products",
)


def _pearson_coefficient(
    products: Column, sum_squares_a: Column, sum_squares_b: Column, both_vary: Column
) -> Column:
    ratio = F.try_divide(products, F.sqrt(sum_squares_a) * F.sqrt(sum_squares_b))
    return F.when(both_vary, F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio))


def correlate_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the correlation matrix of numeric columns as rows of ``column_a``, ``column_b``, ``n`` and ``correlation``."""
    row_specs = []
    for name_a, name_b in combinations_with_replacement(names, 2):
        a, b = column(name_a), column(name_b)
        paired_a = F.when(b.isNotNull(), a)
        paired_b = F.when(a.isNotNull(), b)
        both_vary = (F.min(paired_a) < F.max(paired_a)) & (
            F.min(paired_b) < F.max(paired_b)
        )
        if name_a == name_b:
            correlation = F.when(both_vary, 1.0)
        else:
            correlation = _pearson_coefficient(
                F.regr_sxy(b, a), F.regr_sxx(b, a), F.regr_syy(b, a), both_vary
            )
        for row, col in sorted({(name_a, name_b), (name_b, name_a)}):
            row_specs.append(
                {
                    "column_a": row,
                    "column_b": col,
                    "n": F.count(paired_a),
                    "correlation": correlation,
                }
            )
    return build_aggregate_report(df, row_specs)


def _compute_side_moments(
    values: np.ndarray, mask: np.ndarray, side: str
) -> tuple[dict, np.ndarray]:
    """Return the moments and mean-centred values of one side of a pair, for each column of ``mask``."""
    values = np.broadcast_to(values, mask.shape)
    mean = values.mean(axis=0, where=mask)
    deviations = np.where(mask, values - mean, 0.0)
    moments = {
        f"mean_{side}": mean,
        f"min_{side}": values.min(axis=0, where=mask, initial=np.inf),
        f"max_{side}": values.max(axis=0, where=mask, initial=-np.inf),
        f"squares_{side}": (deviations**2).sum(axis=0),
    }
    return moments, deviations


def _compute_matrix_moments(observations: pa.ListArray) -> Iterator[pa.RecordBatch]:
    entries = observations.flatten()
    encoded_names = entries.field("name").dictionary_encode()
    names, col_indices = np.unique(
        encoded_names.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    matrix = np.full((len(observations), len(names)), np.nan)
    row_indices = np.repeat(np.arange(len(observations)), observations.value_lengths())
    matrix[row_indices, col_indices[encoded_names.indices]] = entries.field("value")

    for index_a, name in enumerate(names):
        submatrix = matrix[~np.isnan(matrix[:, index_a]), index_a:]
        offsets_b = np.flatnonzero(~np.isnan(submatrix).all(axis=0))[1:]
        if len(offsets_b):
            mask = ~np.isnan(submatrix[:, offsets_b])
            moments_a, deviations_a = _compute_side_moments(submatrix[:, :1], mask, "a")
            moments_b, deviations_b = _compute_side_moments(
                submatrix[:, offsets_b], mask, "b"
            )
            moments = (
                moments_a
                | moments_b
                | {"products": (deviations_a * deviations_b).sum(axis=0)}
            )
            pair_columns = {
                "a": [name] * len(offsets_b),
                "b": names[index_a + offsets_b],
                "n": mask.sum(axis=0),
            }
            yield pa.record_batch(
                pair_columns | {moment: moments[moment] for moment in MOMENT_COLUMNS}
            )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MATRIX_ROWS):
            yield from _compute_matrix_moments(batch["cells"].slice(start, MATRIX_ROWS))


def correlate_series(
    df: DataFrame, keys: Sequence[str], name: str, value: str
) -> DataFrame:
    """Correlate named series in long format, returning ``a``, ``b``, ``n`` and ``correlation`` with ``a`` < ``b``.

    Expects one finite value per key and name. To avoid a self-join, each task pivots its observations into
    matrices and emits centred moments per pair of series, which are then merged around the pair's global means.
    """
    entry = F.struct(
        F.col(name).alias("name"), F.col(value).cast("double").alias("value")
    )
    observations_df = (
        df.groupBy(*keys)
        .agg(F.collect_list(entry).alias("cells"))
        .filter(F.size("cells") > 1)
    )
    schema = "a string, b string, n bigint, " + ", ".join(
        f"{moment} double" for moment in MOMENT_COLUMNS
    )
    partials_df = checkpoint_df(
        observations_df.select("cells").mapInArrow(_compute_partial_moments, schema)
    )

    n = F.col("n")
    global_means = [
        (F.sum(n * F.col(f"mean_{side}")) / F.sum(n)).alias(f"overall_{side}")
        for side in "ab"
    ]
    centred_df = join_lookup(
        partials_df,
        partials_df.groupBy("a", "b").agg(*global_means),
        ["a", "b"],
        "inner",
    ).withColumns(
        {
            f"off_{side}": F.col(f"mean_{side}") - F.col(f"overall_{side}")
            for side in "ab"
        }
    )
    delta_a, delta_b = F.col("off_a"), F.col("off_b")
    correlation = _pearson_coefficient(
        F.sum(F.col("products") + n * delta_a * delta_b),
        F.sum(F.col("squares_a") + n * delta_a * delta_a),
        F.sum(F.col("squares_b") + n * delta_b * delta_b),
        (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b")),
    )
    return centred_df.groupBy("a", "b").agg(
        F.sum(n).alias("n"), correlation.alias("correlation")
    )
