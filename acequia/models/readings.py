"""Estimate a reading from its location, sampling point, season and the other readings from the same visit.

The model is additive on a robust logarithmic scale. Every term is computed as an aggregate, so it can have
coefficients for every sampling point without collecting any of them to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.text import column
from acequia.models.training import ROWS_PER_TASK, report_metrics
from acequia.operators.quantiles import (
    describe_distribution,
    compute_distribution,
    compute_group_median,
)
from acequia.operators.skew import join_lookup, key_hash, split_crowded
from acequia.plans import samples
from acequia.runtime import materialize, get_shuffle_partitions, checkpoint_df
from acequia.schemas import GEO_COLUMNS

# Prior weight per nested location level: the number of readings at which a location's mean and its parent's weigh equally.
LOCATION_PRIOR_WEIGHTS = {"departamento": 10, "municipio": 1, "point": 4}

# Measured at most visits. Turbidity rises with runoff and pollution, conductivity with dissolved minerals.
INDICATOR_PARAMETERS = ("TURBIDEZ", "CONDUCTIVIDAD")

PRIOR_READINGS = 20
MAX_SCORE = 3.0

# A function that adds group-level aggregates to every row.
GroupAggregator = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


def _quantize(term: Column | str) -> Column:
    """Round to the nearest multiple of 2^-12, so that floating-point sums are exact and order-independent."""
    return F.rint(column(term) * 4096) / 4096


def _exact_sum(term: Column | str) -> Column:
    return F.coalesce(F.sum(_quantize(term)), F.lit(0.0))


def _log_transform(value: str) -> Column:
    """Apply asinh, which is log-like above a tenth of the parameter's median but defined for zero and negatives."""
    return F.asinh(F.col(value) / F.col("unit"))


def _compute_parameter_scales(rows: DataFrame) -> DataFrame:
    stats_df = describe_distribution(
        compute_distribution(rows, ["parametro"], "known"), ["parametro"]
    )
    unit = F.coalesce(F.nullif(F.abs("median") / 10, F.lit(0.0)), F.lit(1.0))
    iqr = F.coalesce(
        F.nullif(_log_transform("q3") - _log_transform("q1"), F.lit(0.0)), F.lit(1.0)
    )
    return stats_df.withColumn("unit", unit).select(
        "parametro",
        "minimum",
        "maximum",
        "unit",
        _log_transform("median").alias("centre"),
        iqr.alias("spread"),
    )


def _aggregate_with_window(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
    )


def _aggregate_with_join(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return join_lookup(
        rows,
        rows.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        keys,
    )


def _standardize_readings(rows: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Add a ``score`` for each known reading, standardized per parameter and clipped to +/- ``MAX_SCORE``."""
    score = (_log_transform("known") - F.col("centre")) / F.col("spread")
    clipped_score = F.when(
        F.isnotnull("known"),
        F.greatest(F.least(score, F.lit(MAX_SCORE)), F.lit(-MAX_SCORE)),
    )
    return join_lookup(rows, scales_df, ["parametro"]).select(
        *rows.columns, clipped_score.alias("score")
    )


def _score_aggregates() -> dict[str, Column]:
    return {"total": F.sum(_quantize("score")), "n": F.count("score")}


def _shrink_toward_parent(parent: Column, place: str) -> Column:
    """Return a location's mean score, computed from ``_score_aggregates`` and shrunk toward the ``parent`` mean."""
    return (
        F.coalesce("total", F.lit(0.0)) + LOCATION_PRIOR_WEIGHTS[place] * parent
    ) / (F.col("n") + LOCATION_PRIOR_WEIGHTS[place])


def _add_local_effects(rows: DataFrame, aggregator: GroupAggregator) -> DataFrame:
    """Refine the department ``level`` by municipality and point, then add the row and same-visit indicator residuals."""
    rows = rows.withColumn("point", key_hash([*GEO_COLUMNS, "nombre_punto"]))
    for place, keys in {
        "municipio": [*GEO_COLUMNS, "parametro"],
        "point": [*GEO_COLUMNS, "parametro", "point"],
    }.items():
        with_totals_df = aggregator(rows, keys, _score_aggregates())
        rows = with_totals_df.withColumn(
            "level", _shrink_toward_parent(F.col("level"), place)
        ).drop("total", "n")
    rows = rows.withColumn("residual", F.col("score") - F.col("level"))
    indicator_residuals = {
        name: F.max(F.when(F.col("parametro") == name, F.col("residual")))
        for name in INDICATOR_PARAMETERS
    }
    # Mask the row's own parameter to avoid target leakage.
    masked_indicators = {
        name: F.when(F.col("parametro") != name, F.col(name))
        for name in INDICATOR_PARAMETERS
    }
    with_indicators_df = aggregator(
        rows, ["point", "fecha_muestra", *GEO_COLUMNS], indicator_residuals
    )
    return (
        with_indicators_df.withColumns(masked_indicators)
        .fillna(0.0, list(INDICATOR_PARAMETERS))
        .drop("known", "score", "point")
    )


def _add_location_and_visit_effects(rows: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Add each point's mean score, shrunk toward its municipality and department means, and the residuals.

    Points and visits are nested within a municipality, so one shuffle serves all the windows. Skewed municipalities
    that are too large for one task use an aggregation and a join instead.
    """
    keys = ["parametro", "departamento"]
    agg_exprs = [expr.alias(name) for name, expr in _score_aggregates().items()]
    department_totals_df = (
        _standardize_readings(rows, scales_df).groupBy(*keys).agg(*agg_exprs)
    )
    department_means_df = checkpoint_df(
        department_totals_df.select(
            *keys, _shrink_toward_parent(F.lit(0.0), "departamento").alias("level")
        )
    )

    def add_effects(df: DataFrame, aggregator: GroupAggregator) -> DataFrame:
        return _add_local_effects(
            join_lookup(
                _standardize_readings(df, scales_df), department_means_df, keys
            ),
            aggregator,
        )

    non_skewed_df, skewed_df = split_crowded(rows, GEO_COLUMNS)
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), rows.count() // ROWS_PER_TASK
    )
    windowed_df = add_effects(
        non_skewed_df.repartition(num_partitions, *GEO_COLUMNS), _aggregate_with_window
    )
    return (
        windowed_df
        if skewed_df is None
        else windowed_df.unionByName(add_effects(skewed_df, _aggregate_with_join))
    )


def _fit_visit_effects(rows: DataFrame) -> DataFrame:
    """Fit each parameter's monthly mean residual (``season``) and its year-round slope on each indicator's residual."""
    residual = F.col("residual")
    agg_exprs = [
        (_exact_sum(residual) / (F.count(residual) + PRIOR_READINGS)).alias("season")
    ]
    for name in INDICATOR_PARAMETERS:
        predictor = F.when(residual.isNotNull(), F.col(name))
        agg_exprs += [
            _exact_sum(predictor * residual).alias(f"{name}_xy"),
            _exact_sum(predictor * predictor).alias(f"{name}_xx"),
        ]
    parameter_window = Window.partitionBy("parametro")
    slopes = {
        f"{name}_slope": F.sum(f"{name}_xy").over(parameter_window)
        / (F.sum(f"{name}_xx").over(parameter_window) + PRIOR_READINGS)
        for name in INDICATOR_PARAMETERS
    }
    monthly_df = rows.groupBy("parametro", "month").agg(*agg_exprs)
    return monthly_df.withColumns(slopes).select(
        "parametro", "month", "season", *slopes
    )


def estimate_readings(samples_df: DataFrame) -> DataFrame:
    """Add an ``estimate`` of each sample's reading, using a model trained on the rows that are not ``held_out``.

    The estimate is clipped to the parameter's training range, and is null only if the parameter has no training values.
    """
    rows = materialize(samples_df, "readings", bulky=True).withColumn(
        "known", F.when(~F.col("held_out"), F.col("valor"))
    )
    scales_df = checkpoint_df(_compute_parameter_scales(rows))
    rows = materialize(
        _add_location_and_visit_effects(rows, scales_df), "terms", bulky=True
    ).withColumn("month", F.month("fecha_muestra"))
    rows = join_lookup(
        join_lookup(rows, _fit_visit_effects(rows), ["parametro", "month"]),
        scales_df,
        ["parametro"],
    )

    fitted_score = (
        F.col("level")
        + F.col("season")
        + sum(F.col(name) * F.col(f"{name}_slope") for name in INDICATOR_PARAMETERS)
    )
    estimate = F.col("unit") * F.sinh(F.col("centre") + F.col("spread") * fitted_score)
    return rows.select(
        *samples_df.columns,
        F.greatest(F.least(estimate, "maximum"), "minimum").alias("estimate"),
    )


def compare_with_median_fill(estimates_df: DataFrame) -> DataFrame:
    """Return the median relative error of the model and of department-median imputation on held-out readings."""
    group_keys = samples.MEDIAN_IMPUTATION_LEVELS[0]
    medians_df = compute_group_median(
        estimates_df.filter("not held_out"), group_keys, "valor"
    )
    holdout_df = join_lookup(
        estimates_df.filter("held_out and valor != 0"), medians_df, group_keys, "inner"
    )
    predictions_df = holdout_df.select(
        "valor", "estimate", F.col("median").alias("median_fill")
    )
    errors_df = predictions_df.unpivot("valor", None, "method", "guess").withColumn(
        "error", F.round(F.abs(F.col("guess") / F.col("valor") - 1), 4)
    )
    return compute_group_median(errors_df, ["method"], "error").toDF(
        "method", "row_count", "median_error"
    )


def estimate_missing_values(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = rules.SNAPSHOT_DATE,
    report_dir: str | None = None,
) -> DataFrame:
    """Estimate each deduplicated sample's reading, and evaluate against median imputation on a 10% holdout."""
    samples_df = samples.deduplicate_samples(
        *samples.read_inputs(spark, data_dir), as_of, carry=["valor"]
    )
    estimates_df = estimate_readings(
        samples_df.withColumn("held_out", F.col("seq") % 10 == 0)
    )
    report_metrics(
        "estimate_errors", compare_with_median_fill(estimates_df), report_dir
    )
    return estimates_df.drop(*GEO_COLUMNS, "nombre_punto", "fecha_muestra")
