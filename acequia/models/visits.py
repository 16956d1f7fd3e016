"""Multivariate anomaly detection for visits whose readings are individually plausible but jointly unlikely.

Each reading is converted to a normal score by its rank within its parameter, and the correlations between those
scores model the dependence between parameters (a Gaussian copula). A visit's ``score`` is the log-likelihood
ratio of its readings under independence versus under the copula. It is negative for a typical visit, and high
for an inconsistent one, such as very hard water with low conductivity.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.operators.correlation import correlate_series
from acequia.operators.dedupe import aggregate_by
from acequia.operators.quantiles import compute_distribution
from acequia.operators.skew import join_lookup, key_hash, add_running_totals
from acequia.plans import samples
from acequia.runtime import checkpoint_df
from acequia.schemas import GEO_COLUMNS

VISIT_KEYS = [*GEO_COLUMNS, "fecha_muestra", "nombre_punto"]

# Shrink correlations toward zero, as if this many additional visits had shown no correlation.
PRIOR_VISITS = 30
MIN_EIGENVALUE = 0.05

# Flag a visit for review when its readings are over 1,000 times less likely than under independence.
REVIEW_THRESHOLD = float(np.log(1000))

# A reading beyond this absolute normal score (the outer 0.5% of its parameter) is a univariate outlier.
EXTREME_Z_THRESHOLD = 2.8


def add_normal_scores(readings_df: DataFrame) -> DataFrame:
    """Add ``z``, the standard normal quantile of each reading's mid-rank within its parameter."""
    cumulative_df = add_running_totals(
        compute_distribution(readings_df, ["parametro"], "valor"),
        ["parametro"],
        "value",
        ["weight"],
    )
    mid_rank = (F.col("weight_before") + F.col("weight") / 2) / F.col("weight_total")
    # Tukey's lambda approximation of the normal quantile function.
    z = 4.91 * (F.pow(mid_rank, 0.14) - F.pow(1 - mid_rank, 0.14))
    scores_df = cumulative_df.select(
        "parametro", F.col("value").alias("valor"), z.alias("z")
    )
    return join_lookup(readings_df, scores_df, ["parametro", "valor"])


def _compute_panel_correlations(
    scored_df: DataFrame, panels_df: DataFrame
) -> DataFrame:
    """Return the upper triangle of ``correlations`` for each ``panel`` (a visit's sorted parameter list).

    Most visits use one of a few standard panels, and only parameter pairs that occur in a visit are evaluated.
    """
    pair_correlations_df = correlate_series(
        scored_df.withColumn("visit", key_hash(VISIT_KEYS)), ["visit"], "parametro", "z"
    )
    shrunk_correlation = F.round(
        F.col("correlation") * F.col("n") / (F.col("n") + PRIOR_VISITS), 6
    ).alias("correlation")
    panel_params_df = panels_df.select(
        "panel", "names", F.posexplode("names").alias("place", "a")
    )
    paired_param = F.explode(
        F.slice("names", F.col("place") + 2, F.size("names"))
    ).alias("b")
    panel_pairs_df = join_lookup(
        panel_params_df.select("panel", "a", paired_param),
        pair_correlations_df.select("a", "b", shrunk_correlation),
        ["a", "b"],
    ).fillna(0.0)
    sorted_pairs = F.sort_array(F.collect_list(F.struct("a", "b", "correlation")))
    return panel_pairs_df.groupBy("panel").agg(
        sorted_pairs["correlation"].alias("correlations")
    )


def _build_correlation_matrices(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    """Build positive definite correlation matrices, clipping eigenvalues because each pair is estimated on different visits."""
    unique_triangles, inverse_indices = np.unique(
        upper_triangles, axis=0, return_inverse=True
    )
    matrices = np.tile(np.eye(size), (len(unique_triangles), 1, 1))
    matrices[:, *np.triu_indices(size, 1)] = unique_triangles
    eigenvalues, eigenvectors = np.linalg.eigh(matrices, "U")
    matrices = (
        eigenvectors * np.maximum(eigenvalues, MIN_EIGENVALUE)[:, None, :]
    ) @ eigenvectors.mT
    scale = np.sqrt(np.einsum("vii->vi", matrices))
    return (matrices / scale[:, :, None] / scale[:, None, :])[inverse_indices.ravel()]


def _compute_anomaly_scores(correlations: pd.Series, scores: pd.Series) -> pd.DataFrame:
    """Score a batch of visits, vectorizing over visits with the same number of readings."""
    result = pd.DataFrame(
        {"score": 0.0, "suspect": -1, "suspect_z": np.nan}, index=scores.index
    )
    sizes = scores.map(len)
    for size in set(sizes) - {0, 1}:
        mask = sizes == size
        z = np.stack(scores[mask].to_numpy())
        corr_matrices = _build_correlation_matrices(
            np.stack(correlations[mask].to_numpy()), size
        )
        precision = np.linalg.inv(corr_matrices)
        weighted_z = np.einsum("vij,vj->vi", precision, z)
        residuals = weighted_z / np.sqrt(np.einsum("vii->vi", precision))
        max_residual_index = np.abs(residuals).argmax(axis=1)
        result.loc[mask, "score"] = (
            (z * (weighted_z - z)).sum(axis=1) + np.linalg.slogdet(corr_matrices)[1]
        ) / 2
        result.loc[mask, "suspect"] = max_residual_index
        result.loc[mask, "suspect_z"] = residuals[np.arange(len(z)), max_residual_index]
    return result


def score_visits(readings_df: DataFrame) -> DataFrame:
    """Return the ``readings`` count, anomaly ``score`` and ``review`` flag for each visit with a reading.

    ``suspect`` is the parameter least well predicted by the visit's other readings, and ``suspect_z`` is its
    signed residual in standard deviations. If ``extreme_readings`` is 0, a univariate outlier check would
    not have flagged the visit.
    """
    scored_df = checkpoint_df(
        add_normal_scores(
            checkpoint_df(
                readings_df.select(*VISIT_KEYS, "parametro", "valor").dropna(
                    subset=["valor"]
                )
            )
        )
    )
    sorted_readings = F.sort_array(F.collect_list(F.struct("parametro", "z")))
    count_exprs = F.count("*").alias("readings"), F.count_if(
        F.abs("z") > EXTREME_Z_THRESHOLD
    ).alias("extreme_readings")
    visits_df = aggregate_by(
        scored_df,
        VISIT_KEYS,
        *count_exprs,
        sorted_readings["parametro"].alias("names"),
        sorted_readings["z"].alias("scores"),
    )
    visits_df = checkpoint_df(visits_df.withColumn("panel", F.md5(F.to_json("names"))))
    panels_df = visits_df.select("panel", "names").distinct()
    visits_df = join_lookup(
        visits_df, _compute_panel_correlations(scored_df, panels_df), ["panel"]
    )

    anomaly_score_udf = F.pandas_udf(
        _compute_anomaly_scores, "score double, suspect int, suspect_z double"
    )
    return visits_df.withColumn(
        "verdict", anomaly_score_udf("correlations", "scores")
    ).select(
        *VISIT_KEYS,
        "readings",
        "extreme_readings",
        F.round("verdict.score", 4).alias("score"),
        F.get("names", "verdict.suspect").alias("suspect"),
        F.round("verdict.suspect_z", 4).alias("suspect_z"),
        (F.col("verdict.score") > REVIEW_THRESHOLD).alias("review"),
    )


def score_unusual_visits(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Score each sampling visit on its measured readings and flag anomalies for laboratory review."""
    return score_visits(
        samples.deduplicate_samples(
            *samples.read_inputs(spark, data_dir), as_of, carry=["valor"]
        )
    )
