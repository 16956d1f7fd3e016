import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from acequia.operators import correlation, outliers, profiling, quantiles
from acequia.operators.aggregates import median_and_mode, rank_by_frequency
from acequia.plans import parameters
from acequia.runtime import create_literal_df
from tests import brute_force
from tests.support import assert_rows_equal, load

RNG = random.Random(7)
GROUPS = {
    "hot": [round(RNG.lognormvariate(0, 1), 2) for _ in range(400)],
    "even": [1.0, 2.0, 3.0, 4.0],
    "single": [-5.0],
    "constant": [0.1] * 7,
    "offset": [1e9 + step / 8 for step in range(9)],
    "on the limit": [0.1] * 9 + [1.1],
}


def build_distribution(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return quantiles.compute_distribution(
        create_literal_df(spark, rows, "name string, x double"), ["name"], "x"
    )


def test_describe_distribution_matches_numpy(spark, either_size):
    expected = [
        (name, len(x), np.mean(x), np.std(x, ddof=1) if len(x) > 1 else None, np.std(x))
        + tuple(np.percentile(x, [0, 25, 50, 75, 100]))
        for name, x in GROUPS.items()
    ]
    assert_rows_equal(
        quantiles.describe_distribution(build_distribution(spark, GROUPS), ["name"]),
        expected,
    )


def test_lower_medians_match_median_low(spark, either_size):
    expected = [(name, len(x), statistics.median_low(x)) for name, x in GROUPS.items()]
    assert_rows_equal(
        quantiles.compute_lower_medians(build_distribution(spark, GROUPS), ["name"]),
        expected,
    )


def test_median_and_mode_with_skewed_keys(spark, either_size):
    rng = random.Random(3)
    keys = [0] * 200 + [None] * 3 + [rng.randrange(1, 90) for _ in range(200)]
    rows = [
        (
            key,
            rng.choice([None, 1.0, 2.0, rng.random()]),
            rng.choice([None, "", "a", "B"]),
        )
        for key in keys
    ]
    expected = []
    for key, group_rows in brute_force.group_by(rows, lambda row: row[0]).items():
        values = [x for _, x, _ in group_rows if x is not None]
        label_counts = Counter(label for *_, label in group_rows if label)
        mode = min(
            label_counts, key=lambda label: (-label_counts[label], label), default=None
        )
        expected.append(
            (
                key,
                len(group_rows),
                statistics.median_low(values) if values else None,
                mode,
            )
        )
    df = create_literal_df(spark, rows, "key int, x double, label string")
    assert_rows_equal(median_and_mode(df, ["key"], "x", "label"), expected)


def test_frequency_ranks_break_ties_by_code_point(spark, either_size):
    df = create_literal_df(
        spark,
        [(1, label) for label in [*"aaBBcdefg", "é", "", None]],
        "key int, label string",
    )
    ranked_df = rank_by_frequency(df, ["key"], "label").select("ranking", "label")
    assert_rows_equal(ranked_df, enumerate("Bacdefgé", 1))


def test_outlier_summary_uses_iqr_fences_and_z_scores(spark):
    groups = {
        "tail": [1.0, 2.0, 3.0, 4.0, 100.0],
        "constant": [0.1] * 7,
        "limit": GROUPS["on the limit"],
    }
    summary_df = outliers.summarize_outliers(
        build_distribution(spark, groups), ["name"]
    )
    assert_rows_equal(
        summary_df.select(
            "name",
            "umbral_bajo",
            "umbral_alto",
            "whisker_high",
            "outliers_iqr",
            "outliers_z",
        ),
        [
            ("tail", -1.0, 7.0, 4.0, 1, 0),
            ("constant", 0.1, 0.1, 0.1, 0, 0),
            ("limit", 0.1, 0.1, 0.1, 1, 0),
        ],
    )


def test_histogram_includes_upper_edge_and_centers_constant_values(spark):
    histogram_df = outliers.compute_histogram(
        build_distribution(spark, {"a": [0.0, 2.0, 3.0], "b": [7.0]}), ["name"], bins=3
    )
    assert_rows_equal(
        histogram_df.select("name", "bin", "row_count"),
        [("a", 1, 1), ("a", 2, 0), ("a", 3, 2), ("b", 1, 0), ("b", 2, 1), ("b", 3, 0)],
    )


def test_sigma_clip_matches_brute_force(spark, either_size):
    expected = [
        (name, *brute_force.compute_clipped_stats(x)) for name, x in GROUPS.items()
    ]
    assert expected[0][3] > 3
    assert_rows_equal(
        outliers.sigma_clip(build_distribution(spark, GROUPS), ["name"]), expected
    )


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_parameter_usual_ranges_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = (
        load(folder, "fact_calidad_stage")
        .select(["parametro", "valor"])
        .drop_null()
        .to_pylist()
    )
    groups = brute_force.group_by(
        (row for row in rows if math.isfinite(row["valor"])),
        lambda row: row["parametro"],
    )
    expected = [
        (name, *brute_force.compute_clipped_stats([row["valor"] for row in group]))
        for name, group in groups.items()
    ]
    assert_rows_equal(parameters.parameter_usual_ranges(spark, folder), expected)


def test_series_correlation_merges_matrices_without_losing_precision(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "MATRIX_ROWS", 7)
    rng = random.Random(5)
    noise = [rng.randrange(1000) / 8 for _ in range(100)]
    series = {
        "b": [1e6 + x for x in noise],
        "a": [x + rng.randrange(50) for x in noise[:60]],
        "flat": [0.1] * 100,
    }
    rows = [
        (day, name, x)
        for name, values in series.items()
        for day, x in enumerate(values)
    ]
    df = create_literal_df(spark, rows, "day int, name string, x double")
    assert_rows_equal(
        correlation.correlate_series(df, ["day"], "name", "x"),
        [
            ("a", "b", 60, statistics.correlation(series["a"], noise[:60])),
            ("a", "flat", 60, None),
            ("b", "flat", 100, None),
        ],
    )


def test_column_correlation_drops_nulls_pairwise(spark):
    rows = [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, None), (None, 9.0, 5.0)]
    matrix_df = correlation.correlate_columns(
        create_literal_df(spark, rows, "a double, b double, c double"), "abc"
    )
    assert_rows_equal(
        matrix_df.filter("column_a = 'a'"),
        [("a", "a", 3, 1.0), ("a", "b", 3, -1.0), ("a", "c", 2, None)],
    )


def test_entropy_counts_null_as_a_distinct_value(spark):
    df = create_literal_df(
        spark,
        [("a", "x"), ("a", "x"), ("b", "x"), (None, "x")],
        "`a.b` string, same string",
    )
    entropy_df = profiling.compute_entropy(
        profiling.value_counts(df, df.columns, "NULO"), df.columns
    )
    assert_rows_equal(entropy_df, [("a.b", 3, 1.5), ("same", 1, 0.0)])


def test_bar_chart_adds_other_bucket_only_above_category_limit(spark):
    df = create_literal_df(
        spark, [(n % 10, n) for n in range(11)], "ten int, eleven int"
    )
    last_bars_df = profiling.build_bar_chart_data(
        profiling.value_counts(df, df.columns)
    ).filter("ranking >= 10")
    assert_rows_equal(last_bars_df, [("ten", 10, "9", 1), ("eleven", 10, "OTROS", 2)])
