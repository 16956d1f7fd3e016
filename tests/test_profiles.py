"""Tests for profiles with no exact SQL equivalent: approximations, random samples and exported reports."""

import math
from collections import Counter

import pytest

from acequia.plans import facts, facts_sql, parameters, profiles, profiles_sql, reports
from tests.odd_rows import FIRST_LOAD
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    connect_duckdb,
    load,
    read_report,
    collect_rows,
    write_tables,
)


@pytest.fixture(params=["large", "odd"])
def folder(request, odd_tables):
    return get_data_dir("sf0.1") if request.param == "large" else odd_tables


def close_to(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.03 * exact)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    unpivot_sql = profiles_sql.unpivot_query(*profiles.STAGED_TABLES)
    exact = connect_duckdb(folder).sql(
        f"SELECT table_name, columna, count(cell), count(DISTINCT cell) FROM ({unpivot_sql}) GROUP BY ALL"
    )
    estimated = sorted(collect_rows(profiles.approx_column_distincts(spark, folder)))
    for estimate, expected in zip(estimated, sorted(exact.fetchall()), strict=True):
        assert estimate[:3] == expected[:3] and close_to(estimate[3], expected[3])


def test_approx_frequent_values_are_within_tolerance(spark, folder):
    table = load(folder, "stg_new").drop_columns("seq")
    exact = Counter(
        (name, "NULO" if v is None else v)
        for name, values in table.to_pydict().items()
        for v in values
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(profiles.approx_frequent_values(spark, folder))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(table)
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert abs(estimate - exact[key]) <= 0.005 * len(table) <= exact[key]


def test_approx_quartiles_are_within_tolerance(spark, folder):
    groups = connect_duckdb(folder).sql(
        """SELECT parametro, departamento, list(valor ORDER BY valor) FROM fact_calidad_stage
        WHERE isfinite(valor) AND parametro || departamento IS NOT NULL GROUP BY ALL"""
    )
    estimated = sorted(
        collect_rows(parameters.approx_parameter_quartiles(spark, folder))
    )
    for estimate, (*key, values) in zip(
        estimated, sorted(groups.fetchall()), strict=True
    ):
        assert estimate[:3] == (*key, len(values))
        for quantile, value in zip((0.25, 0.5, 0.75), estimate[3:]):
            rank = quantile * len(values)
            tolerance = 0.005 * len(values) + 1
            assert (
                value
                in values[
                    max(math.ceil(rank - tolerance) - 1, 0) : math.floor(
                        rank + tolerance
                    )
                ]
            )


def test_provider_counts_merge_sketches_from_previous_loads(
    spark, folder, warehouse, tmp_path
):
    staged_rows = load(folder, "fact_servicio_stage").to_pylist()
    for is_first in (True, False, False):
        rows = [
            row for row in staged_rows if (row["load_date"] == FIRST_LOAD) == is_first
        ]
        batch_dir = write_tables(tmp_path / str(is_first), fact_servicio_stage=rows)
        estimated_df = facts.approx_provider_counts(
            spark, batch_dir, root=warehouse.root
        )
    exact = connect_duckdb(folder).sql(
        f"""SELECT DISTINCT servicio, load_date, count(*) OVER one, count(DISTINCT provider_id) OVER one,
            count(DISTINCT provider_id) OVER (PARTITION BY servicio ORDER BY load_date)
        FROM ({facts_sql.SERVICE_REPORTS}) WINDOW one AS (PARTITION BY servicio, load_date)"""
    )
    for estimate, expected in zip(
        sorted(collect_rows(estimated_df)), sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3] and all(
            map(close_to, estimate[3:], expected[3:])
        )


def test_preview_is_independent_of_row_order(spark, odd_tables, tmp_path):
    rows = load(odd_tables, "stg_api").to_pylist()
    preview = sorted(collect_rows(profiles.sample_rows(spark, odd_tables)))
    assert [row[:2] for row in preview] == [("first", n) for n in (1, 2, 3)] + [
        ("random", n) for n in range(1, 6)
    ]
    assert [row[2] for row in preview[:3]] == sorted(row["seq"] for row in rows)[:3]
    assert [row[2] for row in preview[3:]] == sorted({row[2] for row in preview[3:]})
    assert {row[2:] for row in preview} <= {tuple(row.values()) for row in rows}
    assert_rows_equal(
        profiles.sample_rows(spark, write_tables(tmp_path, stg_api=rows[::-1])), preview
    )


def test_exported_reports_match_returned_metrics(spark, odd_tables, tmp_path):
    metrics_df = reports.profile_api_report(spark, odd_tables, report_dir=tmp_path)
    scorecard = [
        (row["columna"], int(row["nulos"]), int(row["unicos"]))
        for row in read_report(tmp_path / "scorecard")
    ]
    assert scorecard == sorted(
        collect_rows(metrics_df.select("columna", "nulos", "unicos")),
        key=lambda r: (-r[1], r[0]),
    )
    exported = [row.values() for row in read_report(tmp_path / "top_values")]
    assert_rows_equal(
        exported,
        [
            map(str, row)
            for row in connect_duckdb(odd_tables)
            .sql(profiles_sql.TOP_VALUES)
            .fetchall()
        ],
    )
    assert 1 <= len(read_report(tmp_path / "repeated_rows")) <= 5
    assert (
        len(read_report(tmp_path / "description"))
        == len(read_report(tmp_path / "missing_values"))
        == 10
    )


def test_sample_report_charts_numeric_columns_and_four_text_columns(
    spark, odd_tables, tmp_path
):
    reports.profile_samples_report(spark, odd_tables, report_dir=tmp_path)
    assert {row["columna"] for row in read_report(tmp_path / "statistics")} == set(
        profiles.SAMPLE_NUMERIC_COLUMNS
    )
    assert len(read_report(tmp_path / "histograms")) == 30 * len(
        profiles.SAMPLE_NUMERIC_COLUMNS
    )
    bar_chart_columns = {row["columna"] for row in read_report(tmp_path / "bars")}
    assert len(bar_chart_columns) == 4 and bar_chart_columns.isdisjoint(
        profiles.SAMPLE_NUMERIC_COLUMNS
    )
    assert int(read_report(tmp_path / "shape")[0]["row_count"]) == len(
        load(odd_tables, "stg_new")
    )


def test_registry_report_writes_numeric_table(spark, odd_tables, warehouse, tmp_path):
    reports.profile_registry_report(
        spark, odd_tables, report_dir=tmp_path, root=warehouse.root
    )
    numeric_df = warehouse.read("registry_numeric")
    assert_matches_sql(
        numeric_df.select("seq", *profiles.REGISTRY_NUMERIC_COLUMNS),
        odd_tables,
        profiles_sql.REGISTRY_NUMERIC_VALUES,
    )
    numeric_columns = [name for name, dtype in numeric_df.dtypes if dtype == "double"]
    assert len(read_report(tmp_path / "correlations")) == len(numeric_columns) ** 2


def test_empty_table_profile_includes_all_columns(spark, empty_tables):
    columns = load(empty_tables, "stg_new").drop_columns("seq").column_names
    assert_rows_equal(
        profiles.column_entropy(spark, empty_tables),
        [(name, 0, 0.0) for name in columns],
    )
    scorecard_df = reports.profile_samples_report(spark, empty_tables)
    assert_rows_equal(
        scorecard_df, [(name, "string", 0, 0, 0.0, 0, False) for name in columns]
    )
