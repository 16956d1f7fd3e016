"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from acequia import rules
from acequia.plans import parameters, providers, samples
from acequia.plans.steps import sample_steps
from acequia.sources.csv_files import read_csv
from tests.support import get_data_dir, get_query_plan


def count_plan_nodes(df, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


@pytest.fixture(params=["sf0.01", "sf0.1"])
def measured(spark, request):
    return samples.deduplicate_samples(
        *samples.read_inputs(spark, get_data_dir(request.param)), rules.SNAPSHOT_DATE
    )


def test_samples_are_cast_validated_and_deduplicated_in_one_shuffle(measured):
    assert count_plan_nodes(measured, "Exchange") == 1
    assert "partial_min_by" in get_query_plan(
        measured
    ) and "Python" not in get_query_plan(measured)


def test_filters_do_not_reparse_dates(measured):
    assert get_query_plan(measured).count("find_in_set") == 1


def test_providers_are_merged_in_one_shuffle(spark, tables):
    assert count_plan_nodes(providers.read_consolidated(spark, tables), "Exchange") == 1


def test_unused_columns_are_pruned(spark, tables):
    plan = get_query_plan(sample_steps.pair_nulls(spark, tables))
    assert "ReadSchema: struct<seq:bigint,latitud:string,longitud:string>" in plan


def test_filters_are_pushed_down_to_scan(spark, tables):
    plan = get_query_plan(parameters.approx_parameter_quartiles(spark, tables))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(valor\)", plan)


def test_small_files_are_read_without_shuffle(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a\n1\n")
    df = read_csv(spark, str(tmp_path), ["a"], id_pattern=r"(\d+)")
    assert (
        count_plan_nodes(df, "Exchange") == 0
        and get_query_plan(df).count("ISO-8859-1") == 1
    )


def test_date_filter_on_clean_samples_skips_other_years(spark, tables):
    clean_df = samples.clean_calidad(spark, tables)
    june_df = clean_df.filter("fecha_muestra BETWEEN '2019-06-01' AND '2019-06-30'")
    num_matched = len(june_df.collect())
    num_scanned = (
        june_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
    assert (
        0
        < num_matched
        < num_scanned
        == clean_df.filter("year(fecha_muestra) = 2019").count()
        < clean_df.count() / 5
    )
