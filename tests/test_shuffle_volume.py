"""Tests that rows with unique keys bypass shuffles on large tables without changing the results."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from acequia import rules
from acequia.models import readings
from acequia.operators import profiling, sieve, skew
from acequia.plans import (
    audits,
    daily_facts,
    dimensions,
    profiles,
    quality,
    refresh,
    reports,
    samples,
    staging,
)
from acequia.runtime import create_literal_df
from tests.support import assert_rows_equal, read_report, collect_rows, write_tables

POINTS, NAME_BYTES = 600, 4000
TOTAL_NAME_BYTES = POINTS * NAME_BYTES


def generate_long_name(seed):
    """Return a synthetic name that is long and random enough to dominate the shuffle size."""
    return random.Random(seed).randbytes(NAME_BYTES // 2).hex()


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Write a batch with one sample per monitoring point, two duplicates of the first, and one with a null date."""
    sample = {
        "departamento": "META",
        "fecha": "2020 Jan 02 12:00:00 AM",
        "propiedad_observada": "pH",
        "resultado": "7",
    }
    rows = [
        sample
        | {
            "municipio": f"M{n // 2}",
            "nombre_del_punto_de_monitoreo": generate_long_name(n),
        }
        for n in range(POINTS)
    ]
    rows += [rows[0], rows[0], rows[1] | {"fecha": None}]
    provider = {
        "departamento_prestacion": "META",
        "municipio_prestacion": "M0",
        "servicio": "Aseo",
    }
    registry = [
        provider | {"nit": str(n), "nombre": generate_long_name(n)}
        for n in [*range(POINTS), 0]
    ]
    return write_tables(
        tmp_path_factory.mktemp("delivery"),
        stg_new=[row | {"seq": seq} for seq, row in enumerate(rows)],
        stg_old=[row | {"seq": seq} for seq, row in enumerate(registry)],
        cat_departamentos=[{"departamento": "META"}],
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Treat a few hundred rows as a large table and return a callable giving the bytes shuffled since test start."""
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 100)
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda agg_func=sum: agg_func(
        map(get_file_size, list_shuffle_files() - existing_files)
    )


def test_rejects_are_quarantined_without_shuffling_valid_samples(
    spark, delivery, shuffled, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    expected = [
        (POINTS, "duplicate", 0),
        (POINTS + 1, "duplicate", 0),
        (POINTS + 2, "bad_date", None),
    ]
    assert_rows_equal(audits.sample_rejects(spark, delivery), expected)
    assert shuffled() < TOTAL_NAME_BYTES / 4


def test_saturated_bloom_filter_does_not_change_results(
    spark, delivery, shuffled, monkeypatch
):
    monkeypatch.setattr("acequia.operators.sieve.WORDS", 1)
    monkeypatch.setattr("acequia.operators.sieve._MASK", "1L")
    expected = [
        (POINTS, "duplicate", 0),
        (POINTS + 1, "duplicate", 0),
        (POINTS + 2, "bad_date", None),
    ]
    assert_rows_equal(audits.sample_rejects(spark, delivery), expected)


def test_daily_fact_refresh_shuffles_samples_only_for_output_layout(
    delivery, warehouse, shuffled
):
    summary_df = daily_facts.refresh_facts(
        warehouse, staging.get_staged_sources(delivery), rules.SNAPSHOT_DATE
    )
    row_counts = {
        "dim_prestador": POINTS,
        "fact_servicio": POINTS,
        "fact_calidad": POINTS // 2,
    }
    assert_rows_equal(
        summary_df.drop("run_date"),
        [(name, True, count, count, count) for name, count in row_counts.items()],
    )
    assert shuffled() < 1.5 * TOTAL_NAME_BYTES


def test_quality_gate_shuffles_only_duplicate_keys(spark, delivery, shuffled):
    metrics_df = quality.compute_gate_metrics(
        *quality.read_uncleaned(spark, delivery), rules.SNAPSHOT_DATE
    )
    metrics = dict(collect_rows(metrics_df.select("metric", "value")))
    assert (metrics["dups_clean_staging"], metrics["dups_calidad_punto"]) == (1, 1)
    assert metrics["colisiones_calidad_muni_dia"] == POINTS // 2
    assert shuffled() < TOTAL_NAME_BYTES / 4


def test_scorecard_shuffles_each_point_once_regardless_of_parameter_count(
    spark, shuffled
):
    rows = [
        ("D", "M", generate_long_name(n), f"P{p}", date(2020, 1, 2), 1.0)
        for p in range(8)
        for n in range(POINTS)
    ]
    schema = "departamento string, municipio string, nombre_punto string, parametro string, fecha_muestra date"
    clean_df = create_literal_df(spark, rows, f"{schema}, valor double").coalesce(1)
    scorecard_df = dimensions.build_quality_scorecard(clean_df).select(
        "puntos_monitoreo", "mediciones", "parametros_distintos"
    )
    assert_rows_equal(scorecard_df, [(POINTS, 8 * POINTS, 8)])
    assert shuffled() < 1.5 * TOTAL_NAME_BYTES


def test_exact_duplicates_are_listed_without_shuffling_unique_rows(
    spark, delivery, shuffled
):
    duplicates_df = profiles.profile_duplicates(spark, delivery)
    assert_rows_equal(duplicates_df, [(POINTS, 0, 3), (POINTS + 1, 0, 3)])
    assert shuffled() < TOTAL_NAME_BYTES / 4


def test_duplicate_rows_are_counted_without_shuffling_unique_rows(
    spark, delivery, shuffled
):
    shapes_df = profiles.profile_shape(spark, delivery).select(
        "table_name", "row_count", "duplicate_rows"
    )
    assert_rows_equal(
        [row for row in collect_rows(shapes_df) if row[1]],
        [("stg_new", POINTS + 3, 2), ("stg_old", POINTS + 1, 1)],
    )
    assert shuffled() < TOTAL_NAME_BYTES / 4


def test_imputation_shuffles_samples_once(spark, delivery, shuffled, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    estimates_df = readings.estimate_missing_values(spark, delivery).select(
        "seq", "estimate"
    )
    assert_rows_equal(estimates_df, [(seq, 7.0) for seq in range(POINTS)])
    assert shuffled() < 1.5 * TOTAL_NAME_BYTES


def test_skew_handling_does_not_change_estimates(spark, odd_tables, monkeypatch):
    samples_df = samples.materialize_deduplicated_samples(
        *samples.read_inputs(spark, odd_tables), rules.SNAPSHOT_DATE, ["valor"]
    )
    input_df = samples_df.withColumn("held_out", F.col("seq") % 10 == 0)
    expected = collect_rows(readings.estimate_readings(input_df))
    is_skewed = F.hash("municipio") > 0
    monkeypatch.setattr(
        readings,
        "split_crowded",
        lambda df, keys: (df.filter(~is_skewed), df.filter(is_skewed)),
    )
    assert_rows_equal(readings.estimate_readings(input_df), expected)


def test_refresh_shuffles_samples_once_up_to_quality_gate(
    delivery, warehouse, shuffled
):
    refresh.RefreshPipeline(
        warehouse, staging.get_staged_sources(delivery), rules.SNAPSHOT_DATE
    ).run(stop_after="gate")
    assert [
        warehouse.snapshot().row_count(name) for name in refresh.LAYERS["clean"]
    ] == [POINTS, POINTS]
    assert shuffled() < 1.5 * TOTAL_NAME_BYTES


def test_sample_report_shuffles_long_values_only_for_value_counts(
    spark, delivery, shuffled, tmp_path
):
    profile = reports.TableProfile(
        profiles.read_source_columns(spark, delivery, "stg_new")
    )
    baseline_bytes = shuffled()
    report_dir = Path(
        reports.export_profile(
            {"shape": profile.structure()["shape"]}, str(tmp_path / "report")
        )
    )
    (shape,) = read_report(report_dir / "shape")
    assert (shape["row_count"], shape["duplicate_rows"]) == (str(POINTS + 3), "2")
    assert shuffled() - baseline_bytes < TOTAL_NAME_BYTES / 4


def get_aggregate_row_counts(node):
    """Yield the output row count of each hash aggregate in an executed plan."""
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if node_type == "HashAggregateExec":
        yield node.metrics().apply("numOutputRows").value()
    elif node_type == "AdaptiveSparkPlanExec":
        yield from get_aggregate_row_counts(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from get_aggregate_row_counts(node.plan())
    for i in range(children.size()):
        yield from get_aggregate_row_counts(children.apply(i))


def test_duplicates_are_found_without_hash_aggregating_all_keys(spark, shuffled):
    df = spark.range(200_000, numPartitions=2).selectExpr("id % 199990 AS key")
    _, candidates_df = sieve.split_duplicate_candidates(df, ["key"])
    assert sorted(key for (key,) in candidates_df.collect()) == sorted(2 * [*range(10)])
    assert (
        max(
            get_aggregate_row_counts(candidates_df._jdf.queryExecution().executedPlan())
        )
        == 10
    )
    assert shuffled() < 5 * 200_000


@pytest.mark.parametrize("held", [2, 1000])
def test_duplicates_are_found_across_chunks_for_any_bucket_count(
    spark, shuffled, monkeypatch, held
):
    monkeypatch.setattr(sieve, "HELD_HASHES", held)
    df = spark.range(12_000, numPartitions=1).selectExpr(
        "id", "if(id % 11990 < 300, id % 11990, null) AS key"
    )
    unique_df, candidates_df = sieve.split_duplicate_candidates(
        df, ["key"], reread=True
    )
    assert_rows_equal(unique_df, [(i, i) for i in range(10, 300)])
    assert candidates_df.count() == 12_000 - 290


def test_profile_processes_one_column_per_task_and_aggregates_once(
    spark, delivery, shuffled
):
    names_df = profiles.read_source_columns(spark, delivery, "stg_new").select(
        F.col("nombre_del_punto_de_monitoreo").alias("a")
    )
    df = names_df.withColumns(
        {"b": F.reverse("a"), "c": F.translate("a", "0123456789", "ghijklmnop")}
    )
    profile = reports.TableProfile(df)
    baseline_bytes = shuffled()
    assert shuffled(max) < 1.5 * TOTAL_NAME_BYTES
    labelled_rows = profiling.label_nulls(profile.counts).collect()
    assert shuffled() - baseline_bytes < TOTAL_NAME_BYTES / 4
    assert_rows_equal(
        profiling.value_counts(df, df.columns), [tuple(row) for row in labelled_rows]
    )


def test_null_counts_are_merged_with_null_label_counts(spark):
    df = create_literal_df(
        spark, [(None, "x"), ("NULO", "x"), ("", None)], "a string, `b.c` string"
    )
    labelled_df = profiling.label_nulls(
        profiling.value_counts(df, df.columns, by_column=True)
    )
    assert_rows_equal(
        labelled_df,
        [("a", "NULO", 2), ("a", "", 1), ("b.c", "x", 2), ("b.c", "NULO", 1)],
    )


def test_refresh_publishes_single_row_providers_without_shuffling_them(
    tmp_path, warehouse, shuffled
):
    provider = {
        "departamento_prestacion": "META",
        "municipio_prestacion": "M0",
        "nombre": "A",
        "servicio": "Aseo",
    }
    registry = [
        provider | {"nit": generate_long_name(n), "direccion": generate_long_name(n)}
        for n in range(POINTS)
    ]
    registry.append(registry[0] | {"nombre": "B", "servicio": "Acueducto"})
    sample = {
        "departamento": "META",
        "municipio": "M0",
        "fecha": "2020-01-02",
        "propiedad_observada": "pH",
    }
    (data_dir := tmp_path / "delivery").mkdir()
    staged = {
        "stg_old": [row | {"seq": seq} for seq, row in enumerate(registry)],
        "stg_new": [sample | {"seq": 0}],
    }
    sources = staging.get_staged_sources(write_tables(data_dir, **staged))
    refresh.RefreshPipeline(warehouse, sources, rules.SNAPSHOT_DATE).run(
        stop_after="dim_prestacion_geo"
    )
    assert shuffled() < TOTAL_NAME_BYTES / 4
    geo_counts_df = warehouse.read("dim_prestacion_geo")
    assert_rows_equal(
        geo_counts_df.select(
            "total_prestadores", "acueducto_total", "operativos_total"
        ),
        [(POINTS, 1, 0)],
    )
    provider_counts_df = (
        warehouse.read("dim_prestadores").groupBy("nombre", "servicio").count()
    )
    assert_rows_equal(provider_counts_df, [("A", "ASEO", POINTS - 1), ("B", "ASEO", 1)])
