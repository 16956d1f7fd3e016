import json
from datetime import date
from pathlib import Path

import pytest

from acequia import rules
from acequia.operators import checks
from acequia.operators.expectations import parse_suite
from acequia.plans import quality
from acequia.runtime import create_literal_df
from acequia.schemas import PROVIDER_COLUMNS, build_string_ddl
from tests.odd_rows import PROVIDER, SAMPLE
from tests.support import assert_rows_equal, load, write_tables

SAMPLE_SCHEMA = (
    "departamento string, municipio string, fecha_muestra date, parametro string, valor double, "
    "latitud double, longitud double, nombre_punto string"
)


def test_quality_error_lists_all_failed_blocking_checks(spark):
    providers_df = create_literal_df(
        spark, [("same",)] * 3, build_string_ddl(PROVIDER_COLUMNS)
    )
    rows = [("d", "m", date(1999, 12, 31), "PH", 14.5, 16.0)] * 3 + [
        ("d", None, None, "CLORO", -1.0)
    ]
    with pytest.raises(checks.QualityError) as exc_info:
        checks.raise_on_failure(
            quality.compute_gate_metrics(
                providers_df,
                create_literal_df(spark, rows, SAMPLE_SCHEMA),
                rules.SNAPSHOT_DATE,
            )
        )
    assert exc_info.value.failures == {
        "nulls_clean_staging": 3,
        "dups_clean_staging": 1,
        "nulls_clean_calidad": 1,
        "dups_calidad_punto": 1,
        "fechas_fuera_rango": 3,
        "latlon_despareados": 3,
        "coords_fuera_col": 3,
        "ph_fuera_0_14": 3,
        "cloro_fuera_0_5": 1,
    }


def test_gate_fails_fast_on_missing_table(spark, warehouse):
    warehouse.replace(
        "clean_staging",
        create_literal_df(spark, [("id",)], build_string_ddl(PROVIDER_COLUMNS)),
    )
    assert_rows_equal(
        quality.compute_warehouse_gate_metrics(
            warehouse.snapshot(), rules.SNAPSHOT_DATE
        ),
        [("rows_clean_staging", 1, True, True), ("rows_clean_calidad", 0, True, False)],
    )


def test_raw_batch_is_published_only_if_gate_passes(
    spark, odd_tables, warehouse, tmp_path, caplog
):
    quality.gate_blocks_publish(spark, odd_tables, root=warehouse.root)
    published_df = warehouse.read("dim_prestadores")
    existing_rows = (
        load(odd_tables, "stored_prestadores").select(published_df.columns).to_pylist()
    )
    assert_rows_equal(published_df, [row.values() for row in existing_rows])
    assert caplog.text.count("Not published") == 1

    valid_dir = write_tables(
        tmp_path,
        stg_old=[PROVIDER | {"seq": 1, "nit": "1"}],
        stg_new=[SAMPLE | {"seq": 1}],
    )
    quality.gate_blocks_publish(spark, valid_dir, root=warehouse.root)
    assert warehouse.read("dim_prestadores").count() == len(existing_rows) + 1


def test_foreign_key_check_counts_orphans_and_ignores_null_keys(spark):
    child_df = create_literal_df(spark, [(1,), (2,), (2,), (None,)], "id bigint")
    assert_rows_equal(
        checks.check_foreign_key("orphans", child_df, spark.range(2), ["id"]),
        [("orphans", 2, True, False)],
    )


def test_expectation_suite_loads_from_file(spark, tmp_path):
    data_dir = write_tables(tmp_path, stg_new=[{"seq": 1}, {"seq": 2}])
    expectation = {
        "name": "small",
        "expectation_type": "expect_table_row_count_to_be_between",
        "kwargs": {"max_value": 1},
    }
    (tmp_path / "suite.json").write_text(json.dumps({"expectations": [expectation]}))
    results_df = quality.expectation_suite(
        spark, data_dir, suite_path=f"{tmp_path}/suite.json"
    )
    assert_rows_equal(
        results_df.filter("not success"), [("stg_new", "small", 2, None, False, False)]
    )


def test_unknown_expectation_type_raises():
    with pytest.raises(ValueError, match="expect_miracles"):
        parse_suite('{"expectations": [{"expectation_type": "expect_miracles"}]}')


def test_corrupt_table_is_reported_as_failed_metric(spark, warehouse):
    warehouse.replace(
        "clean_staging",
        create_literal_df(spark, [("a",)], build_string_ddl(PROVIDER_COLUMNS)),
    )
    warehouse.replace(
        "clean_calidad", create_literal_df(spark, [("d",)], SAMPLE_SCHEMA)
    )
    for file in Path(*warehouse.snapshot().folders("clean_calidad")).glob("*.parquet"):
        # Deliberately corrupt the Parquet file.
        file.write_bytes(b"not Parquet")
    report_df = quality.compute_warehouse_gate_metrics(
        warehouse.snapshot(), rules.SNAPSHOT_DATE
    )
    assert_rows_equal(
        report_df,
        [("rows_clean_staging", 1, True, True), ("rows_clean_calidad", 0, True, False)],
    )


def test_overlapping_and_disjoint_unique_keys_are_checked_together(spark):
    df = create_literal_df(
        spark,
        [(1, 1, 1), (1, 1, 2), (1, 2, 3), (2, 1, 4), (2, 2, 5)],
        "a int, b int, c int",
    )
    report_df = checks.check_keys(
        df,
        *[checks.UniqueKeyCheck(f"by_{keys}", list(keys)) for keys in ("a", "ab", "c")],
    )
    assert_rows_equal(
        report_df.select("metric", "value"), [("by_a", 2), ("by_ab", 1), ("by_c", 0)]
    )
