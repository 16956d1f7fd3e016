from datetime import date
from itertools import pairwise, permutations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from acequia.operators import loads
from acequia.plans import daily_facts, daily_facts_sql, dimensions, facts, facts_sql
from acequia.plans.steps import load_steps, load_steps_sql
from acequia.runtime import create_literal_df
from tests.odd_rows import FIRST_LOAD, LAST_LOAD, PROVIDER, READING
from tests.support import assert_matches_sql, assert_rows_equal, load, write_tables

FLAGGED_SCHEMA = "key int, note string, flag boolean"


def expected_log(data_dir):
    staged_rows = {
        name: load(data_dir, f"{name}_stage").to_pylist() for name in facts.SCHEMAS
    }
    stored_keys = {name: set() for name in staged_rows}
    for load_date in sorted(
        {row["load_date"] for rows in staged_rows.values() for row in rows}
    ):
        batch = {
            name: [row for row in rows if row["load_date"] == load_date]
            for name, rows in staged_rows.items()
        }
        reading_keys = {
            (
                row["departamento"],
                row["municipio"],
                row["parametro"],
                row["fecha"] or load_date,
            )
            for row in batch["fact_calidad"]
        }
        batch_keys = {
            "dim_prestador": {row["provider_id"] for row in batch["dim_prestador"]}
            - {""},
            "fact_servicio": {
                (
                    row["provider_id"],
                    "acueducto" if row["servicio"] is None else row["servicio"],
                    row["fecha"] or load_date,
                )
                for row in batch["fact_servicio"]
                if row["provider_id"]
            },
            "fact_calidad": {key for key in reading_keys if None not in key},
        }
        committed = {key[0] for key in batch_keys["fact_servicio"]} <= stored_keys[
            "dim_prestador"
        ] | batch_keys["dim_prestador"]
        for name in staged_rows:
            applied_keys = batch_keys[name] if committed else set()
            num_inserted = len(applied_keys - stored_keys[name])
            num_updated = len(applied_keys & stored_keys["dim_prestador"])
            stored_keys[name] |= applied_keys
            yield load_date, name, committed, len(
                batch[name]
            ), num_inserted, num_updated, len(stored_keys[name])


def test_upsert_overwrites_with_nulls_and_keeps_preserved_columns(spark):
    target_df = create_literal_df(
        spark, [(1, "old", True), (2, "absent", False)], FLAGGED_SCHEMA
    )
    batch_df = create_literal_df(
        spark, [(1, None, False), (3, "new", True)], FLAGGED_SCHEMA
    )
    merged_df = loads.upsert(target_df, batch_df, ["key"], preserve=["flag"])
    assert_rows_equal(
        merged_df, [(1, None, True), (2, "absent", False), (3, "new", None)]
    )


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_upsert_rejects_duplicate_and_null_keys(spark, rows):
    with pytest.raises(PySparkException, match="Null or repeated key"):
        loads.upsert(
            create_literal_df(spark, [], FLAGGED_SCHEMA),
            create_literal_df(spark, rows, FLAGGED_SCHEMA),
            ["key"],
        ).collect()


def test_insert_if_absent_keeps_existing_rows(spark):
    target_df, batch_df = (
        create_literal_df(spark, rows, FLAGGED_SCHEMA)
        for rows in ([(1, "z")], [(1, "a"), (2, "c"), (2, "b")])
    )
    assert_rows_equal(
        loads.insert_if_absent(target_df, batch_df, ["key"], ["note"]),
        [(1, "z", None), (2, "b", None)],
    )


def test_surrogate_ids_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(loads, "ID_LANES", 7)
    keys_df = spark.range(100).toDF("key")
    single_partition_df, multi_partition_df = (
        loads.assign_surrogate_ids(keys_df.repartition(n), ["key"], earlier_rows=50)
        for n in (1, 9)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    max_existing_id = (
        loads.assign_surrogate_ids(spark.range(50).toDF("key"), ["key"])
        .agg(F.max("id"))
        .first()[0]
    )
    assert (
        single_partition_df.filter(F.col("id") > max_existing_id)
        .select("id")
        .distinct()
        .count()
        == 100
    )


def test_surrogate_ids_are_unique_per_location(spark, odd_tables):
    locations_df = load_steps.assign_surrogate_ids(spark, odd_tables)
    assert_matches_sql(
        locations_df.drop("id"), odd_tables, load_steps_sql.FACT_MODEL_PLACES
    )
    assert locations_df.select("id").distinct().count() == locations_df.count()


@pytest.mark.parametrize(
    "job, sql",
    [
        (facts.load_fact_servicio, facts_sql.SERVICE_FACTS),
        (facts.load_fact_calidad, facts_sql.QUALITY_FACTS),
        (daily_facts.fact_servicio, daily_facts_sql.STATUS_ON_RUN_DATE),
        (daily_facts.fact_calidad, daily_facts_sql.DAILY_MEDIAN_FACTS),
    ],
    ids=["staged reports", "staged readings", "clean providers", "clean samples"],
)
def test_fact_load_is_idempotent_with_increasing_ids(
    spark, odd_tables, warehouse, job, sql
):
    loaded_df = job(spark, odd_tables, root=warehouse.root)
    assert_matches_sql(loaded_df.drop("id"), odd_tables, sql)
    assert (
        loaded_df.filter("id > 0").select("id").distinct().count() == loaded_df.count()
    )
    id_ranges = sorted(
        loaded_df.groupBy("load_date").agg(F.min("id"), F.max("id")).collect()
    )
    assert all(earlier[2] < later[1] for earlier, later in pairwise(id_ranges))
    assert_rows_equal(job(spark, odd_tables, root=warehouse.root), loaded_df)


def test_late_correction_does_not_update_existing_reading(spark, tmp_path, warehouse):
    initial_dir = write_tables(
        tmp_path / "first", fact_calidad_stage=[READING | {"valor": 7.0}]
    )
    correction = READING | {"valor": 6.0, "load_date": date(2024, 1, 1)}
    initial_df = facts.load_fact_calidad(spark, initial_dir, root=warehouse.root)
    correction_dir = write_tables(tmp_path / "second", fact_calidad_stage=[correction])
    assert_rows_equal(
        facts.load_fact_calidad(spark, correction_dir, root=warehouse.root), initial_df
    )


def test_rejected_batches_are_reported(spark, tables, warehouse, caplog):
    facts.load_fact_servicio(spark, tables, root=warehouse.root)
    assert_matches_sql(
        warehouse.read("fact_servicio_refused"), tables, facts_sql.UNKNOWN_PROVIDERS
    )
    assert "refused" in caplog.text


def test_interrupted_model_load_resumes_without_duplicates(
    spark, odd_tables, warehouse, monkeypatch
):
    original_append = facts.append_quality_facts

    def fail_after_first_load(tx, batch_df):
        if tx.folders("fact_calidad"):
            raise InterruptedError
        return original_append(tx, batch_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "append_quality_facts", fail_after_first_load)
        facts.load_model(spark, odd_tables, root=warehouse.root)
    for name in [*facts.SCHEMAS, "load_log"]:
        assert_rows_equal(
            warehouse.read(name).select("load_date").distinct(), [(FIRST_LOAD,)]
        )

    expected = list(expected_log(odd_tables))
    assert {entry[2] for entry in expected} == {True, False}
    assert_rows_equal(
        facts.load_model(spark, odd_tables, root=warehouse.root), expected
    )
    assert [warehouse.read(name).count() for name in facts.SCHEMAS] == [
        entry[-1] for entry in expected[-3:]
    ]


def test_rejected_load_writes_only_load_log(spark, tmp_path, warehouse):
    providers = [{"provider_id": "known", "load_date": FIRST_LOAD}]
    reports = [
        {"provider_id": provider_id, "load_date": FIRST_LOAD}
        for provider_id in ("known", "unknown")
    ]
    data_dir = write_tables(
        tmp_path / "data", dim_prestador_stage=providers, fact_servicio_stage=reports
    )
    log_df = facts.load_model(spark, data_dir, root=warehouse.root)
    assert_rows_equal(
        log_df.select("committed", "staged_rows", "total_rows"),
        [(False, 1, 0), (False, 2, 0), (False, 0, 0)],
    )
    assert [table.name for table in (tmp_path / "warehouse" / "tables").iterdir()] == [
        "load_log"
    ]


def test_publishing_dimensions_is_idempotent(spark, odd_tables, warehouse):
    for job in (dimensions.dim_prestadores, dimensions.dim_prestacion_geo):
        assert_rows_equal(
            job(spark, odd_tables, root=warehouse.root),
            job(spark, odd_tables, root=warehouse.root),
        )
    locations_df = dimensions.dim_geo(spark, odd_tables, root=warehouse.root)
    assert_rows_equal(
        dimensions.dim_geo(spark, odd_tables, root=warehouse.root),
        locations_df.withColumn("is_new", F.lit(False)),
    )


@pytest.mark.parametrize(
    "jobs", list(permutations([daily_facts.fact_servicio, facts.load_model]))
)
def test_daily_status_and_staged_load_for_same_date_are_both_stored(
    spark, tmp_path, warehouse, jobs
):
    common_fields = {"load_date": LAST_LOAD}
    data_dir = write_tables(
        tmp_path,
        stg_old=[PROVIDER | {"seq": 1, "nit": "registered"}],
        dim_prestador_stage=[common_fields | {"provider_id": "staged"}],
        fact_servicio_stage=[common_fields | {"provider_id": "staged"}],
        fact_calidad_stage=[READING | common_fields],
    )
    for job in jobs:
        job(spark, data_dir, root=warehouse.root)
    for name in ("dim_prestador", "fact_servicio"):
        assert_rows_equal(
            warehouse.read(name).select("provider_id"), [("registered",), ("staged",)]
        )
    assert warehouse.read("fact_calidad").count() == 1


def test_batch_load_prunes_unaffected_month_partitions(spark, tmp_path, warehouse):
    def load_readings(batch_name, *days):
        data_dir = write_tables(
            tmp_path / batch_name,
            fact_calidad_stage=[READING | {"fecha": day} for day in days],
        )
        facts.load_fact_calidad(spark, data_dir, root=warehouse.root)

    load_readings("first", date(2023, 4, 30), date(2023, 5, 1))
    (april_dir,) = warehouse.snapshot().folders("fact_calidad", [202304])
    for file in Path(april_dir).glob("*.parquet"):
        # Corrupt the file so that the next load fails if it reads this partition.
        file.write_bytes(b"not Parquet")
    load_readings("second", date(2023, 5, 1), date(2023, 5, 2))
    may_df = (
        warehouse.snapshot().read("fact_calidad", partitions=[202305]).orderBy("id")
    )
    assert [row.fecha.day for row in may_df.collect()] == [1, 2]
