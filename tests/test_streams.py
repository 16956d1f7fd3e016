import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acequia import rules
from acequia.plans import audits_sql, providers_sql
from acequia.schemas import REGISTRY_COLUMNS
from acequia.sources.tables import read_table, stream_table
from acequia.sources.warehouse import Transaction
from acequia.streaming import (
    registry_streams,
    registry_streams_sql,
    sink,
    water_streams,
    water_streams_sql,
)
from tests import brute_force
from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    load,
    write_tables,
)

QUARANTINE_QUERIES = {
    "quarantine_arrivals": f"""
        SELECT stg_new.*, reason FROM stg_new JOIN ({audits_sql.REJECTED_SAMPLES}) USING (seq)
        WHERE reason <> 'duplicate'""",
    "quarantine_reports": """
        FROM fact_servicio_stage ANTI JOIN (FROM dim_prestador_stage WHERE provider_id <> '') USING (provider_id)""",
}


def simulate_file_arrivals(source_dir, target_dir, table, files=2):
    """Copy a data directory, splitting one table's shuffled rows across files and yielding the path after each file."""
    (target_dir / f"{table}.parquet").mkdir(parents=True)
    for other_table in set(TABLES) - {table}:
        shutil.copyfile(
            f"{source_dir}/{other_table}.parquet", target_dir / f"{other_table}.parquet"
        )
    rows = load(source_dir, table)
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    for file_index in range(files):
        pq.write_table(
            rows.take(shuffled_indices[file_index::files]),
            target_dir / f"{table}.parquet" / f"{file_index}.parquet",
        )
        yield str(target_dir)


def run_with_crashes(job, spark, arrivals, warehouse, monkeypatch):
    """Run a job after each file arrival. On the second, first inject a crash before the commit and another after it."""
    original_apply_once = sink.apply_once

    def crash_before_commit(warehouse, name, handler, batch_df, batch_id):
        handler(Transaction(spark, warehouse.root), batch_df)
        raise RuntimeError("power cut")

    def crash_after_commit(*args):
        original_apply_once(*args)
        raise RuntimeError("power cut")

    for arrival_index, folder in enumerate(arrivals):
        for crash_fn in (
            (crash_before_commit, crash_after_commit) if arrival_index == 1 else ()
        ):
            with monkeypatch.context() as patcher, pytest.raises(
                Exception, match="power cut"
            ):
                patcher.setattr(sink, "apply_once", crash_fn)
                job(spark, folder, root=warehouse.root)
        result_df = job(spark, folder, root=warehouse.root)
    return result_df


def count_rows_on_disk(warehouse):
    """Return each table's row count across all of its Parquet files, including superseded ones."""
    table_dirs = Path(warehouse.root, "tables").iterdir()
    return {
        path.name: sum(
            pq.read_metadata(file).num_rows for file in path.rglob("*.parquet")
        )
        for path in table_dirs
    }


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            water_streams.stream_clean_samples,
            "stg_new",
            water_streams_sql.CURRENT_SAMPLES,
        ),
        (
            water_streams.stream_quality_scorecard,
            "fact_calidad_stage",
            water_streams_sql.CURRENT_SCORECARD,
        ),
        (
            water_streams.stream_daily_quality,
            "fact_calidad_stage",
            water_streams_sql.CURRENT_DAILY_QUALITY,
        ),
        (
            water_streams.stream_load_checks,
            "fact_calidad_stage",
            water_streams_sql.LOAD_VALIDATION_RESULTS,
        ),
        (
            registry_streams.stream_provider_upsert,
            "dim_prestador_stage",
            registry_streams_sql.CURRENT_PROVIDERS,
        ),
        (
            registry_streams.stream_service_status,
            "fact_servicio_stage",
            registry_streams_sql.CURRENT_SERVICE_STATUS,
        ),
    ],
    ids=["samples", "scorecard", "daily", "checks", "providers", "status"],
)
def test_stream_handles_out_of_order_data_and_crashes(
    spark, odd_tables, tmp_path, warehouse, monkeypatch, job, table, sql
):
    result_df = run_with_crashes(
        job,
        spark,
        simulate_file_arrivals(odd_tables, tmp_path / "data", table),
        warehouse,
        monkeypatch,
    )
    assert_matches_sql(result_df, odd_tables, sql)
    for name in QUARANTINE_QUERIES.keys() & warehouse.snapshot().tables.keys():
        assert_matches_sql(warehouse.read(name), odd_tables, QUARANTINE_QUERIES[name])


def test_dedupe_prefers_lowest_numbered_file_in_any_arrival_order(
    spark, tables, tmp_path, warehouse, monkeypatch
):
    arrivals = simulate_file_arrivals(
        tables, tmp_path / "data", "registry_files", files=3
    )
    result_df = run_with_crashes(
        registry_streams.stream_registry_arrivals,
        spark,
        arrivals,
        warehouse,
        monkeypatch,
    )
    records = list(
        brute_force.stage_file_records(
            load(tables, "registry_files").to_pylist(), REGISTRY_COLUMNS
        )
    )
    staged_rows = [
        dict(zip(REGISTRY_COLUMNS, record[2:]), seq=seq)
        for seq, record in enumerate(records)
    ]
    first_per_key = connect_duckdb(
        write_tables(tmp_path / "staged", stg_old=staged_rows)
    ).sql(
        f"SELECT DISTINCT ON ({providers_sql.PROVIDER_KEY}) * FROM ({providers_sql.LENIENT_STANDARDIZED_ROWS}) ORDER BY seq"
    )
    assert_rows_equal(
        result_df,
        [
            (*provider, records[seq][0])
            for *provider, _, seq in first_per_key.fetchall()
        ],
    )


@pytest.mark.parametrize("crash", ["before the commit", "after the commit"])
def test_batches_are_applied_exactly_once_after_crash(
    spark, odd_tables, tmp_path, warehouse, monkeypatch, crash
):
    *_, folder = simulate_file_arrivals(
        odd_tables, tmp_path / "data", "dim_prestador_stage", files=3
    )
    stream_df = stream_table(spark, folder, "dim_prestador_stage", batch_bytes=1)
    run = partial(
        sink.run_stream,
        stream_df,
        warehouse,
        "current_providers",
        registry_streams.merge_versions,
    )
    original_apply_once = sink.apply_once

    def crash_in_second_batch(*args):
        if args[-1] == 0 or crash == "after the commit":
            original_apply_once(*args)
        if args[-1] == 1:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(Exception, match="power cut"):
        patcher.setattr(sink, "apply_once", crash_in_second_batch)
        run()
    assert_matches_sql(run(), odd_tables, registry_streams_sql.CURRENT_PROVIDERS)


@pytest.mark.parametrize("stream", ["providers", "status", "scorecard", "daily"])
def test_incremental_writes_are_bounded_by_batch_size(spark, tables, warehouse, stream):
    provider_ids_df = (
        read_table(spark, tables, "dim_prestador_stage")
        .select("provider_id")
        .distinct()
    )
    handler, table = {
        "providers": (registry_streams.merge_versions, "dim_prestador_stage"),
        "status": (
            partial(registry_streams.merge_reports, known=provider_ids_df),
            "fact_servicio_stage",
        ),
        "scorecard": (water_streams.merge_scorecard, "fact_calidad_stage"),
        "daily": (
            partial(water_streams.revise_days, as_of=rules.SNAPSHOT_DATE),
            "fact_calidad_stage",
        ),
    }[stream]
    staged_df = read_table(spark, tables, table)
    sink.apply_once(warehouse, stream, handler, staged_df, 0)
    counts_before = count_rows_on_disk(warehouse)
    sink.apply_once(
        warehouse, stream, handler, spark.createDataFrame(load(tables, table)[:20]), 1
    )
    rows_written = [
        count - counts_before[name]
        for name, count in count_rows_on_disk(warehouse).items()
    ]
    assert 0 < max(rows_written) <= 20 and max(counts_before.values()) > 400


def test_in_order_samples_do_not_rewrite_existing_files(spark, odd_tables, warehouse):
    staged_df, catalog_df = (
        read_table(spark, odd_tables, name) for name in ("stg_new", "cat_departamentos")
    )
    with warehouse.transaction() as tx:
        water_streams.merge_samples(
            tx, staged_df.filter("seq < 1500"), catalog_df, rules.SNAPSHOT_DATE
        )
        folders_before = set(tx.folders("current_samples"))
        water_streams.merge_samples(
            tx, staged_df.filter("seq >= 1500"), catalog_df, rules.SNAPSHOT_DATE
        )
    assert folders_before < set(tx.folders("current_samples"))
    assert_matches_sql(
        tx.read("current_samples"), odd_tables, water_streams_sql.CURRENT_SAMPLES
    )


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "fact_calidad_stage.parquet").mkdir()
    for job in (water_streams.stream_daily_quality, water_streams.stream_load_checks):
        assert job(spark, tmp_path).isEmpty()


def test_polling_stream_commits_until_stopped(spark, odd_tables, warehouse):
    polling_job = partial(
        registry_streams.stream_provider_upsert, root=warehouse.root, every="1 second"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(polling_job, spark, odd_tables)
        while (
            not future.done() and "current_providers" not in warehouse.snapshot().tables
        ):
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert_matches_sql(
        future.result(), odd_tables, registry_streams_sql.CURRENT_PROVIDERS
    )
