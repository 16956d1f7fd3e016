import json
import os
from collections import Counter
from dataclasses import dataclass, replace
from datetime import date

import pytest

from acequia import rules
from acequia.operators.checks import QualityError
from acequia.plans import dimensions_sql, providers_sql, refresh, samples_sql, staging
from acequia.sources.tables import get_table_path
from tests import brute_force
from tests.odd_rows import PROVIDER
from tests.support import assert_rows_equal, connect_duckdb, load, write_tables


@pytest.fixture(scope="module")
def restaged(odd_tables, tmp_path_factory):
    """Return a data directory with the raw edge-case inputs staged by the brute-force reference implementation."""
    columns = staging.STAGED_COLUMNS
    staged = {
        "stg_old": brute_force.stage_file_records(
            load(odd_tables, "registry_files").to_pylist(), columns["stg_old"]
        ),
        "stg_api": brute_force.stage_pull_records(
            load(odd_tables, "api_responses").to_pylist(), columns["stg_api"]
        ),
        "stg_new": brute_force.stage_file_records(
            load(odd_tables, "sample_files").to_pylist(), columns["stg_new"]
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("restaged"),
        cat_departamentos=load(odd_tables, "cat_departamentos").to_pylist(),
        **{
            n: [dict(zip(columns[n], row[2:]), seq=seq) for seq, row in enumerate(rows)]
            for n, rows in staged.items()
        },
    )


def expected_overview(columns, *data_dirs):
    rows_by_geo, provider_keys = {}, set()
    for data_dir in data_dirs:
        for sql in (dimensions_sql.PROVIDER_COUNTS, dimensions_sql.QUALITY_SCORECARD):
            result = connect_duckdb(data_dir).sql(sql)
            for row in result.fetchall():
                rows_by_geo.setdefault(row[:2], {}).update(zip(result.columns, row))
        provider_keys |= {
            row[:3]
            for row in connect_duckdb(data_dir)
            .sql(dimensions_sql.DEDUPLICATED_PROVIDERS)
            .fetchall()
        }
    provider_counts = Counter(key[:2] for key in provider_keys)
    return [
        map((row | {"provider_rows": provider_counts[geo_key]}).get, columns)
        for geo_key, row in rows_by_geo.items()
    ]


@dataclass
class FlakySource:
    """Source wrapper that raises ConnectionError on the first `failures` staging attempts."""

    source: staging.Source
    failures: int

    def stage(self, tx, table):
        self.failures -= 1
        if self.failures >= 0:
            raise ConnectionError
        self.source.stage(tx, table)

    def fingerprint(self, spark):
        return self.source.fingerprint(spark)


@pytest.fixture
def daily(warehouse, odd_tables):
    sources = {
        name: staging.StagedTable(get_table_path(odd_tables, name))
        for name in staging.STAGED_COLUMNS
    }
    return refresh.RefreshPipeline(warehouse, sources, rules.SNAPSHOT_DATE, ["MARUNAL"])


def test_refresh_populates_all_nine_tables(spark, odd_tables, restaged, warehouse):
    queries = {
        **{name: f"FROM {name}" for name in staging.STAGED_COLUMNS},
        "clean_staging": providers_sql.CONSOLIDATED_PROVIDERS,
        "clean_calidad": samples_sql.CLEAN_SAMPLES,
        "dim_geo": dimensions_sql.GEOGRAPHY,
        "dim_prestadores": dimensions_sql.PROVIDER_DIRECTORY,
        "dim_prestacion_geo": dimensions_sql.PROVIDER_COUNTS,
        "dim_calidad_geo": dimensions_sql.QUALITY_SCORECARD,
    }
    expected = [
        (name, len(connect_duckdb(restaged).sql(sql).fetchall()))
        for name, sql in queries.items()
    ]
    assert_rows_equal(
        refresh.warehouse_refresh(spark, odd_tables, root=warehouse.root).drop("layer"),
        expected,
    )
    for name, sql in queries.items():
        actual_df = warehouse.read(name).drop("seq")
        assert_rows_equal(
            actual_df,
            connect_duckdb(restaged)
            .sql(f"SELECT {', '.join(actual_df.columns)} FROM ({sql})")
            .fetchall(),
        )


def test_next_run_upserts_by_municipality(spark, odd_tables, restaged):
    overview_df = refresh.warehouse_refresh_next_run(spark, odd_tables)
    assert_rows_equal(
        overview_df, expected_overview(overview_df.columns, odd_tables, restaged)
    )


def test_resumed_refresh_matches_uninterrupted_run(spark, odd_tables, restaged):
    overview_df = refresh.warehouse_refresh_resume(spark, odd_tables)
    assert_rows_equal(overview_df, expected_overview(overview_df.columns, restaged))


def test_completed_stages_are_skipped_and_failed_gate_blocks_publish(
    daily, warehouse, empty_tables
):
    daily.run(stop_after="dim_prestadores")
    assert set(warehouse.snapshot().tables) & set(refresh.LAYERS["dimension"]) == {
        "dim_geo",
        "dim_prestadores",
    }
    assert daily.run() == ["dim_prestacion_geo", "dim_calidad_geo", "geography"]

    published_dirs = [
        warehouse.snapshot().folders(name) for name in refresh.LAYERS["dimension"]
    ]
    sources_without_samples = daily.sources | {
        "stg_new": staging.StagedTable(get_table_path(empty_tables, "stg_new"))
    }
    with pytest.raises(QualityError, match="rows_clean_calidad = 0"):
        replace(daily, sources=sources_without_samples).run()
    assert [
        warehouse.snapshot().folders(name) for name in refresh.LAYERS["dimension"]
    ] == published_dirs


def test_stage_is_retried_once_and_new_run_date_restarts_pipeline(daily):
    pipeline = replace(
        daily,
        sources=daily.sources
        | {"stg_api": FlakySource(daily.sources["stg_api"], failures=3)},
    )
    with pytest.raises(ConnectionError):
        pipeline.run(stop_after="stg_new")
    assert pipeline.run(stop_after="stg_new") == ["stg_api"]
    assert pipeline.run(stop_after="stg_old", restart=True) == ["stg_old"]
    assert replace(pipeline, as_of=date(2024, 2, 16)).run(stop_after="stg_new") == list(
        staging.STAGED_COLUMNS
    )


@pytest.fixture(scope="module")
def two_pulls(tmp_path_factory):
    """Write two API pulls where one provider is record 2 of pull 1 and, with a different status, record 1 of pull 2."""
    pages = {
        1: [PROVIDER | {"nombre": "Otra"}, PROVIDER | {"estado": "Suspendida"}],
        2: [PROVIDER | {"estado": "Activa"}],
    }
    request = {"page_offset": 0, "attempt": 1, "page_limit": 5, "http_status": 200}
    samples_csv = (
        b"departamento,municipio,fecha,propiedad_observada\nD,M,2020-01-01,pH\n"
    )
    return write_tables(
        tmp_path_factory.mktemp("pulls"),
        api_responses=[
            request | {"pull_id": pull_id, "body": json.dumps(page)}
            for pull_id, page in pages.items()
        ],
        registry_files=[{"file_id": 1, "file_name": "a.csv", "content": b"nombre\n"}],
        sample_files=[{"file_id": 1, "file_name": "b.csv", "content": samples_csv}],
        cat_departamentos=[{"departamento": "D"}],
    )


@pytest.mark.parametrize(
    "job",
    [
        refresh.warehouse_refresh,
        refresh.warehouse_refresh_next_run,
        refresh.warehouse_refresh_resume,
    ],
)
def test_deduplication_keeps_earliest_pull_regardless_of_record_number(
    spark, two_pulls, warehouse, job
):
    job(spark, two_pulls, root=warehouse.root)
    for name in ("clean_staging", "dim_prestadores"):
        assert_rows_equal(
            warehouse.read(name).select("nombre", "estado"),
            [("Otra", None), ("Aguas Raras", "SUSPENDIDA")],
        )


def test_refresh_supports_mixed_source_types(daily, two_pulls, warehouse):
    mixed_sources = daily.sources | {
        "stg_api": staging.RecordedService(get_table_path(two_pulls, "api_responses"))
    }
    replace(daily, sources=mixed_sources).run(stop_after="clean_staging")
    assert warehouse.read("clean_staging").filter("nombre = 'Otra'").count() == 1


def test_modified_file_with_same_size_is_restaged(daily, tmp_path, warehouse):
    file = tmp_path / "delivery" / "samples.csv"
    file.parent.mkdir()
    pipeline = replace(
        daily, sources=daily.sources | {"stg_new": staging.CsvFiles(str(file.parent))}
    )
    for mtime, year in enumerate(["2091", "2019"]):
        file.write_text(f"fecha\n{year}\n")
        os.utime(file, (mtime, mtime))
        pipeline.run(stop_after="stg_new")
        assert_rows_equal(warehouse.read("stg_new").select("fecha"), [(year,)])
    assert pipeline.run(stop_after="stg_new") == []
