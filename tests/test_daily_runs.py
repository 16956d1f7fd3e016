"""Tests for API outages, the daily fact load and exports, using two days of synthetic providers and samples."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acequia.cli import main
from acequia.operators.checks import QualityError
from acequia.plans import (
    daily_facts,
    dashboards,
    dimensions_sql,
    facts,
    providers_sql,
    refresh,
    samples_sql,
    staging,
)
from acequia.runtime import create_literal_df
from acequia.sources import files
from acequia.sources.exports import export_tables
from acequia.sources.tables import get_table_path
from acequia.sources.web_service import PagedService
from tests.support import assert_rows_equal, connect_duckdb, collect_rows, write_tables

YESTERDAY = date(2024, 2, 14)
TODAY = date(2024, 2, 15)
LOCATION = {"departamento_prestacion": "META", "municipio_prestacion": "M"}
REGISTRY_CSV = (
    b"nit,nombre,departamento_prestacion,municipio_prestacion,servicio,estado\n"
    b"1,Aguas Nuevas,META,M,Acueducto,Suspendida\n"
    b"2,Aseo Sur,META,S,Aseo,Operativa\n"
)
SAMPLES_CSV = (
    b"departamento,municipio,fecha,propiedad_observada,resultado\n"
    b"META,M,2024-02-01,pH,9\nMETA,M,2024-02-15,pH,8\nMETA,S,2023-12-31,pH,6\n"
)
OK_RESPONSE = {
    "pull_id": 1,
    "page_offset": 0,
    "attempt": 1,
    "page_limit": 5,
    "http_status": 200,
}
PAGE_BODY = json.dumps(
    [LOCATION | {"nombre": name, "servicio": "Aseo"} for name in ("Web", "Otra")]
)
FAILED_RESPONSES = [
    OK_RESPONSE | {"pull_id": pull_id, "attempt": n, "http_status": 503}
    for pull_id in (7, 8)
    for n in (1, 2, 3, 4)
]


def write_two_day_dataset(base_dir: Path, extra_responses=(), **overrides) -> str:
    provider = LOCATION | {
        "nit": "1",
        "nombre": "Aguas",
        "servicio": "Acueducto",
        "estado": "Operativa",
    }
    sample = {
        "departamento": "META",
        "municipio": "M",
        "propiedad_observada": "pH",
        "resultado": "7",
    }
    registrations = [
        provider,
        provider | {"servicio": "Aseo"},
        provider | {"municipio_prestacion": "N"},
    ]
    tables = {
        "stg_old": [row | {"seq": seq} for seq, row in enumerate(registrations)],
        "stg_api": [LOCATION | {"seq": 1, "nombre": "Web", "servicio": "Aseo"}],
        "stg_new": [
            sample | {"seq": 1, "fecha": "2024-02-01"},
            sample | {"seq": 2, "fecha": "2024-02-15"},
        ],
        "registry_files": [
            {"file_id": 1, "file_name": "registry.csv", "content": REGISTRY_CSV}
        ],
        "sample_files": [
            {"file_id": 1, "file_name": "samples.csv", "content": SAMPLES_CSV}
        ],
        "api_responses": [
            OK_RESPONSE | {"body": PAGE_BODY},
            OK_RESPONSE | {"pull_id": 2, "body": "[]"},
            *extra_responses,
        ],
        "cat_departamentos": [{"departamento": "META"}],
    }
    return write_tables(base_dir / "data", **tables | overrides)


def test_failed_pull_preserves_api_staging_and_published_tables(
    spark, tmp_path, warehouse
):
    report_df = refresh.outage_blocks_refresh(
        spark, write_two_day_dataset(tmp_path, FAILED_RESPONSES), root=warehouse.root
    )
    preserved_counts = {
        "stg_api": 1,
        "clean_staging": 4,
        "clean_calidad": 2,
        "dim_geo": 2,
        "dim_prestadores": 3,
    }
    preserved_counts |= {"dim_prestacion_geo": 2, "dim_calidad_geo": 1}
    assert_rows_equal(
        report_df,
        [
            ("stg_old", 2, 2, 2),
            ("stg_new", 3, 2, 2),
            *((*item, 1, 2) for item in preserved_counts.items()),
        ],
    )
    assert_rows_equal(
        warehouse.read(staging.FAILED_PULLS_TABLE).select("pull_id", "failed_offset"),
        [(7, 0), (8, 0)],
    )


def test_empty_pull_is_not_an_outage_and_unwritten_tables_have_null_last_run(
    spark, tmp_path
):
    report_df = refresh.outage_blocks_refresh(
        spark, write_two_day_dataset(tmp_path, cat_departamentos=[])
    )
    written_counts = {
        "stg_old": 2,
        "stg_api": 2,
        "stg_new": 3,
        "clean_staging": 4,
        "clean_calidad": 0,
    }
    blocked_tables = [(name, 0, None, 0) for name in refresh.LAYERS["dimension"]]
    assert_rows_equal(
        report_df,
        [*((*item, 2, 0) for item in written_counts.items()), *blocked_tables],
    )


def test_failed_run_resumes_after_service_recovers(tmp_path, warehouse):
    failing_service = PagedService(
        "unused",
        parallel_requests=1,
        backoff_seconds=0,
        transport=lambda *_: (503, None),
    )
    sources = staging.get_staged_sources(write_two_day_dataset(tmp_path))

    def run_pipeline(service):
        return refresh.RefreshPipeline(
            warehouse, sources | {"stg_api": staging.LiveService(service, True)}, TODAY
        ).run()

    with pytest.raises(staging.ServiceError, match="Failed pulls: 1"):
        run_pipeline(failing_service)
    assert run_pipeline(
        replace(failing_service, transport=lambda *_: (200, PAGE_BODY))
    ) == ["stg_api", *refresh.STAGES[3:]]
    assert [
        warehouse.snapshot().row_count(name)
        for name in ("dim_prestadores", staging.FAILED_PULLS_TABLE)
    ] == [4, 0]


def test_fact_loads_are_append_only_and_idempotent(spark, tmp_path, warehouse):
    data_dir = write_two_day_dataset(tmp_path)
    expected_summary = [
        (YESTERDAY, "dim_prestador", True, 2, 2, 2),
        (YESTERDAY, "fact_servicio", True, 3, 3, 3),
        (YESTERDAY, "fact_calidad", True, 1, 1, 1),
        (TODAY, "dim_prestador", True, 4, 2, 4),
        (TODAY, "fact_servicio", True, 4, 4, 7),
        (TODAY, "fact_calidad", True, 3, 2, 3),
    ]
    assert_rows_equal(
        daily_facts.fact_model_refresh(spark, data_dir, root=warehouse.root),
        expected_summary,
    )
    assert_rows_equal(
        warehouse.read("dim_prestador").filter("provider_id = '1'").select("nombre"),
        [("Aguas Nuevas",)],
    )
    expected_readings = [
        (date(2024, 2, 1), 7.0),
        (TODAY, 8.0),
        (date(2023, 12, 31), 6.0),
    ]
    assert_rows_equal(
        warehouse.read("fact_calidad").select("fecha", "valor"), expected_readings
    )

    rows_before_rerun = {
        name: collect_rows(warehouse.read(name)) for name in facts.SCHEMAS
    }
    rerun_df = daily_facts.refresh_facts(
        warehouse, staging.get_archived_sources(data_dir), TODAY
    )
    assert_rows_equal(rerun_df.select("committed", "inserted_rows"), [(True, 0)] * 3)
    for name, rows in rows_before_rerun.items():
        assert_rows_equal(warehouse.read(name), rows)


def test_failed_expectation_suite_loads_nothing(tmp_path, warehouse):
    summary_df = daily_facts.refresh_facts(
        warehouse,
        staging.get_staged_sources(write_two_day_dataset(tmp_path, stg_new=[])),
        TODAY,
    )
    assert_rows_equal(
        summary_df,
        [
            (TODAY, name, False, key_count, 0, 0)
            for name, key_count in zip(facts.SCHEMAS, [2, 3, 0])
        ],
    )


def test_cli_exit_codes_for_outage_and_failed_expectation_suite(tmp_path, warehouse):
    (tmp_path / "registry.csv").write_bytes(REGISTRY_CSV)
    (tmp_path / "samples.csv").write_bytes(SAMPLES_CSV)
    options = [
        "--warehouse",
        warehouse.root,
        "--responses",
        get_table_path(
            write_two_day_dataset(tmp_path, FAILED_RESPONSES), "api_responses"
        ),
    ]
    options += [
        "--registry",
        f"{tmp_path}/registry.csv",
        "--samples",
        f"{tmp_path}/samples.csv",
    ]
    assert main(["refresh", *options, "--require-api"]) == 2
    assert main(["facts", *options, "--as-of", "2020-01-01"]) == 1
    assert main(["facts", *options]) == 0
    assert warehouse.snapshot().row_count("fact_calidad") == 3


def test_exported_parquet_matches_published_tables(spark, odd_tables, tmp_path):
    providers_query = providers_sql.CONSOLIDATED_PROVIDERS
    samples_query = samples_sql.CLEAN_SAMPLES
    sql_by_table = {
        "dim_geo": " UNION ".join(
            f"SELECT departamento, municipio FROM ({sql})"
            for sql in (providers_query, samples_query)
        ),
        "dim_prestadores": f"SELECT *, NULL::BOOLEAN AS es_publica FROM ({dimensions_sql.DEDUPLICATED_PROVIDERS})",
        "dim_prestacion_geo": dimensions_sql.PROVIDER_COUNTS,
        "dim_calidad_geo": dimensions_sql.QUALITY_SCORECARD,
        "v_clean_preview": f"SELECT * EXCLUDE (direccion, telefono, email) FROM ({providers_query})",
        "v_clean_calidad_preview": f"SELECT * EXCLUDE (seq, nombre_punto, latitud, longitud) FROM ({samples_query})",
        "v_clean_calidad_agg": samples_sql.DAILY_QUALITY,
    }
    inventory_df = dashboards.warehouse_export(spark, odd_tables, export_dir=tmp_path)
    expected = []
    with connect_duckdb(odd_tables) as connection:
        for name, sql in sql_by_table.items():
            connection.sql(sql).create(name)
            table = connection.table(name)
            exported = connection.read_parquet(f"{tmp_path}/{name}/*.parquet")
            assert_rows_equal(
                exported.select(*table.columns).fetchall(), table.fetchall()
            )
            for column, dtype in zip(table.columns, table.types):
                counts = table.aggregate(
                    f"count(*), count({column}), count(DISTINCT {column})"
                ).fetchall()[0]
                expected.append(
                    (
                        name,
                        column,
                        str(dtype).lower().replace("varchar", "string"),
                        *counts,
                    )
                )
    assert_rows_equal(inventory_df, expected)


def test_failed_quality_gate_exports_nothing(spark, tmp_path):
    inventory_df = dashboards.warehouse_export(
        spark,
        write_two_day_dataset(tmp_path, stg_new=[]),
        export_dir=tmp_path / "shared",
    )
    assert inventory_df.isEmpty() and not (tmp_path / "shared").exists()


def test_distinct_count_treats_signed_zeros_as_equal(spark):
    df = create_literal_df(
        spark, [(0.0, None), (-0.0, None), (None, None)], "valor double, flag boolean"
    )
    assert_rows_equal(
        dashboards.build_column_inventory(df),
        [("valor", "double", 3, 2, 1), ("flag", "boolean", 3, 0, 0)],
    )


def test_corruption_in_unchecked_data_blocks_export(tmp_path, warehouse):
    refresh.RefreshPipeline(
        warehouse, staging.get_archived_sources(write_two_day_dataset(tmp_path)), TODAY
    ).run(stop_after="clean_calidad")
    providers_path, samples_path = (
        next(Path(warehouse.snapshot().folders(name)[0]).glob("*.parquet"))
        for name in refresh.LAYERS["clean"]
    )
    # Simulate corruption: overwrite one table's last column and delete one year's file from the other.
    row_group = pq.read_metadata(providers_path).row_group(0)
    with providers_path.open("r+b") as file:
        file.seek(row_group.column(row_group.num_columns - 1).data_page_offset)
        file.write(b"\xff" * 8)
    providers_path.with_name(f".{providers_path.name}.crc").unlink()
    samples_path.unlink()
    with pytest.raises(QualityError) as exc_info:
        dashboards.export(warehouse, tmp_path / "shared", TODAY)
    assert exc_info.value.failures == {"rows_clean_calidad": 0, "rows_clean_staging": 0}


def test_export_replaces_previous_export_atomically(spark, tmp_path, monkeypatch):
    def read_exported_ids(export_dir=tmp_path):
        return [
            sorted(pq.read_table(export_dir / name)["id"].to_pylist()) for name in "ab"
        ]

    export_tables(spark, {"a": spark.range(3), "b": spark.range(1)}, tmp_path)
    new_tables = {"a": spark.range(7, 8), "b": spark.range(0)}
    with pytest.raises(Exception, match="unwritable"):
        export_tables(
            spark,
            new_tables
            | {"b": spark.range(1).filter(F.raise_error("unwritable").isNull())},
            tmp_path,
        )

    def fail_on_last_table_move(spark, path, new_path, original_move=files.move):
        if path.endswith("-b"):
            raise OSError
        original_move(spark, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_last_table_move)
        export_tables(spark, new_tables, tmp_path)
    assert read_exported_ids() == [[0, 1, 2], [0]]

    export_tables(spark, new_tables, tmp_path)
    assert read_exported_ids() == [[7], []]
    assert read_exported_ids(next(tmp_path.glob("_previous/*/a")).parent) == [
        [0, 1, 2],
        [0],
    ]


def test_export_does_not_overwrite_unrelated_directories(spark, tmp_path):
    (tmp_path / "a").mkdir()
    with pytest.raises(FileExistsError):
        export_tables(spark, {"a": spark.range(1)}, tmp_path)
