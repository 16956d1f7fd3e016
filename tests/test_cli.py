"""End-to-end CLI tests. All providers and samples are synthetic."""

import pyarrow.parquet as pq
import pytest

from acequia.cli import main
from acequia.plans.dashboards import EXPORTED_TABLES
from tests.support import assert_rows_equal, read_report

REGISTRY_CSV = "NIT,Nombre,Departamento Prestación,Municipio Prestación,Servicio\n1,Aguas,Nariño,Pasto,Acueducto\n"
SAMPLES_CSV = "Departamento,Municipio,Fecha,Propiedad observada,Resultado\nNariño,Pasto,1/5/2019,pH,7\nMeta,Lejos,x,pH,9\n"


def test_refresh_then_check_and_export(warehouse, tmp_path):
    (tmp_path / "registry.csv").write_text(REGISTRY_CSV, encoding="latin-1")
    (tmp_path / "samples.csv").write_text(SAMPLES_CSV, encoding="utf-8")
    warehouse_args = ["--warehouse", warehouse.root]
    refresh_args = [
        "refresh",
        *warehouse_args,
        "--strict",
        "--registry",
        f"{tmp_path}/registry.csv",
        "--samples",
    ]
    assert main(["check", *warehouse_args]) == 1
    assert main([*refresh_args, f"{tmp_path}/absent.csv"]) == 2
    assert main([*refresh_args, f"{tmp_path}/samples.csv"]) == 0
    assert_rows_equal(warehouse.read("dim_geo"), [("NARINO", "PASTO")])
    assert main(["check", *warehouse_args]) == 0
    assert main(["check", *warehouse_args, "--as-of", "2018-01-01"]) == 1
    assert main([*refresh_args, f"{tmp_path}/samples.csv", "--require-api"]) == 2

    export_args = ["export", *warehouse_args, "--output", f"{tmp_path}/shared"]
    assert [
        main([*export_args, "no_such_table"]),
        main(export_args),
        main([*export_args, "dim_geo", "stg_old"]),
    ] == [2, 0, 0]
    assert main([*export_args, "--as-of", "2018-01-01"]) == 1
    exported = {
        path.name: pq.read_table(path) for path in (tmp_path / "shared").glob("[!_]*")
    }
    assert exported.keys() == {*EXPORTED_TABLES, "stg_old"}
    assert exported["dim_geo"].to_pylist() == [
        {"departamento": "NARINO", "municipio": "PASTO"}
    ]
    assert exported["v_clean_calidad_agg"]["valor_mediana"].to_pylist() == [7.0]


def test_profile_infers_csv_column_types(spark, tmp_path):
    (tmp_path / "samples.csv").write_text(SAMPLES_CSV, encoding="utf-8")
    assert (
        main(
            [
                "profile",
                f"{tmp_path}/samples.csv",
                "--report-dir",
                f"{tmp_path}/reports",
            ]
        )
        == 0
    )
    column_types = {
        row["columna"]: row["tipo"]
        for row in read_report(tmp_path / "reports" / "scorecard")
    }
    assert column_types["resultado"] == "bigint" and column_types["fecha"] == "string"


def test_profile_handles_empty_and_conflicting_column_names(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(
        ",copies,value,columna,file_id\n0,1,2.5,a,x\n1,1,3.5,b,y\n1,1,3.5,b,y\n"
    )
    assert (
        main(["profile", f"{tmp_path}/odd.csv", "--report-dir", f"{tmp_path}/reports"])
        == 0
    )
    column_names = [
        row["columna"] for row in read_report(tmp_path / "reports" / "scorecard")
    ]
    assert column_names == ["", "columna", "copies", "file_id_", "value"]


def test_missing_input_returns_exit_code_2(spark, tmp_path):
    assert main(["profile", str(tmp_path), "--report-dir", f"{tmp_path}/reports"]) == 2
    for job in (
        "plans.samples.type_samples",
        "streaming.water_streams.stream_load_checks",
    ):
        assert main(["run", job, "--data", str(tmp_path)]) == 2


def test_run_writes_job_output(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "run",
                "plans.profiles.sample_rows",
                "--data",
                odd_tables,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 8
    assert (
        main(
            [
                "run",
                "plans.profiles.sample_rows",
                "--data",
                odd_tables,
                "--every",
                "1 minute",
            ]
        )
        == 2
    )
    with pytest.raises(SystemExit):
        main(["run", "plans.profiles.nothing", "--data", odd_tables])
