"""Test reports on small datasets against hand-computed results. All places, companies and contacts are fictional."""

from datetime import date

import pytest

from acequia.plans import (
    audits,
    dimensions,
    facts,
    indicators,
    matching,
    profiles,
    providers,
    quality,
    timelines,
)
from tests.support import assert_rows_equal, load, write_tables

OLD = date(2023, 1, 5)
JAN = date(2024, 1, 10)
FEB = date(2024, 2, 10)
FIRST = date(2024, 1, 15)
SECOND = date(2024, 2, 15)


def table(columns, *rows):
    return [dict(zip(columns.split(), row), seq=seq) for seq, row in enumerate(rows, 1)]


def january_date(day):
    return date(2024, 1, day)


REGISTRATION_COLUMNS = (
    "nombre departamento_prestacion municipio_prestacion servicio estado"
)
TABLES = {
    "cat_departamentos": table("departamento", ["N"], ["S"]),
    # Row 2 duplicates row 1's key and row 4 is out of range. Rows 1 and 4 are imputed with N's median (6), then row 6 gets 6 too.
    "stg_new": table(
        "departamento municipio fecha propiedad_observada resultado unidad_del_resultado nombre_del_punto_de_monitoreo",
        ("N", "Peña", "2024-01-10", "pH", "ND", "u", "a"),
        ("N", "Peña", "2024-01-10", "pH", "7", "u", "a"),
        ("N", "Peña", "2024-01-10", "pH", "8", None, "b"),
        ("N", "PENA", "2024-02-10", "pH", "15", "u", "a"),
        ("N", "Alto", "2024-02-10", "pH", "6", "u", "a"),
        ("S", "Bajo", "2023-01-05", "pH", None, "u", "a"),
        ("S", "Bajo", "2023-01-05", "Cloro", "-1", None, "a"),
    ),
    # Row 3 duplicates row 1's key, so deduplication leaves four rows from this table and two from the API.
    "stg_old": table(
        f"{REGISTRATION_COLUMNS} nit email telefono",
        (
            "Uno",
            "N",
            "Peña",
            "Acueducto",
            "Operativa",
            "1",
            "a@b.example",
            "(1) 234-5678",
        ),
        ("Uno", "N", "Alto", "Acueducto", None, "1", "a@b", None),
        ("Uno", "N", "Peña", "Acueducto", "Suspendida", "1", None, None),
        ("Dos", "N", "Peña", "Acueducto y Aseo", "Suspendida", "2", None, "123"),
        ("Tres", "S", "Lejos", None, None, "3", None, None),
    ),
    "stg_api": table(
        REGISTRATION_COLUMNS,
        ("uno", "N", "Peña", "Acueducto", "Suspendida"),
        ("Cuatro", "N", "PENA", "Alcantarillado", None),
    ),
    "stored_prestadores": table(
        "provider_id departamento municipio nombre servicio estado direccion",
        ("1", "N", "PEÑA", "Uno", None, "SUSPENDIDA", "Calle 1"),
        ("9", "S", "IDO", "Nueve", None, None, None),
    ),
    "dim_prestador_stage": table(
        "provider_id departamento municipio load_date",
        ("1", "N", "PENA", FIRST),
        ("2", "N", "PENA", SECOND),
    ),
    "fact_servicio_stage": table(
        "provider_id servicio estado fecha load_date",
        ("1", "ACUEDUCTO", "OPERATIVA", january_date(2), FIRST),
        ("1", "ACUEDUCTO", "OPERATIVA", january_date(4), FIRST),
        ("1", "ACUEDUCTO", "SUSPENDIDA", january_date(8), FIRST),
        ("1", "ACUEDUCTO", "OPERATIVA", january_date(8), SECOND),
        ("2", "ACUEDUCTO", "OPERATIVA", january_date(6), FIRST),
        ("2", "ACUEDUCTO", "OTRO", january_date(6), FIRST),
        ("7", None, "OTRO", None, SECOND),
        ("", "ASEO", "OTRO", january_date(1), FIRST),
    ),
    "fact_calidad_stage": table(
        "departamento municipio fecha load_date",
        *[("N", "PENA", january_date(day), FIRST) for day in (1, 5, 8, 8)],
    ),
}

EXPECTED = {
    audits.duplicate_sample_keys: [(1, "N", "PENA", "PH", JAN, "a", 2, 1, True)],
    audits.grain_collisions: [("N", "PENA", "PH", JAN, 2, 6.0, 8.0)],
    audits.range_violations: [
        ("N", "PENA", "ph", 3, 1, FEB),
        ("S", "BAJO", "cloro", 1, 1, OLD),
    ],
    audits.imputation_audit: [
        ("PH", "N", 4, 2, 2, 0, 0, 1, 1, 6.0),
        ("PH", "S", 1, 0, 0, 1, 0, 0, 0, 6.0),
        ("CLORO", "S", 1, 0, 0, 0, 1, 1, 0, None),
    ],
    providers.impute_status_mode: [
        (1, "ACUEDUCTO", "N", "OPERATIVA", "given"),
        (2, "ACUEDUCTO", "N", "OPERATIVA", "mode"),
        (3, "ACUEDUCTO", "N", "SUSPENDIDA", "given"),
        (4, "ACUEDUCTO Y ASEO", "N", "SUSPENDIDA", "given"),
        (5, None, "S", "OTRO", "default"),
    ],
    dimensions.directory_changes: [
        ("nombre", 1, 0, 0, 0),
        ("clasificacion", 1, 0, 0, 0),
        ("servicio", 0, 1, 0, 0),
        ("telefono", 0, 1, 0, 0),
        ("email", 0, 1, 0, 0),
        ("estado", 0, 0, 1, 0),
        ("direccion", 0, 0, 0, 1),
    ],
    dimensions.geo_foreign_keys: [
        ("dim_prestadores", 7, 3, 3, 5, 0),
        ("dim_prestacion_geo", 4, 3, 0, 5, 0),
        ("dim_calidad_geo", 3, 3, 1, 6, 0),
    ],
    facts.orphan_service_facts: [(FIRST, "2", 2, SECOND), (SECOND, "7", 1, None)],
    matching.geo_spelling_variants: [
        ("N", "Peña", "N", "PENA", 7, 2, True),
        ("N", "PENA", "N", "PENA", 2, 2, False),
        ("N", "Alto", "N", "ALTO", 2, 1, True),
        ("S", "Bajo", "S", "BAJO", 2, 1, True),
        ("S", "Lejos", "S", "LEJOS", 1, 1, True),
    ],
    matching.registry_reconciliation: [
        (
            "UNO",
            "N",
            "PENA",
            "ACUEDUCTO",
            2,
            1,
            "both",
            "OPERATIVA",
            "SUSPENDIDA",
            True,
        ),
        ("UNO", "N", "ALTO", "ACUEDUCTO", 1, 0, "csv_only", None, None, False),
        (
            "DOS",
            "N",
            "PENA",
            "ACUEDUCTO Y ASEO",
            1,
            0,
            "csv_only",
            "SUSPENDIDA",
            None,
            False,
        ),
        ("CUATRO", "N", "PENA", "ALCANTARILLADO", 0, 1, "api_only", None, None, False),
    ],
    indicators.kpi_providers_by_service: [
        (*location, service, count)
        for *location, counts in [
            ("N", "PEÑA", (3, 0, 1)),
            ("N", "ALTO", (1, 0, 0)),
            ("N", "PENA", (0, 1, 0)),
            ("S", "LEJOS", (0, 0, 0)),
        ]
        for service, count in zip(["ACUEDUCTO", "ALCANTARILLADO", "ASEO"], counts)
    ],
    indicators.kpi_operating_share: [
        ("N", "PEÑA", 3, 100 / 3, 200 / 3),
        ("N", "ALTO", 1, 0.0, 0.0),
        ("N", "PENA", 1, 0.0, 0.0),
        ("S", "LEJOS", 1, 0.0, 0.0),
    ],
    indicators.kpi_stale_coverage: [
        ("S", "BAJO", OLD, 406, "stale"),
        ("S", "LEJOS", None, None, "never_sampled"),
    ],
    indicators.municipality_scorecard: [
        ("N", "PENA", 4, 3, 2, 2, 3, FEB, "OK", "SIN_DATO"),
        ("N", "ALTO", 1, 1, 0, 1, 1, FEB, "OK", "SIN_DATO"),
        ("S", "BAJO", 0, 0, 0, 1, 2, OLD, "OK", "OK"),
        ("S", "LEJOS", 1, 0, 0, 0, 0, None, "SIN_DATO", "SIN_DATO"),
    ],
    indicators.provider_rollup: [
        ("municipality", "N", "PEÑA", 3, 3, 0, 1, 1, 2),
        ("municipality", "N", "ALTO", 1, 1, 0, 0, 0, 0),
        ("municipality", "N", "PENA", 1, 0, 1, 0, 0, 0),
        ("municipality", "S", "LEJOS", 1, 0, 0, 0, 0, 0),
        ("department", "N", "", 4, 3, 1, 1, 1, 2),
        ("department", "S", "", 1, 0, 0, 0, 0, 0),
        ("country", "", "", 5, 3, 1, 1, 1, 2),
    ],
    indicators.monthly_quality_trend: [
        ("N", "PH", date(2024, 1, 1), 2, 1, 6.0, None, None),
        ("N", "PH", date(2024, 2, 1), 2, 2, 6.0, 6.0, 0.0),
        ("S", "PH", date(2023, 1, 1), 1, 1, 6.0, None, None),
    ],
    timelines.service_status_spells: [
        (
            "1",
            "ACUEDUCTO",
            january_date(2),
            january_date(8),
            january_date(4),
            "OPERATIVA",
            2,
        ),
        ("1", "ACUEDUCTO", january_date(8), None, january_date(8), "SUSPENDIDA", 1),
        ("2", "ACUEDUCTO", january_date(6), None, january_date(6), "OPERATIVA", 1),
        ("7", "acueducto", SECOND, None, SECOND, "OTRO", 1),
    ],
    timelines.service_status_at_sampling: [
        ("N", "PENA", january_date(1), 1, 0, 0, 0),
        ("N", "PENA", january_date(5), 1, 1, 1, 0),
        ("N", "PENA", january_date(8), 2, 2, 1, 1),
    ],
    quality.warn_unknown_share: [
        ("servicio", 6, 1, 1 / 6, True),
        ("departamento", 6, 0, 0.0, False),
        ("municipio", 6, 0, 0.0, False),
    ],
    quality.warn_contact_format: [
        ("email", 4, 1, 1, True),
        ("telefono", 4, 1, 1, True),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, folder, job):
    assert_rows_equal(job(spark, folder), EXPECTED[job])


def test_detects_misparsed_results(spark, tmp_path):
    expected = [
        ("7,2", 72.0, 7.2, True),
        ("<1.4E+04", 1.404, 14000.0, False),
        ("1.2E+03 mg/L", 1.203, 1200.0, False),
        (",5", 5.0, 0.5, False),
        ("10 UFC/100mL", 10100.0, 10.0, True),
        ("3.1 mg/m3", 3.13, 3.1, False),
        ("1.234,5", 1.2345, 1234.5, False),
    ]
    unflagged_values = [
        "7.2",
        "<0.5",
        "-3",
        ".5",
        "3.1 mg/L",
        "1,234.5",
        "ND",
        "1.2.1",
        "",
        None,
    ]
    rows = table(
        "propiedad_observada resultado",
        *[("pH", text) for text in [*unflagged_values, *(row[0] for row in expected)]],
    )
    assert_rows_equal(
        audits.misread_results(spark, write_tables(tmp_path, stg_new=rows)).drop(
            "seq", "parametro"
        ),
        expected,
    )


def test_repairable_coordinates(spark, tmp_path):
    coordinates = [
        ("4,5", "-74"),
        ("-74", "4.5"),
        ("4.5", "74"),
        ("4.5", "-74"),
        ("0", "0"),
        ("4.5", None),
    ]
    folder = write_tables(tmp_path, stg_new=table("latitud longitud", *coordinates))
    expected = [
        (seq, repair, 4.5, -74.0)
        for seq, repair in enumerate(["decimal_comma", "swapped", "unsigned"], 1)
    ]
    assert_rows_equal(audits.repairable_coordinates(spark, folder), expected)


def test_null_patterns(spark, folder, tmp_path):
    non_null_row = dict.fromkeys(load(folder, "stg_old").column_names, "") | {"seq": 1}
    rows = [
        non_null_row,
        non_null_row | {"nit": None},
        *[non_null_row | {"zona": None, "email": None}] * 2,
    ]
    patterns_df = profiles.null_patterns(spark, write_tables(tmp_path, stg_old=rows))
    assert_rows_equal(
        patterns_df, [("", 0, 1, 0.25), ("nit", 1, 1, 0.25), ("email,zona", 2, 2, 0.5)]
    )


def test_top_outlier_columns(spark, tmp_path):
    """Every column has Q1 = 2 and Q3 = 4, so the IQR fences are -1 and 7."""
    registry_rows = table(
        "tarifa cobertura",
        *zip(["-9", "2", "3", "4", "50", None], ["-1", "2", "3", "4", "7", None]),
    )
    sample_rows = table("resultado", ["1"], ["2"], ["3"], ["4"], ["8"])
    ranked_df = profiles.top_outlier_columns(
        spark, write_tables(tmp_path, stg_old=registry_rows, stg_new=sample_rows)
    )
    assert_rows_equal(
        ranked_df,
        [(1, "stg_old", "tarifa", 2, 2 / 6), (2, "stg_new", "resultado", 1, 1 / 5)],
    )
