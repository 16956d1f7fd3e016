"""Tests for the cleaning rules with hand-computed expected results. All providers and samples are synthetic."""

import hashlib

import pytest
from pyspark.errors import PySparkException

from acequia import rules
from acequia.operators import cleaning
from acequia.operators.dedupe import keep_first, repeated_rows
from acequia.operators.impute import impute_median, impute_mode
from acequia.plans import audits, dimensions, providers, samples, samples_sql
from acequia.runtime import create_literal_df
from acequia.schemas import CONTACT_COLUMNS, GEO_COLUMNS
from tests.odd_rows import SAMPLE
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    load,
    collect_rows,
    write_tables,
)

REGISTRATION_SCHEMA = (
    "seq int, nit string, nombre string, departamento_prestacion string, municipio_prestacion string, "
    "servicio string, estado string, clasificacion string, departamento_domicilio string, municipio_domicilio string"
)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def registrations(spark):
    registry_rows = [
        (
            11,
            "900",
            "Aguas del Río",
            "Nariño",
            "Pasto",
            "Acueducto",
            "Operativa",
            "Mayor",
        ),
        (
            12,
            "900",
            "Aguas del Río",
            "Nariño",
            "Pasto",
            "Acueducto y Aseo",
            "Suspendida",
        ),
        (13, None, "Limpia", "Meta", "Granada", "Aseo"),
        (
            14,
            "901",
            "Sur",
            None,
            None,
            "Aseo",
            "No operativa",
            "Menor",
            "Meta",
            "Granada",
        ),
        (15, "902", None, "La Guajira", "Uribia", None, "Activa"),
    ]
    api_rows = [
        (1, None, "Limpia", "Meta", "Granada", "Aseo", "Operativa", "Menor"),
        (2, "ignored", "Aguas del Río", "Nariño", "Pasto", "Acueducto", "Activa"),
    ]
    return providers.union_registries(
        *(
            create_literal_df(spark, rows, REGISTRATION_SCHEMA)
            for rows in (registry_rows, api_rows)
        )
    )


def test_strict_providers_do_not_impute_from_dropped_duplicates(registrations):
    assert_rows_equal(
        providers.strict(registrations, rules.DEPARTMENTS).select(
            "provider_id", "estado", "clasificacion"
        ),
        [
            ("900", "OPERATIVA", "MAYOR"),
            (md5("LIMPIA|META|GRANADA|ASEO"), "OTRO", None),
            (md5("AGUAS DEL RIO|NARINO|PASTO|ACUEDUCTO"), "OPERATIVA", "MAYOR"),
        ],
    )


def test_builds_dimensions_from_lenient_providers(registrations):
    consolidated_df = providers.consolidate_lenient(registrations)
    assert consolidated_df.count() == 6
    assert_rows_equal(
        consolidated_df.filter("nombre = 'Limpia'").select("provider_id"),
        [(md5("Limpia|META|GRANADA|ASEO"),)],
    )
    assert_rows_equal(
        dimensions.build_provider_counts(consolidated_df),
        [
            ("NARIÑO", "PASTO", 2, 2, 0, 1, 1, 1),
            ("META", "GRANADA", 2, 0, 0, 2, 1, 0),
            ("LA GUAJIRA", "URIBIA", 1, 0, 0, 0, 0, 0),
        ],
    )
    merged_df = dimensions.build_provider_directory(consolidated_df).filter(
        "provider_id = '900'"
    )
    assert_rows_equal(
        merged_df.select("servicio", "estado", "clasificacion"),
        [("ACUEDUCTO Y ASEO", "SUSPENDIDA", "MAYOR")],
    )


def test_nullifies_invalid_coordinate_pairs_and_out_of_range_readings(spark):
    rows = [
        ("PH", 14.0, 15.0, -66.0),
        ("PH", 14.1, 15.1, -70.0),
        ("CLOROFILA", 9.0, 4.0, None),
        ("CLORUROS", 9.0),
        ("DUREZA", -1.0),
    ]
    df = create_literal_df(
        spark, rows, "parametro string, valor double, latitud double, longitud double"
    )
    assert_rows_equal(
        samples.nullify_implausible_values(df),
        [
            ("PH", 14.0, 15.0, -66.0, False),
            ("PH", None, None, None, True),
            ("CLOROFILA", None, None, None, True),
            ("CLORUROS", 9.0, None, None, False),
            ("DUREZA", None, None, None, True),
        ],
    )


def test_scorecard_status_matches_by_substring(spark):
    rows = [
        ("none", "DUREZA", 3.0),
        ("bad", "PH DE CAMPO", 20.0),
        ("null", "PH", None, "A"),
        *[("null", "PH")] * 2,
    ]
    schema = "municipio string, parametro string, valor double, nombre_punto string, departamento string, fecha_muestra date"
    scorecard_df = dimensions.build_quality_scorecard(
        create_literal_df(spark, rows, schema)
    )
    assert_rows_equal(
        scorecard_df.select("municipio", "estado_ph", "puntos_monitoreo", "mediciones"),
        [("none", "SIN_DATO", 1, 1), ("null", "OK", 2, 3), ("bad", "ALERTA", 1, 1)],
    )


def test_impute_mode_fills_null_and_empty_and_breaks_ties_by_smallest_value(spark):
    df = create_literal_df(
        spark,
        [(1, "b"), (1, "a"), (1, None), (1, ""), (2, "")],
        "key int, label string",
    )
    assert_rows_equal(
        impute_mode(df, "label", ["key"]),
        [(1, "b"), (1, "a"), (1, "a"), (1, "a"), (2, None)],
    )


def test_fallback_median_includes_previously_imputed_values(spark):
    readings = {
        "A": [1.0, None, None, None],
        "B": [5.0, 9.0],
        "C": [None],
        None: [None],
    }
    rows = [
        ("p", department, value)
        for department, values in readings.items()
        for value in values
    ] + [("q", "A", None)]
    df = create_literal_df(
        spark, rows, "parametro string, departamento string, valor double"
    )
    expected = [
        (parameter, department, 1.0 if value is None and parameter == "p" else value)
        for parameter, department, value in rows
    ]
    assert_rows_equal(
        impute_median(df, "valor", samples.MEDIAN_IMPUTATION_LEVELS), expected
    )


def test_dedup_keeps_entire_first_row_and_treats_null_keys_as_equal(spark, either_size):
    rows = [(None, seq, None if seq == 1 else "late") for seq in range(30, 0, -1)] + [
        ("", 40, "x")
    ]
    df = create_literal_df(spark, rows, "key string, seq int, note string").repartition(
        4
    )
    assert_rows_equal(
        keep_first(df, ["key"], ["seq"]), [(None, 1, None), ("", 40, "x")]
    )
    assert_rows_equal(
        repeated_rows(df, ["key"], "seq"),
        [(None, seq, "late", 1, 30) for seq in range(2, 31)],
    )


def test_fail_on_unreadable_raises_for_unparseable_values(spark, tmp_path):
    rows = [
        SAMPLE | {"seq": 1, "resultado": "ND", "fecha": " "},
        SAMPLE | {"seq": 2, "resultado": "1.2.3"},
    ]
    staged_df, _ = samples.read_inputs(spark, write_tables(tmp_path, stg_new=rows))
    assert (
        len(
            samples.parse_samples(
                staged_df.filter("seq = 1"), fail_on_unreadable=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(PySparkException, match="Unreadable resultado: 1.2.3"):
        samples.parse_samples(staged_df, fail_on_unreadable=True).collect()


def test_normalize_headers_raises_on_name_collision(spark):
    assert cleaning.normalize_headers(spark.range(1).toDF("Elevación (m)")).columns == [
        "elevacion_m_"
    ]
    with pytest.raises(ValueError, match="ano"):
        cleaning.normalize_headers(
            spark.range(1).selectExpr("id as `Año`", "id as ano")
        )


def test_large_table_code_paths_match_reference_sql(spark, odd_tables, as_if_huge):
    assert_matches_sql(
        samples.quality_daily(spark, odd_tables), odd_tables, samples_sql.DAILY_QUALITY
    )
    assert spark.table("v_clean_calidad_agg").columns[:2] == GEO_COLUMNS


def test_every_staged_sample_is_clean_or_quarantined(spark, tables, warehouse):
    clean_df = samples.clean_calidad(spark, tables, root=warehouse.root)
    assert_matches_sql(clean_df, tables, samples_sql.CLEAN_SAMPLES)
    assert_rows_equal(
        spark.table("v_clean_calidad_preview"),
        clean_df.drop("seq", "nombre_punto", "latitud", "longitud"),
    )
    audits.sample_rejects(spark, tables, root=warehouse.root)
    clean_seqs = {seq for (seq,) in collect_rows(clean_df.select("seq"))}
    rejected_rows = [
        row.values()
        for row in load(tables, "stg_new").to_pylist()
        if row["seq"] not in clean_seqs
    ]
    assert_rows_equal(
        warehouse.read("quarantine_samples").drop("reason", "kept_seq"), rejected_rows
    )


def test_lenient_providers_overwrite_table_missing_contact_columns(
    spark, odd_tables, warehouse
):
    warehouse.replace(
        "clean_staging", create_literal_df(spark, [("stale",)], "provider_id string")
    )
    stored_df = providers.providers_lenient(spark, odd_tables, root=warehouse.root)
    assert (
        stored_df.columns[-3:] == CONTACT_COLUMNS
        and stored_df.filter("provider_id = 'stale'").isEmpty()
    )
    assert set(stored_df.columns) - set(spark.table("v_clean_preview").columns) == set(
        CONTACT_COLUMNS
    )
