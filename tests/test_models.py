import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from acequia.models import classifiers, readings, segments, visits
from acequia.plans import samples_sql
from acequia.runtime import create_literal_df
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    load,
    read_report,
    write_tables,
)

MEASUREMENT_SCHEMA = (
    "departamento string, municipio string, nombre_punto string, fecha_muestra date, parametro string, "
    "valor double, held_out boolean"
)


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def test_ownership_classifier_learns_without_label_leakage(spark, tables, tmp_path):
    scored_df = classifiers.classify_public_providers(
        spark, tables, report_dir=tmp_path / "reports"
    )
    pdf = scored_df.toPandas()
    assert (
        len(pdf) == len(load(tables, "stored_prestadores"))
        and pdf.probability.between(0, 1).all()
    )
    test_pdf = pdf[pdf.held_out].dropna()
    recalls = (
        (test_pdf.predicted == test_pdf.es_publica).groupby(test_pdf.es_publica).mean()
    )
    assert recalls.mean() >= 0.75
    reported = [
        float(row["accuracy"])
        for row in read_report(tmp_path / "reports" / "ownership_accuracy")
    ]
    assert reported == pytest.approx(list(recalls))

    held_out = set(test_pdf.provider_id)
    stored = load(tables, "stored_prestadores").to_pylist()[::-1]
    flipped = [
        (
            row | {"es_publica": not row["es_publica"]}
            if row["provider_id"] in held_out
            else row
        )
        for row in stored
    ]
    rescored_df = classifiers.classify_public_providers(
        spark, write_tables(tmp_path, stored_prestadores=flipped)
    )
    assert_rows_equal(rescored_df.drop("es_publica"), scored_df.drop("es_publica"))


@pytest.mark.parametrize("flag, probability", [(None, 0.5), (True, 1.0), (False, 0.0)])
def test_ownership_classifier_handles_fewer_than_two_classes(spark, flag, probability):
    rows = [("1", "Aguas", flag, False), ("2", None, None, True)]
    df = create_literal_df(
        spark,
        rows,
        "provider_id string, nombre string, es_publica boolean, held_out boolean",
    )
    assert_rows_equal(
        classifiers.score_ownership(df).select("probability"), [(probability,)] * 2
    )


def test_size_classifier_beats_majority_baseline_without_label_leakage(
    spark, tables, tmp_path
):
    predictions_df = classifiers.predict_provider_class(spark, tables)
    pdf = predictions_df.toPandas()
    train_pdf = pdf[~pdf.held_out].dropna()
    test_pdf = pdf[pdf.held_out].dropna()
    assert pdf.predicted.isin(set(train_pdf.label)).all()
    assert (test_pdf.predicted == test_pdf.label).mean() >= (
        test_pdf.label == train_pdf.label.mode()[0]
    ).mean() + 0.5

    registry = load(tables, "stg_old").to_pylist()[::-1]
    relabelled = [
        row if row["seq"] % 5 else row | {"clasificacion": "Otra"} for row in registry
    ]
    rerun_df = classifiers.predict_provider_class(
        spark, write_tables(tmp_path, stg_old=relabelled)
    )
    assert_rows_equal(rerun_df.drop("label"), predictions_df.drop("label"))


@pytest.mark.parametrize(
    "labels, expected", [([" "], None), (["ñ"], "N"), (["a", "b", "b"], "B")]
)
def test_size_classifier_handles_minimal_training_data(
    spark, tmp_path, labels, expected
):
    rows = [
        {"seq": seq, "clasificacion": label}
        for seq, label in enumerate(["held out", *labels])
    ]
    predictions_df = classifiers.predict_provider_class(
        spark, write_tables(tmp_path, stg_old=rows)
    )
    assert_rows_equal(predictions_df.select("predicted"), [(expected,)] * len(rows))


def test_size_classifier_learns_high_cardinality_labels(spark, tmp_path):
    rows = [
        {"clasificacion": f"C{n}", "suscriptores": str(round(100 * 1.1**n))}
        for n in range(150)
        for _ in range(5)
    ]
    data_dir = write_tables(
        tmp_path, stg_old=[row | {"seq": seq} for seq, row in enumerate(rows)]
    )
    test_df = classifiers.predict_provider_class(spark, data_dir).where("held_out")
    assert_rows_equal(
        test_df.select("label", "predicted"), [(f"C{n}", f"C{n}") for n in range(150)]
    )


def test_estimates_beat_department_median_baseline(spark, tables):
    pdf = (
        connect_duckdb(tables)
        .sql(samples_sql.DEDUPLICATED_SAMPLES)
        .df()
        .set_index("seq")
    )
    estimates = (
        readings.estimate_missing_values(spark, tables).toPandas().set_index("seq")
    )
    assert sorted(estimates.index) == sorted(pdf.index)
    pdf = pdf.assign(
        estimate=estimates.estimate, known=pdf.valor.where(pdf.index % 10 != 0)
    )
    assert (
        np.isfinite(pdf.estimate)
        == (pdf.groupby("parametro").known.transform("count") > 0)
    ).all()

    medians = pdf.groupby(["parametro", "departamento"]).known.transform(
        "quantile", interpolation="lower"
    )
    test_pdf = pdf.assign(median=medians)[pdf.known.isna() & (pdf.valor != 0)].dropna(
        subset=["valor", "median"]
    )
    errors = {
        name: (test_pdf[name] / test_pdf.valor - 1).abs().median()
        for name in ("estimate", "median")
    }
    assert len(test_pdf) > 1000 and errors["estimate"] <= 0.8 * errors["median"]


def test_held_out_readings_do_not_influence_estimates(spark):
    def collect_estimates(held_out_value):
        rng = random.Random(1)
        rows = [
            ("D", f"M{visit % 3}", None, day(visit), name, rng.uniform(-1, 9), False)
            for visit in range(30)
            for name in ("PH", "CONDUCTIVIDAD")
        ]
        rows += [
            ("D", "M0", None, day(0), name, held_out_value, True)
            for name in ("TURBIDEZ", "UNTRAINED")
        ]
        rows += [
            ("D", "M1", None, day(1), "TURBIDEZ", 0.0, False),
            ("E", "N", "P", day(99), "PH", held_out_value, True),
        ]
        return (
            readings.estimate_readings(
                create_literal_df(spark, rows, MEASUREMENT_SCHEMA)
            )
            .drop("valor")
            .collect()
        )

    baseline = collect_estimates(1.0)
    perturbed = collect_estimates(1e300)
    assert_rows_equal(baseline, perturbed)
    assert [row.parametro for row in baseline if row.estimate is None] == ["UNTRAINED"]


def test_segments_are_compact_and_deterministic(spark, tables):
    segments_df = segments.municipality_segments(spark, tables)
    median_exprs = ", ".join(
        f"quantile_disc(valor, 0.5) FILTER (parametro = '{name}')"
        for name in segments.SEGMENT_FEATURES
    )
    expected_medians = connect_duckdb(tables).sql(
        f"SELECT departamento, municipio, {median_exprs} FROM fact_calidad_stage WHERE isfinite(valor) GROUP BY ALL"
    )
    assert_rows_equal(
        segments_df.drop("segment"),
        [row for row in expected_medians.fetchall() if None not in row],
    )

    pdf = segments_df.toPandas()
    features = pdf[list(segments.SEGMENT_FEATURES.values())]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[pdf.index, pdf.segment].sum() <= 0.5 * scaled.size
    repartitioned_df = segments_df.drop("segment").repartition(7, F.hash("ph"))
    assert_rows_equal(
        segments.assign_segments(repartitioned_df, list(features), 5), segments_df
    )


def test_identical_points_share_segment_with_fewer_points_than_clusters(spark):
    df = create_literal_df(
        spark,
        [("a", 1.0, 0.1), ("b", 1.0, 0.1), ("c", 2.0, 0.1)],
        "name string, x double, y double",
    )
    assert_rows_equal(
        segments.assign_segments(df, ["x", "y"], 5).select("name", "segment"),
        zip("abc", [0, 0, 1]),
    )


def test_flags_inconsistent_visit_but_not_consistently_extreme_visit(spark):
    rng = random.Random(1)
    levels = [rng.gauss(0, 1) for _ in range(1000)]
    measurements = [
        {name: level + rng.gauss(0, 0.2) for name in "ABC"} for level in levels
    ]
    measurements += [
        {"A": 1.2, "B": 1.2, "C": -1.2},
        {"A": 5.0, "B": 5.0, "C": 5.0},
        {"ALONE": 1.0, "A": None},
    ]
    rows = [
        ("D", "M", None, day(n), *reading)
        for n, visit in enumerate(measurements)
        for reading in visit.items()
    ]
    scored_df = visits.score_visits(create_literal_df(spark, rows, MEASUREMENT_SCHEMA))
    *normal, inconsistent, extreme, singleton = scored_df.orderBy(
        "fecha_muestra"
    ).collect()
    assert (
        inconsistent.review
        and inconsistent.suspect == "C"
        and inconsistent.suspect_z < -3
    )
    assert (inconsistent.extreme_readings, extreme.extreme_readings) == (0, 3)
    assert len(normal) == 1000 and not any(visit.review for visit in [*normal, extreme])
    assert (
        singleton.readings,
        singleton.score,
        singleton.suspect,
        singleton.suspect_z,
    ) == (1, 0.0, None, None)


def test_detects_anomaly_in_least_frequent_of_many_parameters(spark, tmp_path):
    rng = random.Random(2)
    common_visits = [
        {f"P{visit % 14}-{i}": rng.random() for i in range(10)}
        for visit in range(14 * 250)
    ]
    rare_visits = [
        {name: level + rng.gauss(0, 4) for name in "ABC"} for level in range(100, 300)
    ]
    staged = [
        {"departamento": "D", "municipio": f"M{visit_idx}", "fecha": "2020-01-01"}
        | {
            "propiedad_observada": name,
            "resultado": f"{value:.4f}",
            "seq": 10 * visit_idx + reading_idx,
        }
        for visit_idx, visit in enumerate(
            [{"A": 280, "B": 280, "C": 120}, *rare_visits, *common_visits]
        )
        for reading_idx, (name, value) in enumerate(visit.items())
    ]
    data_dir = write_tables(
        tmp_path, stg_new=staged, cat_departamentos=[{"departamento": "D"}]
    )
    scored_df = visits.score_unusual_visits(spark, data_dir)
    assert scored_df.count() == 1 + len(rare_visits) + len(common_visits)
    assert_rows_equal(
        scored_df.where("review").select("municipio", "suspect"), [("M0", "C")]
    )


def test_visit_scoring_handles_empty_input(spark, empty_tables):
    assert visits.score_unusual_visits(spark, empty_tables).collect() == []
