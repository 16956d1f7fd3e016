import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions import numbers, text
from acequia.functions.dates import parse_day
from acequia.runtime import create_literal_df
from tests import brute_force
from tests.support import assert_rows_equal

DAY = date(2019, 1, 5)

# The malformed inputs are synthetic.
CASES = {
    text.fold: {
        " Itagüí ": "ITAGUI",
        "à": "À",
        "\tñ ": "\tN",
        "é": "É",
        " ": "",
        None: None,
    },
    text.blank_to_null: {" a ": "a", "  ": None, " ": " "},
    parse_day: {
        **dict.fromkeys(
            ["2019 Jan 05 12:00:00 AM", " 2019  JAN  05 11:59:00 PM ", "2019-01-05"],
            DAY,
        ),
        **dict.fromkeys(["2019-01-05T25:00", "1/5/2019", "01/05/2019 any\nthing"], DAY),
        **dict.fromkeys(
            [
                "ayer",
                "2019",
                "2023-02-30",
                "25/12/2022",
                "2021 Ene 14 12:00:00 AM",
                "2019 Jan 05",
            ]
        ),
        **dict.fromkeys(
            [
                "2019-01-05\n",
                "\t2019-01-05",
                "2019-01-055",
                "0000-01-01",
                "２０１９-01-05",
                "",
                None,
            ]
        ),
    },
    numbers.measurement: {
        **{
            "<0.5": 0.5,
            "7,2": 72.0,
            "1E3": 13.0,
            "3.1 mg/L": 3.1,
            "-.5": -0.5,
            "5.": 5.0,
        },
        **dict.fromkeys(["ND", "1.2.3", "-", ".", "1-2", "9" * 400, None]),
    },
    numbers.decimal_number: {
        " +1e2 ": 100.0,
        **dict.fromkeys(["4,5", "NaN", "Infinity", "1d", "1e999", "\t1"]),
    },
    numbers.plain_number: {" -1.5 ": -1.5, **dict.fromkeys(["+1", ".5", "5.", "1e2"])},
    numbers.loose_number: {
        **{
            "$ 1.234,5": 1234.5,
            "1,234.5": 1234.5,
            "1,234": 1.234,
            "1.2.3,4": 123.4,
            "5.": 5.0,
        },
        **{"12,5%": 0.125, "50 % \n": 0.5, "%50": 50.0},
        **dict.fromkeys(["1,234,567", "3 - 4", "N.D.", "1,2.3,4", "", None]),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_as_documented(spark, function):
    df = create_literal_df(spark, [(raw,) for raw in CASES[function]], "raw string")
    assert_rows_equal(df.select("raw", function("raw")), CASES[function].items())


@pytest.mark.parametrize("name", ["decimal_number", "measurement", "loose_number"])
def test_number_parsers_match_python_reference_on_random_input(spark, name):
    rng = random.Random(1)
    raw_values = {
        "".join(rng.choices("00112299..,,-+eE% \t\u00a0$d٣", k=rng.randrange(8)))
        for _ in range(30_000)
    }
    df = create_literal_df(spark, [(raw,) for raw in raw_values], "raw string")
    expected = [(raw, getattr(brute_force, name)(raw)) for raw in raw_values]
    assert_rows_equal(df.select("raw", getattr(numbers, name)("raw")), expected)


def test_type_inference_handles_64_bit_boundaries(spark):
    raw_values = [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "+5",
        " 5 ",
        "0" * 30 + "1",
        "5.",
        "1e3",
        "1e999",
        "",
        "\t5",
    ]
    df = create_literal_df(spark, [(raw,) for raw in raw_values], "raw string")
    expected = [(raw, brute_force.infer_type([raw])) for raw in raw_values]
    assert_rows_equal(df.groupBy("raw").agg(numbers.inferred_type("raw")), expected)


def test_extra_date_formats_are_used_as_fallback(spark):
    df = create_literal_df(spark, [("1/5/2019",), ("25/12/2022",)], "raw string")
    assert_rows_equal(
        df.select(parse_day("raw", ["d/M/yyyy"])), [(DAY,), (date(2022, 12, 25),)]
    )


def test_header_normalization_keeps_trailing_underscores():
    assert text.normalize_header_name(" Año (Muestra) ") == "ano_muestra_"
    assert text.normalize_header_name("Tarifa ($/m³)") == "tarifa_m3_"


def test_percentages_round_half_to_even(spark):
    counts_df = create_literal_df(
        spark,
        [(1, 800), (3, 800), (107, 4000), (1, 3), (0, 0)],
        "part bigint, whole bigint",
    )
    rounded_df = counts_df.select(numbers.rounded_percentage("part", "whole"))
    assert_rows_equal(rounded_df, [(0.12,), (0.38,), (2.68,), (33.33,), (0.0,)])


def test_canonicalize_uses_first_matching_service_pattern(spark):
    services_df = create_literal_df(
        spark, [("Aseo y acueducto",), ("gas",), (None,)], "raw string"
    )
    canonical_df = services_df.select(
        text.canonicalize("raw", rules.SERVICE_PATTERNS, F.lit("other"))
    )
    assert_rows_equal(canonical_df, [("ACUEDUCTO",), ("other",), ("other",)])


def test_entity_key_preserves_null_positions(spark):
    df = create_literal_df(
        spark, [(None, "a", None), ("", None, "a")], "nit string, x string, y string"
    )
    assert df.select(text.entity_key("nit", ["x", "y"])).distinct().count() == 2
