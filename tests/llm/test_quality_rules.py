import base64
import random
import textwrap

import zstandard

from acequia.llm import quality_rules
from tests.llm.brute_force import compute_word_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    create_documents_df,
    generate_text,
    load_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, load

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_encoded_noise(seed, num_words):
    """Generate Base85-encoded random bytes, split into words."""
    return " ".join(
        textwrap.wrap(
            base64.b85encode(random.Random(seed).randbytes(16 * num_words)).decode(), 20
        )
    )


def generate_templated_text(num_lines):
    """Generate a synthetic listing that is repetitive but contains no repeated word trigrams."""
    return "\n".join(
        f"catalogue-entry-number-{i} availability=unknown-{i}" for i in range(num_lines)
    )


def test_statistics_match_brute_force_and_high_quality_documents_are_kept(
    spark, tables
):
    result_df = quality_rules.quality_verdicts(spark, tables)
    assert result_df.dtypes[:8] == list(
        zip([*BASE_COLUMNS, "kept"], ["bigint"] * 6 + ["boolean"] * 2)
    )
    expected = [
        (doc_id, *compute_word_statistics(text))
        for doc_id, text in load_texts(tables).items()
    ]
    assert_rows_equal(result_df.select(*BASE_COLUMNS), expected)
    rows = collect_by_id(result_df)
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())
    high_quality_rows = [
        rows[label["doc_id"]]
        for label in load(tables, "labels").to_pylist()
        if label["quality"]
    ]
    assert all(row["kept"] or row["base_failed"] for row in high_quality_rows)


def test_rejects_most_low_quality_documents_that_pass_base_rules(spark, tables):
    rows = collect_by_id(quality_rules.quality_verdicts(spark, tables))
    low_quality_rows = [
        rows[label["doc_id"]]
        for label in load(tables, "labels").to_pylist()
        if label["quality"] == 0
    ]
    kept_flags = [row["kept"] for row in low_quality_rows if not row["base_failed"]]
    assert sum(kept_flags) < len(kept_flags) / 3


def test_rejects_random_text_mixed_into_corpus(spark, tables):
    # Generate synthetic documents of random hexadecimal words.
    rng = random.Random(0)
    noise_texts = [
        " ".join(rng.randbytes(4).hex() for _ in range(num_words))
        for num_words in (300, 600, 1500, 6000)
    ]
    rows = collect_by_id(
        quality_rules.evaluate_quality(
            create_corpus_df(spark, [*noise_texts, *load_texts(tables).values()])
        )
    )
    assert [rows[doc_id]["reason"] for doc_id in range(len(noise_texts))] == [
        "incompressible"
    ] * len(noise_texts)


def test_duplicates_do_not_narrow_compression_ratio_bounds(spark):
    texts = [generate_text(seed, 900)[:1850] for seed in range(20)]
    assert (
        quality_rules.evaluate_quality(
            create_corpus_df(spark, texts + texts[:1] * 2000)
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_each_rule_reports_expected_rejection_reason(spark):
    cases = [
        (generate_text(1, 50), None),
        (generate_text(2, 100_000), None),
        (generate_text(3, 49), "few_words"),
        (f"{generate_text(4, 40)} " * 2, "repeated_words"),
        (generate_templated_text(100), "repetitive"),
        (generate_encoded_noise(1, 200), "incompressible"),
        (
            f"{generate_encoded_noise(2, 500)} {generate_templated_text(120)}",
            "odd_chunks",
        ),
        (f"{generate_text(5, 30_000)} {generate_templated_text(1400)}", "odd_chunks"),
        (f"{generate_text(6, 3000)} {generate_encoded_noise(3, 50)}", None),
    ]
    rows = collect_by_id(
        quality_rules.evaluate_quality(
            create_corpus_df(spark, [text for text, _ in cases])
        )
    )
    for doc_id, (text, reason) in enumerate(cases):
        assert (rows[doc_id]["reason"], rows[doc_id]["kept"]) == (
            reason,
            reason is None,
        )
        assert rows[doc_id]["ratio"] == len(zstandard.compress(text.encode(), 3)) / len(
            text.encode()
        )
    assert rows[0]["ratio"] > rows[1]["high"]


def test_low_quality_majority_does_not_skew_thresholds(spark):
    templated_text = generate_templated_text(40)
    rows = collect_by_id(
        quality_rules.evaluate_quality(
            create_corpus_df(
                spark,
                [
                    generate_text(1, 900)[: len(templated_text) - 130],
                    *[templated_text] * 300,
                ],
            )
        )
    )
    assert [doc_id for doc_id, row in rows.items() if row["kept"]] == [0]


def test_handles_edge_case_rows(spark):
    half_repeated = " ".join(
        [
            generate_text(1, 15),
            generate_text(2, 15),
            generate_text(1, 15),
            generate_text(3, 15),
        ]
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a\n \na\n \n a\n#<a>&\na", "go " * 4, half_repeated]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    result_df = quality_rules.evaluate_quality(
        add_conflicting_columns(
            create_documents_df(spark, rows), "kept", "ratio", "n_words"
        )
    )
    assert_rows_equal(
        result_df.select(*BASE_COLUMNS),
        [(doc_id, *compute_word_statistics(text)) for doc_id, text in rows],
    )
    assert_rows_equal(result_df.filter("kept").select("doc_id"), [(12,)])
    assert quality_rules.evaluate_quality(create_corpus_df(spark, [])).collect() == []
