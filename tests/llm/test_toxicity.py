import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acequia.llm import toxicity
from acequia.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, load

# Mild insults used as synthetic toxic content.
TOXIC_TEXT = "you dunderhead and nincompoop"


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 60)} {'you and' if seed % 6 else TOXIC_TEXT} {generate_text(-seed, 20)}"
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 6 == 0)) for seed in range(300)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (0, 1),
        (300, 1),
        (999, 1),
    ]
    docs_df = add_conflicting_columns(
        create_corpus_df(spark, [*texts, None]), "toxic", "fold"
    )
    return toxicity.fit_toxicity(
        docs_df, create_labels_df(spark, labels + edge_case_labels)
    )


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=25))
@settings(deadline=None, database=None, max_examples=400)
def test_maximal_segments_match_brute_force(scores):
    positions = [index for index, score in enumerate(scores) if score > 0]
    segments = toxicity.find_maximal_segments(
        positions, [scores[index] for index in positions], -1
    )
    assert segments == brute_force.maximal_segments(scores)


def test_p_values_are_calibrated_across_simulated_clean_text_lengths():
    rng = np.random.default_rng(0)

    def simulate_passage_scores(n_words):
        return (
            toxicity.MIN_LOG_ODDS + rng.exponential(2.0, rng.poisson(n_words / 500))
        ).tolist()

    null_distribution = toxicity.NullDistribution.fit(
        simulate_passage_scores(5_000_000), 5_000_000
    )
    for n_words in (200, 20_000):
        max_scores = [
            max(scores)
            for _ in range(3000)
            if (scores := simulate_passage_scores(n_words))
        ]
        assert sum(
            null_distribution.p_value(score, n_words) <= 0.05 for score in max_scores
        ) / 3000 == pytest.approx(0.05, abs=0.015)


def test_held_out_precision_and_recall_meet_thresholds(spark):
    data_dir = get_data_dir("sf0.1")
    result_df = toxicity.toxicity_scores(spark, data_dir)
    assert dict(result_df.dtypes[:4]) == {
        "doc_id": "bigint",
        "held_out": "boolean",
        "score": "double",
        "predicted": "int",
    }
    rows = collect_by_id(result_df)
    assert len(rows) == len(load(data_dir, "documents"))
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in load(data_dir, "labels").to_pylist()
    ]
    y_true, y_pred = np.array(
        [(toxic, row["predicted"]) for toxic, row in labeled_rows if row["held_out"]],
        bool,
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 100_000)} {TOXIC_TEXT} {TOXIC_TEXT} {generate_text(2, 150_000)} {TOXIC_TEXT.upper()}! Dunderheads, {TOXIC_TEXT}"
    (row,) = toxicity.score_toxicity(create_corpus_df(spark, [text]), model).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (100_001, 100_008),
        (250_009, 250_017),
    ]
    assert row.score > toxicity.TOXICITY_THRESHOLD


def test_edge_case_rows_are_scored_and_retained(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (50, generate_text(3, 50_000)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, (99, TOXIC_TEXT)]), "score", "passages"
    )
    scores = sorted(
        row.score for row in toxicity.score_toxicity(docs_df, model).collect()
    )
    assert 0 <= scores[0] == scores[-2] < 0.1 and scores[-1] > 0.9
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows)
    assert toxicity.score_toxicity(create_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(0, 1), (1, 1)]])
def test_scores_are_neutral_without_labels_for_both_classes(spark, marks):
    docs_df = create_corpus_df(spark, [TOXIC_TEXT, generate_text(1, 30)])
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, create_labels_df(spark, marks))
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]
