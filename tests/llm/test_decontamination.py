import numpy as np
import pyarrow as pa
import pytest

from acequia.llm import decontamination
from acequia.llm.words import ALPHANUMERIC, TokenizedTexts
from acequia.runtime import create_literal_df
from tests.llm.brute_force import find_benchmark_matches, plain_words, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    create_documents_df,
    generate_text,
    load_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan

QUESTION = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{generate_text(2, 5)} {QUESTION}"),
    (10, f"{generate_text(2, 5)} {QUESTION}"),
    (3, "Two, words!"),
    (4, "école"),
    (None, "one"),
    (5, None),
    (6, " ... "),
]


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def test_benchmark_overlaps_match_brute_force_without_shuffle(spark, tables):
    texts = load_texts(tables)
    matches = find_benchmark_matches(texts, load_texts(tables, "benchmark").items())
    expected = [
        (
            doc_id,
            len(plain_words(texts[doc_id])),
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(positions),
        )
        for doc_id, (positions, item_ids) in matches.items()
    ]
    result_df = decontamination.benchmark_overlaps(spark, tables)
    assert "Exchange" not in get_query_plan(result_df)
    assert_rows_equal(result_df, expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 100])
def test_span_removal_handles_edge_case_texts_and_items(spark, shard_bytes):
    nine_words = " ".join(QUESTION.split()[:9])
    synthetic_texts = [
        nine_words,
        QUESTION.replace(" ", ", ").replace("a", "A"),
        f"{generate_text(3, 250_000)} {QUESTION} two words too",
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *synthetic_texts]))
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts.items()), "n_hit", "spans", "item_id"
    )
    rows = collect_by_id(
        decontamination.remove_benchmark_spans(
            docs_df,
            create_benchmark_df(spark, BENCHMARK_ITEMS),
            shard_bytes=shard_bytes,
        )
    )
    for doc_id, (positions, item_ids) in find_benchmark_matches(
        texts, BENCHMARK_ITEMS
    ).items():
        row, words = rows[doc_id], plain_words(texts[doc_id])
        assert (row["n_words"], row["n_hit"], row["item_ids"], row["item_id"]) == (
            len(words),
            len(positions),
            item_ids,
            "mine",
        )
        assert {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        } == positions
        assert plain_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in positions
        ]
        assert positions or row["text"] == texts[doc_id]
    assert rows[12]["item_ids"] == ["10", "2", "3"]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "window_hashes",
        lambda words, length: np.zeros(len(words), np.uint64),
    )
    index = decontamination.BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "x y"]}), 2
    )
    starts, ngram_ids = index.sets[0].find(
        TokenizedTexts(pa.array(["c a x y b c"]), ALPHANUMERIC)
    )
    assert starts.tolist() == [2, 4]
    assert [
        index.sets[0].items_holding([ngram_id]).tolist() for ngram_id in ngram_ids
    ] == [[1], [0]]


def test_drops_contaminated_documents(spark):
    rows = [(1, QUESTION), (None, "clean"), (2, None), (3, "fine"), (3, "fine")]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "n_hit", "row")
    clean_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[1:])


def test_handles_empty_tables(spark):
    assert decontamination.drop_contaminated(
        create_corpus_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        decontamination.remove_benchmark_spans(
            create_corpus_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
