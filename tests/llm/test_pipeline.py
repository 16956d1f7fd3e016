import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from acequia.runtime import materialize
from tests.llm.corpora import (
    create_corpus_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import (
    validate_and_count_sequences,
    encode_with_reference_tokenizer,
)
from tests.llm.test_toxicity import TOXIC_TEXT
from tests.support import collect_rows

PASSAGE = generate_text(1000, 60)
QUESTION = generate_text(1001, 30)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a corpus in which every fifth document is toxic and the last two documents are duplicates."""
    texts = [
        f"{generate_text(seed, 40)} {'you and' if seed % 5 else TOXIC_TEXT}"
        for seed in [*range(99), 98]
    ]
    tables = {
        "documents": {"doc_id": range(100), "text": texts},
        "labels": {
            "doc_id": range(100),
            "toxic": [int(seed % 5 == 0) for seed in range(100)],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    long_text = generate_text(201, 40_000)
    texts = {
        1: f"{PASSAGE} {TOXIC_TEXT}",
        2: f"{generate_text(202, 80)}\n{PASSAGE}",
        3: f"{PASSAGE}\n{generate_text(203, 70)}",
        4: long_text,
        5: f"{long_text} again",
        6: f"{generate_text(204, 30)} {QUESTION}",
        7: PASSAGE,
        8: None,
        9: "",
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), (2, texts[2]), (None, "no id")]
    ).withColumn("n_chars", F.length("text"))
    docs_df = input_df = add_conflicting_columns(
        docs_df,
        "score",
        "component_id",
        "n_removed",
        "n_words",
        "n_hit",
        "row",
        "length",
    )
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), "stage")
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_per_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    assert doc_ids_per_stage == [
        [0, 2, 2, 3, 4, 5, 6, 7, 8, 9],
        [2, 3, 4, 6, 7, 8],
        [2, 3, 4, 6, 8],
        [2, 3, 4, 8],
    ]

    expected_texts = [texts[2], generate_text(203, 70), long_text, None]
    assert collect_rows(docs_df.orderBy("doc_id").select("text", "n_chars")) == [
        (text, text and len(text)) for text in expected_texts
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    validate_and_count_sequences(packed_df, 2048)
    lengths_df = (
        packed_df.groupBy("doc_id").sum("length").orderBy("doc_id").drop("doc_id")
    )
    assert collect_rows(lengths_df) == [
        (len(ids) + 1,) for ids in encode_with_reference_tokenizer(expected_texts)
    ]


def test_run_packs_only_clean_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        seed for seed in range(99) if seed % 5
    ]


def test_all_stages_handle_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_corpus_df(spark, []), folder).collect() == []
