"""Small test corpora. All texts are synthetic, including the toxic and corrupted samples."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.runtime import create_literal_df
from tests.support import load

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ßo ça".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE école İstanbul ΟΔΟΣ no\u00a0break em\u2003space unit\x1fseparator next\x85line",
    "nul\x00byte 😀😀 e\u0301 \u0301accent 中文，没有空格。",
    "it's <|endoftext|> they're 1234 ... \n\n\nline\r\nline\r\n",
    "x" * 20_000,
]

# Disable partition coalescing and auto-broadcast joins so that small inputs run across many tasks, like large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that is unlikely to share long n-grams with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, a column that needs quoting and a non-comparable map column."""
    extra_columns = {name: F.lit("mine") for name in [*names, "a.b `c`"]}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def load_texts(data_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    table = load(data_dir, table_name)
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
