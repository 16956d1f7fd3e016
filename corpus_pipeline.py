"""Pipeline that turns raw documents into packed training sequences using the ``acequia.llm`` operators.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve
the input columns. Null text is treated as empty, and empty input produces empty output. From the second stage
on, rows with a null ``doc_id`` are dropped and rows with the same ``doc_id`` are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm import (
    decontamination,
    packing,
    pieces,
    simhash,
    suffix_dedup,
    toxicity,
)
from acequia.llm.corpus import materialize_step, expand_struct
from acequia.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_tables(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. All texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence, and drop documents left empty.

    ``n_chars`` is recomputed for modified texts. Documents that originally had no words are kept.
    """
    deduped_df = suffix_dedup.remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_columns = ["text"]
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns.append(
            F.when(F.col("n_removed") > 0, length)
            .otherwise(F.col("row.n_chars"))
            .alias("n_chars")
        )
    return expand_struct(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"),
        F.struct(*updated_columns),
        onto="row.*",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their CRC-32, and its position in a packed sequence."""
    return packing.pack_pieces(
        pieces.tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), name)
    return docs
