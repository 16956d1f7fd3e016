"""Classifiers that predict a provider's ownership and size class where those values are missing."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.numbers import plain_number
from acequia.functions.text import fold, fold_or_null
from acequia.models.training import repartition_deterministically, report_metrics
from acequia.operators.aggregates import frequency_sort_key
from acequia.operators.skew import join_lookup
from acequia.runtime import compute_scalar, checkpoint_df
from acequia.schemas import GEO_COLUMNS
from acequia.sources.tables import read_table

NUM_WORD_FEATURES = 2**15
CATEGORICAL_FEATURES = ["tipo", "zona", "tipo_inscripcion"]

# Grouping levels of the decision table, finest first. The last level is a single group containing every row.
GROUPING_LEVELS = [
    ["size_step", *CATEGORICAL_FEATURES],
    ["size_step"],
    ["floor(size_step / 4)"],
    ["floor(size_step / 16)"],
    ["floor((size_step + 8) / 16)"],
    ["floor(size_step / 64)"],
    ["size_step is null", *CATEGORICAL_FEATURES],
    ["size_step is null", "zona"],
    ["true"],
]

# Pseudo-count added to a group's size when computing its majority label's confidence, to penalize small groups.
SMOOTHING_ROWS = 2


def _accuracy(prediction_col: str, label_col: str) -> Column:
    return F.avg((F.col(prediction_col) == F.col(label_col)).cast("int"))


def score_ownership(providers_df: DataFrame) -> DataFrame:
    """Add the ``probability`` of public ownership, from a bag-of-words model trained on labelled provider names.

    Rows marked ``held_out`` are excluded from training. Training rows are deduplicated so that a provider serving
    many locations counts only once.
    """
    # Strip dots before tokenizing so that S.A. and SA produce the same token.
    normalized_name = F.replace(fold(F.coalesce("nombre", F.lit(""))), F.lit("."))
    tokenized_df = providers_df.withColumn(
        "words", F.regexp_extract_all(normalized_name, F.lit(r"\p{L}+"), 0)
    )
    labelled_df = tokenized_df.filter(~F.col("held_out") & F.isnotnull("es_publica"))
    train_df, train_count = repartition_deterministically(
        labelled_df.select(
            "provider_id", "words", F.col("es_publica").cast("double").alias("label")
        ).distinct()
    )
    if not train_count:
        return providers_df.withColumn("probability", F.lit(0.5))
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )
    # Without standardization, regularization penalizes rare words, such as brand names, the most.
    classifier = LogisticRegression(
        regParam=2 / train_count,
        standardization=False,
        maxIter=25,
        probabilityCol="odds",
    )
    scored_df = (
        Pipeline(stages=[hashing_tf, classifier]).fit(train_df).transform(tokenized_df)
    )
    return scored_df.select(
        *providers_df.columns,
        F.round(vector_to_array("odds")[1], 6).alias("probability"),
    )


def _compute_majority_labels(labelled_df: DataFrame) -> DataFrame:
    """Return the most frequent label and its smoothed confidence (``trust``) for each decision table group."""
    counts_df = labelled_df.groupBy("grouping", "cell", "label").agg(
        F.sum("row_count").alias("row_count")
    )
    confidence = F.max("row_count") / (F.sum("row_count") + SMOOTHING_ROWS)
    majority_label = F.min_by("label", frequency_sort_key("label"))
    return counts_df.groupBy("grouping", "cell").agg(
        majority_label.alias("majority"), confidence.alias("trust")
    )


def predict_class(registry_df: DataFrame) -> DataFrame:
    """Add the label ``predicted`` from subscribers, legal form and zone, and the most frequent label as ``usual``.

    The model is a decision table (Kohavi, 1995): each row belongs to one group per level in ``GROUPING_LEVELS`` and
    gets the majority label with the highest confidence. Subscriber counts are log-binned in 4% steps. The table stays
    in a DataFrame, so all rows that are not ``held_out`` are used for training, regardless of label cardinality.
    """
    subscribers = plain_number(F.regexp_replace("suscriptores", "[^0-9]+", ""))
    size_bin = F.round(25 * F.log1p(subscribers)).cast("int").alias("size_step")
    features_df = registry_df.withColumn(
        "traits",
        F.struct(size_bin, *[fold(name).alias(name) for name in CATEGORICAL_FEATURES]),
    )
    train_label = F.when(~F.col("held_out"), F.col("label")).alias("label")
    counts_df = checkpoint_df(
        features_df.groupBy("traits", train_label).agg(F.count("*").alias("row_count"))
    )

    group_keys = F.array(
        *[F.to_json(F.struct(*map(F.expr, level))) for level in GROUPING_LEVELS]
    )
    exploded_df = counts_df.select("*", "traits.*").select(
        "*", F.posexplode(group_keys).alias("grouping", "cell")
    )
    majority_df = checkpoint_df(
        _compute_majority_labels(exploded_df.dropna(subset=["label"]))
    )
    candidates_df = join_lookup(
        exploded_df.select("traits", "grouping", "cell").distinct(),
        majority_df,
        ["grouping", "cell"],
        "inner",
    )
    predictions_df = candidates_df.groupBy("traits").agg(
        F.min_by("majority", F.struct(-F.col("trust"), "grouping")).alias("predicted")
    )
    baseline_label = compute_scalar(
        majority_df.filter(F.col("grouping") == len(GROUPING_LEVELS) - 1),
        F.max("majority"),
    )
    return (
        join_lookup(features_df, predictions_df, ["traits"])
        .drop("traits")
        .withColumn("usual", F.lit(baseline_label).cast("string"))
    )


def classify_public_providers(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Score each stored provider's probability of public ownership, and report the holdout accuracy.

    About 3/16 of providers are held out. The split is by provider id, so a provider's locations stay together.
    """
    providers_df = read_table(spark, data_dir, "stored_prestadores").select(
        *GEO_COLUMNS, "provider_id", "nombre", "es_publica"
    )
    scored_df = score_ownership(
        providers_df.withColumn("held_out", F.md5("provider_id") < "3")
    ).drop("nombre")
    scored_df = checkpoint_df(
        scored_df.withColumn("predicted", F.col("probability") >= 0.5)
    )
    by_label = scored_df.filter("held_out and es_publica is not null").groupBy(
        "es_publica"
    )
    metrics_df = by_label.agg(
        F.count("*").alias("row_count"),
        _accuracy("predicted", "es_publica").alias("accuracy"),
    )
    report_metrics("ownership_accuracy", metrics_df, report_dir)
    return scored_df


def predict_provider_class(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Predict each registry row's size class, and evaluate against a majority-class baseline on a 20% holdout."""
    registry_df = read_table(spark, data_dir, "stg_old").withColumns(
        {"label": fold_or_null("clasificacion"), "held_out": F.col("seq") % 5 == 0}
    )
    scored_df = checkpoint_df(
        predict_class(registry_df).select(
            "seq", "label", "held_out", "predicted", "usual"
        )
    )
    metrics_df = scored_df.filter("held_out").agg(
        F.count("label").alias("row_count"),
        _accuracy("predicted", "label").alias("accuracy"),
        _accuracy("usual", "label").alias("most_frequent_accuracy"),
    )
    report_metrics("class_accuracy", metrics_df, report_dir)
    return scored_df.drop("usual")
