"""Entity resolution and fuzzy matching for places, providers and monitoring sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import decimal_number
from acequia.functions.text import all_of, blank_to_null, fold_or_null
from acequia.operators import cleaning
from acequia.operators.dedupe import aggregate_by, keep_first
from acequia.operators.graph import connected_components
from acequia.operators.proximity import cluster_points
from acequia.operators.similarity import find_similar_pairs, match_to_vocabulary
from acequia.operators.skew import join_lookup
from acequia.plans import providers
from acequia.runtime import checkpoint_df
from acequia.schemas import GEO_COLUMNS
from acequia.sources.tables import read_table

SOURCE_NAMES = ["csv", "api"]


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.read_registrations(spark, data_dir).withColumnsRenamed(
        providers.SERVICE_PLACE_RENAMES
    )


def _read_raw_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw place names of all staged samples and registrations, flagged with ``is_sample``."""
    sources = {
        True: read_table(spark, data_dir, "stg_new"),
        False: _read_registrations(spark, data_dir),
    }
    return cleaning.union_sources(
        {is_sample: df.select(*GEO_COLUMNS) for is_sample, df in sources.items()},
        "is_sample",
    )


def _normalize_required_columns(
    df: DataFrame, required_columns: list[str]
) -> DataFrame:
    """Normalize the required text columns and drop rows where any of them is blank."""
    normalized_df = cleaning.map_columns(df, required_columns, fold_or_null)
    return cleaning.prevent_filter_pushdown(normalized_df, required_columns).dropna(
        subset=required_columns
    )


def _add_cluster_stats(members: DataFrame, order_key: Column | str) -> DataFrame:
    """Add each cluster's minimum ``order_key`` as ``first`` and its row count as ``size``."""
    members = checkpoint_df(members)
    cluster_stats = members.groupBy("cluster").agg(
        F.min(order_key).alias("first"), F.count("*").alias("size")
    )
    joined_df = join_lookup(members, cluster_stats.filter("size > 1"), ["cluster"])
    return joined_df.withColumn("first", F.coalesce("first", order_key)).fillna(
        {"size": 1}
    )


def off_catalog_departments(
    spark: SparkSession, data_dir: str, *, max_edits: int = 3
) -> DataFrame:
    """Return department spellings missing from the catalog, with the closest match within ``max_edits``."""
    catalog_df = read_table(spark, data_dir, "cat_departamentos")
    spelling_counts = _normalize_required_columns(
        _read_raw_places(spark, data_dir).groupBy("departamento", "is_sample").count(),
        ["departamento"],
    )
    totals = spelling_counts.groupBy("departamento").agg(
        F.sum(F.when(F.col("is_sample"), F.col("count")).otherwise(0)).alias(
            "sample_count"
        ),
        F.sum(F.when(~F.col("is_sample"), F.col("count")).otherwise(0)).alias(
            "registry_count"
        ),
    )
    unmatched_df = checkpoint_df(
        totals.join(catalog_df, "departamento", "left_anti").withColumnRenamed(
            "departamento", "spelling"
        )
    )
    candidates_df = match_to_vocabulary(
        unmatched_df.select("spelling"), catalog_df.select("departamento"), max_edits
    )
    best_matches = keep_first(
        candidates_df.toDF("spelling", "suggestion", "edits"),
        ["spelling"],
        ["edits", "suggestion"],
    )
    return unmatched_df.join(best_matches, "spelling", "left")


def geo_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from raw place spellings to normalized keys, flagging the most frequent spelling."""
    raw_columns = [f"raw_{name}" for name in GEO_COLUMNS]
    counts = (
        _read_raw_places(spark, data_dir)
        .groupBy(*GEO_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    spellings = checkpoint_df(
        _normalize_required_columns(
            counts.select(
                *[
                    F.col(name).alias(raw_name)
                    for name, raw_name in zip(GEO_COLUMNS, raw_columns)
                ],
                "*",
            ),
            GEO_COLUMNS,
        )
    )
    rank_key = F.struct((-F.col("row_count")).alias("rarity"), *raw_columns)
    place_stats = spellings.groupBy(*GEO_COLUMNS).agg(
        F.count("*").alias("variants"), F.min(rank_key).alias("best")
    )
    return (
        join_lookup(spellings, place_stats, GEO_COLUMNS)
        .withColumn("preferred", rank_key == F.col("best"))
        .drop("best")
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and API registries by provider, place and service, reporting presence and status mismatches."""
    registrations = _normalize_required_columns(
        _read_registrations(spark, data_dir), providers.IDENTITY_COLUMNS
    )
    seq_by_source = {
        name: F.when(F.col("source_rank") == rank, F.col("seq"))
        for rank, name in enumerate(SOURCE_NAMES)
    }
    source_stats = aggregate_by(
        registrations,
        providers.IDENTITY_COLUMNS,
        *[F.count(seq).alias(f"{name}_rows") for name, seq in seq_by_source.items()],
        *[
            F.min_by("estado", seq).alias(f"{name}_estado")
            for name, seq in seq_by_source.items()
        ],
    )
    presence = F.when(F.col("api_rows") == 0, "csv_only").when(
        F.col("csv_rows") == 0, "api_only"
    )
    return cleaning.map_columns(
        source_stats, ["csv_estado", "api_estado"], fold_or_null
    ).select(
        *providers.IDENTITY_COLUMNS,
        "csv_rows",
        "api_rows",
        presence.otherwise("both").alias("presence"),
        "csv_estado",
        "api_estado",
        F.coalesce(F.col("csv_estado") != F.col("api_estado"), F.lit(False)).alias(
            "estado_differs"
        ),
    )


def _match_keys() -> Column:
    """Build the array of match keys for a registration: tax id, email, and name combined with place."""
    email = F.lower(F.trim("email"))
    parts = [F.col(name) for name in ["nombre", *GEO_COLUMNS]]
    # Length prefixes keep the key unambiguous even if a part contains the delimiter.
    name_key = F.concat_ws(":", F.lit("name"), *map(F.length, parts), *parts)
    return F.array_compact(
        F.array(
            F.concat(F.lit("nit:"), blank_to_null("nit")),
            F.when(email.contains("@"), F.concat(F.lit("mail:"), email)),
            F.when(all_of(part.isNotNull() for part in parts), name_key),
        )
    )


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows from both registries into providers using connected components over shared identifiers.

    Graph nodes are identifiers rather than rows, and each row adds edges between its own identifiers. A tax id
    shared by a million rows is therefore a single node, and no pairwise row comparison is needed.
    """
    registrations = cleaning.map_columns(
        _read_registrations(spark, data_dir), ["nombre", *GEO_COLUMNS], fold_or_null
    )
    registrations = checkpoint_df(
        registrations.select(
            *providers.ARRIVAL_ORDER_COLUMNS, _match_keys().alias("identifiers")
        )
    )
    registrations = registrations.withColumn("node", F.get("identifiers", 0))
    edges = registrations.select(
        F.col("node").alias("a"), F.explode(F.slice("identifiers", 2, 2)).alias("b")
    ).distinct()
    labelled_df = join_lookup(
        registrations.drop("identifiers"), connected_components(edges), ["node"]
    )
    members = labelled_df.select(
        *providers.ARRIVAL_ORDER_COLUMNS,
        F.coalesce("component", "node").alias("cluster"),
    )
    return _add_cluster_stats(
        members, F.struct(*providers.ARRIVAL_ORDER_COLUMNS)
    ).select(
        F.get(F.lit(SOURCE_NAMES), "source_rank").alias("source"),
        "seq",
        F.get(F.lit(SOURCE_NAMES), "first.source_rank").alias("cluster_source"),
        F.col("first.seq").alias("cluster_seq"),
        F.col("size").alias("cluster_rows"),
    )


def monitoring_site_clusters(
    spark: SparkSession, data_dir: str, *, metres: float = 100.0
) -> DataFrame:
    """Group sampling locations into sites by single-linkage clustering with a maximum distance of ``metres``."""
    coordinate_columns = [*rules.BOUNDING_BOX]
    aggregates = F.min("first_seq").alias("first_seq"), F.sum("readings").alias(
        "readings"
    )
    staged_df = read_table(spark, data_dir, "stg_new").withColumns(
        {"first_seq": F.col("seq"), "readings": F.lit(1)}
    )
    parsed_df = cleaning.map_columns(
        staged_df.groupBy(*coordinate_columns).agg(*aggregates),
        coordinate_columns,
        decimal_number,
    )
    bounded_df = cleaning.prevent_filter_pushdown(
        cleaning.nullify_out_of_bounds_coordinates(parsed_df, rules.BOUNDING_BOX),
        coordinate_columns,
    )
    locations = (
        bounded_df.dropna(subset=coordinate_columns)
        .groupBy(*coordinate_columns)
        .agg(*aggregates)
    )
    sites = _add_cluster_stats(
        cluster_points(locations, "first_seq", *coordinate_columns, metres), "first_seq"
    )
    return sites.select(
        "first_seq",
        *coordinate_columns,
        "readings",
        F.col("first").alias("site_seq"),
        F.col("size").alias("site_locations"),
    )


def similar_provider_names(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Find pairs of provider names in the same municipality with an edit distance of at most ``max_edits``."""
    names = _normalize_required_columns(
        _read_registrations(spark, data_dir).select(*GEO_COLUMNS, "nombre"),
        [*GEO_COLUMNS, "nombre"],
    )
    return find_similar_pairs(
        names, GEO_COLUMNS, "nombre", max_edits
    ).withColumnsRenamed({"a": "nombre_a", "b": "nombre_b"})
