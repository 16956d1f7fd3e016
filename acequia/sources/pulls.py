"""Parse the raw responses of a paginated JSON API into records.

The input has one row per request: ``pull_id``, ``page_offset``, ``attempt``, ``page_limit``, ``http_status``
and ``body``. A pull starts at offset 0, advances by each page's limit and ends at the first page with fewer
records than its limit. It fails at an offset where no attempt returned a valid response.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import normalize_header_array
from acequia.operators.graph import find_reachable_nodes
from acequia.operators.skew import join_lookup, add_running_totals
from acequia.runtime import checkpoint_df

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4
RESPONSE_SCHEMA = "pull_id bigint, page_offset bigint, attempt int, page_limit int, http_status int, body string"
PAGE_KEY = ["pull_id", "page_offset"]
ENVELOPE_SCHEMA = "page struct<data: array<map<string, string>>>, closed boolean, _corrupt_record string"


def parse_response_bodies(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``, parsed from a top-level or ``data`` array of objects; otherwise null."""
    body = F.col("body")
    page_json = F.when(
        body.rlike(r"\A\s*\["), F.concat(F.lit('{"data":'), body, F.lit("}"))
    ).otherwise(body)
    # The parser stops after the first JSON value, so append a sentinel field to verify the whole body was parsed.
    envelope_json = F.concat(F.lit('{"page":'), page_json, F.lit(',"closed":true}'))
    options = {
        "allowSingleQuotes": "false",
        "columnNameOfCorruptRecord": "_corrupt_record",
    }
    parsed_df = responses_df.withColumn(
        "body", F.from_json(envelope_json, ENVELOPE_SCHEMA, options)
    )
    records = F.col("body.page.data")
    is_well_formed = (
        F.col("body.closed")
        & F.col("body._corrupt_record").isNull()
        & F.forall(records, F.isnotnull)
    )
    return parsed_df.withColumn("records", F.when(is_well_formed, records)).drop("body")


def _build_candidate_offsets(responses_df: DataFrame) -> DataFrame:
    """Return every offset that has a valid page or that a pull may request. Missing pages have null columns."""
    record_counts_df = parse_response_bodies(responses_df).withColumn(
        "records", F.array_size("records")
    )
    is_valid = (
        (F.col("attempt") <= MAX_ATTEMPTS)
        & (F.col("http_status") == 200)
        & (F.col("page_limit") > 0)
        & F.col("records").isNotNull()
    )
    next_offset = F.when(
        F.col("records") >= F.col("page_limit"), F.try_add("page_offset", "page_limit")
    )
    page_metadata = F.struct(
        "attempt", "page_limit", "records", next_offset.alias("next_offset")
    )
    pages_df = record_counts_df.groupBy(*PAGE_KEY).agg(
        F.min(F.when(is_valid, page_metadata)).alias("page")
    )

    valid_offset = F.when(F.col("page").isNotNull(), F.col("page_offset"))
    candidates_df = pages_df.withColumn(
        "offset", F.explode(F.array(F.lit(0), valid_offset, "page.next_offset"))
    )
    return (
        candidates_df.filter("offset >= 0")
        .groupBy("pull_id", "offset")
        .agg(
            F.min(F.when(F.col("offset") == F.col("page_offset"), F.col("page"))).alias(
                "page"
            )
        )
        .select("pull_id", F.col("offset").alias("page_offset"), "page.*")
    )


def _truncate_at_first_terminal_page(offsets_df: DataFrame) -> DataFrame:
    flagged_df = offsets_df.withColumn(
        "ends", F.col("next_offset").isNull().cast("int")
    )
    totals_df = add_running_totals(
        flagged_df, ["pull_id"], "page_offset", ["ends", "page_limit", "records"]
    )
    return totals_df.filter("ends_before = 0").select(
        *offsets_df.columns, "page_limit_before", "records_before"
    )


def trace_pagination(responses_df: DataFrame) -> DataFrame:
    """Return one row per offset that a pull reaches, with the running total ``records_before``.

    A failed offset has a null ``attempt``. Pages are normally contiguous, which a single running total verifies.
    Graph traversal over ``next_offset`` is used only if a pull has unreachable pages between its reachable ones.
    """
    offsets_df = checkpoint_df(_build_candidate_offsets(responses_df))
    trace_df = checkpoint_df(_truncate_at_first_terminal_page(offsets_df))
    if trace_df.filter("page_limit_before != page_offset").isEmpty():
        return trace_df
    reachable_df = find_reachable_nodes(
        offsets_df, ["pull_id"], "page_offset", "next_offset", start=0
    )
    return checkpoint_df(
        _truncate_at_first_terminal_page(
            offsets_df.join(reachable_df, PAGE_KEY, "left_semi")
        )
    )


def summarize_pulls(trace_df: DataFrame) -> DataFrame:
    """Return each pull's completion status, offset to resume from if it failed, and page, record and retry counts."""
    failed_offset = F.max(F.when(F.col("attempt").isNull(), F.col("page_offset")))
    return trace_df.groupBy("pull_id").agg(
        failed_offset.isNull().alias("complete"),
        failed_offset.alias("failed_offset"),
        F.count("attempt").alias("pages_read"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records_read"),
        F.coalesce(F.sum(F.col("attempt") - 1), F.lit(0)).alias("retries"),
    )


def explode_page_records(pages_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode ``body`` into one row per record: the other page columns, a 0-based ``position``, and ``columns``.

    JSON keys are matched by normalized name, so their spelling may vary between records.
    """
    distinct_keys = F.array_distinct(
        F.flatten(F.transform("records", lambda record: F.map_keys(record)))
    )
    key_variants = F.transform(
        F.lit(list(columns)),
        lambda name: F.filter("keys", lambda _, i: F.get("names", i) == name),
    )
    passthrough_columns = pages_df.drop("body").columns
    records_df = (
        parse_response_bodies(pages_df)
        .withColumn("keys", distinct_keys)
        .withColumn("names", normalize_header_array(F.col("keys")))
        .withColumn("spellings", key_variants)
        # A non-outer explode would make Spark parse every body a second time to filter out empty pages.
        .select(
            *passthrough_columns,
            "spellings",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .filter(F.col("position").isNotNull())
    )
    values = F.transform(
        "spellings",
        lambda keys: F.get(
            F.array_compact(F.transform(keys, lambda key: F.col("record")[key])), 0
        ),
    )
    value_columns = [F.col("values")[i].alias(name) for i, name in enumerate(columns)]
    return records_df.withColumn("values", values).select(
        *passthrough_columns, "position", *value_columns
    )


def read_pulls(
    responses_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the records of complete pulls, numbered from 1 within each pull, and a summary of failed pulls."""
    trace_df = trace_pagination(responses_df)
    failed_df = checkpoint_df(summarize_pulls(trace_df).filter("not complete"))
    if failed_count := failed_df.count():
        log.warning("Failed pulls, which give no records: %d", failed_count)
    complete_df = join_lookup(
        trace_df, failed_df.select("pull_id"), ["pull_id"], "left_anti"
    )
    join_keys = [*PAGE_KEY, "attempt"]
    pages_df = join_lookup(
        responses_df,
        complete_df.select(*join_keys, "records_before"),
        join_keys,
        "inner",
    )
    records_df = explode_page_records(
        pages_df.select("pull_id", "records_before", "body"), columns
    )
    record_no = (F.col("records_before") + F.col("position") + 1).alias("record_no")
    return records_df.select("pull_id", record_no, *columns), failed_df
