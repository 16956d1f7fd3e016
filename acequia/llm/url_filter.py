"""URL filtering by static rules, falling back to an empirical-Bayes host reputation score when no rule matches.

Pages are labelled good or bad. Bad-page rates follow a hierarchical model: host within registered domain, within
public suffix, within the global rate. The variance at each level is estimated from the labels. Hosts with few labels
are shrunk toward their parent's rate, while hosts with many stay close to their observed rate. A host is blocked only
if the lower bound of its posterior rate exceeds the threshold.

The implementation uses only built-in expressions, aggregations and salted joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import materialize_step, expand_struct
from acequia.operators.skew import salted_join
from acequia.runtime import compute_scalar
from acequia.sources.tables import read_table


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, restricted to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "com.co",
    "org.uk",
)

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95

# Intraclass correlation: the fallback when it cannot be estimated from the labels, and the bounds on the estimate.
DEFAULT_CORRELATION = 0.1
CORRELATION_RANGE = (0.001, 0.9)

# A page's title is the first line of its document, truncated to this many characters.
TITLE_CHARS = 60
HTML_ESCAPES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#x27;", "'"),
    ("&amp;", "&"),
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def find_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr


def _extract_domain_and_suffix(
    host: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace(host, r"\A[^@]*@|\.?(:[0-9]*)?\z", "")
    suffix_length = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        suffix_length = F.when(
            F.substring_index(hostname, ".", -count).isin(*multi_label_suffixes), count
        ).otherwise(suffix_length)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(r"\A([0-9.]+|\[.*\])\z")
    return {
        "domain": F.when(is_ip_address, hostname).otherwise(
            take_last_labels(suffix_length + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(take_last_labels(suffix_length)),
    }


def _estimate_intraclass_correlation(
    groups_df: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate one level's beta-binomial intraclass correlation using Kleinman's method of moments (1973).

    This measures overdispersion: the variance of group rates around their parent's rate, in excess of sampling noise.
    """
    counts_df = groups_df.filter("n_labelled > 0").selectExpr(
        *parent_keys, "double(n_labelled) AS n", "double(n_bad) AS bad"
    )
    moments_df = counts_df.groupBy(*parent_keys).agg(
        F.expr("sum(bad) / sum(n) * (1 - sum(bad) / sum(n))").alias("variance"),
        F.expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n)").alias("scatter"),
        F.expr("count(*) - 1").alias("freedom"),
        F.expr("sum(n) - sum(n * n) / sum(n)").alias("size"),
    )
    estimate = compute_scalar(
        moments_df,
        F.expr(
            "try_divide(sum(scatter - variance * freedom), sum(variance * (size - freedom)))"
        ),
    )
    lower, upper = CORRELATION_RANGE
    return DEFAULT_CORRELATION if estimate is None else min(max(estimate, lower), upper)


def _compute_posterior(correlation: float) -> dict[str, Column]:
    """Compute a group's Beta posterior from the parent posterior in the ``alpha`` and ``beta`` columns.

    The prior is the parent posterior minus the group's own pages, to avoid double counting, and is widened to account
    for between-group variance.
    """
    n_bad = F.col("n_bad")
    n_good = F.col("n_labelled") - F.col("n_bad")
    prior_bad = F.col("alpha") - n_bad
    prior_good = F.col("beta") - n_good
    prior_weight = (1 - correlation) / (1 + correlation * (prior_bad + prior_good))
    return {
        "alpha": prior_weight * prior_bad + n_bad,
        "beta": prior_weight * prior_good + n_good,
    }


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a Beta distribution at ``confidence``, using the Wilson approximation."""
    z = NormalDist().inv_cdf(confidence)
    n = alpha + beta
    return (alpha + z * z / 2 - z * F.sqrt(alpha * beta / n + z * z / 4)) / (n + z * z)


def compute_host_reputation(
    outcomes_df: DataFrame, multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> DataFrame:
    """Return ``domain``, ``suffix``, ``n_labelled``, ``n_bad`` and the Beta(``alpha``, ``beta``) posterior per ``host``.

    ``outcomes_df`` must have ``url`` and a boolean ``bad`` column. Rows where ``bad`` is null add their host to the
    output but do not affect the counts.
    """
    count_exprs = [F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")]
    hosts_df = outcomes_df.groupBy(extract_host("url").alias("host")).agg(*count_exprs)
    hosts_df = materialize_step(
        hosts_df.withColumns(
            _extract_domain_and_suffix(F.col("host"), multi_label_suffixes)
        ),
        "hosts",
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_labelled", "n_bad")
    ]
    domains_df = materialize_step(
        hosts_df.groupBy("suffix", "domain").agg(*sum_exprs), "domains"
    )
    suffixes_df = domains_df.groupBy("suffix").agg(*sum_exprs)

    n_labelled, n_bad = domains_df.agg(*sum_exprs).first()
    global_posterior = {
        "alpha": F.lit(1.0 + n_bad),
        "beta": F.lit(1.0 + n_labelled - n_bad),
    }
    reputation_df = materialize_step(
        suffixes_df.withColumns(global_posterior).withColumns(
            _compute_posterior(_estimate_intraclass_correlation(suffixes_df, []))
        ),
        "reputation",
    )
    for groups_df, parent_keys in (
        (domains_df, ["suffix"]),
        (hosts_df, ["suffix", "domain"]),
    ):
        with_parent_df = salted_join(
            groups_df,
            reputation_df.select(*parent_keys, "alpha", "beta"),
            parent_keys,
            "inner",
        )
        reputation_df = materialize_step(
            with_parent_df.withColumns(
                _compute_posterior(
                    _estimate_intraclass_correlation(groups_df, parent_keys)
                )
            ),
            "reputation",
        )
    return reputation_df.select(
        "host", "domain", "suffix", "n_labelled", "n_bad", "alpha", "beta"
    )


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each row's ``url`` using ``rules``, falling back to the host reputation computed from ``outcomes_df``.

    Adds ``host``, ``path``, the matching ``rule`` (or null), the ``verdict`` (allow or block), and the host's
    posterior ``bad_rate`` with its lower bound ``bad_rate_bound``. Null URLs and URLs without ``://`` map to the
    empty host, which is scored like any other. Outcomes are not deduplicated. If there are no outcomes, URLs that
    match no rule are allowed.
    """
    unlabelled_df = pages_df.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation_df = compute_host_reputation(
        unlabelled_df.union(outcomes_df.select("url", "bad")), multi_label_suffixes
    )
    parsed_df = pages_df.select(
        F.struct("*").alias("page"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    joined_df = salted_join(
        parsed_df, reputation_df.select("host", "alpha", "beta"), ["host"]
    )

    alpha, beta = F.col("alpha"), F.col("beta")
    lower_bound = beta_lower_bound(alpha, beta, confidence)
    matched_rule = find_matching_rule(F.col("host"), F.col("path"), rules)
    result_struct = F.struct(
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        F.coalesce(
            matched_rule["verdict"],
            F.when(lower_bound > max_bad_rate, "block").otherwise("allow"),
        ).alias("verdict"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        lower_bound.alias("bad_rate_bound"),
    )
    return expand_struct(joined_df, result_struct, onto="page.*")


def label_pages_by_title(
    pages_df: DataFrame, docs_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join pages to labelled documents on title and return ``url`` and ``bad`` for the matching pages.

    A document is bad if it is toxic or low quality. Documents that share a title are resolved by majority vote.
    """
    is_bad = F.expr("toxic <=> 1 OR quality <=> 0").cast("int").alias("bad")
    doc_labels_df = labels_df.dropna(how="all", subset=["toxic", "quality"]).select(
        "doc_id", is_bad
    )
    doc_titles_df = docs_df.select(
        "doc_id",
        F.regexp_extract("text", rf"\A[^\n]{{0,{TITLE_CHARS}}}", 0).alias("title"),
    )
    majority_vote = (F.avg("bad") > 0.5).alias("bad")
    title_labels_df = materialize_step(
        doc_titles_df.join(doc_labels_df, "doc_id")
        .filter("title != ''")
        .groupBy("title")
        .agg(majority_vote),
        "titles",
    )

    title = F.regexp_extract("html", r"<title>([^<\n]*)", 1)
    for entity, character in HTML_ESCAPES:
        title = F.replace(title, F.lit(entity), F.lit(character))
    page_titles_df = materialize_step(
        pages_df.select("url", title.alias("title")), "page-titles"
    )
    return salted_join(page_titles_df, title_labels_df, ["title"], "inner").select(
        "url", "bad"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and allow/block verdict, using ``URL_RULES`` first and then host reputation."""
    pages_df, docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages_df.select("page_id", "url"),
        label_pages_by_title(pages_df, docs_df, labels_df),
        URL_RULES,
    ).drop("url")
