import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from acequia.llm import url_filter, url_filter_sql
from acequia.operators import skew
from acequia.runtime import create_literal_df
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, load, get_query_plan

# All URLs are synthetic test data.


def create_page_outcomes_df(spark, counts):
    """Build page outcomes from ``{host: (bad count, good count)}``, plus one unlabeled page per host."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_good) in counts.items()
        for is_bad in [None, *[True] * n_bad, *[False] * n_good]
    ]
    return create_literal_df(spark, rows, "url string, bad boolean")


def create_pages_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id long, url string")


def test_rule_verdicts_match_reference_sql(spark, tables):
    result_df = url_filter.url_verdicts(spark, tables)
    assert "Python" not in get_query_plan(result_df)
    rule_verdicts_df = result_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), F.col("verdict")),
    )
    with duckdb.connect() as connection:
        connection.register("pages", load(tables, "pages"))
        assert_rows_equal(
            rule_verdicts_df,
            connection.sql(url_filter_sql.URL_RULE_MATCH_SQL).fetchall(),
        )
    assert_rows_equal(result_df.select("verdict").distinct(), [("allow",), ("block",)])


def test_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        "HTTP://WWW.Éxample.ORG/Es/?q=://x#y": (
            "www.Éxample.org",
            "/Es/",
            "org/",
            "allow",
        ),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x/es/": ("example.org", "", None, "allow"),
        "http://a.b.example.org/es/x\ny": (
            "a.b.example.org",
            "/es/x\ny",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        f"x://com/de/{'a' * 100_000}": (
            "com",
            f"/de/{'a' * 100_000}",
            "com/de/",
            "block",
        ),
    }
    pages_df = add_conflicting_columns(
        create_pages_df(spark, [*cases, *cases]),
        "host",
        "verdict",
        "alpha",
        "page",
        "bad",
    )
    classified_df = url_filter.classify_urls(
        pages_df, create_page_outcomes_df(spark, {}), url_filter.URL_RULES
    )
    expected = [(url, *result, "mine") for url, result in cases.items()]
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "alpha"),
        expected * 2,
    )


def test_hosts_with_few_labels_fall_back_to_domain_and_suffix_priors(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 1)
    counts = {
        f"{subdomain}.site{site}.test": (1 + site % 2, 19)
        for site in range(12)
        for subdomain in "abc"
    }
    counts |= {f"{subdomain}.junk.test": (18, 2) for subdomain in "abcdefghijkl"}
    counts |= {f"www.site{site}.invalid": (19, 1) for site in range(20)}
    counts |= {
        "unlucky.site1.test": (2, 0),
        "hacked.site2.test": (190, 10),
        "honest.junk.test": (2, 38),
    }
    expected_verdicts = {
        "http://a.site0.test/": "allow",
        "http://unlucky.site1.test/": "allow",
        "http://hacked.site2.test/": "block",
        "http://hacked.site2.test/help/": "allow",
        "http://a.junk.test/": "block",
        "http://honest.junk.test/": "allow",
        "http://unseen.junk.test/": None,
        "http://unseen.site3.test/": "allow",
        "http://unseen.invalid/": None,
        "http://unseen.test/": "allow",
    }
    rules = [url_filter.UrlRule("allow", "site2.test", "/help/")]
    rows = collect_by_id(
        url_filter.classify_urls(
            create_pages_df(spark, expected_verdicts),
            create_page_outcomes_df(spark, counts),
            rules,
        )
    )
    assert all(
        verdict in (None, rows[page_id]["verdict"])
        for page_id, verdict in enumerate(expected_verdicts.values())
    )
    assert rows[6]["bad_rate"] > 0.7 and rows[7]["bad_rate"] < 0.2
    assert rows[8]["bad_rate"] > 0.8 and rows[9]["bad_rate"] < 0.5


def test_host_reputation_recovers_prior_and_outperforms_raw_rates(spark):
    rng = np.random.default_rng(3)
    true_rates = rng.beta(2, 8, 1500)
    bad_counts = rng.binomial(8, true_rates)
    counts = {
        f"h{index}.one.co.uk": (int(count), 8 - int(count))
        for index, count in enumerate(bad_counts)
    }
    rows = collect_by_id(
        url_filter.compute_host_reputation(
            create_page_outcomes_df(
                spark, counts | {"me@10.0.0.1:81": (0, 0), "x.y.test.": (0, 0)}
            )
        )
    )
    alpha, beta = np.array(
        [(rows[host]["alpha"], rows[host]["beta"]) for host in counts]
    ).T
    assert (alpha - bad_counts).mean() == pytest.approx(2, rel=0.25) and (
        beta - 8 + bad_counts
    ).mean() == pytest.approx(8, rel=0.25)
    assert (
        np.square(alpha / (alpha + beta) - true_rates).mean()
        < 0.6 * np.square(bad_counts / 8 - true_rates).mean()
    )
    edge_case_hosts = ("h0.one.co.uk", "me@10.0.0.1:81", "x.y.test.")
    domain_suffix_pairs = [
        (rows[host]["domain"], rows[host]["suffix"]) for host in edge_case_hosts
    ]
    assert domain_suffix_pairs == [
        ("one.co.uk", "co.uk"),
        ("10.0.0.1", ""),
        ("y.test", "test"),
    ]


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [(0.3, 2.0), (2.0, 8.0), (9.0, 3.0), (30.0, 20.0), (900.0, 700.0)]
    bounds = (
        spark.range(1)
        .select(
            *[url_filter.beta_lower_bound(F.lit(a), F.lit(b), 0.95) for a, b in shapes]
        )
        .first()
    )
    empirical_quantiles = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert list(bounds) == pytest.approx(empirical_quantiles, abs=0.03)


def test_pages_are_joined_to_document_labels_by_title(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "Fish & chips\nand more"), (2, "w" * 90), (3, "Unlabelled"), (4, None)],
    )
    labels = [(1, 0, None), (2, 1, 0), (3, None, None), (4, 0, 1)]
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    titles = ["Fish &amp; chips\nand more", "w" * 60, "Unlabelled", ""]
    rows = [
        *(
            (str(index), f"<title>{title}</title>")
            for index, title in enumerate(titles)
        ),
        ("4", None),
    ]
    pages_df = create_literal_df(spark, rows, "url string, html string")
    assert_rows_equal(
        url_filter.label_pages_by_title(pages_df, docs_df, labels_df),
        [("0", True), ("1", False)],
    )


def test_classify_urls_handles_empty_input(spark):
    assert (
        url_filter.classify_urls(
            create_pages_df(spark, []), create_page_outcomes_df(spark, {})
        ).collect()
        == []
    )
