"""Tests for URL rules and for reputation estimates on hosts with known bad-page rates."""

import numpy as np
import pytest

from plugcast.llm import queries
from plugcast.llm.url_reputation import host_reputation, classify_urls
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    pages,
    with_colliding_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, table


def make_labelled_pages(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled pages from a mapping of host to (total pages, bad pages)."""
    rows = [
        (f"https://{host}/{page}", page < n_bad)
        for host, (n, n_bad) in host_counts.items()
        for page in range(n)
    ]
    return table(spark, rows, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://u@É.NET:80/fr/": ("u@É.net:80", "/fr/", None, "allow"),
        "a?b://net/es/\nc://d/e": ("net", "/es/\nc://d/e", "net/es/", "block"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
    }
    pages_df = with_colliding_columns(
        pages(spark, [(None, url, None) for url in expected] * 2), "host", "verdict"
    )
    classified_df = classify_urls(
        pages_df, make_labelled_pages(spark, {}), queries.URL_RULES
    )
    assert_no_python_udfs(classified_df)
    rows = classified_df.collect()
    assert_colliding_columns_preserved(rows)
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_reputation_is_pooled_by_domain_and_weighted_by_sample_size(no_broadcasts):
    host_counts = {
        f"{host}.site{n}.org": (20, 2 + (n + len(host)) % 3)
        for n in range(30)
        for host in ("a", "bb")
    }
    host_counts |= {f"h{n}.farm.co.uk": (15, 14) for n in range(4)}
    host_counts |= {
        "a.fine.co.uk": (40, 3),
        "unlucky.site1.org": (2, 2),
        "hacked.site2.org": (300, 280),
    }
    expected = {
        "h0.farm.co.uk": "block",
        "user@H1.farm.co.uk.:8080": "block",
        "unseen.farm.co.uk": "block",
        "unseen.fine.co.uk": "allow",
        "unseen.elsewhere.org": "allow",
        "unlucky.site1.org": "allow",
        "hacked.site2.org": "block",
        "a.site2.org": "allow",
        "10.0.0.1": "allow",
    }
    pages_df = pages(
        no_broadcasts, [(n, f"http://{host}/", None) for n, host in enumerate(expected)]
    )
    classified_df = classify_urls(
        pages_df, make_labelled_pages(no_broadcasts, host_counts)
    )
    assert (
        dict(
            zip(
                expected,
                (
                    row[1]
                    for row in collect_sorted_rows(classified_df, "page_id", "verdict")
                ),
            )
        )
        == expected
    )


def test_reputation_recovers_prior_and_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 1500)
    page_counts = rng.integers(1, 30, 1500)
    bad_counts = rng.binomial(page_counts, true_rates).tolist()
    host_counts = {
        f"h{i:04}.example.org": pair
        for i, pair in enumerate(zip(page_counts.tolist(), bad_counts))
    }
    result = (
        host_reputation(make_labelled_pages(spark, host_counts))
        .toArrow()
        .to_pandas()
        .sort_values("site")
    )
    assert (result.alpha + result.beta - result.n).to_numpy() == pytest.approx(
        10, rel=0.2
    )
    assert np.mean((result.bad_rate - true_rates) ** 2) < 0.5 * np.mean(
        (result.bad / result.n - true_rates) ** 2
    )
    assert np.mean(result.bad_rate_bound <= true_rates) == pytest.approx(0.95, abs=0.03)


def test_pages_inherit_document_labels(spark, tmp_path):
    rows = [
        (n, f"http://{['good', 'poor', 'toxic'][n % 3]}.org/de/{n}.html?p=1", None)
        for n in range(90)
    ]
    labels = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(60)] + [
        (61, None, None)
    ]
    classified_df = queries.url_verdicts(
        spark, write_corpus(spark, tmp_path, pages=rows, labels=labels)
    )
    assert collect_sorted_rows(classified_df.groupBy("host", "verdict").count()) == [
        ("good.org", "allow", 30),
        ("poor.org", "block", 30),
        ("toxic.org", "block", 30),
    ]
