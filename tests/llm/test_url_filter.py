"""Tests for URL filtering. All URLs are fictional."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from membermix.llm.url_filter import (
    UrlRule,
    beta_quantile,
    filter_urls,
    compute_host_reputation,
)
from tests.llm.support import sorted_rows


def make_labelled_pages_df(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"x://{host}/{n}", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame([*rows, (None, None)], "url string, bad boolean")


def test_beta_quantile_matches_empirical_quantiles():
    alpha, beta = np.array(
        [[1, 1], [0.3, 1.7], [40, 2], [5, 0.05], [2e6, 8e6]], float
    ).T
    samples = np.random.default_rng(0).beta(alpha, beta, size=(400_000, len(alpha)))
    for probability in (0.05, 0.5, 0.95):
        expected = np.quantile(samples, probability, axis=0)
        np.testing.assert_allclose(
            beta_quantile(alpha, beta, probability), expected, atol=0.01
        )


def test_reputation_is_pooled_across_domain_hierarchy(spark):
    counts = {f"h{n}.good{n % 8}.org": (n % 3, 30) for n in range(40)}
    counts |= {f"h{n}.farm.co.uk": (28 + n % 3, 30) for n in range(8)}
    counts |= {
        "unlucky.good1.org": (1, 1),
        "rogue.good2.org": (190, 200),
        "a.fine.co.uk": (0, 30),
    }
    expected = {
        "h0.good0.org": "allow",
        "unlucky.good1.org": "allow",
        "rogue.good2.org": "block",
        "h0.farm.co.uk": "block",
        "new.farm.co.uk": "block",
        "user@new.farm.co.uk:8080": "block",
        "new.fine.co.uk": "allow",
        "new.unknown.example": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = spark.createDataFrame(
        [(f"https://{host}/x",) for host in expected], "url string"
    )
    result_df = filter_urls(pages_df, make_labelled_pages_df(spark, counts))
    assert dict(result_df.select("host", "verdict").collect()) == expected


def test_shrinkage_reduces_error_and_lower_bounds_cover_true_rates(spark):
    rng = np.random.default_rng(1)
    domain_rates = np.repeat(rng.beta(2, 5, 40), 15)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    hosts = [f"h{n}.d{n // 15}.org" for n in range(len(true_rates))]
    bad_counts = rng.binomial(6, true_rates)
    labelled_df = make_labelled_pages_df(
        spark, {host: (int(n), 6) for host, n in zip(hosts, bad_counts)}
    )
    actual = compute_host_reputation(
        spark.createDataFrame([], "host string"), labelled_df
    ).toPandas()
    actual = actual.set_index("host").loc[hosts]
    assert ((actual.bad_share - true_rates) ** 2).sum() < 0.4 * (
        (bad_counts / 6 - true_rates) ** 2
    ).sum()
    assert (true_rates > actual.bad_bound).mean() >= 0.88


def test_longest_matching_rule_overrides_shorter_rules_and_reputation(spark):
    rules = [UrlRule("allow", "bad.org"), UrlRule("allow", "org", "/abc/d")]
    rules += [UrlRule("block", "bad.org", "/a")]
    cases = [
        ("x://A.Bad.ORG/Page?q=/a#/a", "a.bad.org", "/Page", "bad.org/", "allow"),
        *[("x://bad.org/abc/d", "bad.org", "/abc/d", "bad.org/a", "block")] * 2,
        ("x://notbad.org/abc/d", "notbad.org", "/abc/d", "org/abc/d", "allow"),
        ("x://bad.org?y://z/", "bad.org", "", None, "block"),
        ("bad.org/a", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    name_collision_df = pages_df.withColumns(
        {name: lit(0) for name in ("host", "bad_bound", "bad", "rule")}
    )
    counts = {"bad.org": (50, 50), "good.net": (0, 100)}
    result_df = filter_urls(
        name_collision_df, make_labelled_pages_df(spark, counts), rules
    )
    verdicts_df = result_df.select("url", "host", "path", "rule", "verdict")
    assert sorted_rows(verdicts_df) == sorted_rows(cases)
    with pytest.raises(ValueError):
        filter_urls(
            pages_df, make_labelled_pages_df(spark, {}), [UrlRule("maybe", "org")]
        )
