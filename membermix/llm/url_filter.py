"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

A host's reputation is a beta posterior over its share of bad pages. Priors are hierarchical: a
host's is centred on its registered domain's share, the domain's on its public suffix's, and the
suffix's on the global share. The prior weight at each level is estimated from the labelled pages.
A single bad page therefore does not block a host, while a new host under a bad domain starts with
a poor reputation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    count_if,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from membermix.llm.corpus import checkpoint_to_storage
from membermix.llm.expressions import ascii_lower, text_or_empty

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple("""
    ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx
    com.sg com.tr com.tw edu.au edu.tw gov.tw gov.uk net.au org.au org.tw org.uk
    """.split())

# Minimum and maximum prior weight, as a pseudo-count of pages.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("suffix", "domain", "host")


class UrlRule(NamedTuple):
    """A rule applying `verdict` to `host` and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(regexp_extract(url, _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    return regexp_extract(url, _URL_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_bound` columns to `pages`.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, a
    page is blocked when its host's share of bad pages exceeds `max_bad_share` at the given
    `confidence`, and allowed otherwise. See `compute_host_reputation` for `outcomes`.

    A `url` that is null or lacks ``://`` has an empty host and path. Duplicate rows get the same
    verdict, and empty input gives empty output. Other columns pass through; existing columns with
    the same names as the new ones are replaced.
    """
    url = text_or_empty("url")
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    reputation = compute_host_reputation(parsed, outcomes, confidence, suffixes)
    scores = checkpoint_to_storage(reputation.select("host", "bad_share", "bad_bound"))
    rule = _match_longest_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col("bad_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    scored = parsed.drop("bad_share", "bad_bound").join(scores, "host", "left")
    return scored.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return one row per `host` in either input, with its posterior share of bad pages.

    `outcomes` has one row per labelled page: its `url` and a `bad` flag (null if unknown).
    `bad_share` is the posterior mean, and `bad_bound` is the lower credible bound at the given
    `confidence`. With no outcomes, every share is 0.5 and every bound is low.
    """
    labelled = outcomes.select(url_host(text_or_empty("url")).alias("host"), "bad")
    counts = (
        labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(F.count("bad").alias("n_labelled"), count_if("bad").alias("n_bad"))
    )
    counts = checkpoint_to_storage(_with_domain(counts, suffixes))
    sum_aggs = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    n_labelled, n_bad = counts.agg(*sum_aggs).fillna(0).first()
    parent_priors = None
    for depth in range(len(_HOST_LEVELS)):
        group_keys = list(_HOST_LEVELS[: depth + 1])
        groups = counts.groupBy(group_keys).agg(*sum_aggs)
        if parent_priors is None:
            groups = groups.withColumn("prior", lit((n_bad + 1) / (n_labelled + 2)))
        else:
            groups = groups.join(parent_priors, group_keys[:-1])
        posterior = _with_beta_posterior(checkpoint_to_storage(groups))
        parent_priors = posterior.select(*group_keys, col("bad_share").alias("prior"))

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    return posterior.withColumn("bad_bound", lower_bound("alpha", "beta"))


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by numerically integrating the smooth density of the log-odds."""
    a, b = alpha[:, None], beta[:, None]
    grid = np.linspace(-9, 9, 361)
    scale = np.sqrt(1 / a + 1 / a**2 + 1 / b + 1 / b**2)
    log_odds = np.log(a / b) + scale * grid
    log_density = -a * np.logaddexp(0, -log_odds) - b * np.logaddexp(0, log_odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    mass /= mass.sum(axis=1, keepdims=True)
    cdf = mass.cumsum(axis=1)
    bin_index = np.arange(len(alpha)), (cdf >= probability).argmax(axis=1)
    bin_offset = 0.5 - (cdf[bin_index] - probability) / mass[bin_index]
    quantile = log_odds[bin_index] + bin_offset * scale[:, 0] * (grid[1] - grid[0])
    return np.exp(-np.logaddexp(0, -quantile))


def _with_beta_posterior(groups: DataFrame) -> DataFrame:
    """Add each group's beta posterior, estimating the prior weight by the method of moments.

    With prior weight w, a count's squared z-score has mean 1 + (n - 1) / (w + 1). This is solved
    for w across all groups, weighted so that no single large group dominates.
    """
    n = col("n_labelled")
    n_bad = col("n_bad")
    prior = col("prior")
    overdispersion = F.pow(n_bad - n * prior, 2) / (n * prior * (1 - prior)) - 1
    moment_estimate = try_divide(F.sum(overdispersion / n), F.sum((n - 1) / n))
    (correlation,) = groups.filter(n > 1).agg(moment_estimate).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    weight = (
        min_weight
        if correlation is None
        else max(min_weight, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
    )
    alpha = weight * prior + n_bad
    beta = weight * (1 - prior) + (n - n_bad)
    share = least(alpha / (alpha + beta), lit(1 - 1e-12))
    return groups.withColumns({"alpha": alpha, "beta": beta, "bad_share": share})


def _with_domain(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add `suffix` and `domain`, ignoring userinfo and port. An IP address is its own domain."""
    hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?\z", "")
    labels = split(hostname, r"\.")

    def last_labels(count: Column | int) -> Column:
        n_labels = least(size(labels), lit(count))
        return array_join(F.slice(labels, -n_labels, n_labels), ".")

    depths = {suffix.count(".") + 1 for suffix in suffixes}
    matched_depths = [
        when(last_labels(depth).isin(*suffixes), depth) for depth in depths
    ]
    depth = array_max(array(lit(1), *matched_depths))
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
    return hosts.withColumns(
        {
            "suffix": when(is_ip_address, "").otherwise(last_labels(depth)),
            "domain": when(is_ip_address, hostname).otherwise(last_labels(depth + 1)),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("name"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_match = lit(None).cast("struct<name:string,verdict:string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)
