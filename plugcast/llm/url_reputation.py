"""URL filtering with static rules and empirical-Bayes host reputation.

Bad-page rates have hierarchical beta priors: a host's prior is centred on its registered domain's rate,
a domain's on its suffix's rate, and a suffix's on the global rate. Each level's prior strength is
estimated by the method of moments. A host is blocked when its posterior lower bound exceeds the threshold,
so two bad pages alone do not block a host, while an unseen host under a bad domain is blocked.

Implemented entirely in Spark SQL. Pages are pre-aggregated per host before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.llm.frames import (
    join_lookup,
    normalize_host,
    join_aggregate,
    url_host,
    url_path,
)

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.kr co.nz co.uk com.au com.br com.cn org.uk".split()
)

_LEVELS = ("suffix", "domain", "site")
_IP_ADDRESS_PATTERN = r"^([0-9]+(\.[0-9]+){3}|\[.*\])\z"
# Bounds on the prior strength, as a pseudo-count of pages.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence`` level."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to every page.

    ``labels`` contains the ``url`` and ``bad`` flag of each labelled page. The longest matching rule sets
    the verdict, with ties broken by rule order; if none matches, host reputation is used. A URL that is
    null or lacks ``://`` has an empty host and path, and all such pages share one reputation.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = host_reputation(labels.select("url", "bad").union(unlabelled), policy)
    pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, sorted_rules), F.lit(None).cast("array<string>")
    )

    def build_verdict_columns(lookup_row: Column) -> dict[str, Column]:
        reputation_verdict = F.when(
            lookup_row["bad_rate_bound"] > policy.max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        columns = {
            "rule": best_match[0],
            "verdict": F.coalesce(best_match[1], reputation_verdict),
        }
        return columns | {
            name: lookup_row[name] for name in ("bad_rate", "bad_rate_bound")
        }

    return join_lookup(
        pages,
        normalize_host(host),
        reputation.withColumnRenamed("site", "key"),
        build_verdict_columns,
    )


def host_reputation(
    labels: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute and materialize the reputation of each ``site`` (the host without user name or port).

    ``n`` and ``bad`` count its labelled and bad pages; null labels are ignored and rows are not
    deduplicated. ``bad_rate`` is the posterior mean and ``bad_rate_bound`` is its lower bound under the
    normal approximation.
    """
    counts = labels.groupBy(normalize_host(url_host("url")).alias("site"))
    counts = counts.agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    sites = materialize(
        counts.withColumns(_suffix_and_domain(F.col("site"), policy)), "site-outcomes"
    )

    totals = [F.sum(name).alias(name) for name in ("n", "bad")]
    n, n_bad = (count or 0 for count in sites.agg(*totals).first())
    posteriors = None
    for depth in range(len(_LEVELS)):
        level_stats = sites.groupBy(*_LEVELS[: depth + 1]).agg(*totals)
        if posteriors is None:
            level_stats = level_stats.withColumns(
                {"alpha": F.lit(1.0 + n_bad), "beta": F.lit(1.0 + n - n_bad)}
            )
        else:
            level_stats = join_aggregate(
                level_stats, posteriors.drop("n", "bad"), _LEVELS[:depth]
            )
        posteriors = _update_posterior(materialize(level_stats, "reputation-level"))

    concentration = F.col("alpha") + F.col("beta")
    rate = F.col("alpha") / concentration
    margin = NormalDist().inv_cdf(policy.confidence) * F.sqrt(
        rate * (1 - rate) / (concentration + 1)
    )
    columns = {
        "bad_rate": rate,
        "bad_rate_bound": F.greatest(rate - margin, F.lit(0.0)),
    }
    return materialize(posteriors.withColumns(columns), "reputation")


def _suffix_and_domain(site: Column, policy: ReputationPolicy) -> dict[str, Column]:
    """Extract the public suffix and registered domain. An IP address is its own domain, with an empty suffix."""
    is_ip_address = site.rlike(_IP_ADDRESS_PATTERN)
    last_one, last_two, last_three = (
        F.substring_index(site, ".", -count) for count in (1, 2, 3)
    )
    has_two_label_suffix = last_two.isin(*policy.two_label_suffixes)
    return {
        "suffix": F.when(is_ip_address, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(last_one),
        "domain": F.when(is_ip_address, site)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
    }


def _update_posterior(level_stats: DataFrame) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` in each row with the row's own posterior parameters."""
    n, n_bad = F.col("n").cast("double"), F.col("bad")
    # Leave-one-out prior mean: exclude the row's own pages, or a parent's only child would double-count them.
    prior_mean = (F.col("alpha") - n_bad) / (F.col("alpha") + F.col("beta") - n)
    binomial_var = n * prior_mean * (1 - prior_mean)
    # The beta-binomial variance is binomial_var * (1 + (n - 1) * correlation). Each row's moment equation is
    # divided by n * n so that a very large host does not outweigh other well-sampled hosts.
    excess_var = ((n_bad - n * prior_mean) ** 2 - binomial_var) / (n * n)
    scale = binomial_var * (n - 1) / (n * n)
    correlation = (
        level_stats.filter("n > 1")
        .agg(F.try_divide(F.sum(excess_var), F.sum(scale)))
        .first()[0]
        or 0.0
    )
    strength = max(1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1, _MIN_STRENGTH)
    return level_stats.withColumns(
        {
            "alpha": strength * prior_mean + n_bad,
            "beta": strength * (1 - prior_mean) + n - n_bad,
        }
    )
