"""Resample a corpus to target domain weights using soft domain membership.

A naive Bayes classifier trained on a labelled table assigns each document a posterior distribution over
the domains. Projected gradient descent then fits a sampling rate per document, minimising the squared
error between each domain's expected and target token counts. Tokens are whitespace-delimited words.

The implementation uses only Spark SQL. Sampling rates stay in a distributed DataFrame, and each gradient
step collects one value per domain to the driver.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.llm.frames import join_lookup, document_key, unique_column_name, words

log = logging.getLogger(__name__)

# Number of hash buckets for words. Bounds the row count of the broadcast likelihood table.
_NUM_BUCKETS = 2**16
# Fraction of each domain's probability mass that is distributed uniformly to cover unseen words.
_SMOOTHING = 0.05
_STEPS_PER_CHECKPOINT = 10
# A domain misses its target if it deviates by more than this fraction of the total target tokens.
_TARGET_MISS_THRESHOLD = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings, including relative domain ``weights`` and the maximum sampling rate per document.

    If ``total_tokens`` is unset, it defaults to the corpus size, capped so that the scarcest domain can
    reach its target within ``max_rate``. Optimisation stops once a step changes no domain's expected
    token count by more than ``tolerance`` times the total.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    total_tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.weights.values(), default=-1) < 0
            or not any(self.weights.values())
            or self.max_rate <= 0
        ):
            raise ValueError(
                "weights must not be negative or all zero, and max_rate must be positive"
            )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``expected`` falls short of ``targets`` if the rate bounds make them infeasible."""

    recipe: MixtureConfig
    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool

    @property
    def missed_domains(self) -> list[str]:
        """Requested domains that had no training data or miss their target by over 1% of the total."""
        max_error = _TARGET_MISS_THRESHOLD * sum(self.targets.values())
        errors = {
            domain: abs(self.expected[domain] - target)
            for domain, target in self.targets.items()
        }
        requested = (
            domain
            for domain, weight in self.recipe.weights.items()
            if weight or domain in errors
        )
        return [
            domain for domain in requested if errors.get(domain, math.inf) > max_error
        ]

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``posteriors`` (in ``targets`` order), ``rate`` and ``copies`` columns.

        ``copies`` is the rate stochastically rounded using a hash of the document, so it is unbiased and
        deterministic across runs. Duplicate rows are each counted and get the same value.
        """

        def build_columns(match: Column) -> dict[str, Column]:
            uniform = (
                F.pmod(F.xxhash64(match["key"], F.lit(self.recipe.seed)), F.lit(2**52))
                / 2**52
            )
            fitted = {name: match[name] for name in ("n_tokens", "posteriors", "rate")}
            return fitted | {"copies": F.floor(match["rate"] + uniform).cast("int")}

        return join_lookup(docs, document_key(), self.rates, build_columns)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each document ``copies`` times, preserving the input columns."""
        row_col = unique_column_name(docs, "row")
        annotated = self.annotate(
            docs.select(F.struct("*").alias(row_col), "doc_id", "text")
        )
        return annotated.select(F.inline(F.array_repeat(row_col, "copies")))


def fit_mixture(docs: DataFrame, labelled: DataFrame, config: MixtureConfig) -> Mixture:
    """Fit sampling rates for ``docs``, training the classifier on ``text`` and ``domain`` in ``labelled``.

    Labelled rows with a null or unconfigured domain are ignored. Domains with no labelled tokens are
    dropped and the remaining weights are renormalised. If none remain, all rates keep their initial value
    of 1, capped at ``max_rate``. Null or empty texts have zero tokens and a posterior equal to the prior.
    """
    priors, likelihoods = _fit_naive_bayes(labelled, list(config.weights))
    memberships = materialize(
        _domain_posteriors(docs, list(priors.values()), likelihoods), "memberships"
    )
    memberships = memberships.withColumn("rate", F.lit(1.0))
    available = _expected_tokens(memberships, len(priors))

    weights = [config.weights[domain] for domain in priors]
    fractions = [weight / (sum(weights) or 1) for weight in weights]
    max_totals = [
        config.max_rate * n / frac
        for n, frac in zip(available, fractions)
        if frac and n
    ]
    total = (
        min([sum(available), *max_totals])
        if config.total_tokens is None
        else config.total_tokens
    )
    targets = [frac * total for frac in fractions]

    memberships, expected, converged = _optimize_rates(
        memberships, available, targets, config
    )
    rates = materialize(memberships.drop("repeats"), "rates")
    mixture = Mixture(
        config,
        rates,
        dict(zip(priors, targets)),
        dict(zip(priors, expected)),
        converged,
    )
    if missed := mixture.missed_domains:
        log.warning(
            "the mix misses %s: it has %s of %s tokens",
            missed,
            mixture.expected,
            mixture.targets,
        )
    return mixture


def _word_bucket(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_NUM_BUCKETS))


def _fit_naive_bayes(
    labelled: DataFrame, domains: list[str]
) -> tuple[dict[str, float], DataFrame]:
    """Return log priors for domains with tokens and a DataFrame of ``log_likelihoods`` per word bucket."""
    domain = F.col("domain").cast("string")
    indexed = labelled.select(
        F.array_position(F.lit(domains), domain).alias("place"), "text"
    )
    tokens = indexed.filter("place > 0").select(
        "place", F.explode(words("text")).alias("word")
    )
    counts = materialize(
        tokens.groupBy("place", _word_bucket("word").alias("bucket")).count(),
        "word-counts",
    )
    totals = dict(sorted(counts.groupBy("place").sum("count").collect()))

    def log_likelihood(pos: int) -> Column:
        word_count = F.sum(F.when(F.col("place") == pos, F.col("count")).otherwise(0))
        return F.log(
            (1 - _SMOOTHING) * word_count / totals[pos] + _SMOOTHING / _NUM_BUCKETS
        )

    likelihoods = counts.groupBy("bucket").agg(
        F.array(*map(log_likelihood, totals)).alias("log_likelihoods")
    )
    return {
        domains[pos - 1]: math.log(n / sum(totals.values()))
        for pos, n in totals.items()
    }, likelihoods


def _domain_posteriors(
    docs: DataFrame, log_priors: list[float], likelihoods: DataFrame
) -> DataFrame:
    """Compute ``n_tokens``, ``posteriors`` and the row count (``repeats``) per distinct document ``key``.

    Tokens are aggregated map-side per document. Naive Bayes assumes that tokens are independent, which
    makes it overconfident, so the log likelihood is divided by the square root of the token count.
    """
    keyed = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    tokens = keyed.select(
        "doc_id", "content", F.posexplode_outer(words("text")).alias("place", "word")
    )
    bucket = F.when(F.col("word").isNotNull(), _word_bucket("word"))
    tokens = tokens.withColumn("bucket", bucket).join(
        F.broadcast(likelihoods), "bucket", "left"
    )

    row_count = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    n_tokens = (F.count("word") / row_count).cast("long")
    log_likelihood_sums = [
        F.sum(F.col("log_likelihoods")[d]) for d in range(len(log_priors))
    ]
    logits = [
        prior + F.coalesce(F.try_divide(total, row_count * F.sqrt(n_tokens)), F.lit(0))
        for total, prior in zip(log_likelihood_sums, log_priors)
    ]
    scored = tokens.groupBy("doc_id", "content").agg(
        row_count.alias("repeats"),
        n_tokens.alias("n_tokens"),
        F.array(*logits).cast("array<double>").alias("logits"),
    )
    exp_logits = [
        F.exp(F.col("logits")[d] - F.array_max("logits")) for d in range(len(logits))
    ]
    posteriors = F.array(
        *(value / reduce(add, exp_logits) for value in exp_logits)
    ).cast("array<double>")
    key = F.struct("doc_id", "content")
    return scored.select(
        key.alias("key"), "repeats", "n_tokens", posteriors.alias("posteriors")
    )


def _expected_tokens(memberships: DataFrame, n_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("repeats") * F.col("n_tokens")
    sums = [F.sum(tokens * F.col("posteriors")[d]) for d in range(n_domains)]
    return [total or 0.0 for total in memberships.agg(*sums).first()] if sums else []


def _optimize_rates(
    rates: DataFrame,
    available: list[float],
    targets: list[float],
    config: MixtureConfig,
) -> tuple[DataFrame, list[float], bool]:
    """Minimise the sum of (expected - target) ** 2 / available over rates between 0 and ``max_rate``.

    Under a token-weighted norm on the rates, the objective's curvature is at most 1. A step size of 1
    therefore never overshoots, and a single step is enough when domain memberships are one-hot.
    """
    expected = available
    for step in range(1, config.max_steps + 1):
        deltas = [
            (target - curr) / n if n else 0.0
            for target, curr, n in zip(targets, expected, available)
        ]
        new_rate = sum(
            (F.col("posteriors")[d] * delta for d, delta in enumerate(deltas)),
            F.col("rate"),
        )
        rates = rates.withColumn(
            "rate", F.least(F.greatest(new_rate, F.lit(0.0)), F.lit(config.max_rate))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates, "rates")
        previous, expected = expected, _expected_tokens(rates, len(targets))
        if all(
            abs(curr - prev) <= config.tolerance * sum(targets)
            for curr, prev in zip(expected, previous)
        ):
            return rates, expected, True
    return rates, expected, False
