"""Resample a corpus to target domain weights using soft domain assignments.

A document with t tokens, posterior p and sampling rate r contributes r * t * p to the expected
token counts per domain. The rates r >= 0 are fitted to the targets by least squares, using
accelerated projected gradient descent from a uniform initial rate.

Each step updates a rate by the dot product of its posterior and a small vector of per-domain
residuals. The fit stores only those vectors, so any task can recompute any document's rate. Each
step is one aggregation over token counts and posteriors, and the texts are never shuffled.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import hash_to_uniform, text_or_empty
from shelfcast.llm.domains import DomainClassifier
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DescentState:
    """Optimizer state: the initial rate ``start``, the cap ``max_rate`` and the ``steps`` so far."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rates after all steps and the Nesterov lookahead rates for the next step."""
        rates = lookahead = np.full(len(posteriors), self.start)
        for i, step in enumerate(self.steps):
            new_rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            rates, lookahead = new_rates, new_rates + i / (i + 3) * (new_rates - rates)
        return rates, lookahead


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with each domain's ``target_tokens`` and ``expected_tokens``."""

    classifier: DomainClassifier
    descent: DescentState
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the ``posterior`` by domain, ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a hash of the id, text and ``seed``, so
        task retries are deterministic. There is one row per input row, including rows with a null
        id, and duplicate rows get the same number of copies. A null or empty text has no tokens,
        and its rate is computed from the prior. Other input columns are ignored.
        """
        domains = list(self.classifier.domains)
        posterior = F.slice("member.posterior", 1, len(domains))
        return self._drawn(docs, seed).select(
            "document.doc_id",
            "member.n_tokens",
            F.map_from_arrays(F.lit(domains), posterior).alias("posterior"),
            "member.rate",
            "copies",
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row of ``docs`` ``copies`` times (see ``rates``), preserving all columns."""
        # Rates can be large, so explode placeholders to avoid holding every copy in one row.
        replicas = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self._drawn(docs, seed).select("document", replicas).select("document.*")

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        return docs.select(
            F.struct("*").alias("document"),
            _domain_membership(docs.sparkSession, self.classifier, self.descent).alias(
                "member"
            ),
            hash_to_uniform("doc_id", text_or_empty(), F.lit(seed)).alias("draw"),
        ).withColumn("copies", F.floor(F.col("member.rate") + F.col("draw")))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    scale: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int | None = None,
) -> Mixture:
    """Fit sampling rates that split ``scale`` times the domains' total tokens by ``weights``.

    The weights of domains with no tokens are redistributed proportionally. Text from a domain not
    listed in ``weights`` keeps the rate ``scale``, as does all text if there is nothing to mix. The
    fit converges when every domain's absolute residual is at most ``tolerance`` times the sum of
    the targets. If ``max_rate`` or ambiguous posteriors make the targets infeasible, it logs a
    warning and returns the closest fit once progress stalls. Rates and step counts are unbounded
    unless ``max_rate`` or ``max_steps`` is set.
    """
    if (
        not set(weights) <= set(classifier.domains)
        or min([scale, *weights.values()]) < 0
    ):
        raise ValueError(
            "weights must name the classifier's domains, and nothing may be negative"
        )
    if tolerance <= 0 and max_steps is None:
        raise ValueError("a fit without max_steps needs a positive tolerance to end")
    baseline = DescentState(1.0, max_rate)
    n_domains = len(classifier.log_priors)
    membership = _domain_membership(docs.sparkSession, classifier, baseline).alias(
        "member"
    )
    memberships = materialize(
        docs.select(membership).select("member.n_tokens", "member.posterior")
    )
    domain_tokens, _ = _estimate_domain_tokens(memberships, baseline, n_domains)

    domain_weights = np.array(
        [weights.get(domain, np.nan) for domain in classifier.domains] + [np.nan]
    )
    is_active = (domain_tokens > 0) & ~np.isnan(domain_weights)
    is_active &= domain_weights[is_active].sum() > 0
    targets = np.zeros(n_domains)
    targets[is_active] = (
        scale
        * domain_tokens[is_active].sum()
        * domain_weights[is_active]
        / domain_weights[is_active].sum()
    )

    descent = DescentState(min(scale, max_rate), max_rate)
    expected = lookahead = descent.start * domain_tokens
    abs_tolerance = tolerance * targets.sum()
    progress = math.inf
    while np.abs(expected - targets)[is_active].max(initial=0) > abs_tolerance:
        if progress < abs_tolerance / 100 or len(descent.steps) == max_steps:
            log.warning(
                "mixed to %s tokens instead of %s",
                expected[is_active],
                targets[is_active],
            )
            break
        # Normalize each residual by its domain's token count so that the step size can be 1.
        step = np.divide(
            lookahead - targets, domain_tokens, where=is_active, out=np.zeros(n_domains)
        )
        descent = replace(descent, steps=(*descent.steps, step))
        prev_lookahead, (expected, lookahead) = lookahead, _estimate_domain_tokens(
            memberships, descent, n_domains
        )
        progress = np.abs(expected - prev_lookahead).max()

    def to_domain_dict(values: np.ndarray) -> dict[str, float]:
        return {
            classifier.domains[i]: float(values[i]) for i in np.flatnonzero(is_active)
        }

    return Mixture(
        classifier, descent, to_domain_dict(targets), to_domain_dict(expected)
    )


def _domain_membership(
    spark: SparkSession, classifier: DomainClassifier, descent: DescentState
) -> Column:
    """Build a struct column with each text's ``n_tokens``, ``posterior`` and ``rate``."""
    classify = classifier.for_tasks(spark)

    def process_chunk(texts: pa.Array) -> pa.Array:
        n_tokens, posteriors = classify(texts)
        posterior_lists = arrays.to_list_array(
            posteriors.ravel(), posteriors.shape[1] * np.arange(len(texts) + 1)
        )
        columns = {
            "n_tokens": n_tokens,
            "posterior": posterior_lists,
            "rate": descent.replay(posteriors)[0],
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf("n_tokens long, posterior array<double>, rate double")
    def compute_membership(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk]) for chunk in arrays.chunk_texts(texts)]
        )

    return compute_membership(text_or_empty())


def _estimate_domain_tokens(
    memberships: DataFrame, descent: DescentState, n_domains: int
) -> np.ndarray:
    """Compute the expected token count per domain at the current and lookahead rates."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((2, n_domains))
        for batch in batches:
            posteriors = batch["posterior"].flatten().to_numpy().reshape(-1, n_domains)
            partial_sums += (
                descent.replay(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "tokens": partial_sums.ravel()}
        )

    sums = (
        memberships.mapInArrow(sum_partition, "cell long, tokens double")
        .groupBy("cell")
        .sum("tokens")
    )
    totals = np.zeros((2, n_domains))
    for flat_index, token_count in sums.collect():
        totals.flat[flat_index] = token_count
    return totals
