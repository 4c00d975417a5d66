"""Item recommendations based on a mixture model of bidder preferences.

Each bidder is assumed to belong to one of a few latent components ("tastes"), each a distribution over items.
Expectation-maximization (EM) learns the assignments and distributions from bid history. Cost scales with the
number of observed bidder-item pairs: bidders are never compared pairwise or scored against the full catalogue.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import LookupTable
from tidemill.operators.merging import top_n_by_key
from tidemill.operators.scans import OrderedRows
from tidemill.storage import cut_lineage


@dataclass(frozen=True)
class PreferenceMixtureModel:
    """A fitted mixture model of bidder preferences.

    ``interests`` has ``bidder, item, weight``, and ``items`` has a ``log_mass`` array with one entry per component.
    An item's probability under a component is its mass divided by that component's entry in ``totals``.
    """

    interests: DataFrame
    items: LookupTable
    totals: list[float]

    def affinities(self) -> DataFrame:
        """Return each bidder's item count and, as ``fit``, the log-likelihood of their bids under each component."""
        evidence = _sums_by_component("weight * log_mass[{}]", len(self.totals)).alias(
            "evidence"
        )
        by_bidder = self.items.join(self.interests).groupBy("bidder")
        bidder_stats = by_bidder.agg(
            F.count("*").alias("items"), F.sum("weight").alias("weight"), evidence
        )
        # The total normalizes each bid's mass and also serves as the component's prior weight.
        fit = F.zip_with(
            "evidence",
            F.lit(self.totals),
            lambda x, total: x + (1 - F.col("weight")) * F.ln(total),
        )
        return bidder_stats.select("bidder", "items", fit.alias("fit"))

    def recommend(self, top_n: int = 5) -> DataFrame:
        """Return the most probable items in each bidder's best-fitting component, excluding items already bid on."""
        costs = self.items.rows.select("item", F.posexplode("log_mass")).selectExpr(
            "pos taste", "-col cost", "item"
        )
        ranked = OrderedRows.in_ranges(costs, ["taste"], ["cost", "item"]).scan(
            running={"rank": F.lit(1)}
        )
        rankings = LookupTable(ranked.rows, "taste", "rank")

        # Each item already bid on excludes at most one candidate, so fetch that many extra ranks.
        candidate_ranks = self.affinities().select(
            "bidder",
            (F.array_position("fit", F.array_max("fit")) - 1)
            .cast("int")
            .alias("taste"),
            F.explode(F.sequence(F.lit(1), F.col("items") + top_n)).alias("rank"),
        )
        unseen = rankings.join(candidate_ranks).join(
            self.interests, ["bidder", "item"], "left_anti"
        )
        score = F.exp(-F.col("cost")) / F.get(F.lit(self.totals), "taste")
        return top_n_by_key(unseen, ["bidder"], ["rank"], top_n).select(
            "bidder", "place", "item", score.alias("score")
        )


def fit_preference_model(
    bids: DataFrame, tastes: int = 16, tolerance: float = 0.01, smoothing: float = 20.0
) -> PreferenceMixtureModel:
    """Fit a mixture of ``tastes`` components to ``bidder, item`` rows, with log-scaled bid counts as weights.

    ``smoothing`` is the weight of a global popularity prior added to each component, so components with few
    bidders fall back to item popularity. Training stops at the first iteration that improves the weighted mean
    log-likelihood by less than ``tolerance``. The likelihood is bounded, which guarantees termination.
    """
    pairs = bids.filter((F.col("bidder") != "") & (F.col("item") != "")).groupBy(
        "bidder", "item"
    )
    interactions = cut_lineage(pairs.agg(F.log1p(F.count("*")).alias("weight")))
    total_weight = interactions.agg(F.sum("weight")).first()[0] or 1.0
    prior_share = smoothing / total_weight

    def run_m_step(assignments: DataFrame) -> PreferenceMixtureModel:
        masses = _sums_by_component(f"weight * (share[{{}}] + {prior_share}D)", tastes)
        items = LookupTable(
            assignments.groupBy("item").agg(
                F.transform(masses, F.ln).alias("log_mass")
            ),
            "item",
        )
        totals = items.rows.agg(
            _sums_by_component("exp(log_mass[{}])", tastes)
        ).first()[0]
        return PreferenceMixtureModel(
            interactions, items, [total or smoothing for total in totals]
        )

    initial_shares = f"transform(sequence(0, {tastes - 1}), taste -> double(taste = pmod(xxhash64(bidder), {tastes})))"
    model = run_m_step(interactions.withColumn("share", F.expr(initial_shares)))
    log_likelihood = -math.inf
    while True:
        responsibilities = _compute_responsibilities(model.affinities())
        previous_log_likelihood = log_likelihood
        log_likelihood = (
            responsibilities.rows.agg(F.sum("likelihood")).first()[0] or 0.0
        ) / total_weight
        if log_likelihood - previous_log_likelihood < tolerance:
            return model
        model = run_m_step(responsibilities.join(interactions))


def _sums_by_component(template: str, num_components: int) -> Column:
    """Build an array of per-component sums of the SQL ``template``, replacing ``{}`` with the component index."""
    return F.expr(
        f"array({', '.join(f'sum({template.format(i)})' for i in range(num_components))})"
    )


def _compute_responsibilities(affinities: DataFrame) -> LookupTable:
    """Compute each bidder's posterior component probabilities (``share``) and log ``likelihood`` (the E-step)."""
    with_max = affinities.withColumn("best", F.array_max("fit"))
    scored = with_max.selectExpr(
        "*",
        "best + ln(aggregate(fit, 0D, (total, x) -> total + exp(x - best))) AS likelihood",
    )
    responsibilities = scored.selectExpr(
        "bidder", "likelihood", "transform(fit, x -> exp(x - likelihood)) AS share"
    )
    return LookupTable(responsibilities, "bidder")
