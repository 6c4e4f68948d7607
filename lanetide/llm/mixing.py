"""Resample sources to target mixture weights by entropy balancing.

A document may be sampled up to `max_copies` times. Among all sampling designs that meet each source's target word
count, the maximum-entropy design includes each copy with odds `exp(tilt * size ** size_power)`. A source's tilt is
the Lagrange multiplier of its constraint and minimises a convex dual, whose gradient is the expected word count minus
the target. Newton's method solves for all tilts together, and the rates are then rounded to integer copy counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lanetide.llm.documents import annotate, project
from lanetide.llm.expressions import text_or_empty, words
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.operators.ordering import ordered_groups, running_sum
from lanetide.runtime import materialise, workspace

MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-6


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of `budget` times the corpus word count, with at most `max_copies` of each document.

    `size_power` controls which entropy is maximised. At 1 it is document-level, and long documents are tilted most.
    At 0 it is word-level, and all documents in a source have the same sampling rate.
    """

    budget: float = 1.5
    max_copies: int = 2
    size_power: float = 0.5
    seed: int = 0

    @property
    def _lever(self) -> Column:
        """The coefficient of the source's tilt in a document's log-odds."""
        return F.pow("size", self.size_power)

    @property
    def _rate(self) -> Column:
        """A document's expected copy count. The tilt is infinite for a source that is fully sampled or excluded."""
        return when(
            col("size") > 0, self.max_copies / (1 + exp(-col("tilt") * self._lever))
        ).otherwise(0.0)

    @property
    def _priority(self) -> Column:
        """The Pareto sampling priority (Rosén, 1997) for rounding rates up; null for an integer rate."""
        fraction = self._rate - floor(self._rate)
        draw = col("draw")
        return try_divide(draw * (1 - fraction), (1 - draw) * fraction)

    @property
    def _row_hash(self) -> Column:
        return xxhash64(lit(self.seed), "doc_id", text_or_empty())

    @property
    def _inputs(self) -> dict[str, Column]:
        draw = (shiftrightunsigned(self._row_hash, 12) + 0.5) / 2**52
        return {"group": _group(), "size": size(words()).cast("long"), "draw": draw}


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute how many copies of each document to sample, given a table of `source` and `weight`.

    The budget is allocated to sources by weight. Each target is capped at `max_copies` times the source's size, and
    the excess is redistributed to the others. Adds or replaces `size` (word count), `source_size`, `target`, `rate`,
    `copies` and `taken`. Sampling is deterministic, and each source ends within half a document of its target.

    A null source is treated like any other. Sources without a positive weight and documents without words get no
    copies. Rows with the same id, text and source are rounded together, as if they were one long document.
    Sources are never collected to the driver; a large one is aggregated by document size or split into slices.
    Long texts are not truncated, and empty input gives an empty result.
    """
    with workspace(docs.sparkSession) as store:
        sampling_units = store(
            project(docs, config._inputs)
            .groupBy("group", "size", "draw")
            .agg(count("*").alias("rows"))
        )
        size_counts = materialise(
            sampling_units.groupBy("group", "size").agg(F.sum("rows").alias("rows"))
        )
        tilts = _solve_tilts(
            size_counts, _allocate_budget(size_counts, weights, config), config
        )
        source_lookup = Lookup.build(
            tilts.join(
                _compute_rounding_cutoffs(sampling_units, tilts, config),
                "group",
                "left",
            ),
            ["group"],
        )
    rounded_up = coalesce(config._priority <= col("cutoff"), lit(False))
    copies = floor(config._rate).cast("int") + rounded_up.cast("int")
    outputs = {name: col(name) for name in ("size", "source_size", "target")}
    outputs |= {"rate": config._rate, "copies": copies, "taken": copies * col("size")}
    return annotate(
        docs,
        config._inputs | {"row_id": config._row_hash},
        source_lookup.attach,
        outputs,
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Resample the corpus using the copy counts from `plan_mix`. Adds or replaces `copy`, a zero-based index."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    sampled = plan_mix(packed, weights, config).filter("copies > 0")
    exploded = sampled.select(
        "document", explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    )
    return exploded.select(
        col("document").withField("copy", col("copy")).alias("document")
    ).select("document.*")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources of `docs`, in code point order with null last."""
    sources = materialise(
        docs.select("source").distinct().withColumns({"group": _group(), "all": lit(0)})
    )
    ranked = (
        ordered_groups(sources, ["all"], ["group"])
        .accumulate({"sources": running_sum(lit(1))})
        .rows
    )
    weight_index = (col("sources_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def _group() -> Column:
    """Return a non-null grouping key for `source` that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return coalesce(F.sum(value.cast("decimal(38, 12)")).cast("double"), lit(0.0))


def _allocate_budget(
    size_counts: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each source's size, `target` word count and word-weighted mean tilt coefficient (`lever`).

    Uses water-filling: the allocation per unit of weight increases until no further source reaches its cap.
    """
    n_words = col("size") * col("rows")
    totals = size_counts.groupBy("group").agg(
        F.sum(n_words).alias("source_size"),
        try_divide(_exact_sum(n_words * config._lever), F.sum(n_words)).alias("lever"),
        F.sum("rows").alias(SUPPORT),
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_group().alias("group")).agg(
        _exact_sum(col("weight")).alias("weight")
    )
    sources = materialise(
        totals.join(source_weights, "group", "left").fillna({"weight": 0.0})
    )
    cap = col("source_size") * config.max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, _exact_sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Solve for each source's `tilt`. Each Newton step is one aggregation over the distinct sizes of all sources.

    The initial estimate uses the source's mean tilt coefficient for every document. By Jensen's inequality it lies
    between 0 and the solution, and from there the iteration converges without overshooting.
    """
    target = col("target")
    rate = config._rate
    n_words = col("size") * col("rows")
    headroom = col("source_size") * config.max_copies - target
    initial_tilt = (
        when(target <= 0, -math.inf)
        .when(headroom <= 0, math.inf)
        .otherwise(log(target / headroom) / col("lever"))
    )
    sources = sources.withColumn("tilt", initial_tilt).drop("lever")
    gradient = _exact_sum(n_words * rate) - target
    curvature = _exact_sum(
        n_words * config._lever * rate * (1 - rate / config.max_copies)
    )
    not_converged = F.abs("gradient") > greatest(TOLERANCE * target, lit(0.1))
    next_tilt = col("tilt") - when(
        not_converged, col("gradient") / col("curvature")
    ).otherwise(0.0)
    for _ in range(MAX_NEWTON_STEPS):
        grouped = size_counts.join(sources, "group").groupBy(*sources.columns)
        derivatives = materialise(
            grouped.agg(gradient.alias("gradient"), curvature.alias("curvature"))
        )
        sources = derivatives.withColumn("tilt", next_tilt).drop(
            "gradient", "curvature"
        )
        if not derivatives.filter(not_converged).count():
            return sources
    raise ArithmeticError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _compute_rounding_cutoffs(
    sampling_units: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the priority cutoff for rounding up that brings each source's word count closest to its target."""
    n_words = col("size") * col("rows")
    units_with_tilts = Lookup.of_stored(sources, ["group"]).attach(sampling_units)
    candidates = units_with_tilts.select(
        "group",
        "target",
        config._priority.alias("priority"),
        "draw",
        (n_words * floor(config._rate)).alias("certain"),
        when(config._priority.isNotNull(), n_words).alias("extra"),
    )
    measures = {name: running_sum(col(name)) for name in ("certain", "extra")}
    running_totals = (
        ordered_groups(candidates, ["group"], ["priority", "draw"])
        .accumulate(measures)
        .rows
    )
    should_round_up = col("certain_total") + col("extra_before") + col(
        "extra"
    ) / 2 <= col("target")
    return (
        running_totals.filter(should_round_up)
        .groupBy("group")
        .agg(F.max("priority").alias("cutoff"))
    )
