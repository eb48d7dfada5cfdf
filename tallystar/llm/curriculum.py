"""Mix sources to target weights that change over the course of training.

A *schedule* lists a source's weights at evenly spaced times from the start of training (0) to its end (1), with
linear interpolation between them. Its integral is the source's cumulative demand for words. The source's documents are
put in a seeded random order that repeats every epoch, and each is scheduled when the demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.frames import (
    prefix_input_columns,
    stored,
    restore_input_columns,
    word_count,
)
from tallystar.operators.ordering import add_running_totals
from tallystar.session import get_shuffle_partitions

_PLAN_COLUMNS = ["size", "source_size", "target", "taken", "positions"]


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled in training. Rows are range-sorted by their first position.

    ``schedules`` has one row per ``source`` with its ``weights``. A budget of ``volume`` times the corpus word count
    is allocated to the sources by mean weight. Each source is capped at ``max_epochs`` times its own word count, and
    the excess is redistributed to the others. Every input row is returned, with:

    - ``size``, ``source_size`` and the source's ``target``, in words;
    - ``positions``: the times, from 0 to 1, at which it is sampled, and ``taken``: the total words it contributes.

    Documents are never split, so a source misses its target by at most half of one document. A null source is treated
    as a regular source. Sources without a schedule and texts that are null or have no words are never sampled. Null
    and negative weights count as 0. Duplicate rows are separate documents. The result depends on the rows and the
    ``seed`` only, not on their partitioning. Other columns pass through.
    """
    plan = _build_plan(docs, schedules, volume, max_epochs, seed)
    return restore_input_columns(
        plan.orderBy(F.asc_nulls_last(F.get("positions", 0)), "turn"), *_PLAN_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the training stream of ``plan_curriculum``: one row per document occurrence, sorted by ``position``."""
    plan = _build_plan(docs, schedules, volume, max_epochs, seed)
    occurrences = plan.withColumn("position", F.explode("positions"))
    return restore_input_columns(occurrences.orderBy("position", "turn"), "position")


def build_ramp_schedules(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build linear schedules that start from a uniform mix and whose means are the given ``weights``.

    Weights are assigned round-robin to the sources in code point order, nulls last. If the weights are too far apart
    for a uniform start, the lowest-weighted sources start lower so that no schedule ends below 0.
    """
    sources = docs.select("source").distinct().withColumn("key", _source_key())
    numbered = add_running_totals(sources, ["key"], {"number": F.lit(1)})
    mean = F.lit([float(weight) for weight in weights])[
        ((F.col("number") - 1) % len(weights)).cast("int")
    ]
    start = F.least(F.lit(sum(weights) / len(weights)), 2 * mean)
    return numbered.select("source", F.array(start, 2 * mean - start).alias("weights"))


def _build_plan(
    docs: DataFrame, schedules: DataFrame, volume: float, max_epochs: int, seed: int
) -> DataFrame:
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "The volume cannot be negative, and a source needs at least one epoch."
        )
    # Slice each source by sort key range so that the running total of a large source is spread over all tasks.
    slice_width = 2**62 // get_shuffle_partitions(docs.sparkSession)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    keyed = prefix_input_columns(
        docs, key=_source_key(), turn=sort_key, size=word_count("text")
    )
    keyed = keyed.withColumn("slice", F.expr(f"turn div {slice_width}"))

    source_window = Window.partitionBy("key")
    slices = keyed.groupBy("key", "slice").agg(F.sum("size").alias("words"))
    slices = stored(
        slices.withColumns(
            {
                "slice_start": F.sum("words").over(source_window.orderBy("slice"))
                - F.col("words"),
                "source_size": F.sum("words").over(source_window),
            }
        )
    )
    targets = _compute_source_targets(
        slices.select("key", "source_size").distinct(), schedules, volume, max_epochs
    )

    slice_window = Window.partitionBy("key", "slice").orderBy("turn", "given_doc_id")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    plan = keyed.join(slices.join(targets, "key"), ["key", "slice"]).withColumn(
        "middle",
        F.col("slice_start") + F.sum("size").over(running_window) - F.col("size") / 2,
    )
    midpoints = F.transform(
        F.lit(list(range(max_epochs))),
        lambda epoch: epoch * F.col("source_size") + F.col("middle"),
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    plan = plan.withColumn(
        "positions",
        F.transform(
            selected, lambda midpoint: _time_at_demand_share(midpoint / F.col("target"))
        ),
    )
    return plan.withColumn("taken", F.col("size") * F.size("positions"))


def _compute_source_targets(
    sources: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``weights``, its cumulative ``demand`` at the same times, and its ``target`` in words."""
    clamped_weights = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    schedules = schedules.groupBy(_source_key().alias("key")).agg(
        F.max(clamped_weights).alias("weights")
    )
    weights = F.col("weights")
    constant_schedule = F.array_repeat(F.coalesce(F.get(weights, 0), F.lit(0.0)), 2)

    def integrate_weights(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(weights, 1, index), F.lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum + (weight - weights[0]) / 2

    sources = stored(
        sources.join(schedules, "key", "left")
        .withColumn(
            "weights", F.when(F.size(weights) > 1, weights).otherwise(constant_schedule)
        )
        .withColumn("demand", F.transform(weights, integrate_weights))
        .withColumns(
            {
                "mean": F.array_max("demand") / (F.size(weights) - 1),
                "cap": max_epochs * F.col("source_size"),
            }
        )
    )
    target = F.least(
        F.col("mean") * _words_per_weight(sources, volume), F.col("cap").cast("double")
    )
    return sources.select("key", "weights", "demand", target.alias("target"))


def _words_per_weight(sources: DataFrame, volume: float) -> float:
    """Compute words per unit of weight, redistributing the excess of capped sources until no more hit their cap."""
    rate = 0.0
    while True:
        is_capped = F.col("mean") * rate >= F.col("cap")
        remaining_words = F.sum(
            volume * F.col("source_size") - F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("mean"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-12):
            return rate
        rate = next_rate


def _time_at_demand_share(share: Column) -> Column:
    """Return the time at which a source's piecewise quadratic cumulative demand reaches ``share`` of its total."""
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = share * F.array_max(demand)
    segment = F.size(F.filter(demand, lambda value: value < target_demand)) - 1
    remaining = target_demand - demand[segment]
    w_start = weights[segment]
    w_end = weights[segment + 1]
    w_target = F.sqrt(
        F.greatest(w_start * w_start + 2 * (w_end - w_start) * remaining, F.lit(0.0))
    )
    return (segment + 2 * remaining / (w_start + w_target)) / (F.size(weights) - 1)


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~"))
