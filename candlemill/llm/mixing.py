"""Mixing of sources to target weights, using only built-in Spark functions.

Water-filling allocates the budget in proportion to the weights, caps sources that would be repeated too often and
redistributes their excess to the others. A source with a target of 1.4 epochs has all its documents included once,
then sampled again in a seeded random order until 40% of its size is reached. The sampling threshold is found from
histograms of the random draws, so no source is ever sorted or collected, and the texts are not shuffled.

    plan = plan_mix(sized_docs, weights)
    mixed = explode_repeats(with_repeats(docs, plan))
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import cumulative_frame
from candlemill.llm.columns import null_safe_key
from candlemill.operators.blocks import BlockPartitioner
from candlemill.operators.keys import skew_aware_join, unique_column_name
from candlemill.workspace import stage_as_parquet

# Number of bits in a random draw. Each histogram pass resolves the next _CELL_BITS of them.
_DRAW_BITS = 33
_CELL_BITS = 11


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = stage_as_parquet(
        docs.select(
            F.col(source).isNull().alias("unnamed"), F.col(source).alias("source")
        ).distinct()
    )
    partitioner = BlockPartitioner([], ["unnamed", "source"])
    numbered = partitioner.with_running(
        partitioner.split(sources), "position", F.lit(1), F.sum, operator.add
    )
    weight = F.array(*(F.lit(float(value)) for value in weights))[
        (F.col("position") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's share by ``weight`` of a budget of ``epochs`` times the total ``source_size``.

    Targets are capped at ``max_epochs`` times the source's size. If the budget exceeds the combined capacity of the
    sources with positive weight, each of them stops at its cap.
    """
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(epochs)
            - F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _hash_draw(doc_id: str, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, F.col(doc_id)), 64 - _DRAW_BITS)


def _find_sampling_thresholds(draws: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's draw threshold such that the total size of the documents below it is closest to ``missing``."""
    thresholds = remainders.withColumn("cut", F.lit(0))
    shift = _DRAW_BITS
    running_window = cumulative_frame(Window.partitionBy("key").orderBy("cut"))
    while shift:
        boundary_draws = skew_aware_join(
            draws, thresholds, ["key"], spread_by=["draw"]
        ).filter(F.shiftright("draw", shift) == F.col("cut"))
        shift -= _CELL_BITS
        bins = boundary_draws.groupBy(
            "key", "missing", F.shiftright("draw", shift).alias("cut")
        )
        bins = bins.agg(F.sum("size").alias("held"))
        residuals = bins.withColumn(
            "missing",
            F.col("missing") - F.sum("held").over(running_window) + F.col("held"),
        )
        thresholds = stage_as_parquet(
            residuals.filter(
                (F.col("missing") >= 0) & (F.col("missing") < F.col("held"))
            )
        )
    return thresholds.select(
        "key",
        (F.col("cut") + (2 * F.col("missing") >= F.col("held")).cast("long")).alias(
            "cut"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Plan a mix of ``epochs`` times the total size, from ``weights`` with the columns ``source`` and ``weight``.

    The documents are scanned several times, so sizes that are expensive to compute should be staged. Null or negative
    sizes and weights count as 0, as do missing weights. Multiple weights for the same source are summed. Null is
    treated as a separate source.

    Returns one row per source: ``source``, ``source_size``, ``target``, and the columns ``with_repeats`` needs. A
    source's sampled size differs from its target by at most half the size of one of its documents.
    """
    if epochs < 0 or max_epochs < 0:
        raise ValueError("epochs and max_epochs must not be negative")
    seed_col = F.lit(seed).cast("long")
    draws = docs.select(
        null_safe_key(source).alias("key"),
        F.greatest(F.col(size).cast("long"), F.lit(0)).alias("size"),
        _hash_draw(doc_id, seed_col).alias("draw"),
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    source_weights = weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    sources = (
        draws.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    targets = water_fill(
        stage_as_parquet(sources.fillna(0.0, "weight")), epochs, max_epochs
    )

    target_size = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    thresholds = _find_sampling_thresholds(
        draws, targets.select("key", (target_size % epoch_size).alias("missing"))
    )
    return stage_as_parquet(
        targets.join(thresholds, "key", "left").select(
            F.col("key.value").alias("source"),
            "source_size",
            "target",
            F.call_function("div", target_size, epoch_size)
            .cast("int")
            .alias("whole_epochs"),
            F.coalesce("cut", F.lit(0)).alias("cut"),
            seed_col.alias("seed"),
        )
    )


def with_repeats(
    docs: DataFrame, plan: DataFrame, source: str = "source", doc_id: str = "doc_id"
) -> DataFrame:
    """Add ``repeats``, the number of times the row appears in the mix, and its source's ``source_size`` and ``target``.

    Existing columns with these names are overwritten. Rows of a source that share an id, including null, get the same
    count. Sources that are missing from the plan or have size 0 get 0 repeats. Empty input gives empty output.
    """
    key_col = unique_column_name("source", docs)
    plan_col = unique_column_name("plan", docs)
    lookup = plan.select(
        null_safe_key("source").alias(key_col), F.struct("*").alias(plan_col)
    )
    joined = skew_aware_join(
        docs.withColumn(key_col, null_safe_key(source)),
        lookup,
        [key_col],
        "left",
        [doc_id],
    )
    source_plan = F.col(plan_col)
    repeats = source_plan["whole_epochs"] + (
        _hash_draw(doc_id, source_plan["seed"]) < source_plan["cut"]
    ).cast("int")
    new_cols = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "repeats": F.coalesce(repeats, F.lit(0)),
    }
    return joined.withColumns(new_cols).drop(key_col, plan_col)


def explode_repeats(docs: DataFrame) -> DataFrame:
    """Emit each row ``repeats`` times, numbering the copies with a 1-based ``epoch``."""
    return docs.filter(F.col("repeats") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "repeats"))
    )
