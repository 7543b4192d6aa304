"""Exact order statistics per group, without sorting a whole group in one task.

Equal values of a group are counted together.  The counts are dealt to tasks by
range of ``(group, value)``, so a large group spreads over many tasks in order of
its values, and are written once.  The total of each task's share of a group then
tells which share holds a wanted position, and only those shares are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolebook.sources.store import cut_lineage


def median_position_low(n: Column) -> Column:
    return F.floor((n - 1) / 2).cast("long")


def median_position_high(n: Column) -> Column:
    return F.floor(n / 2).cast("long")


def percent_position(n: Column, percent: int) -> Column:
    """Zero-based position ``floor(percent / 100 * n)``, in exact integer arithmetic."""
    return F.floor((n * F.lit(percent)) / F.lit(100)).cast("long")


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, positions: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Values at named positions per group (a null group key is a group).

    ``positions`` maps an output name to a function of the group size that gives
    a zero-based position among the sorted values.  Groups without any non-null
    value are absent.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    dealt = cut_lineage(counted.repartitionByRange(*group, "_v").withColumn("_task", F.spark_partition_id()), "ranges")

    by_task = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = (
        dealt.groupBy(*group, "_task").agg(F.sum("_cnt").alias("_size"))
        .withColumn("_upto", F.sum("_size").over(by_task))
        .withColumn("_n", F.sum("_size").over(Window.partitionBy(*group)))
        .withColumn("_before", F.col("_upto") - F.col("_size"))
    )
    wanted = {name: position(F.col("_n")) for name, position in positions.items()}
    holding = shares.where(reduce(or_, [(F.col("_before") <= k) & (k < F.col("_upto")) for k in wanted.values()]))

    keys = [*group, "_task"]
    holding = holding.select(*[F.col(c).alias(f"_of_{c}") for c in keys], "_before", "_n")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    by_value = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.join(holding, same).withColumn("_end", F.col("_before") + F.sum("_cnt").over(by_value))
    found = [
        F.max(F.when((F.col("_end") - F.col("_cnt") <= k) & (k < F.col("_end")), F.col("_v"))).alias(name)
        for name, k in wanted.items()
    ]
    return ranked.groupBy(*group).agg(*found)


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """The middle value per group, or the mean of the two middle values, as double."""
    q = exact_quantiles(df, group, value, {"_lo": median_position_low, "_hi": median_position_high})
    return q.select(
        *group,
        ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out),
    )
