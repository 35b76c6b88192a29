"""Exact medians of groups too large for one task.

Spark's ``percentile`` keeps every distinct value of a group in memory.  Here
values are counted first, the band of values that holds the middle is found
from running sums over bands, and only that band is then looked at by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_of_counts(counted: DataFrame, keys: Sequence[str], value: str, count: str, band_width: int = 100) -> DataFrame:
    """Per ``keys``, the ``median`` of ``value``, each occurring ``count`` times.

    NULL values don't count, groups without others are left out, and NULLs in
    keys are equal.  An even number of values gives the mean of the middle two.
    """
    banded = counted.where(F.col(value).isNotNull() & (F.col(count) > 0)) \
        .select(*keys, F.col(value).alias("_value"), F.col(count).alias("_count"), F.floor(F.col(value) / band_width).alias("_band"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_count").over(group.orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_count").over(group)
    # places, from 1, of the two middle values, which are one and the same if the total is odd
    bands = banded.groupBy(*keys, "_band").agg(F.sum("_count").alias("_count")).select(
        *keys, "_band", (upto - F.col("_count")).alias("_before"), upto.alias("_upto"),
        F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"))

    def holds_middle(before, upto):
        return F.col("_low").between(before + 1, upto) | F.col("_high").between(before + 1, upto)

    middle = bands.where(holds_middle(F.col("_before"), F.col("_upto")))
    same = reduce(lambda a, b: a & b, [F.col(f"v.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*keys, "_band")])
    near = banded.alias("v").join(middle.alias("m"), same).select("v.*", "_before", "_low", "_high")
    within = Window.partitionBy(*keys, "_band").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = near.withColumn("_upto", F.col("_before") + F.sum("_count").over(within))
    return placed.where(holds_middle(F.col("_upto") - F.col("_count"), F.col("_upto"))) \
        .groupBy(*keys).agg(((F.min("_value") + F.max("_value")) / 2).alias("median"))
