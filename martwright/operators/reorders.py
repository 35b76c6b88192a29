"""How likely each customer is to order again soon, learned from earlier moments.

Customers are described by their orders up to a moment: how long ago the last and
first were, and how many fell in recent windows.  A logistic regression learns
from the same description at earlier moments, whose outcomes are known by now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90
#: Moments to learn from, as days before the moment to predict for; the last one's outcomes end there.
LEARNED_DAYS = (HORIZON_DAYS, 2 * HORIZON_DAYS)
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["days_since_last", "days_since_first", "orders", "per_quarter", *[f"orders_{d}" for d in RECENT_DAYS]]


def order_features(orders: DataFrame, moments: list[dt.date]) -> DataFrame:
    """Per moment and customer with an order up to it: FEATURES, and whether another follows within HORIZON_DAYS.

    One grouping serves all moments, and it combines before the shuffle, so a
    customer with a large share of the orders costs one row per task.
    """
    at = orders.select("customer_id", "order_date", F.explode(F.array(*map(F.lit, moments))).alias("moment"))
    past, age = F.col("order_date") <= F.col("moment"), F.date_diff("moment", "order_date")
    grouped = at.groupBy("moment", "customer_id").agg(
        F.min(F.when(past, age)).alias("last"), F.max(F.when(past, age)).alias("first"), F.count_if(past).alias("n"),
        *[F.count_if(past & (age < days)).alias(f"n_{days}") for days in RECENT_DAYS],
        F.coalesce(F.bool_or((age < 0) & (age >= -HORIZON_DAYS)), F.lit(False)).alias("again"))
    log = lambda c: F.log1p(F.col(c).cast("double"))
    rate: Column = F.log(F.col("n") * HORIZON_DAYS / (F.col("first") + HORIZON_DAYS))
    values = [log("last"), log("first"), log("n"), rate, *[log(f"n_{days}") for days in RECENT_DAYS]]
    return grouped.where("n > 0").select("moment", "customer_id", F.col("again").cast("double").alias("again"),
                                         *[v.alias(name) for v, name in zip(values, FEATURES)])


def reorder_likelihood(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with an order up to ``as_of``: the probability of another within the HORIZON_DAYS after it.

    Later orders are never looked at.  Where there is nothing to learn from, or
    all learned customers did the same, everyone gets their smoothed mean.
    """
    known = orders.where(F.col("order_date") <= F.lit(as_of))
    features = order_features(known, [as_of, *[as_of - dt.timedelta(days) for days in LEARNED_DAYS]])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    learned = assembled.where(F.col("moment") < F.lit(as_of))
    asked = assembled.where(F.col("moment") == F.lit(as_of))
    n, again = learned.agg(F.count(F.lit(1)), F.coalesce(F.sum("again"), F.lit(0.0))).first()
    if again in (0, n):
        return asked.select("customer_id", F.lit((again + 1) / (n + 2)).alias("reorder_probability"))
    model = LogisticRegression(labelCol="again", regParam=1e-4, maxIter=50).fit(learned)
    return model.transform(asked).select("customer_id", vector_to_array("probability")[1].alias("reorder_probability"))
