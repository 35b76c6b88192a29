"""The chunked neighbour computation equals a plain window, whatever the chunking."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.sequences import ordered_neighbours


def rows(seed=7, n=600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one hot key holds half of the rows; NULL keys form their own history
        key = 1 if rnd.random() < 0.5 else rnd.choice([2, 3, 4, None])
        day = f"2018-0{rnd.randint(1, 3)}-{rnd.randint(10, 28)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        out.append((i, key, day, value))
    return out


@pytest.mark.parametrize("chunk_rows", [5, 7, 64, 10_000])
def test_matches_plain_window(spark, chunk_rows):
    df = spark.createDataFrame(rows(), "id long, k long, d string, v long") \
        .withColumn("d", F.to_date("d"))
    got = ordered_neighbours(df, "k", "d", "id", "v", chunk_rows=chunk_rows)
    w = Window.partitionBy("k").orderBy("d", "id")
    want = df.select("id", F.row_number().over(w).alias("position"),
                     F.lag("v").over(w).alias("previous_value"), F.lead("v").over(w).alias("next_value"),
                     F.avg("v").over(w.rowsBetween(-2, 2)).alias("rolling_mean"))
    g = {r["id"]: (r["position"], r["previous_value"], r["next_value"], r["rolling_mean"])
         for r in got.collect()}
    e = {r["id"]: (r["position"], r["previous_value"], r["next_value"], r["rolling_mean"])
         for r in want.collect()}
    assert g.keys() == e.keys()
    for key in e:
        gp, gprev, gnext, groll = g[key]
        ep, eprev, enext, eroll = e[key]
        assert (gp, gprev, gnext) == (ep, eprev, enext)
        assert (groll is None and eroll is None) or groll == pytest.approx(eroll)


def test_same_result_at_any_partition_count(spark):
    df = spark.createDataFrame(rows(3, 300), "id long, k long, d string, v long").withColumn("d", F.to_date("d"))
    a = sorted(ordered_neighbours(df.repartition(1), "k", "d", "id", "v", chunk_rows=9).collect())
    b = sorted(ordered_neighbours(df.repartition(13), "k", "d", "id", "v", chunk_rows=9).collect())
    assert a == b
