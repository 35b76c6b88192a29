import random

from pyspark.sql import functions as F

from martwright.operators.medians import median_of_counts


def test_equals_percentile(spark):
    rng = random.Random(5)
    values = [(rng.choice(["a", "b", None]), rng.choice([1, None]), float(rng.randint(-300, 900))) for _ in range(600)]
    values += [("one", 1, 7.0), ("two", 1, -250.0), ("two", 1, 900.0), ("none", 1, None), ("same", 1, 5.0), ("same", 1, 5.0), ("same", 1, 99.0)]
    df = spark.createDataFrame(values, "k string, l int, v double")
    counted = df.groupBy("k", "l", "v").agg(F.count("*").alias("n"))
    want = df.where("v is not null").groupBy("k", "l").agg(F.percentile("v", F.lit(0.5)))
    for width in (1, 100, 10_000):
        got = median_of_counts(counted, ["k", "l"], "v", "n", width)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
