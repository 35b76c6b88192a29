"""Spark results against brute-force computations on small built rows."""

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators import scoring
from martwright.operators.sequences import ordered_neighbours
from martwright.sources.landed import SCHEMAS


def plain_neighbours(pdf: pd.DataFrame) -> dict:
    out = {}
    keys = pdf["k"].map(lambda x: -1 if x is None or pd.isna(x) else x)
    for _, g in pdf.assign(k=keys).groupby("k"):
        g = g.sort_values(["d", "id"]).reset_index(drop=True)
        vals = list(g["v"])
        for i, row in g.iterrows():
            window = [x for x in vals[max(0, i - 2): i + 3] if x is not None and not pd.isna(x)]
            out[row["id"]] = (i + 1,
                              None if i == 0 or pd.isna(vals[i - 1]) else vals[i - 1],
                              None if i == len(vals) - 1 or pd.isna(vals[i + 1]) else vals[i + 1],
                              sum(window) / len(window) if window else None)
    return out


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(1, 5),
              st.one_of(st.none(), st.integers(-20, 20))),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk_rows=st.integers(5, 12))
def test_neighbours_match_brute_force(spark, rows, chunk_rows):
    data = [(i, k, d, v) for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k long, d long, v long")
    got = {r["id"]: (r["position"], r["previous_value"], r["next_value"], r["rolling_mean"])
           for r in ordered_neighbours(df, "k", "d", "id", "v", chunk_rows=chunk_rows).collect()}
    want = plain_neighbours(pd.DataFrame(data, columns=["id", "k", "d", "v"]).astype(object))
    assert got.keys() == want.keys()
    for key, (p, prev, nxt, roll) in want.items():
        gp, gprev, gnxt, groll = got[key]
        assert (gp, gprev, gnxt) == (p, prev, nxt)
        assert (groll is None and roll is None) or groll == pytest.approx(roll)


def test_group_scoring_against_pandas(spark):
    # made-up scoring rows for the test, one group much larger than the others
    rows = [(i, (i * 7907) % 1_000_000 + 1, None if i % 41 == 3 else (i * 104723) % 1_000_000 + 1,
             1 if i % 3 else 2 + i % 4, 0.5) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMAS["score_rows"])
    moduli, k = (2,), 5
    summary = {r["group_id"]: r for r in scoring.group_scoring(df, moduli, k).collect()}
    adjusted = scoring.staged_adjustment(scoring.group_zscore(df), moduli).toPandas()

    pdf = pd.DataFrame(rows, columns=["id", "v1", "v2", "group_id", "f"])
    pdf["len"] = [math.sqrt(a * a + b * b) if b is not None and not pd.isna(b) else None
                  for a, b in zip(pdf["v1"], pdf["v2"])]
    pdf["len"] = pdf["len"].astype(float)
    stats = pdf.groupby("group_id")["len"].agg(["mean", "std"])
    pdf = pdf.join(stats, on="group_id")
    pdf["z"] = (pdf["len"] - pdf["mean"]) / pdf["std"].where(pdf["std"] != 0)
    kept = pdf[pdf["id"] % 2 == 0].copy()
    kept["zk"] = kept["z"].fillna(float("inf"))
    kept = kept.sort_values(["group_id", "zk", "id"])
    kept["rank"] = kept.groupby("group_id").cumcount() + 1
    kept = kept[kept["rank"] <= k]
    jitter = adjusted.set_index("id")["vector_length_adjusted"]
    assert sorted(summary) == sorted(kept["group_id"].unique())
    for gid, g in kept.groupby("group_id"):
        r = summary[gid]
        assert r["count_records"] == len(g) and r["sum_ranks"] == g["rank"].sum()
        assert r["avg_z_score"] == pytest.approx(g["z"].mean(), rel=1e-9)
        assert r["avg_adjusted_length"] == pytest.approx(jitter[g["id"]].mean(), rel=1e-12)
        trig = [math.sin(a / 1000) * math.cos(b / 1000) + 2 * math.sin(0 if pd.isna(z) else z)
                for a, b, z in zip(g["v1"], g["v2"], g["z"]) if b is not None and not pd.isna(b)]
        if trig:
            assert r["min_trig_adjusted"] == pytest.approx(min(trig)) and \
                r["max_trig_adjusted"] == pytest.approx(max(trig))
