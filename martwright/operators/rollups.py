"""Layered metric rollups driven by a model graph.

A graph lists models in four layers (raw, staging, intermediate, mart).
A raw model selects the metric rows of one source table and renames two of
its value columns; each higher model unions the rows of its inputs from the
layer below and re-aggregates them.

The graph is treated as data.  Instead of one query per model, each layer is
one join and one aggregation for all of its models at once: rows are tagged
with the model that produced them, joined to the graph's (model, input)
edges, and grouped by the reading model and its keys.  The number of Spark
jobs is therefore fixed by the number of layers, not of models.

The edge tables come from the graph, whose size is that of the project's
model list; they are broadcast when a row count check shows they are small,
and otherwise joined by shuffle with skew splitting left to adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = tuple(f"value_{i}" for i in range(1, 6))
MAX_BROADCAST_MODELS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_MODELS,
                       known_small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``known_small`` passes the answer of a check already made.
    """
    small = known_small if known_small is not None else df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def graph_is_small(graph: DataFrame, max_rows: int = MAX_BROADCAST_MODELS) -> bool:
    """Whether the graph's model list and its edge list both fit ``max_rows``.

    Every table broadcast by the layers is a subset of one of the two.
    """
    r = graph.agg(F.count(F.lit(1)).alias("models"),
                  F.sum(F.coalesce(F.size("inputs"), F.lit(0))).alias("edges")).first()
    return r["models"] <= max_rows and (r["edges"] or 0) <= max_rows


class GraphError(ValueError):
    """The model graph has a model without inputs or with inputs from the wrong layer."""


def graph_problems(graph: DataFrame) -> DataFrame:
    """Non-raw models with no inputs, or with an input that is not in the layer below.

    One row per problem: model, input (NULL for an empty list), problem.
    """
    below = {"staging": "raw", "intermediate": "staging", "mart": "intermediate"}
    expected = F.create_map(*[F.lit(x) for kv in below.items() for x in kv])
    layer_of = graph.select(F.col("model").alias("input"), F.col("layer").alias("input_layer"))
    upper = graph.where(F.col("layer") != "raw")
    empty = upper.where(F.coalesce(F.size("inputs"), F.lit(0)) <= 0).select(
        "model", F.lit(None).cast("string").alias("input"), F.lit("no inputs").alias("problem"))
    edges = upper.select("model", "layer", F.explode("inputs").alias("input")) \
        .join(layer_of, "input", "left")
    wrong = edges.where(F.col("input_layer").isNull()
                        | (F.col("input_layer") != expected[F.col("layer")])).select(
        "model", "input", F.when(F.col("input_layer").isNull(), F.lit("unknown input"))
        .otherwise(F.lit("input from another layer")).alias("problem"))
    return empty.unionByName(wrong)


def validate_graph(graph: DataFrame) -> None:
    """Raise :class:`GraphError` listing all of the graph's problems, if any."""
    problems = graph_problems(graph).collect()  # at most one per model and input
    if problems:
        listed = "; ".join(f"{r['model']}: {r['problem']} {r['input'] or ''}".strip() for r in problems)
        raise GraphError(f"model graph is not layered: {listed}")


def _pick_value(selector: str) -> F.Column:
    sel = F.col(selector)
    expr = None
    for name in VALUE_COLUMNS:
        expr = F.when(sel == name, F.col(name)) if expr is None else expr.when(sel == name, F.col(name))
    return expr


def union_all(frames: Sequence[DataFrame], cols: Sequence[str] | None = None) -> DataFrame:
    """The same columns of several tables, one after the other, duplicates kept."""
    if not frames:
        raise ValueError("union_all needs at least one table")
    picked = [f.select(*cols) if cols else f for f in frames]
    return reduce(DataFrame.unionByName, picked)


def model_edges(graph: DataFrame, layer: str) -> DataFrame:
    """(model, input) pairs of one layer, one per listed input."""
    return graph.where(F.col("layer") == layer).select(
        "model", F.explode("inputs").alias("input"))


def raw_layer(sources: DataFrame, graph: DataFrame, small_graph: bool | None = None) -> DataFrame:
    """Rows of every raw model: its source rows with metric_1 and metric_2 chosen.

    A source read by two raw models appears under both.
    """
    raw_models = broadcast_if_small(graph.where(F.col("layer") == "raw").select(
        "model", "domain", "source_no", "metric_1_from", "metric_2_from"), known_small=small_graph)
    joined = sources.join(raw_models, ["domain", "source_no"], "inner")
    return joined.select(
        "model", "id", "name", "created_at", "updated_at",
        _pick_value("metric_1_from").alias("metric_1"),
        _pick_value("metric_2_from").alias("metric_2"))


def _read_inputs(lower: DataFrame, graph: DataFrame, layer: str,
                 small_graph: bool | None = None) -> DataFrame:
    """Rows of the layer below, tagged with each model of ``layer`` that reads them."""
    edges = broadcast_if_small(model_edges(graph, layer).select(
        F.col("model").alias("_reader"), F.col("input").alias("_input")), known_small=small_graph)
    tagged = lower.join(edges, F.col("model") == F.col("_input"), "inner")
    return tagged.drop("model", "_input").withColumnRenamed("_reader", "model")


def staging_layer(raw_rows: DataFrame, graph: DataFrame, small_graph: bool | None = None) -> DataFrame:
    """Per staging model and (id, name, created_at): sum of metric_1, mean of metric_2."""
    rows = _read_inputs(raw_rows, graph, "staging", small_graph)
    return rows.groupBy("model", "id", "name", "created_at").agg(
        F.sum("metric_1").alias("total_metric_1"),
        F.avg("metric_2").alias("avg_metric_2"))


def intermediate_layer(staging_rows: DataFrame, graph: DataFrame, small_graph: bool | None = None) -> DataFrame:
    """Per intermediate model and key: sum of totals, unweighted mean of means, rows."""
    rows = _read_inputs(staging_rows, graph, "intermediate", small_graph)
    return rows.groupBy("model", "id", "name", "created_at").agg(
        F.sum("total_metric_1").alias("enhanced_metric_1"),
        F.avg("avg_metric_2").alias("enhanced_metric_2"),
        F.count(F.lit(1)).alias("record_count"))


def mart_layer(intermediate_rows: DataFrame, graph: DataFrame, small_graph: bool | None = None) -> DataFrame:
    """Per mart model and name: latest creation, sums, mean of means, record total."""
    rows = _read_inputs(intermediate_rows, graph, "mart", small_graph)
    return rows.groupBy("model", "name").agg(
        F.max("created_at").alias("latest_update"),
        F.sum("enhanced_metric_1").alias("total_metric_1"),
        F.avg("enhanced_metric_2").alias("avg_metric_2"),
        F.sum("record_count").cast("long").alias("total_records"))


def routes_to_marts(graph: DataFrame) -> DataFrame:
    """(mart_model, raw_model, routes): how many paths lead from each raw model to each mart through their inputs."""
    paths = model_edges(graph, "mart").withColumnRenamed("model", "mart_model")
    for layer in ("intermediate", "staging"):
        below = model_edges(graph, layer).select(F.col("model").alias("input"), F.col("input").alias("_below"))
        paths = paths.join(below, "input").select("mart_model", F.col("_below").alias("input"))
    return paths.groupBy("mart_model", F.col("input").alias("raw_model")).agg(F.count(F.lit(1)).alias("routes"))


def trace_metrics(sources: DataFrame, graph: DataFrame) -> DataFrame:
    """What each raw model adds to every figure of the mart models, and over how many routes.

    Raw rows are summed per model and name before they meet the routes, so a
    raw model that many marts read is still summed once.
    """
    per_name = raw_layer(sources, graph).groupBy("model", "name").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum("metric_1").alias("_sum"))
    routes = broadcast_if_small(routes_to_marts(graph))
    return per_name.withColumnRenamed("model", "raw_model").join(routes, "raw_model").select(
        "mart_model", "name", "raw_model", "routes", "raw_rows", (F.col("routes") * F.col("_sum")).alias("contribution"))


def adjust_metrics(staging_rows: DataFrame, scale: float = 1.5, offset: float = 100.0) -> DataFrame:
    """Scaled totals and shifted means of staging rows; NULL stays NULL."""
    return staging_rows.select(
        "model", "id", "name", "created_at",
        (F.col("total_metric_1") * F.lit(float(scale))).alias("adjusted_metric_1"),
        (F.col("avg_metric_2") + F.lit(float(offset))).alias("normalized_metric_2"))


def heavy_names(sources: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of all rows, with their row counts.

    Counts per name are combined map-side, so even a name holding a large
    share of the rows costs one row per map task in the shuffle; the counts
    are exact, which meets any error bound a sketch would be asked for.
    """
    total = sources.count()
    counts = sources.groupBy("name").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share * total))
