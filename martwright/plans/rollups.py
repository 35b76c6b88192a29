"""Rollup jobs: the metric model graph built layer by layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import rollups
from martwright.sources.landed import read_landed
from martwright.sources.tables import TableStore

ROLLUP_NAMESPACE = "rollups"
ROWS_PER_TASK = 200_000


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, base_dir, "metric_sources"), read_landed(spark, base_dir, "model_graph")


def raw_metric_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    sources, graph = _inputs(spark, base_dir)
    return rollups.raw_layer(sources, graph)


def staging_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    sources, graph = _inputs(spark, base_dir)
    return rollups.staging_layer(rollups.raw_layer(sources, graph), graph)


def intermediate_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    sources, graph = _inputs(spark, base_dir)
    staged = rollups.staging_layer(rollups.raw_layer(sources, graph), graph)
    return rollups.intermediate_layer(staged, graph)


def mart_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    sources, graph = _inputs(spark, base_dir)
    staged = rollups.staging_layer(rollups.raw_layer(sources, graph), graph)
    return rollups.mart_layer(rollups.intermediate_layer(staged, graph), graph)


def adjusted_intermediate_metrics(spark: SparkSession, base_dir: str,
                                  scale: float = 1.5, offset: float = 100.0) -> DataFrame:
    sources, graph = _inputs(spark, base_dir)
    return rollups.adjust_metrics(rollups.staging_layer(rollups.raw_layer(sources, graph), graph),
                                  scale, offset)


def trace_mart_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mart model, name and raw model: routes between the two, rows and contribution, to find double counting."""
    return rollups.trace_metrics(*_inputs(spark, base_dir))


def approx_heavy_metric_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.heavy_names(read_landed(spark, base_dir, "metric_sources"))


def rows_by_record(store: TableStore, models: Sequence[str]) -> DataFrame:
    """Stored rows of ``models``, dealt by record into parts whose number follows the rows.

    Nearly every record is a group of its own in the layers that read them, so a
    task holds about as many groups as it reads rows, however large the tables are.
    """
    parts = store.stored_rows(models) // ROWS_PER_TASK + 1
    return store.read_parts(models).repartition(parts, "id", "name", "created_at")


def build_models(sources: DataFrame, graph: DataFrame, store: TableStore, only: Sequence[str] | None = None,
                 build_id: str | None = None) -> None:
    """Write the tables of the graph's models, or of those in ``only``, from the stored tables of their inputs.

    The models of a layer are written by one job, as partitions of one folder,
    and published under their own names, also those without rows.  A graph with
    a model that reads nothing, or reads outside the layer below, is rejected
    before anything is written.
    """
    rollups.validate_graph(graph)
    small = rollups.graph_is_small(graph)
    layers = {"raw": None, "staging": rollups.staging_layer, "intermediate": rollups.intermediate_layer,
              "mart": rollups.mart_layer}
    chosen = graph if only is None else graph.where(F.col("model").isin(list(only)))
    models: dict[str, list] = {layer: [] for layer in layers}
    for row in chosen.select("layer", "model", "inputs").collect():
        models[row["layer"]].append(row)
    for layer, build in layers.items():
        if not models[layer]:
            continue
        if build is None:
            rows = rollups.raw_layer(sources, chosen, small)
        else:
            inputs = sorted({i for row in models[layer] for i in row["inputs"]})
            # marts have few groups, which are best summed where their rows lie
            rows = build(store.read_parts(inputs) if layer == "mart" else rows_by_record(store, inputs), chosen, small)
        store.write_parts(f"{layer}_models", rows, "model", [row["model"] for row in models[layer]], build_id)


def _model_rows(graph: DataFrame, store: TableStore, *columns: Column) -> DataFrame:
    """One row per model with the number of rows of its stored table."""
    stored = store.published().select(F.col("table_name").alias("model"), "rows")
    return graph.join(stored, "model").select("model", "layer", *columns, "rows")


def layered_rollup(spark: SparkSession, base_dir: str, root: str | None = None,
                   build_id: str | None = None) -> DataFrame:
    """Build every model of the graph and write one table per model; returns each table's rows.

    Tables are read back by the model's name, see :func:`read_model`.
    """
    sources, graph = _inputs(spark, base_dir)
    store = TableStore(spark, root, ROLLUP_NAMESPACE)
    build_models(sources, graph, store, build_id=build_id)
    return _model_rows(graph, store)


def read_model(spark: SparkSession, model: str, root: str | None = None) -> DataFrame:
    """The stored table of one model; only its own files are read."""
    return TableStore(spark, root, ROLLUP_NAMESPACE).read(model)


def last_update_day(sources: DataFrame) -> Column:
    """Start of the day of the latest update, as a literal (NULL if nothing was ever updated)."""
    latest = sources.agg(F.date_trunc("day", F.max("updated_at")).cast("string")).first()[0]
    return F.lit(latest).cast("timestamp_ntz")


def affected_models(sources: DataFrame, graph: DataFrame, since: Column) -> list[str]:
    """Models that read a source with rows updated at or after ``since``, directly or through other models."""
    fresh = sources.where(F.col("updated_at") >= since).select("domain", "source_no").distinct()
    found = graph.where(F.col("layer") == "raw").join(fresh, ["domain", "source_no"], "left_semi").select("model")
    for layer in ("staging", "intermediate", "mart"):
        edges = rollups.model_edges(graph, layer)
        found = found.union(edges.join(found.select(F.col("model").alias("input")), "input", "left_semi").select("model"))
    return sorted(r["model"] for r in found.distinct().collect())  # at most the models of the graph


def refresh_models(sources: DataFrame, graph: DataFrame, store: TableStore, since: Column | None = None) -> DataFrame:
    """Bring stored models up to date with rows updated at or after ``since`` (default: the latest day of updates).

    Only models that depend on a source with such a row are built again, and
    each replaces its table in full, so a repeated refresh changes nothing.  All
    other tables keep their files.  One row per model: model, layer, rebuilt and
    the rows of its table.
    """
    since = last_update_day(sources) if since is None else since
    affected = affected_models(sources, graph, since)
    if affected:
        build_models(sources, graph, store, affected)
    return _model_rows(graph, store, F.col("model").isin(affected).alias("rebuilt"))


_RAW_CTE = """
raw_rows as (
    select g.model, s.id, s.name, s.created_at, s.updated_at,
           case g.metric_1_from when 'value_1' then s.value_1 when 'value_2' then s.value_2
                when 'value_3' then s.value_3 when 'value_4' then s.value_4
                when 'value_5' then s.value_5 end as metric_1,
           case g.metric_2_from when 'value_1' then s.value_1 when 'value_2' then s.value_2
                when 'value_3' then s.value_3 when 'value_4' then s.value_4
                when 'value_5' then s.value_5 end as metric_2
    from metric_sources s
    join model_graph g on g.layer = 'raw' and g.domain = s.domain and g.source_no = s.source_no
),
edges as (
    select model, unnest(inputs) as input, layer from model_graph where layer <> 'raw'
),
staging_rows as (
    select e.model, r.id, r.name, r.created_at, sum(r.metric_1) as total_metric_1,
           avg(r.metric_2) as avg_metric_2
    from raw_rows r join edges e on e.layer = 'staging' and e.input = r.model
    group by e.model, r.id, r.name, r.created_at
),
intermediate_rows as (
    select e.model, s.id, s.name, s.created_at, sum(s.total_metric_1) as enhanced_metric_1,
           avg(s.avg_metric_2) as enhanced_metric_2, count(*) as record_count
    from staging_rows s join edges e on e.layer = 'intermediate' and e.input = s.model
    group by e.model, s.id, s.name, s.created_at
),
mart_rows as (
    select e.model, i.name, max(i.created_at) as latest_update,
           sum(i.enhanced_metric_1) as total_metric_1, avg(i.enhanced_metric_2) as avg_metric_2,
           cast(sum(i.record_count) as bigint) as total_records
    from intermediate_rows i join edges e on e.layer = 'mart' and e.input = i.model
    group by e.model, i.name
)
"""

RAW_METRIC_EXTRACT_SQL = "with " + _RAW_CTE + "select * from raw_rows"
STAGING_ROLLUP_SQL = "with " + _RAW_CTE + "select * from staging_rows"
INTERMEDIATE_ROLLUP_SQL = "with " + _RAW_CTE + "select * from intermediate_rows"
MART_ROLLUP_SQL = "with " + _RAW_CTE + "select * from mart_rows"
TRACE_MART_METRICS_SQL = "with " + _RAW_CTE + """
, routes as (
    select m.model as mart_model, s.input as raw_model, count(*) as routes
    from edges m join edges i on i.model = m.input join edges s on s.model = i.input
    where m.layer = 'mart' group by m.model, s.input
)
select t.mart_model, r.name, t.raw_model, t.routes, count(*) as raw_rows, t.routes * sum(r.metric_1) as contribution
from routes t join raw_rows r on r.model = t.raw_model
group by t.mart_model, r.name, t.raw_model, t.routes
"""
ADJUSTED_INTERMEDIATE_METRICS_SQL = "with " + _RAW_CTE + """
select model, id, name, created_at, total_metric_1 * 1.5 as adjusted_metric_1,
       avg_metric_2 + 100 as normalized_metric_2
from staging_rows
"""
LAYERED_ROLLUP_SQL = "with " + _RAW_CTE + """
, counts as (
    select model, count(*) as rows from raw_rows group by model
    union all select model, count(*) from staging_rows group by model
    union all select model, count(*) from intermediate_rows group by model
    union all select model, count(*) from mart_rows group by model
)
select g.model, g.layer, coalesce(c.rows, 0) as rows
from model_graph g left join counts c on g.model = c.model
"""
APPROX_HEAVY_METRIC_NAMES_SQL = """
select name, count(*) as approx_rows from metric_sources
group by name having count(*) >= 0.01 * (select count(*) from metric_sources)
"""
