"""Publishing: raw tables, staging and analytics layers, and the full refresh.

Layers are Spark databases (``raw``, ``staging``, ``analytics``) whose
tables live under a folder the caller names. Each publish replaces the
table, so a rebuild leaves exactly one current copy of every model and a
run stopped midway is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.plans import checks, ingest
from devpulse.runs import run_concurrently
from devpulse.plans.models import ANALYTICS_MODELS, STAGING_MODELS, Models
from devpulse.sources.tables import RAW_SCHEMAS

RAW_LAYER = "raw"
STAGING_LAYER = "staging"
ANALYTICS_LAYER = "analytics"


class LoadMismatch(RuntimeError):
    """A loaded raw table does not hold the rows of its landed dataset."""


def _ensure_layer(spark: SparkSession, layer: str, root: str) -> None:
    """Create the layer's database, located under ``root`` when it is new."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")


def publish_table(df: DataFrame, layer: str, name: str, root: str) -> str:
    """Write ``df`` as table ``layer.name`` stored under ``root/layer/name``."""
    _ensure_layer(df.sparkSession, layer, root)
    qualified = f"{layer}.{name}"
    df.write.mode("overwrite").option("path", f"{root}/{layer}/{name}").saveAsTable(qualified)
    return qualified


def _count_rows(spark: SparkSession, layer: str, names) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            spark.table(f"{layer}.{n}").agg(
                F.lit(layer).alias("layer"), F.lit(n).alias("model"), F.count("*").alias("row_count")
            )
            for n in names
        ],
    )


def build_marts(models: Models, root: str) -> DataFrame:
    """Publish the five staging models, then the eight analytics models.

    The analytics models are built from the published staging tables, so
    each staging step runs once. Returns the row count of every published
    model, read back from the published tables.
    """
    spark = models.tables.repos.sparkSession
    for layer in (STAGING_LAYER, ANALYTICS_LAYER):
        _ensure_layer(spark, layer, root)
    run_concurrently([
        partial(publish_table, models.model(name), STAGING_LAYER, name, root)
        for name in STAGING_MODELS
    ])
    staged = {name: spark.table(f"{STAGING_LAYER}.{name}") for name in STAGING_MODELS}
    published = models.with_models(staged)
    run_concurrently([
        partial(publish_table, published.model(name), ANALYTICS_LAYER, name, root)
        for name in ANALYTICS_MODELS
    ])
    return _count_rows(spark, STAGING_LAYER, STAGING_MODELS).unionByName(
        _count_rows(spark, ANALYTICS_LAYER, ANALYTICS_MODELS)
    )


def register_views(models: Models) -> list[str]:
    """Expose every model as a session view named after it, without writing.

    Views keep the models' plans, so each query over a view recomputes from
    the raw tables; use ``build_marts`` to materialise them once instead.
    """
    names = list(STAGING_MODELS + ANALYTICS_MODELS)
    for name in names:
        models.model(name).createOrReplaceTempView(name)
    return names


class _Namespace:
    def __init__(self, frames: Mapping[str, DataFrame]):
        self.__dict__.update(frames)


def raw_table_name(dataset: str) -> str:
    return f"raw_{dataset}"


def load_raw_tables(
    spark: SparkSession, datasets: Mapping[str, DataFrame], root: str
) -> DataFrame:
    """Replace one raw table per landed dataset and reconcile row counts.

    Each table is created (or replaced) with its dataset's schema, then
    loaded by column name, ignoring case. Raises ``LoadMismatch`` when a
    table's count differs from its dataset's; otherwise returns the counts.
    """
    _ensure_layer(spark, RAW_LAYER, root)

    def load(dataset: str, df: DataFrame) -> tuple:
        name = f"{RAW_LAYER}.{raw_table_name(dataset)}"
        empty = spark.createDataFrame([], df.schema)
        publish_table(empty, RAW_LAYER, raw_table_name(dataset), root)
        target = spark.table(name)
        df.to(target.schema).write.insertInto(name, overwrite=True)
        landed_count = df.agg(F.count("*")).first()[0]
        table_count = spark.table(name).agg(F.count("*")).first()[0]
        return (raw_table_name(dataset), landed_count, table_count, landed_count == table_count)

    rows = run_concurrently([partial(load, d, df) for d, df in datasets.items()])
    bad = [r for r in rows if not r[3]]
    if bad:
        raise LoadMismatch(f"row counts differ after loading: {bad}")
    return spark.createDataFrame(
        rows, "table_name string, parquet_count bigint, table_count bigint, match boolean"
    )


def raw_tables(spark: SparkSession) -> _Namespace:
    """The loaded raw tables, under their landed dataset names."""
    return _Namespace({d: spark.table(f"{RAW_LAYER}.{raw_table_name(d)}") for d in RAW_SCHEMAS})


def refresh_all(
    spark: SparkSession,
    api_pages: DataFrame,
    repos: DataFrame,
    tracked_repos: DataFrame,
    root: str,
    batch_ts: dt.datetime | None = None,
) -> DataFrame:
    """The scheduled end-to-end run; returns the data-test report.

    Stages: resolve tracked repos, ingest and land the five entities, load
    the raw tables, publish both model layers, run the data tests. Each
    stage starts only after the previous one has finished; any failure
    raises and stops the run. The list ingests resolve repo ids against the
    freshly landed repos.
    """
    resolved = ingest.resolve_repo_ids(tracked_repos, repos)
    resolved.write.mode("overwrite").parquet(f"{root}/reports/resolved_repos.parquet")

    def land(entity: str, lookup: DataFrame) -> tuple[str, DataFrame]:
        dataset = ingest.LANDED_TABLE[entity]
        result = ingest.ingest_entity(api_pages, lookup, entity, batch_ts).landed(
            f"{root}/parsed/{dataset}.parquet")
        path = f"{root}/landed/{dataset}.parquet"
        result.rows.write.mode("overwrite").parquet(path)
        result.rejected.write.mode("overwrite").parquet(f"{root}/reports/quarantine/{dataset}.parquet")
        result.skipped.write.mode("overwrite").parquet(f"{root}/reports/skipped/{dataset}.parquet")
        return dataset, spark.read.parquet(path)

    # Repos land first: the list ingests resolve repo ids against them.
    landed = dict([land("repos", repos)])
    landed.update(run_concurrently([
        partial(land, entity, landed["repos"])
        for entity in ("commits", "pulls", "issues", "contributors")
    ]))

    load_raw_tables(spark, landed, root)
    models = Models(raw_tables(spark))
    build_marts(models, root).collect()
    tables = {n: spark.table(f"{STAGING_LAYER}.{n}") for n in STAGING_MODELS}
    tables.update({n: spark.table(f"{ANALYTICS_LAYER}.{n}") for n in ANALYTICS_MODELS})
    published = models.with_models(tables)
    return checks.write_report(published, f"{root}/reports/data_tests")
