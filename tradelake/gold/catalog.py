"""Register the fact tables and their views in the catalog for SQL users and BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake import schemas
from tradelake.gold.views import VIEWS
from tradelake.sources.lake import Lake
from tradelake.sources.paths import qualify_path
from tradelake.sources.tables import ParquetTable

# The primary measure column of each table and view.
HEADLINE_MEASURES = {
    "fact_trade": "fob_usd",
    "fact_port": "tonnes",
    "fact_origin": "est_tonnes",
    "trade_monthly_summary": "fob_usd",
    "country_rank": "fob_usd",
    "trade_by_chapter": "fob_usd",
    "origin_exports": "est_tonnes",
}


def register_tables(lake: Lake, database: str) -> None:
    """Register the fact directories as external tables in `database` and create their views.

    Rerun after each build to pick up new monthly partitions. SQL readers ignore a table's journal, so any
    interrupted write is recovered first.
    """
    db_location = _location_clause(lake.spark, lake.path("catalog"))
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {db_location}"
    )
    for name in schemas.FACTS:
        _create_external_table(lake.fact(name), _quote_identifier(database, name))
    for name, view in VIEWS.items():
        query = view.sql.format(fact=_quote_identifier(database, view.fact))
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS {query}"
        )


def yearly_totals(spark: SparkSession, database: str) -> DataFrame:
    """Query the catalog for the yearly row count and primary measure total of each registered table and view."""
    queries = [f"""
        SELECT '{name}' AS relation, year(period) AS year, '{"view" if name in VIEWS else "table"}' AS kind,
               count(*) AS row_count, sum({measure}) AS total
        FROM {_quote_identifier(database, name)}
        GROUP BY year(period)
        """ for name, measure in HEADLINE_MEASURES.items()]
    return spark.sql(" UNION ALL ".join(queries))


def _create_external_table(table: ParquetTable, name: str) -> None:
    spark = table.spark
    table.recover()
    if spark.catalog.tableExists(name):
        # Dropping an external table only removes its metadata. Dropping a managed table would also delete its data.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({table.schema}) USING parquet OPTIONS (compression 'snappy') "
        f"PARTITIONED BY ({', '.join(table.partition_by)}) {_location_clause(spark, table.path)}"
    )
    if table.exists():
        spark.catalog.recoverPartitions(name)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"
