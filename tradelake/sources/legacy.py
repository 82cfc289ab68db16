"""Read legacy lakes that are partially migrated to year partitions or store one file per month."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import create_small_df
from tradelake.functions.amounts import exact_sum
from tradelake.functions.periods import period_from_file_name
from tradelake.operators.timeline import join_by_month, distinct_months
from tradelake.sources.inputs import union_with_tag
from tradelake.sources.paths import has_untyped_column
from tradelake.sources.tables import ParquetTable

# Schemas of the monthly silver files by source, and their mappings to the current column names.
MONTHLY_FILE_SCHEMAS = {
    "port": "mercadoria string, tipo_operacao string, sentido string, volume_toneladas double",
    "fx": "data_cotacao bigint, cotacao_compra double, cotacao_venda double",
    "trade": "fluxo string, pais string, valor_fob_usd double, peso_kg double, coNcm string, co_ncm string, ncm string",
    "crop": "cultura string, estado string, producao_mil_t double",
}
MONTHLY_FILE_COLUMNS = {
    "port": {
        "commodity": "mercadoria",
        "direction": "coalesce(tipo_operacao, sentido, 'Não Informado')",
        "tonnes": "volume_toneladas",
    },
    "fx": {
        "quote_date": "date_from_unix_date(int(data_cotacao div 86400000000000))",
        "buy": "cotacao_compra",
        "sell": "cotacao_venda",
    },
    "trade": {
        "flow": "fluxo",
        "country": "pais",
        "fob_usd": "valor_fob_usd",
        "weight_kg": "peso_kg",
        "concm": "coNcm",
        "co_ncm": "co_ncm",
        "ncm": "ncm",
    },
    "crop": {"crop": "cultura", "state": "estado", "production_kt": "producao_mil_t"},
}


def get_flat_table(spark: SparkSession, path: str, schema: str) -> ParquetTable:
    """Return a table in the legacy, unpartitioned layout."""
    return ParquetTable(spark, path, schema, ())


def get_yearly_table(spark: SparkSession, path: str, schema: str) -> ParquetTable:
    """Return a table in the current layout, partitioned by year."""
    return ParquetTable(spark, path, f"{schema}, year int", ("year",))


def merge_layouts(current_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Union `current_df` with the months found only in `legacy_df`, recording each row's origin in `layout`."""
    return union_with_tag(
        {
            "current": current_df,
            "legacy": join_by_month(
                legacy_df, distinct_months(current_df), "left_anti"
            ),
        },
        "layout",
    )


def read_partially_migrated(
    yearly_table: ParquetTable, flat_table: ParquetTable, months: Collection[date]
) -> DataFrame:
    """Read `months` from a table split across both layouts. Partitions for other years are pruned."""
    current_df = yearly_table.read(months).where(
        F.col("year").isin({month.year for month in months})
    )
    return merge_layouts(current_df.drop("year"), flat_table.read(months))


def get_migration_status(
    yearly_table: ParquetTable,
    flat_table: ParquetTable,
    months: Collection[date],
    amount_col: str,
) -> DataFrame:
    """Return the layout ('none' if in neither), row count and sum of `amount_col` for each of `months`."""
    totals_df = (
        read_partially_migrated(yearly_table, flat_table, months)
        .groupBy("period", "layout")
        .agg(F.count("*").alias("row_count"), exact_sum(amount_col).alias(amount_col))
    )
    months_df = create_small_df(
        yearly_table.spark, ({"period": month} for month in months), "period date"
    )
    return join_by_month(months_df, totals_df, "left").fillna(
        {"layout": "none", "row_count": 0}
    )


def read_monthly_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read a source's validated rows from files named like 'x_2025_mai.parquet' that use Portuguese column names.

    The month is parsed from the file name, and a copy in a year folder takes precedence over one directly
    in `folder`. These files cover a single port, so callers must add its `port_id` to port rows.
    """
    path = F.col("file_path")
    df = (
        _read_pandas_files(spark, folder, MONTHLY_FILE_SCHEMAS[source])
        .select(
            period_from_file_name(
                F.substring_index(path, "/", -2), followed_by=r"\.parquet"
            ).alias("period"),
            *(
                F.expr(expression).alias(name)
                for name, expression in MONTHLY_FILE_COLUMNS[source].items()
            ),
            path.rlike(r"[/=]([0-9]{4})/[^/]*_\1_[a-z]{3}\.parquet").alias(
                "in_year_folder"
            ),
        )
        .where(F.col("period").isNotNull())
    )
    return merge_layouts(
        df.where("in_year_folder"), df.where("NOT in_year_folder")
    ).drop("in_year_folder")


def _read_pandas_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder of monthly Parquet files written by pandas, adding a `file_path` column.

    pandas writes dates as nanoseconds and leaves all-null columns untyped. Each needs a Spark config, set in a
    separate session so other queries are unaffected. Only files with an untyped column use the non-vectorized reader.
    """

    def read_parquet(vectorized: bool) -> DataFrame:
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
        session.conf.set("spark.sql.parquet.enableVectorizedReader", vectorized)
        return session.read.schema(schema).parquet(folder, recursiveFileLookup=True)

    df = read_parquet(vectorized=True)
    columns = ["*", "_metadata.file_path"]
    untyped_files = {
        uri.rpartition("/")[2]
        for uri in df.inputFiles()
        if has_untyped_column(spark, uri)
    }
    if not untyped_files:
        return df.select(columns)
    needs_row_reader = F.col("_metadata.file_name").isin(untyped_files)
    return (
        df.where(~needs_row_reader)
        .select(columns)
        .union(read_parquet(vectorized=False).where(needs_row_reader).select(columns))
    )
