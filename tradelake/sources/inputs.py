"""Input tables for jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake import schemas
from tradelake.execution import create_scratch_dir, ensure_min_partitions
from tradelake.sources.open_import import get_pending_import
from tradelake.sources.paths import is_file
from tradelake.sources.tables import ParquetTable

# The input table that holds each source's documents.
DOCUMENT_TABLES = {
    "port": "port_reports",
    "fx": "fx_docs",
    "trade": "trade_docs",
    "crop": "crop_docs",
}

# The sources whose documents are JSON.
JSON_SOURCES = ("fx", "trade", "crop")


@dataclass(frozen=True)
class SilverTables:
    """Validated rows for the four sources, either historical or newly published.

    `stored_by_month` indicates that each file holds a single month, so partitioned writes need no shuffle.
    """

    port: DataFrame
    fx: DataFrame
    trade: DataFrame
    crop: DataFrame
    stored_by_month: bool = False

    def by_source(self) -> dict[str, DataFrame]:
        return {
            "port": self.port,
            "fx": self.fx,
            "trade": self.trade,
            "crop": self.crop,
        }

    def by_month(self, df: DataFrame) -> DataFrame:
        """Rebalance `df`, derived from these tables, by month for writing, unless they are already stored by month."""
        return df if self.stored_by_month else df.hint("rebalance", "period")

    def in_months(self, months: Collection[date]) -> SilverTables:
        month_filter = F.col("period").isin(list(months))
        return replace(
            self,
            **{
                source: df.filter(month_filter)
                for source, df in self.by_source().items()
            },
        )


@dataclass(frozen=True)
class RawDocuments:
    """Raw documents by source, plus the grid of table rows extracted from the port reports.

    If the grid has a `period` column, it is pruned along with the documents.
    """

    documents: dict[str, DataFrame]
    port_grid: DataFrame | None = None

    def in_months(self, months: Collection[date]) -> RawDocuments:
        """Filter the documents to `months`, regardless of fetch time."""
        month_filter = F.col("period").isin(list(months))
        grid_df = (
            self.port_grid.filter(month_filter)
            if self._grid_is_dated()
            else self.port_grid
        )
        return RawDocuments(
            {source: df.filter(month_filter) for source, df in self.documents.items()},
            grid_df,
        )

    def with_grid_by_month(self) -> RawDocuments:
        """Materialize these documents' grid rows partitioned by month, in one scan. No-op if the grid has `period`."""
        if self._grid_is_dated():
            return self
        spark = self.port_grid.sparkSession
        table = ParquetTable(
            spark,
            create_scratch_dir(spark, "grid"),
            f"{schemas.PORT_TABLE_ROWS}, period date",
        )
        table.append(get_grid_with_period(self.documents["port"], self.port_grid))
        return RawDocuments(self.documents, table.read())

    def without_other_grids(self) -> RawDocuments:
        """Filter the grid to these documents. Worthwhile when they are a small fraction of all documents."""
        return RawDocuments(
            self.documents,
            filter_grid_by_reports(self.documents["port"], self.port_grid),
        )

    def fetches(self) -> DataFrame:
        """Return `source`, `period` and `fetched_at` for every document, without reading its content."""
        return union_with_tag(
            {
                source: df.select("period", "fetched_at")
                for source, df in self.documents.items()
            }
        )

    def _grid_is_dated(self) -> bool:
        return self.port_grid is not None and "period" in self.port_grid.columns


@dataclass(frozen=True)
class InputDatasets:
    """A folder with one Parquet dataset, `<name>.parquet`, for each table in `schemas.INPUTS`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, excluding documents from a pending import."""
        schema = schemas.INPUTS[name]
        path = self.path(name)
        if name in DOCUMENT_TABLES.values() and (
            pending_import := get_pending_import(self.spark, self.folder)
        ):
            documents_df = self.spark.read.schema(f"{schema}, imported_in int").parquet(
                path
            )
            return pending_import.hide(documents_df).drop("imported_in")
        return self.spark.read.schema(schema).parquet(path)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        declared_schema = StructType.fromDDL(schemas.INPUTS[name])
        path = self.path(name)
        # The streaming file source requires a directory or a glob, so pass a single file as a glob.
        source_path = (
            path.removesuffix("parquet") + "{parquet}"
            if is_file(self.spark, path)
            else path
        )
        # A table partitioned by month returns `period` last, even if it is still empty when the stream starts.
        read_schema = StructType(
            sorted(declared_schema, key=lambda field: field.name == "period")
        )
        return (
            self.spark.readStream.schema(read_schema)
            .parquet(source_path)
            .select(declared_schema.names)
        )

    def spread_table(self, name: str) -> DataFrame:
        """Read documents that are expensive to parse, partitioned across all cores by id (the first column)."""
        documents_df = self.table(name)
        return ensure_min_partitions(documents_df, documents_df.columns[0])

    def history(self) -> SilverTables:
        """Read the validated historical tables in the input folder."""
        return SilverTables(
            *map(self.table, ("port_moves", "fx_quotes", "trade_rows", "crop_output"))
        )

    def landed(self) -> RawDocuments:
        return RawDocuments(
            {source: self.table(name) for source, name in DOCUMENT_TABLES.items()},
            self.table("port_grid"),
        )


def filter_grid_by_reports(reports_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return the grid rows of the given reports. With few reports, the grid is filtered during the scan."""
    return grid_df.drop("period").join(
        reports_df.select("doc_id"), "doc_id", "left_semi"
    )


def get_grid_with_period(reports_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return the grid rows of the given reports, each with its report's `period`."""
    return grid_df.drop("period").join(reports_df.select("doc_id", "period"), "doc_id")


def union_with_tag(
    dfs_by_name: dict[str, DataFrame], tag_col: str = "source"
) -> DataFrame:
    """Union the DataFrames, recording each one's name in `tag_col`. Missing columns are filled with null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
