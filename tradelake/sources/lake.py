"""Directory layout of the data lake.

landed/<table>.parquet/period=*      imported downloads; usable as the input folder of any job
bronze/documents/source=*/period=*   raw JSON from each month's latest usable fetch
bronze/corrupt_pages/period=*        customs pages that could not be ingested
bronze/port_reports, port_grid       every version of every decoded port report
bronze/records, record_counts        JSON responses split into records, if the record store is used
silver/<source>/period=*             validated rows of the current batches, each with its document version
quarantine/source=*/period=*         rejected rows, append-only
gold/<fact>/period=*                 the three fact tables
crosswalks, port_sites/version=*     every version of the two manually maintained mappings
reports/<name>                       check results, warnings and outcomes, one append-only log each
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.execution import create_scratch_dir
from tradelake.sources.inputs import RawDocuments, SilverTables, union_with_tag
from tradelake.sources.maps import VersionedMapping
from tradelake.sources.tables import ParquetTable, get_storage_schema

RUN_COLUMNS = "run_id string, processed_at timestamp_ntz"


@dataclass(frozen=True)
class JobRun:
    """A single job execution. Rerunning with the same `id` does not quarantine its rejected rows again."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the `run_id` and `processed_at` (UTC) audit columns."""
        started_at = F.lit(self.started_at.isoformat()).cast("timestamp_ntz")
        return rows.withColumns({"run_id": F.lit(self.id), "processed_at": started_at})


@dataclass(frozen=True)
class Lake:
    """The tables under one root folder. Each table is created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: str, partition_by: tuple[str, ...] = ("period",)
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, partition_by)

    def crosswalks(self) -> VersionedMapping:
        return VersionedMapping(self.spark, self.path("crosswalks"), schemas.CROSSWALK)

    def port_sites(self) -> VersionedMapping:
        return VersionedMapping(self.spark, self.path("port_sites"), schemas.PORT_SITES)

    def landed(self, name: str) -> ParquetTable:
        """Return a landed document table or the port grid. `imported_in` identifies the import that added each row."""
        period_ddl = ", period date" if name == "port_grid" else ""
        return self.table(
            f"landed/{name}.parquet",
            f"{schemas.INPUTS[name]}, imported_in int{period_ddl}",
        )

    def bronze(self, source: str) -> ParquetTable:
        if source == "port":
            return self.table("bronze/port_reports", schemas.PORT_REPORTS)
        return self.table(f"bronze/documents/source={source}", schemas.DOCUMENTS)

    def corrupt_pages(self) -> ParquetTable:
        return self.table(
            "bronze/corrupt_pages", schemas.DOCUMENTS.removesuffix(", body string")
        )

    def bronze_grid(self) -> ParquetTable:
        return self.table("bronze/port_grid", f"{schemas.PORT_TABLE_ROWS}, period date")

    def silver(self, source: str) -> ParquetTable:
        """Return a source's silver table. `doc_id` and `fetched_at` identify the published document version."""
        return self.table(
            f"silver/{source}", f"{schemas.SILVER[source]}, fetched_at timestamp_ntz"
        )

    def quarantine(self, source: str) -> ParquetTable:
        return self.table(f"quarantine/source={source}", schemas.QUARANTINE)

    def fact(self, name: str) -> ParquetTable:
        return self.table(f"gold/{name}", schemas.FACTS[name])

    def read_bronze(self, months: Collection[date] | None = None) -> RawDocuments:
        """Read bronze documents for reprocessing. JSON sources retain only each month's latest fetch.

        Corrupt pages of a customs fetch are included with a null body, so the fetch stays blocked.
        """
        documents = {
            source: self.bronze(source).read(months) for source in schemas.SILVER
        }
        pages_df = documents["trade"]
        fetch_keys = ["period", "fetched_at"]
        corrupt_df = (
            self.corrupt_pages()
            .read(months)
            .join(pages_df.select(fetch_keys).distinct(), fetch_keys, "left_semi")
        )
        corrupt_df = corrupt_df.join(pages_df.select("doc_id"), "doc_id", "left_anti")
        documents["trade"] = pages_df.unionByName(corrupt_df, allowMissingColumns=True)
        return RawDocuments(documents, self.bronze_grid().read(months))

    def read_silver(self, months: Collection[date] | None = None) -> SilverTables:
        return SilverTables(
            **{source: self.silver(source).read(months) for source in schemas.SILVER},
            stored_by_month=True,
        )

    def read_quarantine(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the quarantined rows from all sources."""
        return union_with_tag(
            {source: self.quarantine(source).read(months) for source in schemas.SILVER}
        )

    def report(self, name: str, rows: DataFrame, run: JobRun) -> None:
        """Append `rows` to the named report log, with the run's audit columns."""
        report_df = run.stamp(rows)
        self.table(f"reports/{name}", get_storage_schema(report_df), ()).append(
            report_df
        )

    def read_report(self, name: str, schema: str) -> DataFrame:
        """Read the columns in `schema` from a report log, plus the run audit columns."""
        return self.table(f"reports/{name}", f"{schema}, {RUN_COLUMNS}", ()).read()
