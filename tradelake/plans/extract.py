"""Ingest a folder of downloads into the landing tables read by the monthly run, the backfill and the stream."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, materialize, create_small_df, stage
from tradelake.operators.timeline import collect_months
from tradelake.plans.refiling import revise_port_sites
from tradelake.silver.feeds import SOURCE_CONFIGS, SourceConfig
from tradelake.sources import downloads, port_reports, workbooks
from tradelake.sources.discovery import (
    CHECKPOINT_SCHEMA,
    DiscoveryResult,
    discover_new_files,
)
from tradelake.sources.inputs import DOCUMENT_TABLES, RawDocuments, union_with_tag
from tradelake.sources.lake import Lake, JobRun
from tradelake.sources.open_import import (
    PendingImport,
    get_pending_import,
    set_pending_import,
)
from tradelake.sources.paths import make_folder, qualify_path

IMPORTS_TABLE = "imports"
IMPORTS_SCHEMA = (
    f"import_no int, downloads string, positions array<struct<{CHECKPOINT_SCHEMA}>>"
)


@dataclass(frozen=True)
class DownloadImport:
    """Loads downloaded files into a lake's four document tables and its port grid, all partitioned by month.

    A file's month comes from its name, its fetch time from its modification time, and its source from its path;
    see `downloads.list_documents`. All pages of one customs fetch must have the same modification time. A source
    with no files yet, which can happen for the crop survey, has an empty table.
    """

    lake: Lake

    def run(self, folder: str, port_sites: DataFrame | None = None) -> None:
        """Ingest the files under `folder` that are new or have a new modification time.

        Other files are listed but not read, and stored documents are looked up only in months with new files.
        A file that cannot be decoded is stored as a document without content, so that its batch stays blocked.
        Reports are assigned a port using the lake's folder-to-port mapping. If `port_sites` differs from that
        mapping, it is activated first and also applied to the reports already stored.

        Imports are atomic for batch jobs. The next import, from any folder, completes an interrupted one.
        """
        spark, run = self.lake.spark, JobRun()
        if port_sites is not None:
            revise_port_sites(self.lake, port_sites, run)
        for table_name in (*DOCUMENT_TABLES.values(), "port_grid"):
            make_folder(spark, self.lake.landed(table_name).path)
        folder = qualify_path(spark, folder)
        pending_import = get_pending_import(spark, self._inputs_folder)
        if pending_import and pending_import.downloads != folder:
            self._import(pending_import.downloads, run)
        self._import(folder, run)

    def add_reports(self, files: DataFrame, import_no: int | None = None) -> None:
        """Decode and store the port reports in `files`, which must hold complete files not yet in the lake."""
        sites = self.lake.port_sites()
        decoded = stage(port_reports.decode_reports(files))
        reports, grid = port_reports.to_report_tables(
            decoded, sites.read() if sites.latest() else None
        )
        # Write the grid first, so readers never see a report without it. Skip rows left by an interrupted run.
        grid_keys = ["doc_id", "page_no", "table_no", "row_no"]
        existing_grid = (
            self.lake.landed("port_grid")
            .read(collect_months(reports))
            .join(reports, "doc_id", "left_semi")
        )
        self._add(
            "port_grid",
            grid.join(existing_grid.select(grid_keys), grid_keys, "left_anti"),
            import_no,
        )
        self._add("port_reports", reports, import_no)

    def landed(self) -> RawDocuments:
        documents = {
            source: self.lake.landed(table_name).read()
            for source, table_name in DOCUMENT_TABLES.items()
        }
        if pending_import := get_pending_import(self.lake.spark, self._inputs_folder):
            documents = {
                source: pending_import.hide(df) for source, df in documents.items()
            }
        return RawDocuments(
            documents, self.lake.landed("port_grid").read().drop("imported_in")
        )

    def inventory(self) -> DataFrame:
        """Return every stored document with its import number, row count and rejected row count."""
        raw_docs = self.landed()

        def with_row_counts(feed: SourceConfig) -> DataFrame:
            counts = feed.check(raw_docs).groupBy("doc_id")
            counts = counts.agg(
                F.count("row_no").alias("attempts"),
                F.count("fault.field").alias("rejects"),
            )
            return raw_docs.documents[feed.name].join(counts, "doc_id")

        documents = union_with_tag(
            {feed.name: with_row_counts(feed) for feed in SOURCE_CONFIGS}
        ).withColumnRenamed("file_name", "path")
        metadata_cols = (
            "path",
            "source",
            "period",
            "fetched_at",
            "port_id",
            "imported_in",
        )
        return documents.select(*metadata_cols, "attempts", "rejects")

    @property
    def _inputs_folder(self) -> str:
        return self.lake.path("landed")

    def _import(self, folder: str, run: JobRun) -> None:
        spark = self.lake.spark
        latest_checkpoints = F.max_by(
            "positions", F.when(F.col("downloads") == folder, F.col("import_no"))
        )
        import_count, checkpoints = (
            self.lake.read_report(IMPORTS_TABLE, IMPORTS_SCHEMA)
            .agg(F.count("*"), latest_checkpoints)
            .first()
        )
        discovery = discover_new_files(
            downloads.list_documents(spark, folder),
            [checkpoint.asDict() for checkpoint in checkpoints or ()],
        )
        import_no = import_count + 1
        set_pending_import(spark, self._inputs_folder, PendingImport(import_no, folder))
        run_concurrently(
            spark,
            [
                partial(self._add_new, discovery, source, folder, import_no)
                for source in discovery.months
            ],
        )
        import_record = {
            "import_no": import_no,
            "downloads": folder,
            "positions": discovery.positions,
        }
        self.lake.report(
            IMPORTS_TABLE, create_small_df(spark, [import_record], IMPORTS_SCHEMA), run
        )
        set_pending_import(spark, self._inputs_folder, None)

    def _add_new(
        self, discovery: DiscoveryResult, source: str, folder: str, import_no: int
    ) -> None:
        table_name = DOCUMENT_TABLES[source]
        existing_ids = (
            self.lake.landed(table_name).read(discovery.months[source]).select("doc_id")
        )
        new_files = materialize(
            discovery.unseen.filter(F.col("source") == source).join(
                existing_ids, "doc_id", "left_anti"
            )
        )

        def read_new_files(extension: str) -> DataFrame:
            return downloads.read_files(
                new_files.filter(F.col("path").endswith(extension)), folder
            )

        if source == "port":
            self.add_reports(read_new_files(".pdf"), import_no)
            return
        documents = downloads.to_response_documents(read_new_files(".json"))
        if source == "crop":
            documents = documents.unionByName(
                workbooks.to_crop_documents(
                    workbooks.convert_workbooks(read_new_files(".xlsx"))
                )
            )
        self._add(table_name, documents, import_no)

    def _add(self, table_name: str, df: DataFrame, import_no: int | None) -> None:
        self.lake.landed(table_name).append(
            df.withColumn("imported_in", F.lit(import_no).cast("int"))
        )
