"""Partitioned Parquet tables with a declared schema and idempotent write operations.

Spark commits a write one directory at a time, so a failed job can leave a month partially written. Each table
therefore records the write in progress in a marker file. Reads take the marker into account, and the next write
completes or rolls back the operation it describes.
"""

from __future__ import annotations

import secrets
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.execution import broadcast_if_small, run_concurrently, materialize
from tradelake.sources.paths import (
    get_file_sizes,
    folder_exists,
    glob_paths,
    move_file,
    read_text_file,
    write_note,
)

# Readers ignore directories that start with an underscore. The journal holds the rows of the latest rewrite, a marker
# listing their partitions until they are in place, and a marker with the file prefix of an uncommitted `extend`.
_JOURNAL_ROWS = "_journal/rows"
_REWRITING = "_journal/pending"
_ADDING = "_journal/adding"
# This marker lists the partitions whose old rows are deleted and whose new files are being moved out of the journal.
_MOVE_JOURNAL_PATH = "_journal/moving"

# Rewritten partitions larger than this many bytes have their files moved into place, so rows are written only once.
# Moving needs one job per partition to truncate it first, so smaller partitions are copied in a single job instead.
LARGE_PARTITION_THRESHOLD = 2**18


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table. Partition columns are low-cardinality dates or integers, by default the month.

    All writes except `append` and `extend` are idempotent. Only one job may write to a table at a time.
    With a single partition column, all writes except `append` and `overwrite` are atomic as seen by `read`.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ("period",)

    def exists(self) -> bool:
        return folder_exists(self.spark, self.path)

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those of `months`. A missing month or table yields no rows. Never modifies files."""
        if not self.exists():
            return self._no_rows()
        uncommitted_prefixes = self._note(_ADDING)
        pending_partitions = self._note(_REWRITING)
        journal = self._journal()
        pending_files = self._files_to_move(self._note(_MOVE_JOURNAL_PATH))
        rows = self._scan(uncommitted_prefixes)
        if pending_partitions:
            rows = rows.filter(~self._is_in(pending_partitions)).union(journal._scan())
        elif pending_files:
            reader = self.spark.read.schema(self.schema).option(
                "basePath", journal.path
            )
            rows = rows.union(
                self._conform(
                    reader.parquet(
                        *(f"{journal.path}/{name}" for name in pending_files)
                    )
                )
            )
        return (
            rows if months is None else rows.filter(F.col("period").isin(list(months)))
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to a log table. The append never touches existing files, so a failure may leave partial data."""
        self.recover()
        self._add(self._writer(rows))

    def extend(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append `rows` atomically. Existing files are modified only to roll back a failed attempt."""
        self.recover()
        prefix = f"part-{uuid.uuid4().hex}"
        self._set_note(_ADDING, [prefix])
        self._add(
            self._writer(rows, clustered).option("mapreduce.output.basename", prefix)
        )
        self._set_note(_ADDING, [])

    def overwrite(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Replace the whole table."""
        self._writer(rows, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)

    def replace_partitions(
        self,
        rows: DataFrame,
        covering: Collection[date | int] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving the files of other partitions untouched.

        Partitions listed in `covering` are also overwritten, and are truncated if `rows` has no data for them.
        Rows that are already `clustered` by partition are not shuffled again.
        Only writes that replace existing rows incur the cost of a copy in the journal.
        """
        if len(self.partition_by) != 1:
            self._replace(rows, clustered)
            return
        self.recover()
        existing = self._partitions()
        if existing and (
            existing.intersection(map(str, covering))
            or not rows.filter(self._is_in(existing)).isEmpty()
        ):
            self._replace_by_journal(rows, covering, clustered)
        else:
            self.extend(rows, clustered=clustered)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        matched_partitions: Collection[date | int] | None = None,
    ) -> None:
        """Upsert `rows`, replacing all existing rows with the same non-null `keys`.

        Only partitions that gain or lose a row are rewritten. If the partitions containing the matching rows are
        known, pass them as `matched_partitions` to skip the lookup.
        """
        if set(keys) == set(self.partition_by) or not self.exists():
            self.replace_partitions(rows)
            return
        self.recover()
        (column,) = self.partition_by
        existing_df = self.read()
        incoming_df = materialize(self._conform(rows))
        affected_partitions = _collect_partition_values(incoming_df, column)
        if column in keys and self._partitions().isdisjoint(
            map(str, affected_partitions)
        ):
            self.extend(incoming_df)
            return
        incoming_keys_df = broadcast_if_small(incoming_df.select(*keys).distinct())
        if matched_partitions is None:
            matched_partitions = (
                ()
                if column in keys
                else _collect_partition_values(
                    existing_df.join(incoming_keys_df, list(keys), "left_semi"), column
                )
            )
        affected_partitions.update(matched_partitions)
        unchanged_df = existing_df.filter(self._is_in(affected_partitions)).join(
            incoming_keys_df, list(keys), "left_anti"
        )
        self.rewrite(unchanged_df.unionByName(incoming_df), affected_partitions)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[date | int | str],
        *,
        clustered: bool = False,
    ) -> None:
        """Replace the contents of `partitions` with `rows`, which may be derived from this table."""
        if partitions:
            self._replace_by_journal(rows, partitions, clustered)

    def compact(self, months: Collection[date]) -> None:
        """Compact the small files left by appends in `months` into full-sized files."""
        self.recover()
        self.rewrite(
            self.read(months), self._partitions().intersection(map(str, months))
        )

    def recover(self) -> None:
        """Complete or roll back a failed write so that the files match `read`. Call before a read-modify-write."""
        self._finish_rewrite()
        for prefix in self._note(_ADDING):
            affected_partitions = self._partitions(holding=f"{prefix}*")
            self.rewrite(
                self.read().filter(self._is_in(affected_partitions)),
                affected_partitions,
            )
            self._set_note(_ADDING, [])

    def _replace_by_journal(
        self,
        rows: DataFrame,
        covering: Iterable[date | int | str],
        clustered: bool = False,
    ) -> None:
        self._finish_rewrite()
        journal = self._journal()
        journal.overwrite(rows, clustered=clustered)
        self._set_note(
            _REWRITING,
            journal._partitions() | self._partitions().intersection(map(str, covering)),
        )
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        if partitions := self._note(_REWRITING):
            journal = self._journal()
            sizes = journal._partition_sizes()
            large_partitions = {
                value
                for value, size in sizes.items()
                if size > LARGE_PARTITION_THRESHOLD
            }
            if small_partitions := sizes.keys() - large_partitions:
                self._replace(
                    journal._scan().filter(
                        ~self._is_in(large_partitions).eqNullSafe(True)
                    ),
                    True,
                )
            run_concurrently(
                self.spark,
                [
                    partial(self._empty, value)
                    for value in set(partitions) - small_partitions
                ],
            )
            if large_partitions:
                self._set_note(_MOVE_JOURNAL_PATH, large_partitions)
            self._set_note(_REWRITING, [])
        if partitions := self._note(_MOVE_JOURNAL_PATH):
            for name in self._files_to_move(partitions):
                move_file(
                    self.spark, f"{self._journal().path}/{name}", f"{self.path}/{name}"
                )
            self._set_note(_MOVE_JOURNAL_PATH, [])

    def _files_to_move(self, partitions: Collection[str]) -> list[str]:
        """List the journal files of `partitions` not yet in the table. On an object store, a file may be in both."""
        if not partitions:
            return []
        missing_files = self._journal()._files().keys() - self._files().keys()
        return sorted(
            name for name in missing_files if _parse_partition_value(name) in partitions
        )

    def _empty(self, partition: str) -> None:
        (column,) = self.partition_by
        self._no_rows().drop(column).write.mode("overwrite").parquet(
            f"{self.path}/{column}={partition}"
        )

    def _replace(self, rows: DataFrame, clustered: bool) -> None:
        self._writer(rows, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _add(self, writer: DataFrameWriter) -> None:
        # All jobs share attempt id 0 by default, so a commit would also publish files left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        writer.mode("append").options(**attempt_options).save(self.path)

    def _journal(self) -> ParquetTable:
        return replace(self, path=f"{self.path}/{_JOURNAL_ROWS}")

    def _note(self, name: str) -> list[str]:
        """Read the entries of a marker file. A truncated marker is treated as empty, since its write never started."""
        text = read_text_file(self.spark, f"{self.path}/{name}")
        return text.split() if text.endswith("\n") else []

    def _set_note(self, name: str, entries: Iterable[str]) -> None:
        write_note(self.spark, f"{self.path}/{name}", " ".join(entries) + "\n")

    def _partitions(self, holding: str = "") -> set[str]:
        """Return existing partition values as strings, optionally only those with a file matching glob `holding`."""
        (column,) = self.partition_by
        paths = glob_paths(self.spark, f"{self.path}/{column}=*/{holding}")
        return {path.rpartition(f"/{column}=")[2].partition("/")[0] for path in paths}

    def _files(self) -> dict[str, int]:
        """Return the size in bytes of each data file, keyed by its path relative to the table."""
        (column,) = self.partition_by
        sizes = get_file_sizes(self.spark, f"{self.path}/{column}=*/part-*")
        return {"/".join(path.split("/")[-2:]): size for path, size in sizes.items()}

    def _partition_sizes(self) -> Counter[str]:
        sizes = Counter()
        for name, size in self._files().items():
            sizes[_parse_partition_value(name)] += size
        return sizes

    def _is_in(self, partitions: Iterable[date | int | str]) -> Column:
        (column,) = self.partition_by
        return F.col(column).cast("string").isin(list(map(str, partitions)))

    def _scan(self, excluded_prefixes: Iterable[str] = ()) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        for prefix in excluded_prefixes:
            rows = rows.filter(~F.col("_metadata.file_name").startswith(prefix))
        return self._conform(rows)

    def _conform(self, rows: DataFrame) -> DataFrame:
        # Select first so that a missing column raises an error; `to` alone would fill it with nulls.
        target_schema = StructType.fromDDL(self.schema)
        return rows.select(target_schema.names).to(target_schema)

    def _no_rows(self) -> DataFrame:
        # limit(0) tells the optimizer that the DataFrame is empty, so no job is needed to determine that.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _writer(self, rows: DataFrame, clustered: bool = False) -> DataFrameWriter:
        rows = self._conform(rows)
        if self.partition_by and not clustered:
            # Rebalancing coalesces each partition into full-sized files and splits skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        return (
            rows.write.format("parquet")
            .option("compression", "snappy")
            .partitionBy(*self.partition_by)
        )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at `path` with `rows`, and return the table read back from storage."""
    table = ParquetTable(
        rows.sparkSession, path, get_storage_schema(rows), partition_by=()
    )
    table.overwrite(rows)
    return table.read()


def get_storage_schema(rows: DataFrame) -> str:
    """Return the DDL schema used to store `rows`, with all fields nullable."""
    return rows.schema.toNullable().toDDL()


def _parse_partition_value(file_name: str) -> str:
    return file_name.partition("=")[2].partition("/")[0]


def _collect_partition_values(
    rows: DataFrame, partition_column: str
) -> set[date | int]:
    return {value for (value,) in rows.select(partition_column).distinct().collect()}
