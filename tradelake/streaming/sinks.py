"""Shared sinks and helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.sources.lake import Lake
from tradelake.sources.tables import ParquetTable, get_storage_schema

# These jobs keep one state entry per month, fetch, or port and month, so a few partitions are enough.
STATE_STORE_PARTITIONS = 8


@dataclass(frozen=True)
class LiveTable:
    """A summary table under `live/` with one row per `key`, partitioned by the year of the `dated_by` column.

    Micro-batches mostly contain recent data, so an upsert rarely rewrites more than one partition.
    """

    lake: Lake
    name: str
    schema: str
    key: Sequence[str]
    dated_by: str = "period"

    def read(self) -> DataFrame:
        return self._table().read().drop("year")

    def upsert(
        self, updates_df: DataFrame, held_in_years: Collection[int] | None = None
    ) -> None:
        merge_keys = (*self.key, "year") if self.dated_by in self.key else self.key
        self._table().upsert(
            updates_df.withColumn("year", F.year(self.dated_by)),
            merge_keys,
            held_in_years,
        )

    def recover(self) -> None:
        self._table().recover()

    def fed_by(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated rows of a streaming aggregation grouped by this table's key."""
        return for_each_batch(
            aggregated_df,
            self.lake,
            self.name,
            lambda updates_df, _: self.upsert(updates_df),
        )

    def _table(self) -> ParquetTable:
        return self.lake.table(
            f"live/{self.name}", f"{self.schema}, year int", ("year",)
        )


def build_stateful_session(
    spark: SparkSession, num_state_partitions: int = STATE_STORE_PARTITIONS
) -> SparkSession:
    """Create a session with the config of `spark` for reading the input streams of a stateful job.

    A query's state store count is fixed by the shuffle partition count at its first start, and every store
    is committed in every micro-batch. A partition count tuned for batch jobs is far too high for that.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_state_partitions)
    return session


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows to `write_batch`, checkpointed in the lake."""
    checkpoint_path = lake.path(f"checkpoints/{job_name}")
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def stage_micro_batch(
    df: DataFrame, lake: Lake, name: str, micro_batch_id: int
) -> ParquetTable:
    """Write a micro-batch to the `staging/<name>` table. A rerun overwrites the batch's own partition.

    Rows are not shuffled. Each file is sorted by month, so readers filtering by month can skip the rest.
    """
    schema = get_storage_schema(df)
    lake.table(f"staging/{name}/micro_batch={micro_batch_id}", schema, ()).overwrite(
        df.sortWithinPartitions("period")
    )
    return lake.table(f"staging/{name}", f"{schema}, micro_batch int", ("micro_batch",))
