"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.execution import (
    broadcast_if_small,
    create_scratch_dir,
    get_shuffle_partition_count,
)

_MAX_BROADCAST_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of writes in progress and the cleanup config value from before the first one started.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_by_id(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    The ids are checked for duplicates first, so the other columns are shuffled only when necessary.
    """
    rows = rows.filter(F.col(id_column).isNotNull())
    if rows.groupBy(id_column).count().filter("count > 1").isEmpty():
        return rows
    struct_df = rows.select(id_column, F.struct("*").alias("row"))
    return (
        struct_df.groupBy(id_column)
        .agg(F.min_by("row", F.md5(F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the scratch directory and let Spark release the upstream shuffle files.

    Otherwise those files stay on executor disks until garbage collection and accumulate across a job's steps.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "corpus")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_narrow_if_small(rows: DataFrame) -> DataFrame:
    """Apply `broadcast_if_small` with a low threshold, as a hash table of narrow rows is several times their size."""
    return broadcast_if_small(rows, _MAX_BROADCAST_BYTES)


def with_exclusive_prefix_sum(
    rows: DataFrame, name: str, amount: Column, order_by: Column
) -> DataFrame:
    """Add column `name` with the sum of `amount` over all preceding rows, without moving them to a single partition."""
    partition_col = unique_column_name(rows, "part")
    offset_col = unique_column_name(rows, "offset")
    repartitioned = rows.repartitionByRange(
        get_shuffle_partition_count(rows.sparkSession), order_by
    )
    materialized = materialize_and_release_shuffles(
        repartitioned.withColumn(partition_col, F.spark_partition_id())
    )
    # One row per partition, so neither the window nor the broadcast grows with the data.
    totals = materialized.groupBy(partition_col).agg(F.sum(amount).alias(offset_col))
    offsets = totals.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.orderBy(partition_col)) - F.col(offset_col),
    )
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col(offset_col) + F.sum(amount).over(running_window) - amount
    return (
        materialized.join(F.broadcast(offsets), partition_col)
        .withColumn(name, prefix_sum)
        .drop(partition_col, offset_col)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The config is session-wide rather than thread-local, so only the last concurrent write to finish restores it.
    """
    with _active_writes_lock:
        active_count, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
        _active_writes[spark] = active_count + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            if remaining_count := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = remaining_count, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, original_value)
