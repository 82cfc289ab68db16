"""Execution helpers for checkpointing, broadcasting, partitioning and running Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset, only a local session falls back to a temp directory."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] not in (
            "local",
            "local-cluster",
        ):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tradelake-")
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if urlsplit(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Stage `rows` as Parquet. Prefer this to `materialize` for large or wide data, as it allows column pruning."""
    path = create_scratch_dir(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if its estimated size is at most `max_bytes`.

    Use it for aggregates of numeric, date and string columns that are joined back to their source rows.
    Spark learns their size only after shuffling the large side, and it splits skewed keys in a shuffle join
    only if neither side is an aggregate on the join keys. Above the limit, the materialized result
    qualifies for that skew handling.
    """
    rows = materialize(rows)
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_bytes = 8 * (1 + len(rows.columns)) + F.octet_length(
        F.concat_ws("", *string_cols)
    )
    return (
        F.broadcast(rows)
        if (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
        else rows
    )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if that is higher."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys`, which should be nearly unique, if it has fewer partitions than cores.

    Spark sizes input splits by bytes on disk, which is too coarse before parsing or a fan-out. A table that
    already has enough splits is not shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= num_cores
        else scan_df.repartition(num_cores, *keys)
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through their expensive expressions.

    The optimizer pushes a filter below a projection by inlining the expressions it references, once per
    reference. It cannot push such a filter below a generator, so these are evaluated once per row.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(struct_col)),
    )


@contextmanager
def background_executor(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark action to a background thread, and wait for all actions on exit.

    All actions finish before the first error is raised, so no write is still in progress at that point.
    """
    futures = []

    def submit(job: Callable[[], Any]) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(job)))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently with `background_executor` and return their results in order."""
    with background_executor(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
