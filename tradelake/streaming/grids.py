"""Look up the table rows of a micro-batch's port reports without scanning the entire grid."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.sources.inputs import filter_grid_by_reports
from tradelake.sources.lake import Lake


def read_grid_for_reports(
    reports_df: DataFrame,
    months: Collection[date],
    grid_df: DataFrame,
    lake: Lake,
    job_name: str,
) -> DataFrame:
    """Return the table rows of the reports in `reports_df`, which must fall within `months`.

    A grid partitioned by month is pruned to those months. Otherwise, the job indexes each file once to record which
    reports it contains, and then reads only the files it needs.
    """
    if "period" in grid_df.columns:
        grid_df = grid_df.filter(F.col("period").isin(list(months)))
    elif len(grid_df.inputFiles()) > 1:
        grid_df = _prune_by_file_index(reports_df, grid_df, lake, job_name)
    return filter_grid_by_reports(reports_df, grid_df)


def _prune_by_file_index(
    reports_df: DataFrame, grid_df: DataFrame, lake: Lake, job_name: str
) -> DataFrame:
    try:
        file_metadata = grid_df.metadataColumn("_metadata")
    except AnalysisException:
        # Rows derived from multiple scans have no file metadata.
        return grid_df
    # Filters that reference only file metadata are applied before the file is opened.
    with_file_id_df = grid_df.withColumn(
        "file",
        F.xxhash64(file_metadata["file_path"], file_metadata["file_modification_time"]),
    )
    file_index = lake.table(
        f"staging/{job_name}_grid_files",
        "doc_id bigint, file bigint, indexed_on date",
        ("indexed_on",),
    )
    unindexed_df = with_file_id_df.filter(~_is_in_indexed_files(file_index.read()))
    file_index.extend(
        unindexed_df.select(
            "doc_id", "file", F.current_date().alias("indexed_on")
        ).distinct()
    )
    return with_file_id_df.filter(
        _is_in_indexed_files(
            file_index.read().join(reports_df.select("doc_id"), "doc_id", "left_semi")
        )
    ).drop("file")


def _is_in_indexed_files(index_df: DataFrame) -> Column:
    """Build a predicate matching the files in `index_df`.

    This collects one value per file, which is smaller than the file listing the driver already holds for any scan.
    """
    file_ids = ", ".join(
        f"{file_id}L" for (file_id,) in index_df.select("file").distinct().collect()
    )
    return F.expr(f"file IN ({file_ids})") if file_ids else F.lit(False)
