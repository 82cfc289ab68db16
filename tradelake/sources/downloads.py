"""List and read the files in a download folder tree, and classify them by path.

Spark's built-in file source skips names that start with '_' or '.', and reads files before a join can filter them
out. Executors therefore list and read files through Arrow, so that a job reads only the files it needs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.execution import (
    materialize,
    create_small_df,
    get_shuffle_partition_count,
)
from tradelake.functions.periods import period_from_file_name
from tradelake.sources.files import file_version_id
from tradelake.sources.paths import to_arrow_uri

LISTING_PAGE_SIZE = 5000
_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "is_folder": pa.bool_()}
)


def iter_listing_pages(
    store: fs.FileSystem, folder: str
) -> Iterator[Sequence[fs.FileInfo]]:
    """Yield the entries of a folder one page at a time.

    Local and mounted folders are listed lazily. On other filesystems, Arrow lists the entire folder at once.
    """
    if not isinstance(store, fs.LocalFileSystem):
        yield from batched(
            store.get_file_info(fs.FileSelector(folder)), LISTING_PAGE_SIZE
        )
        return
    with os.scandir(folder) as entries:
        for page in batched(entries, LISTING_PAGE_SIZE):
            yield store.get_file_info([entry.path for entry in page])


def list_files(
    spark: SparkSession,
    folder: str,
    paginator: Callable[
        [fs.FileSystem, str], Iterator[Sequence[fs.FileInfo]]
    ] = iter_listing_pages,
) -> DataFrame:
    """List all files under `folder` breadth-first, returning their relative `path` and `modified_at` in UTC.

    Each task holds one page of one folder at a time. Pass `paginator` to use a storage client's native pagination.
    """
    uri = to_arrow_uri(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        for parent in (
            parent for batch in batches for parent in batch["parent"].to_pylist()
        ):
            for page in paginator(store, f"{root}/{parent}"):
                rows = [
                    (
                        parent + entry.base_name,
                        (entry.mtime_ns or 0) // 1000,
                        not entry.is_file,
                    )
                    for entry in page
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))

    def list_recursively(parents: DataFrame) -> DataFrame:
        entries = materialize(
            parents.mapInArrow(
                list_entries,
                "path string, modified_at timestamp_ntz, is_folder boolean",
            )
        )
        files = entries.filter("NOT is_folder").drop("is_folder")
        subfolders = entries.filter("is_folder").select(
            F.concat("path", F.lit("/")).alias("parent")
        )
        num_partitions = spark.sparkContext.defaultParallelism
        return (
            files
            if subfolders.isEmpty()
            else files.union(
                list_recursively(subfolders.repartition(num_partitions, "parent"))
            )
        )

    return list_recursively(create_small_df(spark, [{"parent": ""}], "parent string"))


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the full `content` of each listed file into a DataFrame with the `schemas.BINARY_FILES` schema."""
    uri = to_arrow_uri(listing.sparkSession, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        for file in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            with store.open_input_file(f"{root}/{file['path'][0].as_py()}") as stream:
                yield file.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    repartitioned = listing.select("path", "modified_at").repartition(
        get_shuffle_partition_count(listing.sparkSession), "path"
    )
    return repartitioned.mapInArrow(read_contents, schemas.BINARY_FILES)


def scan_binary_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `kind`, `modified_at`, size and SHA-256 of every '.pdf' and '.xlsx' file under `folder`."""
    extension = F.regexp_extract("path", r"\.(pdf|xlsx)\z", 1)
    return read_files(list_files(spark, folder).filter(extension != ""), folder).select(
        "path",
        extension.alias("kind"),
        "modified_at",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the recognized documents under `folder` with their `source`, `period` and `doc_id`, skipping other files.

    '..._2025_mai_id_7.pdf' is a port report, '..._2025_mai.xlsx' is a crop survey, and '..._2025_mai.json' is a
    response whose source is given by its enclosing folder: 'fx', 'trade' or 'crop'.
    """
    file_name = F.substring_index("path", "/", -1)
    metadata_by_extension = {
        ".pdf": (F.lit("port"), period_from_file_name(file_name, followed_by="_id_")),
        ".xlsx": (F.lit("crop"), period_from_file_name(file_name)),
        ".json": (
            F.regexp_extract("path", r"(?s)\A(?:.*/)?(fx|trade|crop)/", 1),
            _parse_response_period(),
        ),
    }
    metadata = F.coalesce(
        *(
            F.when(
                file_name.endswith(extension),
                F.struct(source.alias("source"), period.alias("period")),
            )
            for extension, (source, period) in metadata_by_extension.items()
        )
    )
    classified = list_files(spark, folder).select(
        "*", F.inline(F.array(metadata)), file_version_id().alias("doc_id")
    )
    return classified.filter("source != '' AND period IS NOT NULL")


def to_response_documents(files: DataFrame) -> DataFrame:
    """Convert JSON files to document rows. Files that are not valid UTF-8 get a null body and count as unreadable."""
    return files.select(
        file_version_id().alias("doc_id"),
        _parse_response_period().alias("period"),
        F.col("modified_at").alias("fetched_at"),
        F.col("path").alias("file_name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def _parse_response_period() -> Column:
    return period_from_file_name(
        F.substring_index("path", "/", -1), followed_by=r"\.json\z"
    )
