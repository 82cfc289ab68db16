"""Read and write raw files that each contain a single document."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tradelake import schemas
from tradelake.functions.periods import MONTH_PATTERN, period_from_file_name
from tradelake.sources.paths import to_arrow_uri
from tradelake.sources.responses import UNREADABLE, inspect_responses
from tradelake.sources.slices import reassemble_rows, split_into_slices

_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N"}
_DOCUMENT_PATH_PATTERN = r"/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/doc(-?[0-9]+)\.json$"


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained port commodity to crop CSV. Expects a header and fails on malformed rows."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schemas.CROSSWALK, multiLine=True, mode="FAILFAST"
    )


def read_port_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained CSV that maps download folders to ports. Expects a header."""
    return spark.read.csv(
        path, schemas.PORT_SITES, header=True, escape='"', mode="FAILFAST"
    )


def write_crosswalk(crosswalk_df: DataFrame, path: str) -> None:
    """Export a crosswalk as CSV for editing. Whitespace is preserved because labels are matched exactly."""
    crosswalk_df.write.options(**_CSV_OPTIONS).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def file_version_id(
    path_col: str = "path", modified_at_col: str = "modified_at"
) -> Column:
    """Compute the `doc_id` of a downloaded file. A re-download under the same name counts as a new version."""
    return F.xxhash64(path_col, modified_at_col)


def parent_folder(path_col: str) -> Column:
    return F.regexp_extract(path_col, r"(?s)\A(.*)/", 1)


def decode_files(
    files_df: DataFrame, decoder: Callable[[bytes], object], result_type: str
) -> DataFrame:
    """Apply `decoder` to each file, replacing the `content` column with a `decoded` column.

    `decoder` should raise ValueError for an unreadable file. The result is null if the file is unreadable,
    has null content or decodes to a value that does not fit `result_type`; other files are unaffected.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def try_decode(content: bytes | None) -> pa.Array:
        try:
            return pa.array([None if content is None else decoder(content)], arrow_type)
        except (ValueError, OverflowError):
            return pa.nulls(1, arrow_type)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in reassemble_rows(batches, "content"):
            # Decoded files are much larger than the input, so use small chunks to limit memory usage.
            for chunk in pa.table(batch).to_batches(max_chunksize=64):
                decoded = pa.concat_arrays(
                    [try_decode(content) for content in chunk["content"].to_pylist()]
                )
                yield chunk.drop_columns("content").append_column("decoded", decoded)

    schema = files_df.drop("content").schema.toNullable().add("decoded", spark_type)
    return split_into_slices(files_df, "content").mapInArrow(decode_batches, schema)


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's `body` (bytes or UTF-8 text) to the file `name` under `folder` and return the file count.

    Executors write through Arrow because Spark's writers generate their own file names and append a newline.
    Each file is moved to its final name only once complete, and task retries are idempotent.
    """
    uri = to_arrow_uri(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                file_system.create_dir(parent)
            for path, body in zip(paths, batch["body"]):
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.partial"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, path)
            yield pa.record_batch({"files": [len(paths)]})

    file_system, root = fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)
    return (
        files_df.select("name", "body")
        .mapInArrow(write_batches, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def write_json_files(documents_df: DataFrame, folder: str) -> int:
    """Export documents from multiple sources as `<source>/<period>/doc<doc_id>.json`, skipping empty bodies."""
    relative_path = F.format_string(
        "%s/%s/doc%d.json", "source", F.col("period").cast("string"), "doc_id"
    )
    return write_files(
        documents_df.where(F.col("body") != "").select(
            relative_path.alias("name"), "body"
        ),
        folder,
    )


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents stored in the `write_json_files` layout, one row per file, including multiline files.

    `readable` indicates whether the whole file is a single JSON object, and `top_keys` lists its top-level keys.
    """
    path = F.col("_metadata.file_path")
    raw_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    ).select(
        F.regexp_extract(path, _DOCUMENT_PATH_PATTERN, 1).alias("source"),
        F.regexp_extract(path, _DOCUMENT_PATH_PATTERN, 3)
        .try_cast("bigint")
        .alias("doc_id"),
        F.regexp_extract(path, _DOCUMENT_PATH_PATTERN, 2)
        .try_cast("date")
        .alias("period"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("body"),
    )
    is_readable = (F.col("outcome") != UNREADABLE).alias("readable")
    return inspect_responses(raw_df, F.col("source")).select(
        *raw_df.columns, is_readable, "top_keys"
    )


def filter_report_files(files_df: DataFrame) -> DataFrame:
    """Keep PDFs named like '..._2025_mai_id_812.pdf' and add their `folder`, `period` and `report_id`."""
    file_name = F.substring_index("path", "/", -1)
    pdf_df = files_df.where(F.col("path").endswith(".pdf")).withColumns(
        {
            "folder": parent_folder("path"),
            "period": period_from_file_name(file_name, followed_by="_id_"),
            "report_id": F.regexp_extract(
                file_name, rf"(?s)_[0-9]{{4}}_(?:{MONTH_PATTERN})_id_(.*)\.pdf\z", 1
            ),
        }
    )
    return pdf_df.where(F.col("period").isNotNull())


def get_latest_reports(files_df: DataFrame) -> DataFrame:
    """Return the latest report version for each folder and month, even if corrupt, with the version count."""
    version = F.struct(
        "modified_at",
        "path",
        "report_id",
        F.length("content").cast("bigint").alias("size_bytes"),
    )
    return (
        filter_report_files(files_df)
        .groupBy("folder", "period")
        .agg(F.max(version).alias("newest"), F.count("*").alias("editions"))
        .select(
            "folder",
            "period",
            "newest.path",
            "newest.report_id",
            "newest.size_bytes",
            "editions",
        )
    )
