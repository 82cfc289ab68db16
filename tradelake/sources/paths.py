"""Path and file utilities backed by the same Hadoop file systems that Spark uses for I/O."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def folder_exists(spark: SparkSession, folder: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def is_file(spark: SparkSession, file_path: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, file_path)
    return file_system.isFile(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in file_system.globStatus(path) or ()
    }


def move_file(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file within a file system. The target must not exist, but its parent folder must."""
    file_system, path = _resolve_hadoop_path(spark, source_path)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target_path)[1]):
        raise OSError(f"Could not move {source_path} to {target_path}.")


def read_text_file(spark: SparkSession, file_path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, file_path: str, text: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way everywhere."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Hadoop path to a fully qualified Arrow URI."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def has_untyped_column(spark: SparkSession, uri: str) -> bool:
    """Check whether a Parquet footer lists an untyped column, which is how pandas writes all-null columns."""
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return "(UNKNOWN)" in reader.getFileMetaData().getSchema().toString()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
