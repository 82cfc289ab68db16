"""Track the pending import into a folder of input tables.

Files are committed individually, so a failed import can leave a partial customs fetch that would pass the circuit
breakers as if it were complete. The files cannot be rolled back, since a stream may have read them. Instead, a marker
file records the import until it completes, and batch jobs skip its documents. Streams already expect late pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.sources.paths import read_text_file, write_note

_MARKER_FILE = "_open_import"


class PendingImport(NamedTuple):
    """An unfinished import, with its `number` and the `downloads` folder it reads from."""

    number: int
    downloads: str

    def hide(self, documents_df: DataFrame) -> DataFrame:
        """Filter out the documents added by this import."""
        return documents_df.filter(~F.col("imported_in").eqNullSafe(self.number))


def get_pending_import(spark: SparkSession, folder: str) -> PendingImport | None:
    """Return the pending import into `folder`, if any. A truncated marker is ignored, as its import never started."""
    number, _, downloads = read_text_file(spark, f"{folder}/{_MARKER_FILE}").partition(
        " "
    )
    return (
        PendingImport(int(number), downloads[:-1]) if downloads.endswith("\n") else None
    )


def set_pending_import(
    spark: SparkSession, folder: str, pending_import: PendingImport | None
) -> None:
    # Skip redundant writes: overwriting truncates the marker first, which would expose a resumed import's documents.
    if pending_import != get_pending_import(spark, folder):
        write_note(
            spark,
            f"{folder}/{_MARKER_FILE}",
            (
                f"{pending_import.number} {pending_import.downloads}\n"
                if pending_import
                else ""
            ),
        )
