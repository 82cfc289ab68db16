"""Manually maintained mapping tables. The lake tracks the current version, so no job can revert an update."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.paths import glob_paths, write_note
from tradelake.sources.tables import ParquetTable

_COMMIT_MARKER = "_in_force"


class MissingMappingError(LookupError):
    """Raised when a required mapping is neither stored in the lake nor provided by the caller."""


@dataclass(frozen=True)
class VersionedMapping:
    """A mapping table with versions numbered from 1. Each is committed by a marker file written after its rows."""

    spark: SparkSession
    path: str
    schema: str

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        marker_paths = glob_paths(self.spark, f"{self.path}/version=*/{_COMMIT_MARKER}")
        return max(
            (
                int(marker_path.split("/")[-2].removeprefix("version="))
                for marker_path in marker_paths
            ),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest committed one. The result is empty if there are no versions."""
        return self._table(version or self.latest()).read()

    def add(self, mapping_df: DataFrame) -> None:
        """Commit `mapping_df` as the next version, even if it is empty."""
        table = self._table(self.latest() + 1)
        table.overwrite(mapping_df)
        write_note(self.spark, f"{table.path}/{_COMMIT_MARKER}", "")

    def in_force(self, first: DataFrame | None = None) -> DataFrame:
        """Return the current mapping. If the lake has none, commit `first` as the initial version."""
        if not self.latest():
            if first is None:
                raise MissingMappingError(
                    f"{self.path} holds no map, and none was given."
                )
            self.add(first)
        return self.read()

    def differs(self, mapping_df: DataFrame) -> bool:
        """Check whether `mapping_df` differs from the current version. Row order is ignored, but duplicates count."""
        if not self.latest():
            return True
        current_df = self.read()
        mapping_df = mapping_df.select(current_df.columns)
        return (
            not current_df.exceptAll(mapping_df)
            .union(mapping_df.exceptAll(current_df))
            .isEmpty()
        )

    def _table(self, version: int) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/version={version}", self.schema, partition_by=()
        )
