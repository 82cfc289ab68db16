"""Configuration for the four sources. Processing downstream of their validated lines is source-agnostic."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from tradelake.execution import ensure_min_partitions
from tradelake.silver import crop, fx, port, trade
from tradelake.sources.inputs import RawDocuments


@dataclass(frozen=True)
class SourceConfig:
    """Validation and publishing settings for one source.

    `batch` lists the key columns of the unit that passes or fails as a whole, and `slot` the key columns of
    the data that a newer batch overwrites. `coverage` is set if documents have a printed total to reconcile
    against. `warnings` are non-blocking data quality reports on the lines.
    """

    name: str
    check: Callable[[RawDocuments], DataFrame]
    batch: tuple[str, ...] = ("doc_id",)
    slot: tuple[str, ...] = ("period",)
    coverage: Callable[[float], dict[str, Column]] | None = None
    warnings: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    optional: bool = False


PORT = SourceConfig(
    "port",
    lambda raw_docs: port.check(
        raw_docs.documents["port"], raw_docs.port_grid.drop("period")
    ),
    slot=("period", "port_id"),
    coverage=port.coverage,
)
FX = SourceConfig("fx", lambda raw_docs: fx.check(raw_docs.documents["fx"]))
TRADE = SourceConfig(
    "trade",
    lambda raw_docs: trade.check(
        ensure_min_partitions(raw_docs.documents["trade"], "doc_id")
    ),
    batch=("period", "fetched_at"),
    warnings={"product_code_drift": trade.count_missing_product_codes},
)
# The crop survey is not published every month.
CROP = SourceConfig(
    "crop",
    lambda raw_docs: crop.check(raw_docs.documents["crop"]),
    warnings={"crops_without_sheet": crop.crops_without_sheet},
    optional=True,
)

# Listed in the order that a monthly run processes them.
SOURCE_CONFIGS = (PORT, FX, TRADE, CROP)
