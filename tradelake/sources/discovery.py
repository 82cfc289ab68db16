"""Discover new files in a download folder without storing or joining against a list of processed files.

For each source and month, a checkpoint stores the latest modification time (the watermark), a file count and a
checksum. If the files up to the watermark still match the count and checksum, only later files are new. A watermark
alone would miss a file copied in with an old timestamp; the checksum detects it, and only that source's month is
reprocessed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import create_small_df

CHECKPOINT_SCHEMA = (
    "source string, period date, newest timestamp_ntz, files bigint, checksum bigint"
)
_GROUP_KEYS = ["source", "period"]


@dataclass(frozen=True)
class DiscoveryResult:
    """Potentially new files (`unseen`), the affected `months` per source, and the updated checkpoints (`positions`).

    Commit the checkpoints only after the files are ingested, so that an interrupted job rediscovers them.
    """

    unseen: DataFrame
    months: Mapping[str, list[date]]
    positions: list[dict]


def discover_new_files(
    documents: DataFrame, checkpoints: Iterable[Mapping]
) -> DiscoveryResult:
    """Find new files by comparing a `downloads.list_documents` listing with the previous run's `checkpoints`.

    There are at most four checkpoints per calendar month, so they are broadcast to avoid shuffling the listing.
    """

    def join_checkpoints(rows: Iterable[Mapping], how: str) -> DataFrame:
        return documents.join(
            F.broadcast(
                create_small_df(documents.sparkSession, rows, CHECKPOINT_SCHEMA)
            ),
            _GROUP_KEYS,
            how,
        )

    is_seen = (F.col("modified_at") <= F.col("newest")).eqNullSafe(True)
    seen_stats = F.struct(
        F.count_if(is_seen).alias("files"),
        F.bit_xor(F.when(is_seen, F.col("doc_id"))).alias("checksum"),
    )
    group_stats = (
        join_checkpoints(checkpoints, "left")
        .groupBy(_GROUP_KEYS)
        .agg(
            F.max("modified_at").alias("newest"),
            F.count("*").alias("files"),
            F.bit_xor("doc_id").alias("checksum"),
            F.when(
                seen_stats == F.max(F.struct("files", "checksum")), F.max("newest")
            ).alias("known_to"),
        )
    )
    new_checkpoints = [row.asDict() for row in group_stats.collect()]
    changed_groups = [
        group | {"newest": group["known_to"]}
        for group in new_checkpoints
        if group["known_to"] != group["newest"]
    ]
    months_by_source = defaultdict(list)
    for group in changed_groups:
        months_by_source[group["source"]].append(group["period"])
    return DiscoveryResult(
        join_checkpoints(changed_groups, "inner")
        .filter(~is_seen)
        .select(documents.columns),
        months_by_source,
        new_checkpoints,
    )
