"""Reconcile a lake's fact tables with its silver tables, and repair inconsistencies left by failed jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, materialize
from tradelake.gold import facts
from tradelake.gold.store import store_facts
from tradelake.operators.timeline import join_by_month, collect_months
from tradelake.sources.inputs import union_with_tag
from tradelake.sources.lake import Lake

CURRENT = "current"


def audit_facts(
    lake: Lake,
    crosswalk_df: DataFrame | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Compare each stored `fact` table with one recomputed from silver, using `compare_by_month`.

    Does not write to the lake. `crosswalk_df` is a fallback, used only if the lake has no active crosswalk.
    """
    silver = lake.read_silver(months)
    crosswalk_versions = lake.crosswalks()
    if crosswalk_versions.latest() or crosswalk_df is None:
        crosswalk_df = crosswalk_versions.in_force()
    expected = facts.build_all_facts(
        silver, crosswalk_df, facts.get_rates_for_ready_months(silver)
    )
    jobs = [
        partial(compare_by_month, lake.fact(name).read(months), df)
        for name, df in expected.items()
    ]
    fact_names = (name.removeprefix("fact_") for name in expected)
    return union_with_tag(
        dict(zip(fact_names, run_concurrently(lake.spark, jobs))), "fact"
    )


def repair_facts(
    lake: Lake, findings_df: DataFrame, crosswalk_df: DataFrame | None = None
) -> None:
    """Rebuild only the fact tables and months that `audit_facts` did not report as current."""
    failures = (
        findings_df.filter(F.col("status") != CURRENT)
        .groupBy("fact")
        .agg(F.collect_set("period"))
        .collect()
    )
    crosswalk_df = lake.crosswalks().in_force(crosswalk_df)

    def rebuild_fact(fact_name: str, months: list[date]) -> None:
        silver = lake.read_silver(months)
        store_facts(
            silver,
            crosswalk_df,
            lake,
            facts.get_rates_for_ready_months(silver),
            months,
            [f"fact_{fact_name}"],
        )

    run_concurrently(
        lake.spark, [partial(rebuild_fact, *failure) for failure in failures]
    )


def compare_by_month(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return, per month, both row counts, the `missing_rows` and `extra_rows` in `stored`, and a `status`.

    Rows are compared on all columns with null-safe equality, and duplicates count. A month is 'unbuilt' if it has
    no stored rows, 'orphaned' if it has no expected rows, 'stale' if the rows differ and otherwise 'current'.

    A first pass computes monthly checksums by summing 64-bit row hashes. Only months whose checksums differ are
    shuffled for a row-level comparison, so auditing a consistent lake costs a single scan.
    """
    columns, sign = stored.columns, F.col("sign")
    combined_df = stored.withColumn("sign", F.lit(1)).union(
        expected.select(*columns, F.lit(-1))
    )
    row_hash = F.xxhash64(
        *(expr for name in columns for expr in (name, F.isnull(name)))
    )
    # Split the hash into three chunks of up to 22 bits, so that a trillion rows cannot overflow a sum.
    checksums = [
        F.sum(sign * F.shiftrightunsigned("row_hash", shift).bitwiseAND(2**22 - 1))
        for shift in (0, 22, 44)
    ]
    totals_df = (
        combined_df.select("period", sign, row_hash.alias("row_hash"))
        .groupBy("period")
        .agg(
            F.count_if(sign > 0).alias("stored_rows"),
            F.count_if(sign < 0).alias("expected_rows"),
            F.exists(F.array(F.sum(sign), *checksums), lambda total: total != 0).alias(
                "differs"
            ),
        )
    )
    totals_df = materialize(totals_df)
    mismatched_months = collect_months(
        totals_df.filter("differs AND stored_rows > 0 AND expected_rows > 0")
    )
    match_count = F.least(F.count_if(sign > 0), F.count_if(sign < 0)).alias("matched")
    matches_df = (
        combined_df.filter(F.col("period").isin(mismatched_months))
        .groupBy(columns)
        .agg(match_count)
    )
    monthly_df = join_by_month(
        totals_df,
        matches_df.groupBy("period").agg(F.sum("matched").alias("matched")),
        "left",
    )

    n_stored = F.col("stored_rows")
    n_expected = F.col("expected_rows")
    n_matched = F.when(F.col("differs"), F.coalesce("matched", F.lit(0))).otherwise(
        n_stored
    )
    status = (
        F.when(n_stored == 0, "unbuilt")
        .when(n_expected == 0, "orphaned")
        .when(F.greatest(n_stored, n_expected) > n_matched, "stale")
    )
    diff_cols = (n_expected - n_matched).alias("missing_rows"), (
        n_stored - n_matched
    ).alias("extra_rows")
    return materialize(
        monthly_df.select(
            "period",
            n_stored,
            n_expected,
            *diff_cols,
            status.otherwise(CURRENT).alias("status"),
        )
    )
