"""Build the three gold fact tables from validated silver rows.

Every job builds its facts through this module, so all of them use the lake's active crosswalk. The `crosswalk` passed
to a job is used only if the lake has none yet, in which case it is stored as the first version.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, materialize
from tradelake.functions.amounts import exact_sum
from tradelake.gold import facts
from tradelake.gold.crosswalk import find_orphaned_crops, unmapped
from tradelake.gold.store import store_facts
from tradelake.operators.timeline import join_by_month
from tradelake.sources.inputs import SilverTables, union_with_tag
from tradelake.sources.lake import Lake, JobRun

# Name of each fact table's row count column in reports.
FACT_COUNT_COLUMNS = {
    "fact_port": "port_facts",
    "fact_trade": "trade_facts",
    "fact_origin": "origin_facts",
}

# Each fact's primary source (its rows) and lookup source (rates or crop figures). Other sources only affect readiness.
FACT_SOURCES = {
    "fact_port": ("port", "fx"),
    "fact_trade": ("trade", "fx"),
    "fact_origin": ("port", "crop"),
}


@dataclass(frozen=True)
class Change:
    """Changes to one silver table: `replaced` months were overwritten; `grown` months only had `added` appended."""

    replaced: Collection[date] = ()
    grown: Collection[date] = ()
    added: DataFrame | None = None

    @property
    def months(self) -> set[date]:
        return {*self.replaced, *self.grown}


def build_facts(
    silver: SilverTables, crosswalk: DataFrame | None, lake: Lake, run: JobRun
) -> DataFrame:
    """Overwrite the facts of every ready month, log crosswalk gaps, and return each month's status.

    Existing facts are left unchanged for months that are not ready.
    """
    status = facts.check_source_readiness(silver)
    materialize_status = partial(
        materialize,
        join_by_month(status, facts.get_rates_for_common_months(silver.fx), "left"),
    )
    status_with_rates, crosswalk = run_concurrently(
        lake.spark, [materialize_status, partial(lake.crosswalks().in_force, crosswalk)]
    )
    rates = status_with_rates.filter(F.col("status") != "aborted").select(
        "period", "mean_buy", "mean_sell"
    )
    write_facts = partial(
        store_facts,
        silver,
        crosswalk,
        lake,
        rates,
        {row.period for row in rates.collect()},
    )
    run_concurrently(
        lake.spark,
        [write_facts, partial(_log_crosswalk_gaps, silver, crosswalk, lake, run)],
    )
    return status_with_rates.select(status.columns)


def refresh_facts(
    lake: Lake, crosswalk: DataFrame | None, run: JobRun, changes: Mapping[str, Change]
) -> None:
    """Incrementally update the fact tables from silver, given the `changes` per source.

    A fact's month is rewritten only if one of that fact's sources changed or the month's readiness changed. Readiness
    changes are detected from the stored facts, so rerunning after a crash completes the update. If the primary source
    only had rows appended, they are appended to the fact too; on a retry, pass such a month as replaced.
    """
    months = set().union(*(change.months for change in changes.values()))
    if not months:
        return
    silver = lake.read_silver(months)
    tables = silver.by_source() | {
        name: lake.fact(name).read(months) for name in FACT_SOURCES
    }
    table_months = union_with_tag(
        {name: df.select("period") for name, df in tables.items()}
    ).distinct()
    materialize_rates = partial(
        materialize, facts.get_rates_for_common_months(silver.fx)
    )
    rates, table_months = run_concurrently(
        lake.spark, [materialize_rates, table_months.collect]
    )
    stored_months = {
        name: {month for table, month in table_months if table == name}
        for name in tables
    }
    ready_months = stored_months["port"] & stored_months["fx"] & stored_months["trade"]
    rates = rates.filter(F.col("period").isin(list(ready_months)))
    # Deleting facts does not require a crosswalk.
    crosswalk = (
        lake.crosswalks().in_force(crosswalk)
        if ready_months
        else lake.crosswalks().read()
    )

    def write_fact(
        name: str,
        stale_months: set[date],
        append_months: set[date],
        increment: SilverTables,
    ) -> None:
        if stale_months:
            store_facts(
                silver.in_months(stale_months),
                crosswalk,
                lake,
                rates,
                stale_months,
                [name],
            )
        if append_months:
            lake.fact(name).extend(
                facts.build_all_facts(
                    increment.in_months(append_months), crosswalk, rates
                )[name]
            )

    writes = []
    for name, sources in FACT_SOURCES.items():
        primary_change, lookup_change = (
            changes.get(source, Change()) for source in sources
        )
        expected_months = (
            ready_months & stored_months["crop"]
            if name == "fact_origin"
            else ready_months
        )
        stale_months = (expected_months ^ stored_months[name]) | expected_months & {
            *primary_change.replaced,
            *lookup_change.months,
        }
        append_months = (
            expected_months.intersection(primary_change.grown) - stale_months
        )
        writes.append(
            partial(
                write_fact,
                name,
                stale_months,
                append_months,
                replace(silver, **{sources[0]: primary_change.added}),
            )
        )
    changed_origin_months = set().union(
        *(
            changes.get(source, Change()).months
            for source in FACT_SOURCES["fact_origin"]
        )
    )
    if (
        months_to_log := ready_months & changed_origin_months
        | ready_months - stored_months["fact_port"]
    ):
        writes.append(
            partial(
                _log_crosswalk_gaps,
                silver.in_months(months_to_log),
                crosswalk,
                lake,
                run,
            )
        )
    run_concurrently(lake.spark, writes)


def with_fact_totals(
    monthly_df: DataFrame, lake: Lake, months: Collection[date] | None = None
) -> DataFrame:
    """Add each month's row count per fact table, and its sums of `fob_brl` and `est_tonnes`."""
    all_facts = union_with_tag(
        {name: lake.fact(name).read(months) for name in FACT_COUNT_COLUMNS}, "fact"
    )
    totals = all_facts.groupBy("period").agg(
        *(
            F.count_if(F.col("fact") == name).alias(count_col)
            for name, count_col in FACT_COUNT_COLUMNS.items()
        ),
        exact_sum("fob_brl").alias("fob_brl"),
        exact_sum("est_tonnes").alias("est_tonnes"),
    )
    return join_by_month(monthly_df, totals, "left").fillna(
        0, list(FACT_COUNT_COLUMNS.values())
    )


def with_lake_totals(monthly_df: DataFrame, lake: Lake) -> DataFrame:
    """Add the `with_fact_totals` columns, plus monthly row counts per silver table, for quarantine and per layer."""
    silver = {
        f"{source}_count": df for source, df in lake.read_silver().by_source().items()
    }
    tables = silver | {"quarantined": lake.read_quarantine()}
    tagged_df = union_with_tag(
        {name: df.select("period") for name, df in tables.items()}, "counter"
    )
    counts = tagged_df.groupBy("period").agg(
        *(F.count_if(F.col("counter") == name).alias(name) for name in tables)
    )
    with_counts = join_by_month(monthly_df, counts, "left").fillna(0, list(tables))
    layer_columns = {"silver_rows": silver, "gold_rows": FACT_COUNT_COLUMNS.values()}
    return with_fact_totals(with_counts, lake).withColumns(
        {name: sum(map(F.col, cols)) for name, cols in layer_columns.items()}
    )


def _log_crosswalk_gaps(
    silver: SilverTables, crosswalk: DataFrame, lake: Lake, run: JobRun
) -> None:
    gaps = {
        "unmapped_commodities": unmapped(silver.port, crosswalk),
        "crosswalk_orphans": find_orphaned_crops(crosswalk, silver.crop),
    }
    run_concurrently(
        lake.spark, [partial(lake.report, name, df, run) for name, df in gaps.items()]
    )
