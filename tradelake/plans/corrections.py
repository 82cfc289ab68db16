"""Merge newly published months into the stored history, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.execution import run_concurrently, materialize
from tradelake.functions.amounts import exact_sum
from tradelake.gold.facts import RATE_DECIMALS, build_port_fact, build_trade_fact
from tradelake.gold.views import MONTHLY_SUMMARY
from tradelake.operators.timeline import collect_months
from tradelake.plans.build import Change, build_facts, refresh_facts
from tradelake.plans.publish import publish
from tradelake.silver.breakers import BreakerThresholds, validate_source
from tradelake.silver.feeds import SourceConfig
from tradelake.sources.inputs import RawDocuments, SilverTables, union_with_tag
from tradelake.sources.lake import Lake, JobRun
from tradelake.sources.tables import ParquetTable

_SOURCE_SCHEMAS = {
    "port": schemas.PORT,
    "fx": schemas.FX,
    "trade": schemas.TRADE,
    "crop": schemas.CROP,
}


@dataclass(frozen=True)
class History:
    """The history table of one source. `origin` is 'history' for seeded rows and 'landed' for merged rows."""

    lake: Lake
    feed: SourceConfig

    @property
    def table(self) -> ParquetTable:
        return self.lake.table(
            f"history/{self.feed.name}",
            f"{_SOURCE_SCHEMAS[self.feed.name]}, origin string",
        )

    def seed(self, df: DataFrame) -> None:
        self.table.replace_partitions(df.withColumn("origin", F.lit("history")))

    def merge(self, published_df: DataFrame) -> None:
        """Upsert by month (by port and month for port data), replacing all stored rows of each published key."""
        self.table.upsert(
            published_df.withColumn("origin", F.lit("landed")), self.feed.slot
        )


def summarize_trade_history(history: DataFrame) -> DataFrame:
    """Aggregate the customs history by month, flow, country and `origin` (seeded or merged)."""
    return history.groupBy("period", "flow", "country", "origin").agg(
        F.count("*").alias("row_count"),
        exact_sum("fob_usd").alias("fob_usd"),
        exact_sum("weight_kg", 3).alias("weight_kg"),
    )


def classify_port_month_actions(history: DataFrame, seed_df: DataFrame) -> DataFrame:
    """Classify each port and month in the port history as kept, replaced or inserted relative to `seed_df`."""
    key_cols = ["port_id", "period"]
    totals = history.groupBy(key_cols).agg(
        F.bool_or(F.col("origin") == "landed").alias("is_landed"),
        F.count("*").alias("row_count"),
        exact_sum("tonnes").alias("tonnes"),
    )
    seed_keys = seed_df.select(key_cols).distinct().withColumn("existed", F.lit(True))
    action = (
        F.when(~F.col("is_landed"), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    return totals.join(seed_keys, key_cols, "left").select(
        *key_cols, action.alias("action"), "row_count", "tonnes"
    )


def restate(
    lake: Lake, history: SilverTables, corrected_quotes: DataFrame
) -> DataFrame:
    """Rebuild the customs and port facts for the months in `corrected_quotes`, so both use the corrected rates.

    Returns a before/after comparison of the customs fact for every month and flow. Old values are null for
    months that had no facts.
    """
    trade_table = lake.fact("fact_trade")
    join_keys = ["period", "flow"]
    months = collect_months(corrected_quotes)
    is_restated = F.col("period").isin(months)

    old = materialize(MONTHLY_SUMMARY.over(trade_table.read())).alias("old")
    corrected_silver = replace(history.in_months(months), fx=corrected_quotes)
    trade_table.replace_partitions(build_trade_fact(corrected_silver))
    if lake.fact("fact_port").exists():
        lake.fact("fact_port").replace_partitions(build_port_fact(corrected_silver))
    new = (
        MONTHLY_SUMMARY.over(trade_table.read(months))
        .unionByName(old.filter(~is_restated))
        .alias("new")
    )

    amount_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("fx_sell", "fob_brl")
        for side in ("old", "new")
    ]
    return new.join(old, join_keys, "left").select(
        *join_keys, is_restated.alias("restated"), *map(F.expr, amount_exprs)
    )


def seed_silver(history: SilverTables, lake: Lake) -> None:
    """Seed the silver tables with externally validated rows, which have no source document and so null lineage."""
    null_lineage = dict.fromkeys(("doc_id", "row_no", "fetched_at"), F.lit(None))
    seeds = {
        source: df.withColumns(null_lineage)
        for source, df in history.by_source().items()
    }
    run_concurrently(
        lake.spark,
        [
            partial(lake.silver(source).replace_partitions, df)
            for source, df in seeds.items()
        ],
    )


def seed_lake(
    history: SilverTables, crosswalk: DataFrame, lake: Lake, run: JobRun
) -> None:
    """Seed the silver tables and build the facts from `history`."""
    run_concurrently(
        lake.spark,
        [
            partial(seed_silver, history, lake),
            partial(build_facts, history, crosswalk, lake, run),
        ],
    )


def publish_corrections(
    raw_docs: RawDocuments,
    feeds: Sequence[SourceConfig],
    lake: Lake,
    run: JobRun,
    thresholds: BreakerThresholds = BreakerThresholds(),
) -> dict[str, Change]:
    """Validate and upsert the documents of `feeds` into silver, and return the changes to propagate to the facts."""

    def publish_source(feed: SourceConfig) -> tuple[str, Change]:
        validation = validate_source(raw_docs, feed, thresholds)
        publish(validation, lake, run)
        return feed.name, Change(collect_months(validation.in_force()))

    return dict(
        run_concurrently(lake.spark, [partial(publish_source, feed) for feed in feeds])
    )


def load_corrections(
    raw_docs: RawDocuments,
    feeds: Sequence[SourceConfig],
    crosswalk: DataFrame | None,
    lake: Lake,
    run: JobRun,
    thresholds: BreakerThresholds = BreakerThresholds(),
) -> None:
    """Publish corrections to silver, then restate the affected facts and months using the active crosswalk."""
    refresh_facts(
        lake,
        crosswalk,
        run,
        publish_corrections(raw_docs, feeds, lake, run, thresholds),
    )


def summarize_fact_months(lake: Lake) -> DataFrame:
    """Return the row count, `total` amount and mean exchange rates for each stored `fact` and month."""
    amount_cols = {"port": "tonnes", "trade": "fob_brl", "origin": "est_tonnes"}
    facts = {
        fact: lake.fact(f"fact_{fact}").read().withColumn("amount", F.col(name))
        for fact, name in amount_cols.items()
    }
    mean_rates = [
        (exact_sum(rate, RATE_DECIMALS) / F.count("*")).alias(rate)
        for rate in ("fx_buy", "fx_sell")
    ]
    grouped = union_with_tag(facts, "fact").groupBy("fact", "period")
    return grouped.agg(
        F.count("*").alias("row_count"), exact_sum("amount").alias("total"), *mean_rates
    )
