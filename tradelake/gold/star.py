"""Star schema for customs data: country and product dimensions, and a narrow fact table with surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, materialize
from tradelake.functions.amounts import exact_sum
from tradelake.functions.products import product_code
from tradelake.sources.inputs import union_with_tag
from tradelake.sources.lake import Lake
from tradelake.sources.tables import ParquetTable

DIMENSIONS = ("country", "product")
DIMENSION_SCHEMA = "member string, member_key bigint, first_load int"
FACT_SCHEMA = "period date, flow string, country_key bigint, product_key bigint, fob_usd double, weight_kg double, load_no int"


@dataclass(frozen=True)
class TradeStarSchema:
    """The dimension and fact tables under `star/`. Rows without a product code map to a single null member."""

    lake: Lake

    def dimension(self, name: str) -> ParquetTable:
        return self.lake.table(f"star/dim_{name}", DIMENSION_SCHEMA, ())

    @property
    def fact(self) -> ParquetTable:
        return self.lake.table("star/fact_trade", FACT_SCHEMA, ("load_no", "period"))

    def load(self, trade_df: DataFrame, load_no: int) -> None:
        """Load a batch of customs rows. Loads are idempotent, and existing members keep their surrogate keys."""
        df = trade_df.withColumn("product", product_code())
        run_concurrently(
            self.lake.spark,
            [partial(self._admit, df, name, load_no) for name in DIMENSIONS],
        )
        for name in DIMENSIONS:
            keys_df = (
                self.dimension(name)
                .read()
                .select("member", F.col("member_key").alias(f"{name}_key"))
            )
            df = df.join(keys_df, F.col(name).eqNullSafe(F.col("member"))).drop(
                "member"
            )
        self.fact.replace_partitions(df.withColumn("load_no", F.lit(load_no)))

    def usage(self) -> DataFrame:
        """Return the fact row count and total USD value for each referenced member of both dimensions."""
        fact_df = self.fact.read()

        def summarize_dimension(name: str) -> DataFrame:
            totals_df = fact_df.groupBy(F.col(f"{name}_key").alias("member_key")).agg(
                F.count("*").alias("fact_rows"), exact_sum("fob_usd").alias("fob_usd")
            )
            members_df = self.dimension(name).read().join(totals_df, "member_key")
            return members_df.select(
                "member", "member_key", "first_load", "fact_rows", "fob_usd"
            )

        return union_with_tag(
            {name: summarize_dimension(name) for name in DIMENSIONS}, "dimension"
        )

    def _admit(self, df: DataFrame, name: str, load_no: int) -> None:
        table = self.dimension(name)
        existing_df = table.read()
        incoming_df = df.select(name).distinct()
        # Surrogate keys are derived from row position to avoid a global sort. Checkpointing fixes the
        # positions, so a retried task generates the same keys.
        new_df = materialize(
            incoming_df.join(
                existing_df, F.col(name).eqNullSafe(F.col("member")), "left_anti"
            )
        )
        max_key = existing_df.agg(F.max("member_key")).first()[0] or 0
        key = F.monotonically_increasing_id() + max_key + 1
        table.append(
            new_df.select(
                F.col(name).alias("member"),
                key.alias("member_key"),
                F.lit(load_no).alias("first_load"),
            )
        )
