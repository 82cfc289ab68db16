"""Write the fact tables, partitioned by month."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tradelake import schemas
from tradelake.execution import run_concurrently
from tradelake.gold import facts
from tradelake.sources.inputs import SilverTables
from tradelake.sources.lake import Lake


def store_facts(
    silver: SilverTables,
    crosswalk: DataFrame,
    lake: Lake,
    rates: DataFrame | None = None,
    covering: Collection[date] = (),
    names: Collection[str] = tuple(schemas.FACTS),
) -> None:
    """Overwrite the monthly partitions that the named facts have rows for, and clear other months in `covering`.

    Silver tables already partitioned by month are written without a shuffle. Other input is repartitioned by
    month at the step with the least data, which for the origin fact is before the fan-out to states.
    """
    farm_movements_df = silver.by_month(
        silver.port.join(crosswalk, "commodity", "left_semi")
    )
    fact_dfs = {
        "fact_port": silver.by_month(facts.build_port_fact(silver, rates)),
        "fact_trade": silver.by_month(facts.build_trade_fact(silver, rates)),
        "fact_origin": facts.build_origin_fact(
            replace(silver, port=farm_movements_df), crosswalk, rates
        ),
    }
    writes = [
        partial(
            lake.fact(name).replace_partitions, fact_dfs[name], covering, clustered=True
        )
        for name in names
    ]
    run_concurrently(lake.spark, writes)
