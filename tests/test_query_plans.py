"""Tests for physical plan properties that affect performance at scale."""

import re
from contextlib import contextmanager

import pytest

from tests.helpers import JAN, get_data_file_mtimes, landed, make_soy_report
from tradelake.analytics import queries as analytics
from tradelake.execution import broadcast_if_small
from tradelake.gold import facts
from tradelake.gold import queries as gold
from tradelake.models import queries as models
from tradelake.silver import port, trade
from tradelake.silver import queries as silver
from tradelake.silver.quarantine import rejects
from tradelake.sources import queries as sources
from tradelake.sources.inputs import InputDatasets

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale down the AQE size thresholds so they trigger on tables of a few megabytes.
SMALL_PARTITION_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

NATIVE_QUERIES = [
    sources.port_report_links,
    sources.discover_history_start,
    silver.port_coverage_check,
    gold.country_rank,
    gold.origin_exports,
    gold.crosswalk_orphans,
    gold.month_calendar,
    analytics.trade_balance_trend,
    analytics.country_balance_trend,
    analytics.yearly_overview,
    analytics.top_volume_movers,
    analytics.trade_lane_spells,
    analytics.origin_with_latest_survey,
    analytics.fx_effect_on_trade,
    models.hypothesis_study,
    models.chapter_from_description,
]


@contextmanager
def override_conf(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def plan(spark, capsys):
    """Return a function that captures a DataFrame's explain output with automatic broadcast joins disabled."""

    def explain(df, mode="simple"):
        with override_conf(spark, NO_BROADCAST):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, folder, plan, query
):
    plan_text = plan(query(spark, folder))
    assert not re.search(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoopJoin", plan_text
    )
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "query",
    [
        silver.validate_trade_records,
        silver.validate_fx_quotes,
        silver.validate_crop_rows,
    ],
)
def test_python_only_splits_bodies_and_validation_runs_in_jvm(
    spark, folder, plan, query
):
    plan_text = plan(query(spark, folder))
    # Small and large bodies take separate branches, so each body is split only once.
    assert re.findall(r"MapInArrow (\w+)", plan_text) == ["cut", "cut"]
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|Exchange SinglePartition", plan_text
    )


def test_trade_fact_shuffles_only_monthly_aggregates(spark, folder, plan):
    plan_text = plan(facts.build_trade_fact(InputDatasets(spark, folder).history()))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n\W*(\w+\(keys=\[\w+)", plan_text
    )
    assert "SortMergeJoin" not in plan_text
    assert shuffle_inputs == ["HashAggregate(keys=[period"] * plan_text.count(
        "Exchange hashpartitioning"
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, folder, plan):
    assert "ReadSchema: struct<period:date,flow:string,fob_usd:double>" in plan(
        gold.trade_monthly_summary(spark, folder)
    )
    plan_text = plan(gold.soy_export_total(spark, folder), "formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(direction,Exportação\).*StringContains\(commodity,Soja\)",
        plan_text,
    )


def test_filter_does_not_reparse_pages_and_codegen_stays_under_jit_limit(
    spark, folder, plan
):
    pages_df = InputDatasets(spark, folder).table("trade_docs")
    for plan_text in (
        plan(rejects(trade.check(pages_df))),
        plan(trade.records(pages_df)),
    ):
        assert (
            plan_text.count("from_json"),
            plan_text.count("MapInArrow"),
            plan_text.count("Exchange"),
        ) == (2, 2, 1)
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(trade.check(pages_df), "codegen")
        )
    assert max(map(int, method_sizes)) < 8000


def test_labels_are_deduplicated_before_python_udf(spark, folder, plan):
    assert plan(gold.crosswalk_suggestions(spark, folder)).count("ArrowEvalPython") == 2


def test_large_port_report_validation_uses_skew_join(spark, plan):
    raw_docs = landed(spark, port=[make_soy_report(1)])
    extra_rows_df = spark.range(10, 40_000, numPartitions=8).selectExpr(
        "1L", "1", "1", "int(id)", "array('', 'Sal', '-', '1')"
    )
    with override_conf(spark, SMALL_PARTITION_CONF):
        tonnes_df = (
            port.check(
                raw_docs.documents["port"], raw_docs.port_grid.union(extra_rows_df)
            )
            .groupBy("doc_id")
            .sum("tonnes")
        )
        assert tonnes_df.collect() == [(1, 100 + 39_990)]
    assert "SortMergeJoin(skew=true)" in plan(tonnes_df)


def test_aggregate_too_large_to_broadcast_still_allows_skew_join(spark, plan):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id < 100, id, 0) AS key", "id"
    )
    with override_conf(spark, SMALL_PARTITION_CONF):
        joined_df = skewed_df.join(
            broadcast_if_small(skewed_df.groupBy("key").count(), max_bytes=1000), "key"
        )
        assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in plan(joined_df)


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    target_table = lake.table("hot", "period date, id bigint")
    with override_conf(spark, SMALL_PARTITION_CONF):
        target_table.replace_partitions(
            spark.range(0, 60_000, numPartitions=8).selectExpr(
                f"DATE '{JAN}' AS period", "id"
            )
        )
    assert len(get_data_file_mtimes(target_table.path)) >= 4


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_string_length_counts_toward_broadcast_limit(spark, plan, length, join):
    labels_df = spark.range(3).selectExpr("id", f"repeat('x', {length}) AS label")
    assert join in plan(
        spark.range(9).join(broadcast_if_small(labels_df, max_bytes=1000), "id")
    )
