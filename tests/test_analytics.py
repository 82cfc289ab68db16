import math
from datetime import date

import pytest

from tests.helpers import (
    APR,
    FEB,
    IN,
    JAN,
    MAR,
    MAY,
    crosswalk,
    make_df,
    rows,
    run_sql,
    silver,
    table,
)
from tradelake.analytics import (
    audits,
    crops,
    currency,
    lanes,
    measures,
    ports,
    queries,
    selections,
    sketches,
)
from tradelake.gold import facts
from tradelake.plain_sql import load_statement

LAST_JAN = date(2024, 1, 1)
LAST_FEB = date(2024, 2, 1)
LAST_DEC = date(2024, 12, 1)


def summary(spark, *records):
    schema = "period date, flow string, fob_usd double, fx_sell double, fob_brl double"
    return make_df(
        spark, schema, *((*record, record[2] * record[3]) for record in records)
    )


def test_balance_trend_handles_missing_month(spark):
    trend = measures.balance_trend(
        summary(
            spark,
            (JAN, "import", 100.0, 5.0),
            (FEB, "export", 50.0, 5.0),
            (APR, "export", 80.0, 5.0),
        )
    )
    assert rows(trend, "period", "balance_usd", "balance_brl", "mom") == [
        (JAN, -100.0, -500.0, None),
        (FEB, 50.0, 250.0, 1.5),
        (MAR, None, None, -1.0),
        (APR, 80.0, 400.0, None),
    ]


def test_partial_year_is_compared_with_same_months_of_prior_year(spark):
    summary_df = summary(
        spark,
        (LAST_JAN, "export", 30.0, 4.0),
        (LAST_JAN, "import", 20.0, 4.0),
        (LAST_DEC, "export", 99.0, 6.0),
        (FEB, "export", 15.0, 5.0),
    )
    assert rows(
        measures.yearly_overview(summary_df),
        "year",
        "months",
        "mean_fx",
        "prior_balance_usd",
        "yoy",
    ) == [
        (2024, 2, 5.0, None, None),
        (2025, 1, 5.0, 10.0, 0.5),
    ]
    assert rows(measures.mean_rate(summary_df)) == [(5.0,)]


def test_top_countries_keeps_ties_and_computes_share_of_overall_total(spark):
    amounts = [
        (JAN, "A", 5.0),
        (JAN, "B", 2.0),
        (JAN, "C", 2.0),
        (JAN, "D", 1.0),
        (FEB, "A", 1.0),
        (FEB, "B", -1.0),
    ]
    trade = table(
        spark,
        "trade_rows",
        *(
            dict(period=month, country=country, fob_usd=usd)
            for month, country, usd in amounts
        ),
    )
    assert rows(
        measures.top_countries(trade, n=2), "period", "country", "place", "share"
    ) == [
        (JAN, "A", 1, 0.5),
        (JAN, "B", 2, 0.2),
        (JAN, "C", 2, 0.2),
        (FEB, "A", 1, None),
        (FEB, "B", 2, None),
    ]


def test_discontinued_commodity_is_ranked_but_excluded_from_top_movers(spark):
    volumes = [
        (JAN, "gone", 1.0),
        (JAN, "up", 1.0),
        (FEB, "up", 4.0),
        (JAN, "negative", -2.0),
        (FEB, "negative", -1.0),
        (FEB, "new", 9.0),
    ]
    moves = table(
        spark,
        "port_moves",
        *(
            dict(period=month, commodity=commodity, tonnes=tonnes)
            for month, commodity, tonnes in volumes
        ),
    )
    movers = measures.top_movers(moves).filter("month(period) > 1")
    assert rows(movers, "mover_rank", "commodity", "mom") == [
        (1, "up", 3.0),
        (3, "negative", -0.5),
        (4, "new", None),
    ]


def test_state_share_is_zero_when_total_is_zero(spark):
    exports = make_df(
        spark,
        "period date, state string, commodity string, est_tonnes double",
        (JAN, "MT", "Soja", 0.0),
    )
    assert rows(measures.state_shares(exports), "share", "label") == [(0.0, "MT\n0%")]


def test_rolling_totals_span_twelve_calendar_months(spark):
    trade = table(
        spark,
        "trade_rows",
        *(dict(period=month, fob_usd=0.1) for month in (LAST_JAN, LAST_FEB, JAN, JAN)),
    )
    assert rows(
        lanes.compute_rolling_totals(trade),
        "period",
        "month_usd",
        "trailing_usd",
        "active_months",
        "ytd_usd",
    ) == [
        (LAST_JAN, 0.1, 0.1, 1, 0.1),
        (LAST_FEB, 0.1, 0.2, 2, 0.2),
        (JAN, 0.2, 0.3, 2, 0.2),
    ]


def test_active_spell_spans_data_outage_but_ends_at_inactive_month(spark):
    trade = table(
        spark,
        "trade_rows",
        *(dict(period=month, concm="1") for month in (JAN, MAR, MAY)),
        dict(period=APR),
    )
    assert rows(
        lanes.find_active_spells(trade),
        "first_period",
        "last_period",
        "months",
        "ongoing",
    ) == [(JAN, MAR, 2, False), (MAY, MAY, 1, True)]


def test_partner_concentration_eighty_percent_threshold_is_inclusive(spark):
    usd_by_partner = {"B": 0.4, "A": 0.4, "C": 0.2, "D": -1.0}
    trade = table(
        spark,
        "trade_rows",
        *(
            dict(country=name, fob_usd=usd, concm="01020304")
            for name, usd in usd_by_partner.items()
        ),
        dict(concm="01020304\n"),
    )
    assert rows(lanes.compute_partner_concentration(trade)) == [
        (2025, "export", "01020304", 3, 1.0, pytest.approx(0.36), "A", 0.4, 2)
    ]


def test_outliers_differ_from_median_by_more_than_factor_of_twenty(spark):
    usd_amounts = [0.49, 0.5, 9.0, 9.0, 11.0, 200.0, 201.0, 201.0]
    trade = table(
        spark,
        "trade_rows",
        *(dict(fob_usd=usd, concm="01020304") for usd in usd_amounts),
        dict(weight_kg=0.0, concm="01020304"),
    )
    assert rows(
        audits.find_unit_value_outliers(trade), "fob_usd", "median_value", "peers"
    ) == [(0.49, 10.0, 8), *[(201.0, 10.0, 8)] * 2]


def test_allocation_audit_classifies_unallocated_and_double_counted_tonnes(spark):
    soy = "Soja em Grãos"
    crops_by_commodity = {
        "unmapped": [None],
        "no_survey": ["Trigo"],
        "zero_production": ["Milho"],
        "multiplied": [soy, soy],
        "allocated": [soy, "Milho"],
    }
    crosswalk_df = crosswalk(
        spark,
        *(
            (label, crop)
            for label, mapped_crops in crops_by_commodity.items()
            for crop in mapped_crops
        ),
    )
    silver_tables = silver(
        spark,
        port=[dict(commodity=label) for label in crops_by_commodity],
        crop=[{}, dict(crop="Milho", production_kt=0.0)],
    )
    audit = audits.audit_allocations(
        facts.build_port_fact(silver_tables),
        facts.build_origin_fact(silver_tables, crosswalk_df),
        silver_tables.crop,
        crosswalk_df,
    )
    assert rows(audit, "commodity", "status", "allocated_tonnes") == [
        (label, label, crops_by_commodity[label].count(soy))
        for label in sorted(crops_by_commodity)
    ]


def test_quote_coverage_reports_bias_from_out_of_period_and_duplicate_quotes(spark):
    saturday_quote = dict(quote_date=date(2025, 1, 4), sell=3.0)
    quotes = table(
        spark,
        "fx_quotes",
        {},
        {},
        saturday_quote,
        dict(quote_date=FEB, sell=7.0),
        dict(period=FEB),
    )
    assert rows(audits.compute_quote_coverage(quotes)) == [
        (JAN, 23, 1, 1, 1, 5.0, 4.0, 0.25),
        (FEB, 20, 0, 0, 1, 5.0, None, None),
    ]


def test_country_variants_map_to_most_frequent_name(spark):
    trade = table(
        spark,
        "trade_rows",
        *(
            dict(country=name)
            for name in ("Japão", "Japão", "JAPAO ", "Gabão", "", " ")
        ),
    )
    assert rows(audits.find_country_variants(trade)) == [
        (" ", "", 1, 1.0),
        ("JAPAO ", "Japão", 1, 1.0),
    ]


def test_prior_market_share_is_null_after_gap_year(spark):
    volumes = [
        (date(2023, 1, 1), 1, 1.0),
        (LAST_JAN, 2, 1.0),
        (JAN, 1, 3.0),
        (JAN, 2, 1.0),
    ]
    moves = table(
        spark,
        "port_moves",
        *(
            dict(period=month, port_id=port, tonnes=tonnes)
            for month, port, tonnes in volumes
        ),
    )
    shares = ports.market_shares(moves).filter("year = 2025")
    assert rows(shares, "port_id", "share", "place", "prior_share") == [
        (1, 0.75, 1, None),
        (2, 0.25, 2, 1.0),
    ]


def test_allocation_uses_latest_nonzero_survey_as_of_period(spark):
    moves = table(
        spark,
        "port_moves",
        *(dict(period=month, tonnes=4.0) for month in (JAN, FEB, MAR)),
        dict(period=FEB, direction=IN),
    )
    survey = table(
        spark,
        "crop_output",
        dict(period=FEB, production_kt=3.0),
        dict(period=FEB, state="GO"),
        dict(period=MAR, production_kt=0.0),
        dict(period=APR, state="PR"),
    )
    crosswalk_df = crosswalk(spark, *[("Soja", "Soja em Grãos")] * 2)
    estimates = crops.allocate_origin_by_latest_survey(moves, survey, crosswalk_df)
    assert rows(estimates, "state", "est_tonnes", "carried_tonnes") == [
        ("GO", 2.0, 1.0),
        ("MT", 6.0, 3.0),
    ]


def test_usd_and_fx_effects_sum_to_brl_change(spark):
    trade = table(
        spark,
        "trade_rows",
        dict(period=LAST_JAN, fob_usd=10.0),
        dict(period=LAST_JAN, concm="01"),
        dict(fob_usd=30.0),
    )
    quotes = table(spark, "fx_quotes", dict(period=LAST_JAN, sell=4.0), dict(sell=5.0))
    actual = rows(
        currency.fx_effect(trade, quotes), "chapter", "usd_effect", "fx_effect"
    )
    assert actual == [(None, 80.0, 30.0), ("01", -4.0, 0.0)]


def test_lane_estimates_ignore_duplicates_and_rows_without_product_code(spark):
    trade = table(
        spark,
        "trade_rows",
        dict(period=LAST_JAN, ncm="a"),
        *[dict(period=LAST_FEB, ncm="b")] * 3,
        {},
    )
    estimates = sketches.estimate_active_lanes(sketches.lane_sketches(trade))
    assert rows(estimates.drop("flow")) == [
        (LAST_JAN, 1, 1, 1),
        (LAST_FEB, 3, 1, 2),
        (JAN, 1, 0, 1),
    ]


def test_lane_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT DISTINCT period, flow, count(*) OVER this,
               count(DISTINCT lane) OVER this, count(DISTINCT lane) OVER twelve
        FROM (SELECT *, country || chr(0) || coalesce(concm, co_ncm, ncm) AS lane FROM trade_rows)
        WINDOW this AS (PARTITION BY flow, period),
               twelve AS (PARTITION BY flow ORDER BY period RANGE INTERVAL 11 MONTH PRECEDING)
        ORDER BY period, flow
        """,
    )
    for actual, expected in zip(
        rows(queries.approx_active_lanes(spark, folder)),
        zip(*exact.to_pydict().values()),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_unit_value_quantiles_are_within_one_percent_rank_error(spark, folder):
    groups = run_sql(
        folder,
        f"""
        SELECT year(period), flow, product_code[:2], list_sort(list(fob_usd / weight_kg))
        FROM ({load_statement("valued_products")}) WHERE weight_kg > 0 GROUP BY ALL ORDER BY ALL
        """,
    )
    estimates = rows(queries.approx_unit_value_quantiles(spark, folder))
    for actual, (*group_key, sorted_values) in zip(
        estimates, zip(*groups.to_pydict().values()), strict=True
    ):
        count = len(sorted_values)
        assert actual[:4] == (*group_key, count)
        for estimate, quantile in zip(actual[4:], (0.05, 0.5, 0.95)):
            low = math.floor((quantile - 0.01) * count)
            high = math.ceil((quantile + 0.01) * count + 1)
            assert (
                sorted_values[max(low, 1) - 1]
                <= estimate
                <= sorted_values[min(high, count) - 1]
            )


def test_heavy_hitter_lanes_are_reported_within_error_bounds(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT flow, country, coalesce(concm, co_ncm, ncm) AS code,
               sum(fob_usd), sum(sum(fob_usd)) OVER (PARTITION BY flow)
        FROM trade_rows WHERE fob_usd > 0 AND code IS NOT NULL GROUP BY flow, country, code
        """,
    )
    expected = {lane[:3]: lane[3:] for lane in zip(*exact.to_pydict().values())}
    reported = {
        lane[:3]: lane[3:] for lane in rows(queries.approx_heavy_lanes(spark, folder))
    }
    assert reported.keys() >= {
        lane for lane, (usd, total) in expected.items() if usd >= 0.002 * total
    }
    for lane, (estimate, flow_usd) in reported.items():
        usd, total = expected[lane]
        assert flow_usd == pytest.approx(total, abs=0.004)
        assert usd >= 0.001 * total >= abs(estimate - usd)


def test_lane_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    trade = spark.range(30_000, numPartitions=1).selectExpr(
        "make_date(2025, if(id < 24000, id % 3 + 7, id % 6 + 1), 1) AS period",
        "'export' AS flow",
        "'Chile' AS country",
        *(f"string(id) AS {code}" for code in ("concm", "co_ncm", "ncm")),
    )
    variants = (trade, trade.union(trade), trade.repartition(7))
    estimates = (
        sketches.estimate_active_lanes(sketches.lane_sketches(df)).drop("row_count")
        for df in variants
    )
    baseline, duplicated, repartitioned = map(rows, estimates)
    assert baseline == duplicated == repartitioned


def test_balance_change_shifts_entire_selection_across_missing_months(spark):
    usd_by_month = {LAST_FEB: -5.0, LAST_DEC: 1.0, JAN: 2.0, MAR: 4.0}
    trade = summary(
        spark, *((month, "export", usd, 5.0) for month, usd in usd_by_month.items())
    )
    changes = selections.balance_change(
        trade, selections.build_period_selections(trade)
    )
    assert rows(changes.filter("selection IN ('2024-Q3', '2025-Q1', 'M02')")) == [
        ("2024-Q3", 0, None, None, None, None, None),
        ("2025-Q1", 2, 6.0, 3.0, -5.0, 1.0, 2.2),
        ("M02", 1, -5.0, 2.0, -5.0, -3.5, 0.0),
    ]


def test_volume_movers_supports_arbitrary_month_selection(spark):
    volumes = [
        ("Soja", JAN, 10.0),
        ("Soja", FEB, 5.0),
        ("Soja", MAY, 10.0),
        ("Milho", APR, 3.0),
        ("Trigo", MAY, 1.0),
    ]
    moves = table(
        spark,
        "port_moves",
        *(dict(zip(("commodity", "period", "tonnes"), record)) for record in volumes),
    )
    selection_df = make_df(
        spark,
        "selection string, period date",
        ("picked", FEB),
        ("picked", MAY),
        ("picked", MAY),
    )
    movers = selections.volume_movers(moves, selection_df)
    assert rows(movers, "commodity", "mom", "mover_rank") == [
        ("Milho", -1, None),
        ("Soja", 0.5, 2),
        ("Trigo", None, 3),
    ]
    assert set(rows(movers, "caption")) == {("Abr/25 → Mai/25",)}
