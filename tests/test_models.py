"""Tests of the models against per-series reference fits and held-out data."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.helpers import JAN, crosswalk, rows, run_sql, silver, table, values
from tradelake.functions.periods import month_range
from tradelake.models import baskets, chapters, queries, regression, seasonal, study
from tradelake.plain_sql import load_statement
from tradelake.sources.inputs import InputDatasets

MONTHS = month_range(date(2020, 1, 1), date(2023, 12, 1))
SERIES = list(seasonal.SERIES_KEY)


def seasonal_factor(month):
    return 2 + math.sin(month.month * math.pi / 6)


def series(commodity, tonnes_fn, months=MONTHS):
    return [
        dict(commodity=commodity, period=month, tonnes=float(tonnes_fn(month)))
        for month in months
    ]


def test_seasonal_decomposition_matches_reference_median_polish(spark, folder):
    expected = run_sql(
        folder,
        """
        FROM (SELECT port_id, commodity, direction, period, round(sum(tonnes), 2) AS tonnes
              FROM port_moves GROUP BY ALL)
        SELECT *, year(period) AS year, month(period) AS month, 0e0 AS level, 0e0 AS season, ln(tonnes) AS irregular
        WHERE tonnes > 0 QUALIFY count(*) OVER (PARTITION BY port_id, commodity, direction) >= 24 ORDER BY ALL
        """,
    ).to_pandas()
    for effect, unit in [("level", "year"), ("season", "month")] * 10:
        median = expected.groupby([*SERIES, unit]).irregular.transform("median")
        expected["irregular"] -= median
        expected[effect] += median
    actual = (
        queries.robust_seasonal_split(spark, folder)
        .orderBy(*SERIES, "period")
        .toPandas()
    )
    component_cols = ["level", "season", "irregular"]
    assert actual[[*SERIES, "period"]].equals(expected[[*SERIES, "period"]])
    np.testing.assert_allclose(
        actual[component_cols], np.exp(expected[component_cols]), rtol=1e-9
    )
    np.testing.assert_allclose(
        actual[component_cols].prod(axis=1), actual.tonnes, rtol=1e-9
    )


def test_only_spike_month_is_flagged_abnormal(spark):
    spiked_series = series(
        "spiked",
        lambda month: 100 * seasonal_factor(month) * (50 if month == MONTHS[20] else 1),
    )
    short_series = series("short", lambda month: 1 if month in MONTHS[:23] else 0)
    decomposed_df = seasonal.decompose_seasonality(
        table(
            spark,
            "port_moves",
            *spiked_series,
            *short_series,
            *series("spiked", lambda _: 5, [date(1900, 1, 1)]),
        )
    )
    assert values(decomposed_df, "commodity") == ["spiked"] * 49
    assert values(decomposed_df.where("abnormal"), "period") == [MONTHS[20]]


def test_forecast_beats_mean_baseline_on_holdout_year(spark, folder):
    result = queries.port_volume_forecast(spark, folder).toPandas()
    assert (result.groupby(SERIES).size() == 12).all()
    assert (
        np.isfinite(result.forecast_tonnes).all()
        and (result.forecast_tonnes >= 0).all()
    )
    forecast_error, baseline_error = (
        (result[name] - result.actual_tonnes).abs().sum()
        for name in ("forecast_tonnes", "baseline_tonnes")
    )
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_has_no_leakage_from_target_year(spark):
    past = [
        *series("steady", lambda _: 7),
        *series("negative", lambda _: -1),
        *series("short", lambda _: 1, MONTHS[:23]),
    ]
    future = series("steady", lambda _: 1e6, [date(2024, 3, 1), JAN]) + series(
        "short", lambda _: 1, [date(2024, 1, 1)]
    )
    result = seasonal.forecast(table(spark, "port_moves", *past, *future), 2024)
    actual = rows(result, "commodity", "forecast_tonnes", "baseline_tonnes")
    assert actual == [("negative", 0, -1)] * 12 + [("steady", 7, 7)] * 12
    assert rows(result.dropna(), "period", "actual_tonnes") == [(date(2024, 3, 1), 1e6)]


def test_regressions_match_numpy_least_squares(spark, folder):
    observed = run_sql(
        folder,
        f"""
        SELECT port_id, commodity, month(period) AS month, ln(tonnes) AS y, ln(mean_sell) AS x
        FROM (SELECT port_id, commodity, period, round(sum(tonnes), 2) AS tonnes FROM port_moves
              WHERE direction = 'Exportação' GROUP BY ALL)
        JOIN ({load_statement("monthly_fx_mean")}) USING (period)
        WHERE tonnes > 0 QUALIFY count(*) OVER (PARTITION BY port_id, commodity) >= 36
        """,
    ).to_pandas()
    fits = rows(queries.season_versus_fx_model(spark, folder))
    for fit, (key, group) in zip(
        fits, observed.groupby(["port_id", "commodity"]), strict=True
    ):
        month_dummies = pd.get_dummies(group.month).to_numpy(float)
        expected = []
        for design in (
            month_dummies,
            np.c_[np.ones(len(group)), group.x],
            np.c_[month_dummies, group.x],
        ):
            coefficients = np.linalg.lstsq(design, group.y)[0]
            expected.append(
                1 - np.var(group.y - design @ coefficients) / np.var(group.y)
            )
        assert fit[:3] == (*key, len(group))
        assert fit[3:] == pytest.approx((*expected, coefficients[-1]), abs=1e-9)


def test_regressions_handle_zero_variance(spark):
    moves_df = table(
        spark,
        "port_moves",
        *series("constant", lambda _: 0.7),
        *series("seasonal", lambda month: 100 * seasonal_factor(month)),
    )
    constant_fx_df = table(
        spark, "fx_quotes", *(dict(period=month, sell=5.1) for month in MONTHS)
    )
    assert rows(
        regression.season_versus_rate(moves_df, constant_fx_df).drop(
            "port_id", "months"
        )
    ) == [
        ("constant", None, None, None, None),
        ("seasonal", 1.0, 0.0, 1.0, None),
    ]


def test_study_distinguishes_seasonal_from_fx_driven_commodities(spark):
    rng = random.Random(7)
    fx_rates = {month: round(rng.uniform(4, 6), 4) for month in MONTHS}
    port_rows = series(
        "Soja", lambda month: 100 * seasonal_factor(month) * rng.uniform(0.9, 1.1)
    )
    port_rows += series(
        "Aço", lambda month: 100 * fx_rates[month] ** 2 * rng.uniform(0.99, 1.01)
    )
    silver_tables = silver(
        spark,
        port=port_rows,
        fx=[dict(period=month, sell=sell) for month, sell in fx_rates.items()],
    )
    findings = {
        (row.subject, row.statistic): row
        for row in study.season_outweighs_rate(
            silver_tables, crosswalk(spark)
        ).collect()
    }
    soy = findings["Soja em Grãos", "variance_from_season"]
    steel = findings[study.OTHER_CARGO, "rate_elasticity"]
    assert soy.hypothesis_holds and soy.p_value < 1e-6
    assert (
        not steel.hypothesis_holds
        and steel.p_value < 1e-6
        and steel.value == pytest.approx(2, abs=0.05)
    )
    assert findings["Soja em Grãos", "harvest_correlation"][3:6] == (0, None, None)


def test_study_p_values_match_closed_forms(spark):
    tonnes = [10, 30, 20, 50, 45]
    fob_usd = [5, 9, 8, 20, 21]
    silver_tables = silver(
        spark,
        port=[
            dict(period=month, tonnes=float(volume))
            for month, volume in zip(MONTHS, tonnes)
        ],
        trade=[
            dict(period=month, fob_usd=float(usd))
            for month, usd in zip(MONTHS, fob_usd)
        ],
    )
    findings = {
        row.statistic: row[3:6]
        for row in study.ports_track_customs(silver_tables).collect()
    }
    r = np.corrcoef(np.diff(np.log(tonnes)), np.diff(np.log(fob_usd)))[0, 1]
    # With four pairs, r is uniform under the null hypothesis. For the sign test, P(at least 3 of 4 agree) = 5/16.
    assert findings["change_correlation"] == pytest.approx((4, r, 1 - r))
    assert findings["same_direction_share"] == pytest.approx((4, 0.75, 5 / 16))


def test_study_on_full_history_covers_both_hypotheses(spark, folder):
    findings = queries.hypothesis_study(spark, folder).toPandas()
    assert set(findings.hypothesis) == {"season_outweighs_rate", "ports_track_customs"}
    assert not findings.duplicated(["hypothesis", "subject", "statistic"]).any()
    assert (
        findings.p_value.dropna().between(0, 1).all()
        and findings.hypothesis_holds.notna().all()
    )


def test_clusters_are_compact_converged_and_deterministic(spark, folder):
    exports = run_sql(
        folder,
        f"""
        SELECT *, year(period) AS year, product_code[:2] AS chapter
        FROM ({load_statement("valued_products")}) WHERE flow = 'export'
        """,
    ).to_pandas()
    usd_by_chapter = exports.pivot_table(
        "fob_usd", ["country", "year"], "chapter", "sum", fill_value=0
    )
    points = np.sqrt(usd_by_chapter.div(usd_by_chapter.sum(axis=1), axis=0)).to_numpy()
    clustered_df = queries.partner_basket_clusters(spark, folder)
    result = (
        clustered_df.toPandas().set_index(["country", "year"]).loc[usd_by_chapter.index]
    )

    assert clustered_df.count() == len(points) and set(result.cluster) == set(range(6))
    centroids = np.array(
        [points[result.cluster == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.total_usd, usd_by_chapter.sum(axis=1))
    np.testing.assert_allclose(
        result.distance, distances[range(len(points)), result.cluster], atol=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.95 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    rerun_df = baskets.cluster_baskets(
        InputDatasets(spark, folder).table("trade_rows").repartition(5)
    )
    assert rows(rerun_df, "country", "year", "cluster") == rows(
        clustered_df, "country", "year", "cluster"
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 7])
def test_few_distinct_baskets_fill_as_many_clusters_as_possible(spark, distinct):
    trade_rows = [
        dict(country=f"{basket_id}/{replica}", concm=f"0{basket_id}000000")
        for basket_id in range(distinct)
        for replica in range(2 if basket_id else 60)
    ]
    result = rows(
        baskets.cluster_baskets(table(spark, "trade_rows", *trade_rows)),
        "country",
        "cluster",
    )
    assert {cluster for _, cluster in result} == set(range(min(distinct, 6)))
    assert len({(country[0], cluster) for country, cluster in result}) == distinct


def test_chapters_are_predicted_for_unseen_descriptions(spark, folder):
    result = queries.chapter_from_description(spark, folder)
    expected = run_sql(
        folder,
        r"""
        SELECT ncm, coalesce(bool_or(early AND chapter IS NOT NULL), false),
               first(chapter ORDER BY chapter IS NULL, n DESC, chapter), sum(if(chapter IS NULL, n, 0))::BIGINT
        FROM (
            SELECT ncm, nullif(regexp_extract(coalesce(concm, co_ncm), '^([0-9]{2})[0-9]{6}$', 1), '') AS chapter,
                   count(*) AS n, bool_or(year(period) < 2024) AS early
            FROM trade_rows WHERE regexp_matches(ncm, '\pL') GROUP BY ALL
        )
        GROUP BY ncm ORDER BY ncm
        """,
    )
    actual = rows(result)
    assert [row[:4] for row in actual] == list(zip(*expected.to_pydict().values()))
    assert all(predicted is not None for *_, predicted in actual)
    for seen_filter, min_accuracy in ((False, 0.8), (True, 0.85)):
        is_correct = [
            label == predicted
            for _, seen, label, _, predicted in actual
            if label and seen == seen_filter
        ]
        assert np.mean(is_correct) >= min_accuracy


def test_rows_after_cutoff_are_excluded_from_training(spark):
    train_month = MONTHS[0]
    trade_df = table(
        spark,
        "trade_rows",
        dict(period=train_month, ncm="Soja em grãos", concm="12010000"),
        dict(period=train_month, ncm="Café em grãos", co_ncm="09010000"),
        dict(period=train_month, ncm="Chá verde", concm="09020000"),
        dict(ncm="SOJA, triturada", concm=""),
        dict(ncm="Aço", concm="72010000"),
        dict(ncm="12010000"),
    )
    result = chapters.classify_descriptions(trade_df, date(2024, 1, 1)).where(
        "NOT seen"
    )
    assert rows(result) == [
        ("Aço", False, "72", 0, "09"),
        ("SOJA, triturada", False, None, 1, "12"),
    ]


def test_constant_fx_rate_explains_no_variance_regardless_of_quote_count(spark):
    quotes = [
        dict(period=month, sell=5.1)
        for i, month in enumerate(MONTHS)
        for _ in range(19 + i % 5)
    ]
    moves_df = table(
        spark,
        "port_moves",
        *series("Soja", lambda month: seasonal_factor(month) + month.year % 3),
    )
    (fit,) = regression.season_versus_rate(
        moves_df, table(spark, "fx_quotes", *quotes)
    ).collect()
    assert (fit.fx_elasticity, fit.r2_fx, fit.r2_both) == (None, 0.0, fit.r2_season)
