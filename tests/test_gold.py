import unicodedata
from collections import Counter
from datetime import date, datetime
from itertools import combinations

import pytest

from tests.brute_force import edit_distance, groups_of
from tests.helpers import (
    FEB,
    IN,
    JAN,
    MAR,
    OUT,
    crosswalk,
    rows,
    run_sql,
    silver,
    table,
    values,
)
from tradelake.gold import catalog, facts, queries, views
from tradelake.gold.calendar import calendar
from tradelake.gold.crosswalk import (
    cluster_labels,
    find_orphaned_crops,
    suggest_mappings,
    unmapped,
)
from tradelake.gold.star import TradeStarSchema
from tradelake.gold.store import store_facts
from tradelake.plain_sql import load_statement


def folded(label):
    chars = (
        char
        for char in unicodedata.normalize("NFD", label)
        if not unicodedata.combining(char)
    )
    return " ".join("".join(chars).lower().split())


def make_port_moves(spark, labels):
    return table(spark, "port_moves", *(dict(commodity=label) for label in labels))


def test_brl_amount_uses_unrounded_fx_rate(spark):
    silver_tables = silver(
        spark,
        fx=[dict(sell=5.0001), dict(sell=5.0002), dict(sell=5.0002, quote_date=MAR)],
        trade=[dict(fob_usd=1e6, concm="", co_ncm="1"), dict(period=FEB)],
    )
    actual = rows(
        facts.build_trade_fact(silver_tables),
        "period",
        "product_code",
        "fx_sell",
        "fob_brl",
    )
    assert actual == [(JAN, "", 5.0002, 5000166.67)]


@pytest.mark.parametrize("missing", ["port", "fx", "trade"])
def test_month_missing_required_source_has_no_facts(spark, missing):
    silver_tables = silver(spark, **{missing: [dict(period=FEB)]})
    assert all(
        fact_df.isEmpty()
        for fact_df in facts.build_all_facts(silver_tables, crosswalk(spark)).values()
    )
    assert values(facts.check_source_readiness(silver_tables), "status") == [
        "aborted",
        "aborted",
    ]


def test_origin_fact_allocates_only_exports_to_states(spark):
    silver_tables = silver(
        spark,
        port=[
            dict(tonnes=100.0),
            dict(direction=IN),
            dict(commodity="soja"),
            dict(commodity="Milho"),
        ],
        crop=[
            dict(state="GO"),
            dict(state="MT"),
            dict(state="MT"),
            dict(crop="Milho", production_kt=0.0),
        ],
    )
    crosswalk_df = crosswalk(
        spark,
        ("Soja", "Soja em Grãos"),
        ("Milho", "Milho"),
        ("Milho", "Milho"),
        (None, "Milho"),
    )
    assert rows(
        facts.build_origin_fact(silver_tables, crosswalk_df),
        "commodity",
        "direction",
        "est_tonnes",
    ) == [
        *[("Milho", OUT, 0.0)] * 2,
        *[("Soja", OUT, 33.33)] * 3,
        *[("Soja", IN, None)] * 3,
    ]


def test_countries_tied_after_rounding_share_rank(spark):
    amounts = [("A", 0.1), ("A", 0.2), ("a", 0.3), ("", -1.0)]
    silver_tables = silver(
        spark, trade=[dict(country=country, fob_usd=usd) for country, usd in amounts]
    )
    actual = rows(
        views.COUNTRY_RANK.over(facts.build_trade_fact(silver_tables)),
        "country",
        "country_rank",
    )
    assert actual == [("", 2), ("A", 1), ("a", 1)]


def test_origin_ranking_is_sorted_descending_with_nulls_last(spark, folder):
    estimates = (
        queries.origin_ranking(spark, folder).toArrow()["est_tonnes"].to_pylist()
    )
    assert estimates == sorted(
        estimates, key=lambda tonnes: (tonnes is None, -(tonnes or 0))
    )


def test_calendar_ends_at_latest_load_month(spark):
    def get_calendar_rows(loaded_at):
        trade_df = table(
            spark, "trade_rows", dict(period=date(2019, 1, 1), loaded_at=loaded_at)
        )
        return rows(
            calendar(trade_df), "year_month", "month_abbr", "crop_year", "trade_records"
        )

    assert get_calendar_rows(datetime(2019, 2, 1)) == [
        ("2019-01", "jan", 2018, 1),
        ("2019-02", "fev", 2018, 0),
    ]
    assert get_calendar_rows(datetime(2018, 12, 31, 23)) == []


def test_reregistering_tables_picks_up_new_partitions(spark, lake):
    for month, expected in ((JAN, [JAN]), (FEB, [JAN, FEB])):
        month_rows = [dict(period=month)]
        store_facts(
            silver(spark, month_rows, month_rows, month_rows, []),
            crosswalk(spark),
            lake,
        )
        catalog.register_tables(lake, "monthly")
        assert (
            values(spark.table("monthly.trade_monthly_summary"), "period") == expected
        )
    assert spark.table("monthly.origin_exports").isEmpty()


def test_register_tables_does_not_drop_managed_table(spark, lake):
    spark.sql("CREATE DATABASE occupied")
    spark.range(1).write.saveAsTable("occupied.fact_port")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_tables(lake, "occupied")
    assert spark.table("occupied.fact_port").count() == 1


def test_surrogate_keys_are_stable_across_new_and_repeated_loads(spark, lake):
    star_schema = TradeStarSchema(lake)
    star_schema.load(table(spark, "trade_rows", {}, dict(concm="")), 1)
    initial_keys = set(rows(star_schema.usage(), "dimension", "member", "member_key"))
    for _ in range(2):
        star_schema.load(
            table(spark, "trade_rows", {}, dict(country="Peru", ncm="x")), 2
        )
    assert (
        set(rows(star_schema.usage(), "dimension", "member", "member_key"))
        > initial_keys
    )
    assert rows(
        star_schema.usage(), "dimension", "member", "first_load", "fact_rows"
    ) == [
        ("country", "Chile", 1, 3),
        ("country", "Peru", 2, 1),
        ("product", None, 1, 2),
        ("product", "", 1, 1),
        ("product", "x", 2, 1),
    ]


def test_finds_unmapped_commodities_and_orphaned_crops(spark):
    crosswalk_df = crosswalk(
        spark,
        ("Soja", "Soja em Grãos"),
        ("Cevada", None),
        (None, "Sorgo"),
        ("Trigo", "Trigo"),
        ("Trigo", "Trigo"),
    )
    actual = values(
        unmapped(
            make_port_moves(spark, ["Soja", "Soja ", "Cevada", "Sal"]), crosswalk_df
        ),
        "commodity",
    )
    assert actual == ["Cevada", "Soja "]
    survey_df = table(spark, "crop_output", dict(production_kt=0.0))
    assert rows(find_orphaned_crops(crosswalk_df, survey_df)) == [
        (JAN, "Sorgo", 0),
        (JAN, "Trigo", 1),
    ]


def test_suggestions_break_ties_by_label_and_crop(spark):
    crosswalk_df = crosswalk(
        spark,
        ("Ração", "Soja"),
        ("Ração", "Milho"),
        ("Rações", "Trigo"),
        ("Racao", None),
    )
    assert rows(
        suggest_mappings(make_port_moves(spark, ["Racao", "RAÇÕE", "Rx"]), crosswalk_df)
    ) == [
        ("RAÇÕE", "Rações", "Trigo", 1),
        ("Racao", "Ração", "Milho", 0),
    ]


def test_suggestions_match_brute_force(spark, folder):
    mappings = run_sql(
        folder, "FROM crosswalk WHERE commodity || crop IS NOT NULL"
    ).to_pylist()
    expected = []
    for label in run_sql(folder, load_statement("unmapped_commodities"))[
        "commodity"
    ].to_pylist():
        distance, *best_match = min(
            (
                edit_distance(folded(label), folded(mapping["commodity"])),
                *mapping.values(),
            )
            for mapping in mappings
        )
        expected += [(label, *best_match, distance)] * (distance <= 2)
    assert rows(queries.crosswalk_suggestions(spark, folder)) == sorted(expected)


def test_short_labels_cluster_only_on_exact_normalized_match(spark):
    labels = ["Sal", "SAL ", "Sol", "Milhos", "Milho", "Filhos", "Filhas", "Filhas", ""]
    assert rows(
        cluster_labels(make_port_moves(spark, labels)),
        "commodity",
        "canonical",
        "group_size",
    ) == [
        ("", "", 1),
        ("Filhas", "Filhas", 3),
        ("Filhos", "Filhas", 3),
        ("Milho", "Milho", 1),
        ("Milhos", "Filhas", 3),
        ("SAL ", "SAL ", 2),
        ("Sal", "SAL ", 2),
        ("Sol", "Sol", 1),
    ]


def test_label_clusters_match_brute_force(spark, folder):
    counts = Counter(
        run_sql(folder, "SELECT commodity FROM port_moves")["commodity"].to_pylist()
    )

    def is_fuzzy_match(a, b):
        return a == b or (
            min(len(a), len(b)) >= 6
            and abs(len(a) - len(b)) <= 1
            and edit_distance(a, b) == 1
        )

    clusters = groups_of(
        counts,
        [
            pair
            for pair in combinations(counts, 2)
            if is_fuzzy_match(*map(folded, pair))
        ],
    )
    expected = [
        (
            label,
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
            counts[label],
        )
        for cluster in clusters
        for label in cluster
    ]
    assert rows(queries.commodity_label_groups(spark, folder)) == sorted(expected)
