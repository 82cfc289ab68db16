"""Tests for the record store, fact table audits and point-in-time metrics. Malformed bodies are synthetic."""

import json
from datetime import date, datetime, timedelta

from tests.helpers import (
    APR,
    FEB,
    JAN,
    LATE,
    LATER,
    MAR,
    MAY,
    crosswalk,
    get_data_file_mtimes,
    doc,
    documents,
    expect_crash_at,
    make_df,
    make_fx_page,
    landed,
    record,
    rows,
    silver,
    make_soy_report,
    make_state_row,
    make_trade_page,
    values,
)
from tradelake.plans.audit import audit_facts, compare_by_month, repair_facts
from tradelake.plans.corrections import seed_lake, seed_silver
from tradelake.plans.records import RecordStore
from tradelake.plans.vintages import compute_metrics_as_of
from tradelake.silver.feeds import CROP, TRADE
from tradelake.sources.lake import JobRun
from tradelake.sources.tables import ParquetTable


def test_stored_record_preserves_raw_json_and_position(spark, lake):
    raw_item = '{"Unnamed: 0" : "MT", "Unnamed: 8": NaN, "área": [1.50, "NaN"]}'
    invalid_item = json.dumps(make_state_row("GO", "x"))
    body = f'{{"sheets": {{"Milho": [1, {invalid_item}], "Capa": [{raw_item}], "Soja": [{{}}, {raw_item}]}}}}'
    store = RecordStore(lake, CROP)
    store.land(documents(spark, doc(1, body)))
    assert rows(
        store.read(), "row_no", "part", "item_no", "record_json", "error_field"
    ) == [
        (1, "Soja", 2, raw_item.replace("NaN", "null", 1), None),
        (2, "Milho", 2, invalid_item, "producao_mil_t"),
    ]


def test_later_loads_update_published_status_without_rewriting_records(spark, lake):
    store = RecordStore(lake, TRADE)
    pages = [
        doc(1, make_trade_page(19, bad=1)),
        doc(2, make_trade_page(1), fetched_at=LATE),
    ]

    def land_and_get_published_ids(*new_docs):
        mtimes_before = get_data_file_mtimes(lake.root)
        store.land(documents(spark, *new_docs))
        assert get_data_file_mtimes(lake.root).items() >= mtimes_before.items()
        return values(store.read().filter("published"), "doc_id")

    with expect_crash_at(
        ParquetTable, "extend", lambda table, _: "record_counts" in table.path
    ):
        store.land(documents(spark, pages[0]))
    assert land_and_get_published_ids(pages[0]) == [1] * 19
    assert land_and_get_published_ids(*pages, doc(3, {}, fetched_at=LATER)) == [2]
    assert (
        land_and_get_published_ids(doc(4, '{"export": ', fetched_at=LATE)) == [1] * 19
    )
    assert rows(store.verdicts(), "batch_id", "verdict") == [
        (1, "passed"),
        (2, "unreadable"),
        (3, "empty"),
    ]
    mtimes = get_data_file_mtimes(lake.root)
    store.land(documents(spark, *pages))
    assert get_data_file_mtimes(lake.root) == mtimes and store.read().count() == 21


def test_rows_are_compared_as_null_safe_multisets(spark):
    schema = "period date, a string, b string, amount double"
    original = ("x", None, 1.0)
    swapped = (None, "x", 1.0)
    stored = [
        (JAN, *original),
        (JAN, *swapped),
        (FEB, *original),
        (MAR, *original),
        (APR, *original),
        (MAY, "", "", 0.0),
    ]
    expected = [
        (JAN, *swapped),
        (JAN, *original),
        *[(FEB, *original)] * 3,
        (MAR, *swapped),
        (MAY, "", "", -0.0),
    ]
    assert rows(
        compare_by_month(
            make_df(spark, schema, *stored), make_df(spark, schema, *expected)
        )
    ) == [
        (JAN, 2, 2, 0, 0, "current"),
        (FEB, 1, 3, 2, 0, "stale"),
        (MAR, 1, 1, 1, 1, "stale"),
        (APR, 1, 0, 0, 1, "orphaned"),
        (MAY, 1, 1, 0, 0, "current"),
    ]


def test_audit_is_read_only_and_repair_rewrites_only_flagged_partitions(spark, lake):
    months = [dict(period=JAN), dict(period=FEB)]
    seed_lake(silver(spark, *[months] * 4), crosswalk(spark), lake, JobRun())
    march = [dict(period=MAR)]
    seed_silver(silver(spark, march, march, [*march, dict(fob_usd=2.0)], []), lake)
    lake.silver("crop").replace_partitions(lake.silver("crop").read().limit(0), [FEB])
    mtimes = get_data_file_mtimes(lake.root)
    findings_df = audit_facts(lake)
    assert rows(
        findings_df.filter("status != 'current'"), "fact", "period", "status"
    ) == [
        ("origin", FEB, "orphaned"),
        ("port", MAR, "unbuilt"),
        ("trade", JAN, "stale"),
        ("trade", MAR, "unbuilt"),
    ]
    assert get_data_file_mtimes(lake.root) == mtimes
    repair_facts(lake, findings_df)
    assert values(audit_facts(lake), "status") == ["current"] * 7
    assert len(mtimes.items() - get_data_file_mtimes(lake.root).items()) == 2


def test_as_of_metrics_use_only_documents_fetched_strictly_before_cutoff(spark):
    february, march, april, may = (
        datetime(2025, month, 15, 12) for month in range(2, 6)
    )
    before_cutoff = february - timedelta(microseconds=1)
    both_flows = make_trade_page(3) | {"import": {"data": [record()]}}
    raw_docs = landed(
        spark,
        port=[
            make_soy_report(1, "100", fetched_at=before_cutoff),
            make_soy_report(2, "7", port_id=2, fetched_at=february),
            make_soy_report(3, "1", "999", fetched_at=march),
            *(
                make_soy_report(doc_id, f"{doc_id}0", fetched_at=april)
                for doc_id in (5, 4)
            ),
            make_soy_report(6, period=FEB, fetched_at=march),
        ],
        fx=[
            doc(1, make_fx_page(1), fetched_at=before_cutoff),
            doc(2, make_fx_page(1, sell=6.0), fetched_at=march),
        ],
        trade=[
            doc(1, both_flows, fetched_at=before_cutoff),
            doc(2, None, fetched_at=may),
        ],
        crop=[
            doc(
                1,
                {
                    "sheets": {
                        "Soja": [make_state_row("MT", 3), make_state_row("GO", 1)]
                    }
                },
                fetched_at=february,
            )
        ],
    )
    assert rows(compute_metrics_as_of(raw_docs, crosswalk(spark))) == [
        (date(2025, 2, 15), JAN, 1, 100.0, 5.0, 20.0, 100.0, None),
        (date(2025, 3, 15), JAN, 2, 107.0, 5.0, 20.0, 100.0, 107.0),
        (date(2025, 4, 15), JAN, 2, 107.0, 6.0, 20.0, 120.0, 107.0),
        (date(2025, 5, 15), JAN, 2, 57.0, 6.0, 20.0, 120.0, 57.0),
        (date(2025, 6, 15), JAN, 2, 57.0, 6.0, 20.0, 120.0, 57.0),
    ]
    assert rows(compute_metrics_as_of(landed(spark), crosswalk(spark))) == []
