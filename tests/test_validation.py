"""Tests for row validation, circuit breakers and quarantine. All malformed bodies and cells are synthetic."""

import json
from datetime import date

import pytest

from tests.helpers import (
    EARLY,
    FEB,
    HEADER,
    IN,
    JAN,
    LATE,
    LATER,
    OUT,
    TITLE,
    get_data_file_mtimes,
    doc,
    documents,
    make_fx_page,
    landed,
    make_quote,
    record,
    report,
    rows,
    make_soy_report,
    make_state_row,
    make_trade_page,
    values,
)
from tradelake.silver import changes, crop, fx, port, quarantine, refetch, trade
from tradelake.silver.breakers import BreakerThresholds, validate_source
from tradelake.silver.feeds import CROP, FX, PORT, TRADE
from tradelake.silver.lines import attempts
from tradelake.sources.inputs import union_with_tag
from tradelake.sources.lake import JobRun


def record_without(key, **overrides):
    return {name: value for name, value in record(**overrides).items() if name != key}


def check_trade_records(spark, *records):
    return trade.check(documents(spark, doc(1, {"export": {"data": list(records)}})))


def test_customs_metrics_are_parsed_by_json_type(spark):
    metrics = [
        "1234.56",
        1234.56,
        None,
        " - ",
        "None",
        "1.234,5\xa0",
        10**25,
        True,
        [1],
        {},
        "NaN",
        "1e999",
    ]
    checked_df = check_trade_records(
        spark,
        *(record(metricFOB=metric) for metric in metrics),
        record_without("metricFOB", metricfob=1),
    )
    assert [usd for _, usd in rows(checked_df, "row_no", "fob_usd")] == [
        123456,
        1234.56,
        0,
        0,
        0,
        1234.5,
        1e25,
        *[None] * 6,
    ]


def test_first_invalid_field_is_reported_with_raw_value(spark):
    records = [
        record(country=76, metricFOB="x"),
        record(metricKG=" n/d ", coNcm=1),
        record(co_ncm=True, ncm={"a": [None]}),
        record(coNcm=12.0),
        {},
        record(country="", coNcm=None, extra={"country": 1}),
    ]
    checked_df = check_trade_records(spark, *records)
    assert rows(checked_df, "row_no", "fault.field", "fault.raw_value") == [
        (1, "country", "76"),
        (2, "metricKG", " n/d "),
        (3, "ncm", '{"a":[null]}'),
        (4, "coNcm", "12.0"),
        (5, "country", None),
        (6, None, None),
    ]
    assert [
        json.loads(raw)
        for _, raw in rows(quarantine.rejects(checked_df), "row_no", "raw_json")
    ] == records[:5]


def test_records_are_numbered_exports_first_and_non_objects_are_skipped(spark):
    page = {
        "import": {"data": [record(), "{}"]},
        "export": {"data": {"list": [None, [], record(), 0, record()]}},
    }
    checked_df = trade.check(
        documents(
            spark,
            doc(1, page),
            doc(2, "<html>"),
            doc(3, {"export": {"data": {"list": 1}}}),
        )
    )
    assert rows(attempts(checked_df), "doc_id", "row_no", "flow") == [
        (1, 1, "export"),
        (1, 2, "export"),
        (1, 3, "import"),
    ]


def test_only_absent_null_or_empty_product_codes_count_as_missing(spark):
    records = [
        record_without("coNcm", ncm="1"),
        record(coNcm="", co_ncm=None),
        record(coNcm=" "),
        record(coNcm=0),
    ]
    assert rows(
        trade.count_missing_product_codes(check_trade_records(spark, *records))
    ) == [(JAN, EARLY, "export", 4, 2, 0.5)]


def test_fx_quote_dates_and_rates_are_validated(spark):
    quotes = [
        make_quote(dataHoraCotacao="2024-02-29", cotacaoCompra=" 5.1 "),
        *(
            make_quote(dataHoraCotacao=day)
            for day in ("2025-02-29 10:00", "2025-1-2", "2025-01-02T10:00", 2025)
        ),
        None,
        make_quote(cotacaoCompra="5,1", cotacaoVenda=None),
        make_quote(cotacaoVenda=None),
    ]
    checked_df = fx.check(documents(spark, doc(1, {"value": quotes})))
    error_fields = [field for _, field in rows(checked_df, "row_no", "error_field")]
    assert error_fields == [
        None,
        *["dataHoraCotacao"] * 5,
        "cotacaoCompra",
        "cotacaoVenda",
    ]
    assert rows(checked_df.filter("fault IS NULL"), "period", "quote_date", "buy") == [
        (JAN, date(2024, 2, 29), 5.1)
    ]


def test_sheets_are_selected_by_alias_then_document_order(spark):
    sheet_names = [
        "Milho",
        "Milho Total",
        "Trigo 2026",
        "Trigo 2025",
        "Soja 2026",
        "feijão 2030",
        "FEIJÃO\xa0 2024",
        "arroz",
    ]
    survey = doc(1, {"sheets": dict.fromkeys(sheet_names)}, period=date(2026, 5, 1))
    assert rows(
        crop.select_crop_sheets(documents(spark, survey, doc(2, {"sheets": []}))),
        "crop",
        "sheet",
        "by_alias",
    ) == [
        ("Feijão", "feijão 2030", False),
        ("Milho", "Milho Total", True),
        ("Trigo", "Trigo 2025", True),
    ]


def test_state_rows_are_numbered_in_crop_order(spark):
    sheets = {
        "Arroz": [make_state_row("RS", "#REF!"), {"Unnamed: 0": "SC"}],
        "Milho": make_state_row("MT", 1),
        "Soja": [
            make_state_row("NORTE", 9),
            "MT",
            make_state_row(" mt\n", "1.200,5"),
            make_state_row("PR", float("nan")),
            make_state_row(5, 5),
        ],
    }
    checked_df = crop.check(documents(spark, doc(1, {"sheets": sheets}), doc(2, None)))
    assert rows(attempts(checked_df), "row_no", "crop", "state", "production_kt") == [
        (1, "Soja em Grãos", "MT", 1200.5),
        (2, "Soja em Grãos", "PR", 0.0),
        (3, "Arroz", "RS", None),
        (4, "Arroz", "SC", 0.0),
    ]
    assert rows(crop.crops_without_sheet(checked_df)) == [
        (1, JAN, "Feijão"),
        (1, JAN, "Trigo"),
    ]


def test_locates_first_complete_port_table_on_monthly_page(spark):
    report_doc, _ = report(1, [])
    report_doc["page_texts"] = [
        None,
        f"{TITLE} acumulado",
        TITLE.replace(" ", "\n\xa0"),
    ]
    total_row = [" total geral "]
    wide_header = ["", "", "total", None, " TOTAL", "TOTAL"]
    tables = {
        (1, 1): [HEADER, total_row],
        (2, 1): [HEADER, total_row],
        (3, 1): [HEADER, ["TOTAL\nGERAL"], [None, None, "TOTAL GERAL"]],
        (3, 2): [None, ["TOTAL"], wide_header, HEADER, total_row],
        (3, 3): [HEADER, total_row],
        (4, 1): [HEADER, total_row],
    }
    grid = [
        dict(doc_id=1, page_no=page_no, table_no=table_no, row_no=row_no, cells=cells)
        for (page_no, table_no), table in tables.items()
        for row_no, cells in enumerate(table)
    ]
    inputs = landed(spark, port=[(report_doc, grid), report(2, [])])
    located_df = port.locate_movement_tables(inputs.documents["port"], inputs.port_grid)
    actual = rows(
        located_df, "doc_id", "page_no", "table_no", "import_col", "export_col"
    )
    assert actual == [(1, 3, 2, 2, 4), (2, *[None] * 4)]


def test_port_rows_are_parsed_and_reconciled_with_declared_total(spark):
    table_rows = [
        ["GRANEL SÓLIDO", None, "200", "1.500"],
        [None, "Soja em\nGrãos", " - ", "1.000"],
        [None, "Milho", None, "500"],
        ["Trigo", " ", "200", "\xa0"],
        [None, "outros", "10", "20"],
        [None, "Nota", "1"],
        ["TOTAL GERAL", None, "1", "1"],
        ["Total\nGeral", None, "210", "1.520"],
        ["TOTAL GERAL", None, "-", "9"],
    ]
    result = validate_source(landed(spark, port=[report(1, table_rows)]), PORT)
    assert rows(
        result.published_rows(), "row_no", "commodity", "direction", "tonnes"
    ) == [
        (2, "Soja em Grãos", OUT, 1000.0),
        (3, "Milho", OUT, 500.0),
        (3, "Milho", IN, 0.0),
        (4, "Trigo", IN, 200.0),
    ]
    assert rows(result.batches, "declared_tonnes", "valid_tonnes", "gap_pct") == [
        (1730, 1700, pytest.approx(1.7341, 1e-4))
    ]


def test_volume_breaker_is_two_sided_exact_and_fails_closed(spark):
    cases = {
        ("95", "100"): "passed",
        ("95,19", "100,20"): "passed",
        ("0,315", "0,3"): "passed",
        ("94,99", "100"): "not_covered",
        ("106", "100"): "not_covered",
        ("0", "0"): "not_covered",
        ("10", "-"): "not_covered",
        ("1e308", "100"): "not_covered",
        ("abc", "100"): "too_many_rejects",
    }
    reports = [make_soy_report(doc_id, *case) for doc_id, case in enumerate(cases)]
    verdicts = rows(
        validate_source(landed(spark, port=[*reports, report(99, [])]), PORT).batches,
        "batch_id",
        "verdict",
    )
    assert verdicts == [*enumerate(cases.values()), (99, "unreadable")]


def test_latest_passing_batch_is_published(spark):
    responses = [
        doc(9, make_fx_page(1), JAN, EARLY),
        doc(1, make_fx_page(1), JAN, LATE),
        doc(2, make_fx_page(19, bad=1), JAN, LATE),
        doc(3, make_fx_page(18, bad=1), JAN, LATER),
        doc(4, make_fx_page(0), JAN, LATER),
        doc(5, '{"value": [', FEB),
    ]
    inputs = landed(spark, fx=responses)
    assert rows(
        validate_source(inputs, FX).verdicts(), "batch_id", "verdict", "published"
    ) == [
        (1, "passed", False),
        (2, "passed", True),
        (3, "too_many_rejects", False),
        (4, "empty", False),
        (5, "unreadable", False),
        (9, "passed", False),
    ]
    assert values(
        validate_source(inputs, FX, BreakerThresholds(max_reject_pct=10)).in_force(),
        "batch_id",
    ) == [3]


def test_customs_fetch_is_validated_as_single_batch(spark):
    pages = [
        doc(1, make_trade_page(0, bad=1)),
        doc(2, make_trade_page(19)),
        doc(3, make_trade_page(5), JAN, LATE),
        doc(4, None, JAN, LATE),
    ]
    result = validate_source(landed(spark, trade=pages), TRADE)
    assert rows(result.batches, "batch_id", "attempts", "verdict") == [
        (1, 20, "passed"),
        (3, 5, "unreadable"),
    ]
    assert values(result.published_rows(), "doc_id") == [2] * 19


def test_refetch_plan_lists_months_without_published_batch(spark):
    inputs = landed(
        spark,
        port=[make_soy_report(1), make_soy_report(2, "abc", port_id=2, period=FEB)],
        fx=[
            doc(1, make_fx_page(1)),
            doc(2, None, JAN, LATE),
            doc(3, None, FEB),
            doc(4, make_fx_page(0), FEB, LATE),
        ],
    )
    plan = refetch.plan(
        union_with_tag(
            {feed.name: validate_source(inputs, feed).batches for feed in (PORT, FX)}
        )
    )
    assert rows(
        plan, "source", "port_id", "period", "reason", "editions", "request_to"
    ) == [
        ("fx", None, FEB, "empty", 2, "02-28-2025"),
        ("port", 1, FEB, "never_fetched", 0, "02-28-2025"),
        ("port", 2, FEB, "too_many_rejects", 1, "02-28-2025"),
    ]


def test_quarantine_is_append_only_and_idempotent_per_run(spark, lake):
    quarantine.quarantine(
        CROP.check(landed(spark, crop=[doc(1, {})])), "crop", lake, JobRun()
    )
    assert not get_data_file_mtimes(lake.root)
    checked_df = check_trade_records(spark, record(), record(country=None))
    quarantine.quarantine(checked_df, "trade", lake, JobRun("first"))
    first_run_mtimes = get_data_file_mtimes(lake.root)
    quarantine.quarantine(checked_df, "trade", lake, JobRun("first"))
    assert get_data_file_mtimes(lake.root) == first_run_mtimes
    quarantine.quarantine(checked_df, "trade", lake, JobRun("second"))
    assert get_data_file_mtimes(lake.root).items() > first_run_mtimes.items()
    assert rows(lake.read_quarantine(), "source", "row_no", "run_id") == [
        ("trade", 2, "first"),
        ("trade", 2, "second"),
    ]


def test_quarantine_replay_repairs_only_known_errors(spark, lake):
    records = [
        record_without("country", pais="Peru", coNcm=1019000),
        record_without("metricFOB", vl_fob="1,5", metricfob="9", ncm=123456789),
        record(country=None, pais="Peru"),
        record_without("metricFOB", vl_fob="n/d", metricfob="9"),
        *(record(coNcm=code) for code in (1019000.0, -1, True)),
    ]
    checked_df = check_trade_records(spark, *records)
    for run in (JobRun("first"), JobRun("second")):
        quarantine.quarantine(checked_df, "trade", lake, run)
    mtimes_before = get_data_file_mtimes(lake.path("quarantine"))
    assert rows(
        quarantine.replay_trade_rejects(lake),
        "row_no",
        "country",
        "fob_usd",
        "concm",
        "ncm",
        "run_id",
    ) == [
        (1, "Peru", 10.0, "01019000", None, "second"),
        (2, "Chile", 1.5, "12019000", "123456789", "second"),
    ]
    assert get_data_file_mtimes(lake.path("quarantine")) == mtimes_before


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    pages = [
        doc(1, '{"export": {"data": [{"ncm": "1", "ncm": 1}, {}]}}'),
        doc(2, {"import": {"data": [{"ncm": 2, "NCM": None}]}}, FEB),
    ]
    assert rows(
        changes.detect_schema_drift(trade.records(documents(spark, *pages)))
    ) == [
        (JAN, "ncm", "number", 1, 0.5, True, True),
        (FEB, "NCM", "null", 1, 1.0, False, True),
        (FEB, "ncm", "number", 1, 1.0, True, False),
    ]


def test_revisions_skip_fetches_without_valid_records(spark):
    original = [record(), record(country="Peru", coNcm=None), record(country="Cuba")]
    revised = [
        record(metricKG=2.005),
        record(country="Peru", coNcm=None, metricFOB=11),
        record(country="Fiji"),
    ]
    fetches = zip([original, [record(metricFOB="x")], revised], [EARLY, LATE, LATER])
    pages = [
        doc(doc_id, {"export": {"data": records}}, JAN, fetched_at)
        for doc_id, (records, fetched_at) in enumerate(fetches)
    ]
    assert rows(
        changes.detect_revisions(trade.check(documents(spark, *pages))),
        "fetched_at",
        "country",
        "change",
        "old_usd",
        "new_usd",
    ) == [
        (LATER, "Cuba", "removed", 10.0, None),
        (LATER, "Fiji", "added", None, 10.0),
        (LATER, "Peru", "changed", 10.0, 11.0),
    ]


def test_sheet_encoded_as_json_string_yields_no_rows(spark):
    sheets = {
        "Soja": json.dumps([make_state_row("MT", 1)]),
        "[notes]": None,
        "Milho": [make_state_row("GO", "[2]")],
    }
    checked_df = crop.check(documents(spark, doc(1, {"sheets": sheets})))
    assert rows(checked_df, "state", "fault.raw_value") == [("GO", "[2]")]


def test_validation_uses_last_value_of_duplicate_json_key(spark):
    record_json = (
        '{"country": 1, "country": "Chile", "metricFOB": 12.0, "metricKG": "12"}'
    )
    body = f'{{"export": {{"data": [{record_json}, {record_json}], "data": [{record_json}, "{{}}"]}}}}'
    assert rows(
        trade.check(documents(spark, doc(1, body))), "row_no", "country", "error_field"
    ) == [(1, "Chile", None)]
