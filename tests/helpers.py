"""Builders for small synthetic test inputs, and helpers for comparing results."""

import json
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tradelake import schemas
from tradelake.execution import create_small_df
from tradelake.sources.inputs import RawDocuments, SilverTables

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))
EARLY, LATE, LATER = (datetime(2025, 6, day, 12) for day in (1, 2, 3))
OUT, IN = "Exportação", "Importação"

DEFAULTS = {
    "trade_rows": dict(
        period=JAN,
        flow="export",
        country="Chile",
        fob_usd=1.0,
        weight_kg=1.0,
        loaded_at=EARLY,
    ),
    "port_moves": dict(
        period=JAN,
        port_id=1,
        commodity="Soja",
        direction=OUT,
        tonnes=1.0,
        loaded_at=EARLY,
    ),
    "fx_quotes": dict(period=JAN, quote_date=JAN, buy=5.0, sell=5.0),
    "crop_output": dict(
        period=JAN, crop="Soja em Grãos", state="MT", production_kt=1.0
    ),
    "binary_files": dict(modified_at=EARLY),
    "listing_pages": dict(url="https://site.example/lists/page", fetched_at=EARLY),
}
TITLE = "Movimento Geral no Porto de Testes"
HEADER = ["GRUPO", "CARGA", "TOTAL", "TOTAL"]


def table(spark, name, *rows):
    """Build an input table from rows that override its default column values."""
    return create_small_df(
        spark, [DEFAULTS.get(name, {}) | row for row in rows], schemas.INPUTS[name]
    )


def make_df(spark, schema, *rows):
    column_names = spark.createDataFrame([], schema).columns
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def silver(spark, port=({},), fx=({},), trade=({},), crop=({},)):
    rows_by_table = {
        "port_moves": port,
        "fx_quotes": fx,
        "trade_rows": trade,
        "crop_output": crop,
    }
    return SilverTables(
        *(table(spark, name, *rows) for name, rows in rows_by_table.items())
    )


def crosswalk(spark, *entries):
    return make_df(spark, schemas.CROSSWALK, *(entries or [("Soja", "Soja em Grãos")]))


def doc(doc_id, body, period=JAN, fetched_at=EARLY):
    """Build a raw response row. A body that is neither a string nor None is serialized as JSON."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, indent=1, ensure_ascii=False)
    )
    return dict(
        doc_id=doc_id,
        period=period,
        fetched_at=fetched_at,
        file_name=f"doc{doc_id}.json",
        body=text,
    )


def documents(spark, *rows):
    return create_small_df(spark, rows, schemas.DOCUMENTS)


def record(**overrides):
    return {
        "country": "Chile",
        "metricFOB": "10",
        "metricKG": 2,
        "coNcm": "12019000",
    } | overrides


def make_trade_page(good, bad=0):
    return {
        "export": {
            "data": {"list": [record()] * good + [record(metricFOB="n/d")] * bad}
        }
    }


def make_quote(**overrides):
    return {
        "dataHoraCotacao": "2025-01-02 13:07:15.330",
        "cotacaoCompra": 5.0,
        "cotacaoVenda": 5.0,
    } | overrides


def make_fx_page(good, bad=0, sell=5.0):
    return {
        "value": [make_quote(cotacaoVenda=sell)] * good
        + [make_quote(cotacaoVenda="n/d")] * bad
    }


def make_state_row(state, production):
    return {"Unnamed: 0": state, "Unnamed: 8": production}


def report(doc_id, rows, port_id=1, period=JAN, fetched_at=EARLY):
    """Build a single-page port report whose table has the standard header followed by `rows`."""
    metadata = dict(
        doc_id=doc_id,
        port_id=port_id,
        period=period,
        fetched_at=fetched_at,
        file_name=f"doc{doc_id}.pdf",
    )
    table_key = dict(doc_id=doc_id, page_no=1, table_no=1)
    grid = [
        table_key | dict(row_no=row_no, cells=cells)
        for row_no, cells in enumerate([HEADER, *rows])
    ]
    return metadata | dict(page_texts=[TITLE]), grid


def make_soy_report(doc_id, tonnes="100", declared_total=None, **where):
    return report(
        doc_id,
        [
            [None, "Soja", "-", tonnes],
            ["TOTAL GERAL", None, "0", declared_total or tonnes],
        ],
        **where,
    )


def landed(spark, port=(), fx=(), trade=(), crop=()):
    responses = {
        source: documents(spark, *rows)
        for source, rows in dict(fx=fx, trade=trade, crop=crop).items()
    }
    reports = table(spark, "port_reports", *(metadata for metadata, _ in port))
    return RawDocuments(
        {"port": reports} | responses,
        table(spark, "port_grid", *(row for _, grid in port for row in grid)),
    )


def rows(result, *columns):
    """Collect a DataFrame as a sorted list of tuples."""
    collected = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(result, column):
    return [value for (value,) in rows(result, column)]


def get_data_file_mtimes(path):
    """Return the modification time of each Parquet file visible to readers under `path`."""
    files = (
        file
        for file in Path(path).rglob("*.parquet")
        if file.is_file() and "_journal" not in file.parts
    )
    return {file: file.stat().st_mtime_ns for file in files}


@contextmanager
def expect_crash_at(owner, name, when=lambda *args: True):
    """Inject a failure into calls to `name` whose arguments satisfy `when`, and assert that the block raises it."""
    original = getattr(owner, name)

    def failing_wrapper(*args, **kwargs):
        if when(*args):
            raise ConnectionError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, name, failing_wrapper)
        yield


def run_sql(input_dir, statement):
    """Run a DuckDB statement against the tables in `input_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-7,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"


def _sort_table(result):
    columns = {
        name: (
            pc.binary_join(column, "\x1f") if pa.types.is_list(column.type) else column
        )
        for name, column in zip(result.column_names, result.columns)
    }
    float_columns = [
        column for column in columns.values() if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        column for column in columns.values() if not pa.types.is_floating(column.type)
    ]
    sort_keys += [pc.round(column, 6) for column in float_columns] + float_columns
    names = [str(position) for position in range(len(sort_keys))]
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys, names), [(name, "ascending") for name in names]
        )
    )
