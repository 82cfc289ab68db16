"""Tests for lake tables, the shared directory, the bronze layer and legacy layouts."""

import time
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.helpers import (
    EARLY,
    FEB,
    JAN,
    LATE,
    LATER,
    MAR,
    get_data_file_mtimes,
    doc,
    documents,
    make_df,
    make_fx_page,
    rows,
    values,
)
from tradelake import execution
from tradelake.sources import availability, bronze, legacy

SCHEMA = "period date, key int, amount double"


@pytest.fixture
def stored(spark, lake):
    table = lake.table("amounts", SCHEMA)
    table.replace_partitions(
        make_df(
            spark, SCHEMA, (JAN, 1, 1.0), (JAN, 1, 1.0), (JAN, 2, 2.0), (FEB, 3, 3.0)
        )
    )
    return table


def test_missing_table_or_partition_reads_as_empty(lake, stored):
    assert rows(stored.read([MAR])) == []
    missing_table_df = lake.table("nothing", SCHEMA).read()
    assert (
        missing_table_df.isEmpty() and missing_table_df.dtypes == stored.read().dtypes
    )


def test_replace_partitions_does_not_rewrite_other_partitions(spark, stored):
    feb_mtimes = get_data_file_mtimes(f"{stored.path}/period={FEB}")
    stored.replace_partitions(make_df(spark, SCHEMA, (JAN, 9, 9.0)))
    assert rows(stored.read()) == [(JAN, 9, 9.0), (FEB, 3, 3.0)]
    assert get_data_file_mtimes(f"{stored.path}/period={FEB}") == feb_mtimes


def test_replace_partitions_clears_covered_partitions_without_new_rows(spark, stored):
    stored.replace_partitions(make_df(spark, SCHEMA), covering=[JAN, MAR])
    assert rows(stored.read()) == [(FEB, 3, 3.0)]


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, stored):
    feb_mtimes = get_data_file_mtimes(f"{stored.path}/period={FEB}")
    for _ in range(2):
        stored.upsert(
            make_df(spark, SCHEMA, (JAN, 1, 7.0), (MAR, 1, 8.0)), ["period", "key"]
        )
        assert rows(stored.read()) == [
            (JAN, 1, 7.0),
            (JAN, 2, 2.0),
            (FEB, 3, 3.0),
            (MAR, 1, 8.0),
        ]
    assert get_data_file_mtimes(f"{stored.path}/period={FEB}") == feb_mtimes


def test_upsert_can_move_last_key_out_of_partition(spark, stored):
    stored.upsert(make_df(spark, SCHEMA, (MAR, 3, 4.0)), ["key"])
    assert rows(stored.read([FEB, MAR])) == [(MAR, 3, 4.0)]


def test_append_ignores_uncommitted_files_from_killed_job(spark, stored):
    uncommitted_path = (
        f"{stored.path}/_temporary/0/task_202501010000_0001_m_000000/period={MAR}"
    )
    make_df(spark, "key int, amount double", (8, 8.0)).write.parquet(uncommitted_path)
    stored.append(make_df(spark, SCHEMA, (MAR, 9, 9.0)))
    assert rows(stored.read([MAR])) == [(MAR, 9, 9.0)]


def test_append_raises_on_missing_column(spark, stored):
    with pytest.raises(AnalysisException):
        stored.append(make_df(spark, "period date, key int", (JAN, 1)))


def test_intermediate_results_are_staged_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path for path in execution.stage(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(cluster)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(time.sleep(0.2))]
        )
    assert finished


def test_only_newer_usable_response_replaces_bronze_partition(spark, lake):
    def land(*responses):
        bronze.land_responses(documents(spark, *responses), "fx", lake)
        return values(lake.bronze("fx").read(), "doc_id")

    assert land(
        doc(2, make_fx_page(1), JAN, LATE),
        doc(1, make_fx_page(1), JAN, LATE),
        doc(3, {"value": [None]}, FEB),
    ) == [2, 3]
    assert land(
        doc(4, make_fx_page(0), JAN, LATER),
        doc(5, None, JAN, LATER),
        doc(6, make_fx_page(1), JAN, EARLY),
    ) == [2, 3]
    assert land(doc(7, make_fx_page(0, bad=1), JAN, LATER)) == [3, 7]


def test_all_usable_pages_of_customs_fetch_are_written_to_bronze(spark, lake):
    page = {"export": None, "import": {"data": [1]}}
    pages = documents(
        spark, doc(1, page), doc(2, page), doc(3, {"export": {"data": {"list": []}}})
    )
    bronze.land_responses(pages, "trade", lake)
    assert values(lake.bronze("trade").read(), "doc_id") == [1, 2]


def test_each_month_is_read_from_single_layout(spark, tmp_path):
    flat_table = legacy.get_flat_table(spark, str(tmp_path / "flat"), SCHEMA)
    yearly_table = legacy.get_yearly_table(spark, str(tmp_path / "yearly"), SCHEMA)
    flat_table.append(
        make_df(spark, SCHEMA, (JAN, 1, 1.0), (FEB, 1, 2.0), (FEB, 2, 2.0))
    )
    yearly_table.append(make_df(spark, yearly_table.schema, (FEB, 1, 5.0, 2025)))
    status = legacy.get_migration_status(
        yearly_table, flat_table, [JAN, FEB, MAR], "amount"
    )
    assert rows(status) == [
        (JAN, "legacy", 1, 1.0),
        (FEB, "current", 1, 5.0),
        (MAR, "none", 0, None),
    ]


def test_reads_monthly_files_written_by_pandas(spark, tmp_path):
    def write(name, **columns):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pd.DataFrame([columns]).to_parquet(tmp_path / name)

    def read(source):
        return legacy.read_monthly_files(spark, str(tmp_path / source), source)

    write("port/port_2025_jan.parquet", mercadoria="Sal", volume_toneladas=1.0)
    write(
        "port/port_2025_fev.parquet",
        mercadoria="Sal",
        sentido="Importação",
        volume_toneladas=2.0,
    )
    write(
        "port/2025/port_2025_fev.parquet",
        mercadoria="Sal",
        tipo_operacao="Exportação",
        volume_toneladas=3.0,
    )
    write("port/notes.parquet", mercadoria="Sal")
    assert rows(read("port")) == [
        ("current", FEB, "Sal", "Exportação", 3.0),
        ("legacy", JAN, "Sal", "Não Informado", 1.0),
    ]

    write(
        "fx/fx_2025_jan.parquet",
        data_cotacao=pd.Timestamp("2025-01-02"),
        cotacao_compra=5.1,
        cotacao_venda=5.2,
    )
    assert rows(read("fx")) == [("legacy", JAN, date(2025, 1, 2), 5.1, 5.2)]

    write(
        "trade/x_2025_jan.parquet",
        fluxo="export",
        pais="Chile",
        valor_fob_usd=1.0,
        peso_kg=2.0,
        coNcm="01",
        ncm=None,
    )
    joined_df = make_df(spark, "period date", (JAN,)).join(read("trade"), "period")
    assert rows(joined_df) == [
        (JAN, "legacy", "export", "Chile", 1.0, 2.0, "01", None, None)
    ]


def test_vectorized_reader_is_disabled_only_for_files_with_untyped_column(
    spark, tmp_path, capsys
):
    def write_and_scan(name, code):
        pd.DataFrame([{"fluxo": "export", "ncm": code}]).to_parquet(legacy_dir / name)
        imported_df = legacy.read_monthly_files(spark, str(legacy_dir), "trade")
        imported_df.explain()
        plan = capsys.readouterr().out
        return (
            rows(imported_df, "period", "ncm"),
            "Batched: true" in plan,
            "Batched: false" in plan,
        )

    (legacy_dir := tmp_path / "old lake").mkdir()
    assert write_and_scan("x_2025_jan.parquet", "01") == ([(JAN, "01")], True, False)
    assert write_and_scan("balança 100%_2025_fev.parquet", None) == (
        [(JAN, "01"), (FEB, None)],
        True,
        True,
    )


def test_history_start_is_latest_source_start_clamped_to_floor(spark):
    def find_start(**first_periods):
        return rows(
            availability.find_history_start(
                {
                    name: make_df(spark, "period date", (period,))
                    for name, period in first_periods.items()
                }
            )
        )

    old = date(2016, 1, 1)
    floor = date(2019, 1, 1)
    recent = date(2019, 10, 1)
    assert find_start(a=old, b=recent, c=JAN) == [
        ("a", old, recent, False),
        ("b", recent, recent, True),
        ("c", None, recent, False),
    ]
    assert find_start(a=old, b=JAN) == [
        ("a", old, floor, False),
        ("b", None, floor, False),
    ]


@pytest.mark.parametrize("next_write", ["the same upsert", "another month"])
def test_upsert_failure_during_commit_preserves_unmatched_rows(
    spark, stored, monkeypatch, next_write
):
    def truncate_partition_and_fail(table, *_):
        spark.range(0).write.mode("overwrite").parquet(f"{table.path}/period={JAN}")
        raise ConnectionError

    updates_df = make_df(spark, SCHEMA, (JAN, 1, 9.0))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(type(stored), "_replace", truncate_partition_and_fail)
        stored.upsert(updates_df, ["period", "key"])
    assert rows(stored.read([JAN])) == [(JAN, 1, 9.0), (JAN, 2, 2.0)]
    if next_write == "the same upsert":
        stored.upsert(updates_df, ["period", "key"])
    else:
        stored.replace_partitions(make_df(spark, SCHEMA, (FEB, 3, 3.0)))
    assert rows(stored.read()) == [(JAN, 1, 9.0), (JAN, 2, 2.0), (FEB, 3, 3.0)]
