"""Tests that retrying tasks that fail after producing output (e.g. executor loss) neither drops nor duplicates data."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import doc, documents, rows, table, make_trade_page
from tradelake.gold.star import TradeStarSchema
from tradelake.plans.publish import publish
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import TRADE
from tradelake.sources.files import write_json_files
from tradelake.sources.inputs import RawDocuments
from tradelake.sources.lake import JobRun


def fail_first_attempt(df):
    """Return the same rows, with each task failing its first attempt after emitting all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return df.repartition(8).mapInArrow(yield_then_fail, df.schema)


def pages(spark):
    return documents(
        spark, *(doc(doc_id, make_trade_page(19, bad=1)) for doc_id in range(12))
    )


def test_publish_is_retry_safe(spark, lake):
    publish(
        validate_source(
            RawDocuments({"trade": fail_first_attempt(pages(spark))}), TRADE
        ),
        lake,
        JobRun(),
    )
    assert (lake.silver("trade").read().count(), lake.read_quarantine().count()) == (
        12 * 19,
        12,
    )


def test_write_json_files_is_retry_safe(spark, tmp_path):
    assert (
        write_json_files(
            fail_first_attempt(pages(spark)).withColumn("source", F.lit("trade")),
            str(tmp_path),
        )
        == 12
    )
    assert len(list(Path(tmp_path).rglob("*.json"))) == 12


def test_surrogate_key_assignment_is_retry_safe(spark, lake):
    star = TradeStarSchema(lake)
    star.load(
        fail_first_attempt(
            table(spark, "trade_rows", *(dict(concm=str(code)) for code in range(30)))
        ),
        1,
    )
    products = rows(
        star.usage().filter("dimension = 'product'"), "member_key", "fact_rows"
    )
    assert len(dict(products)) == sum(count for _, count in products) == 30
