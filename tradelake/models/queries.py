"""Query entry points that fit models to the historical data in an input folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.models import baskets, chapters, regression, seasonal, study
from tradelake.sources.inputs import InputDatasets

# Models are trained on earlier years and evaluated on this one.
HELD_OUT_YEAR = 2024


def robust_seasonal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each port tonnage series into level, seasonal and residual components, and flag anomalous months."""
    return seasonal.decompose_seasonality(
        InputDatasets(spark, folder).table("port_moves")
    )


def port_volume_forecast(
    spark: SparkSession, folder: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast monthly tonnes in `year` for each port tonnage series, alongside the actuals."""
    return seasonal.forecast(InputDatasets(spark, folder).table("port_moves"), year)


def season_versus_fx_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the export variance explained by seasonality and the exchange rate, per port and commodity."""
    inputs = InputDatasets(spark, folder)
    return regression.season_versus_rate(
        inputs.table("port_moves"), inputs.table("fx_quotes")
    )


def hypothesis_study(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether harvest seasonality outweighs the exchange rate, and whether port tonnage tracks customs value."""
    inputs = InputDatasets(spark, folder)
    history = inputs.history()
    crosswalk = inputs.table("crosswalk")
    return study.season_outweighs_rate(history, crosswalk).unionByName(
        study.ports_track_customs(history)
    )


def partner_basket_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each partner country and year to one of six clusters, based on the product chapters it buys."""
    return baskets.cluster_baskets(InputDatasets(spark, folder).table("trade_rows"))


def chapter_from_description(
    spark: SparkSession, folder: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict a product chapter for every description, training on the years before `year`."""
    return chapters.classify_descriptions(
        InputDatasets(spark, folder).table("trade_rows"), date(year, 1, 1)
    )
