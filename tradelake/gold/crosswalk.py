"""Maintain the crosswalk from port commodities to crops. It joins on exact labels, so it needs monitoring."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, materialize
from tradelake.functions.amounts import exact_sum
from tradelake.operators.components import connected_components
from tradelake.operators.spelling import (
    fuzzy_join,
    build_one_edit_links,
    with_normalized_label,
)

# Known non-agricultural port commodities, which need no crop mapping.
NON_FARM_COMMODITIES = (
    "Adubo",
    "Ácido Fosfórico",
    "Enxofre",
    "Sulfato Dissódico",
    "Amônia",
    "Amonia",
    "Metanol",
    "Estireno",
    "Soda Cáustica",
    "Óleo Diesel e Gasóleo",
    "Sal",
    "Óleo Combustível",
    "Gasolina",
    "Gás Liquefeito de Petróleo",
    "Consumo de Bordo",
    "Conteinerizada",
    "Solta",
    "Granel Líquido",
    "Granel Sólido",
)


def unmapped(
    port_df: DataFrame,
    crosswalk_df: DataFrame,
    ignored: Collection[str] = NON_FARM_COMMODITIES,
) -> DataFrame:
    """Return unmapped commodities that may be agricultural, with their port count, period range and tonnage."""
    commodities_df = (
        port_df.filter(~F.col("commodity").isin(list(ignored)))
        .groupBy("commodity")
        .agg(
            F.count_distinct("port_id").alias("ports"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            exact_sum("tonnes").alias("tonnes"),
        )
    )
    return commodities_df.join(crosswalk_df.dropna(), "commodity", "left_anti")


def find_orphaned_crops(crosswalk_df: DataFrame, survey_df: DataFrame) -> DataFrame:
    """Return the crosswalk crops missing from each month's survey, with the number of commodities affected."""
    # Safe to collect into a single array, since it holds at most one element per calendar month.
    survey_months = survey_df.agg(F.collect_set("period")).scalar()
    crops = (
        crosswalk_df.dropna(subset="crop")
        .groupBy("crop")
        .agg(F.count_distinct("commodity").alias("commodities"))
    )
    expected_df = crops.withColumn("months", survey_months).select(
        F.explode("months").alias("period"), "crop", "commodities"
    )
    return expected_df.join(
        survey_df.select("period", "crop").distinct(), ["period", "crop"], "left_anti"
    )


def suggest_mappings(
    port_df: DataFrame, crosswalk_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unmapped commodity to the closest crosswalk entry within `max_distance` edits, if any."""
    labels_df = with_normalized_label(
        unmapped(port_df, crosswalk_df).select("commodity"), "commodity", "folded"
    )
    mapped_df = crosswalk_df.dropna().withColumnRenamed("commodity", "like_commodity")
    candidates_df = with_normalized_label(mapped_df, "like_commodity", "like_folded")
    return (
        fuzzy_join(labels_df, "folded", candidates_df, "like_folded", max_distance)
        .groupBy("commodity")
        .agg(F.min(F.struct("distance", "like_commodity", "crop")).alias("nearest"))
        .select(
            "commodity", "nearest.like_commodity", "nearest.crop", "nearest.distance"
        )
    )


def apply_suggestions(port_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Add all results of `suggest_mappings` to the crosswalk, then drop incomplete entries and duplicates."""
    cols = ["commodity", "crop"]
    return (
        crosswalk_df.select(cols)
        .union(suggest_mappings(port_df, crosswalk_df).select(cols))
        .dropna()
        .distinct()
    )


def cluster_labels(port_df: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster commodity labels and assign each the most frequent spelling in its cluster as `canonical`.

    Labels share a cluster if they differ only in case, accents or whitespace, or are connected by a chain of
    single-character edits. Labels shorter than `min_length` are excluded from edit matching to avoid false positives.
    """
    counts_df = port_df.groupBy("commodity").agg(F.count("*").alias("row_count"))
    labels_df = materialize(with_normalized_label(counts_df, "commodity", "node"))
    eligible_nodes_df = (
        labels_df.select("node").filter(F.length("node") >= min_length).distinct()
    )
    components_df = connected_components(
        build_one_edit_links(eligible_nodes_df, "node")
    )
    members = labels_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min_by("commodity", F.struct(-F.col("row_count"), "commodity")).alias(
            "canonical"
        ),
        F.count("*").alias("group_size"),
    )
    return members.join(broadcast_if_small(groups), "root").select(
        "commodity", "canonical", "group_size", "row_count"
    )
