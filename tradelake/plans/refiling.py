"""Apply a corrected folder-to-port mapping and reassign the imported reports without decoding them again."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, run_concurrently, materialize
from tradelake.functions.amounts import exact_sum, round_scaled
from tradelake.operators.timeline import collect_months
from tradelake.plans.build import Change, refresh_facts
from tradelake.plans.publish import log_verdicts, get_stored_versions
from tradelake.silver.breakers import BreakerThresholds, validate_source
from tradelake.silver.feeds import SOURCE_CONFIGS, PORT
from tradelake.silver.port import DECIMAL_PLACES
from tradelake.silver.quarantine import quarantine
from tradelake.sources.inputs import RawDocuments, union_with_tag
from tradelake.sources.lake import Lake, JobRun
from tradelake.sources.paths import read_text_file, write_note
from tradelake.sources.port_reports import with_port_id


def revise_port_sites(
    lake: Lake,
    port_sites: DataFrame,
    run: JobRun,
    crosswalk: DataFrame | None = None,
    limits: BreakerThresholds = BreakerThresholds(),
) -> list[date]:
    """Store the `port_sites` mapping, which may add, change or remove folders, and return the rewritten months.

    A month is rewritten if one of its imported reports changes port. The current version is reselected for every port
    that gains or loses a report, so a report blocked as unmapped is published and a misassigned one is removed from
    its old port. Fact tables are then refreshed; `crosswalk` is used only if the lake has none stored. A lake without
    silver tables has nothing to restate. Later imports use the same mapping, and the next call resumes an interrupted one.
    """
    versions = lake.port_sites()
    marker_path = lake.path("port_sites/_refiled")
    months = set()

    def apply_pending_version() -> None:
        version = versions.latest()
        if version and read_text_file(lake.spark, marker_path) != f"{version}\n":
            months.update(
                _reassign_reports(lake, versions.read(), run, crosswalk, limits)
            )
            write_note(lake.spark, marker_path, f"{version}\n")

    apply_pending_version()
    entries = port_sites.select("folder", "port_id").dropna().distinct()
    if versions.differs(entries):
        if ambiguous := entries.groupBy("folder").count().filter("count > 1").first():
            raise ValueError(
                f"The folder {ambiguous.folder!r} is given more than one port."
            )
        versions.add(entries)
        apply_pending_version()
    return sorted(months)


def summarize_port_months(lake: Lake) -> DataFrame:
    """Return the imported report count, published report `path`, row counts and tonnes for each port and month.

    Reports from unmapped folders are grouped under a null `port_id`.
    """
    reports = lake.landed("port_reports").read()
    silver = lake.silver("port").read()
    tables_to_count = {
        "reports": reports.select(*PORT.slot),
        "silver_rows": silver.select(*PORT.slot),
        "port_facts": lake.fact("fact_port").read().select(*PORT.slot, "tonnes"),
        "origin_facts": lake.fact("fact_origin").read().select(*PORT.slot),
    }
    published = (
        silver.select(*PORT.slot, "doc_id")
        .distinct()
        .join(reports.select("doc_id", "file_name"), "doc_id")
    )
    report_count, *row_counts = (
        F.count_if(F.col("kind") == name).alias(name) for name in tables_to_count
    )
    tonnes = round_scaled(exact_sum("tonnes", DECIMAL_PLACES), 2).alias("tonnes")
    by_port = union_with_tag(
        tables_to_count | {"published": published}, "kind"
    ).groupBy("port_id", "period")
    return by_port.agg(
        report_count, F.max("file_name").alias("path"), *row_counts, tonnes
    )


def _reassign_reports(
    lake: Lake,
    port_sites: DataFrame,
    run: JobRun,
    crosswalk: DataFrame | None,
    limits: BreakerThresholds,
) -> list[date]:
    landed_reports = lake.landed("port_reports")
    bronze = lake.bronze("port")
    landed_reports.recover()
    remapped = with_port_id(
        landed_reports.read().withColumnRenamed("port_id", "old_port_id"), port_sites
    )
    reassigned = materialize(
        remapped.filter("NOT port_id <=> old_port_id").select(
            "doc_id", "old_port_id", *PORT.slot
        )
    )
    months = collect_months(reassigned)
    reports = remapped.filter(F.col("period").isin(months))
    if months and any(lake.silver(source.name).exists() for source in SOURCE_CONFIGS):
        _republish(lake, reports, reassigned, months, run, limits)
        refresh_facts(lake, crosswalk, run, {PORT.name: Change(months)})
    if bronze.exists():
        bronze.recover()
        port_updates = reassigned.select("doc_id", F.struct("port_id").alias("to"))
        port_id = F.when(F.col("to").isNull(), F.col("port_id")).otherwise(
            F.col("to.port_id")
        )
        bronze.rewrite(
            bronze.read(months)
            .join(port_updates, "doc_id", "left")
            .withColumn("port_id", port_id),
            months,
        )
    # Reassigned reports are detected from the stored port IDs, so update those last.
    landed_reports.rewrite(reports, months)
    return months


def _republish(
    lake: Lake,
    reports: DataFrame,
    reassigned: DataFrame,
    months: list[date],
    run: JobRun,
    limits: BreakerThresholds,
) -> None:
    """Revalidate all report versions for the old and new ports of `reassigned`, and write the current ones to silver."""
    old_and_new_slots = F.array(
        *(
            F.struct("period", F.col(port_col).alias("port_id"))
            for port_col in ("old_port_id", "port_id")
        )
    )
    affected_slots = reassigned.select(
        F.explode(old_and_new_slots).alias("slot")
    ).distinct()
    candidates = reports.join(
        affected_slots, F.struct(*PORT.slot) == F.col("slot"), "left_semi"
    )
    grid = lake.landed("port_grid").read(months).drop("imported_in")
    validation = validate_source(
        RawDocuments({PORT.name: materialize(candidates)}, grid).without_other_grids(),
        PORT,
        limits,
    )

    silver = lake.silver(PORT.name)
    silver.recover()
    remaining_rows = silver.read(months).join(
        broadcast_if_small(reassigned.select("doc_id")), "doc_id", "left_anti"
    )
    validation = validation.after(get_stored_versions(remaining_rows, PORT))
    unchanged_rows = remaining_rows.join(
        broadcast_if_small(validation.in_force().select(*PORT.slot)),
        list(PORT.slot),
        "left_anti",
    )
    silver.rewrite(
        unchanged_rows.unionByName(
            validation.published_rows().select(unchanged_rows.columns)
        ),
        months,
    )

    quarantined = (
        lake.quarantine(PORT.name)
        .read(months)
        .selectExpr("doc_id", "row_no", "operation AS direction")
    )
    new_rejects = validation.lines.filter("fault IS NOT NULL").join(
        quarantined, quarantined.columns, "left_anti"
    )
    log_tasks = [
        partial(log_verdicts, validation, lake, run),
        partial(quarantine, new_rejects, PORT.name, lake, run),
    ]
    run_concurrently(lake.spark, log_tasks)
