"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

All documents in a source have the same expected number of copies, which is usually fractional. The integer part is
always included. The fractional part becomes a rounding candidate (`claim`) whose mass is measured in words.
Candidates exchange mass in pairs until one is full or empty, with probabilities that preserve both expectations.
The other candidate moves up a reduction tree, and the last one in each source is rounded to the nearest integer.
Each source therefore misses its target by at most half a document.

The implementation uses only DataFrame expressions and hash-based randomness, so reruns and retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small
from tradelake.llm.documents import (
    deduplicate_by_id,
    materialize_and_release_shuffles,
    unique_column_name,
    with_exclusive_prefix_sum,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FAN_IN = 64


def build_mixing_plan(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `source_size`, source `target`, `taken`, `source` and `copies`.

    Sizes are in words. Sources are sorted by code point, nulls last, and assigned the positive `weights` round-robin.
    The fraction `share` of the total word count is divided among them by weight. Each target is capped at
    `max_copies` times its source's size, and the excess is redistributed to the other sources by weight.

    Null or blank texts have size 0 and get no copies. Rows are deduplicated by id, and rows with a null id are
    dropped. Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("Weights must be positive.")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize_and_release_shuffles(
        deduplicate_by_id(docs).select("doc_id", "source", word_count.alias("size"))
    )
    sources = _compute_source_targets(doc_sizes, weights, share, max_copies)
    with_targets = doc_sizes.join(
        broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)

    candidates = with_targets.filter(expected_copies > F.floor(expected_copies)).select(
        "number",
        F.pmod(
            F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("documents") / FAN_IN)
        ).alias("node"),
        F.struct(
            "size",
            "doc_id",
            ((expected_copies - F.floor(expected_copies)) * F.col("size")).alias(
                "mass"
            ),
        ).alias("claim"),
    )
    rounded_up = _select_rounded_up_docs(
        candidates, sources.agg(F.max("documents")).first()[0] or 0, seed
    )
    copies = F.floor(expected_copies) + F.coalesce("extra", F.lit(0))
    plan = with_targets.join(rounded_up.withColumn("extra", F.lit(1)), "doc_id", "left")
    plan = plan.withColumns({"copies": copies, "taken": copies * F.col("size")})
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, emitting each document as many times as `build_mixing_plan` specifies."""
    docs = deduplicate_by_id(docs)
    copies_col = unique_column_name(docs, "copies")
    plan = build_mixing_plan(docs, weights, share, max_copies, seed).filter(
        "copies > 0"
    )
    plan = materialize_and_release_shuffles(
        plan.select("doc_id", F.col("copies").alias(copies_col))
    ).hint("shuffle_hash")
    return (
        docs.join(plan, "doc_id")
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .to(docs.schema)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Return each source's `name`, `number`, `documents`, `source_size` and `target`."""
    sources = doc_sizes.groupBy(F.col("source").alias("name"))
    sources = sources.agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = materialize_and_release_shuffles(
        with_exclusive_prefix_sum(sources, "number", F.lit(1), F.asc_nulls_last("name"))
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.col("number") % len(weights)
    ]
    cap = (F.col("source_size") * max_copies).cast("double")

    # Water-filling: redistributing the excess only increases `words_per_weight`. Stop when no more sources are capped.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            remaining_words / F.sum(F.when(~is_capped, weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _select_rounded_up_docs(
    candidates: DataFrame, max_docs_per_source: int, seed: int
) -> DataFrame:
    """Return the `doc_id` of each rounded-up candidate. A tree node reduces about `FAN_IN` candidates of one source."""
    rounded_up = candidates.select("claim.doc_id").limit(0)
    level = 0
    while FAN_IN**level < max_docs_per_source:
        # Sort largest first, so that similar sizes are paired and small documents are left to balance the total.
        nodes = candidates.groupBy("number", "node").agg(
            F.sort_array(F.collect_list("claim"), asc=False).alias("claims")
        )
        nodes = materialize_and_release_shuffles(
            nodes.select(
                "number",
                "node",
                _pivotal_sample(F.col("claims"), seed, level).alias("outcome"),
            )
        )
        rounded_up = rounded_up.union(nodes.select(F.explode("outcome.won")))
        candidates = nodes.select(
            "number", F.floor(F.col("node") / FAN_IN).alias("node"), "outcome.claim"
        )
        level += 1
    return rounded_up.union(
        candidates.filter("2 * claim.mass >= claim.size").select("claim.doc_id")
    )


def _pivotal_sample(candidates: Column, seed: int, level: int) -> Column:
    """Reduce an array of candidates to the one still unresolved (`claim`) and the ids rounded up (`won`)."""

    def pivotal_step(acc: Column, incoming: Column) -> Column:
        current = acc["claim"]
        total_mass = current["mass"] + incoming["mass"]
        current_gain, incoming_gain = (
            F.least(candidate["size"], total_mass) - candidate["mass"]
            for candidate in (current, incoming)
        )
        uniform_draw = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(level), incoming["doc_id"]), 11
            )
            / 2.0**53
        )

        def transfer_mass(donor: Column, recipient: Column) -> Column:
            def build_state(
                unresolved: Column, remaining_mass: Column, rounded_up_ids: Column
            ) -> Column:
                return F.struct(
                    unresolved.withField("mass", remaining_mass).alias("claim"),
                    rounded_up_ids.alias("won"),
                )

            rounded_up_state = build_state(
                donor,
                total_mass - recipient["size"],
                F.array_append(acc["won"], recipient["doc_id"]),
            )
            return F.when(total_mass >= recipient["size"], rounded_up_state).otherwise(
                build_state(recipient, total_mass, acc["won"])
            )

        return F.when(
            uniform_draw * (current_gain + incoming_gain) < incoming_gain,
            transfer_mass(incoming, current),
        ).otherwise(transfer_mass(current, incoming))

    initial_state = F.struct(
        candidates[0].alias("claim"), F.slice(candidates["doc_id"], 1, 0).alias("won")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )
