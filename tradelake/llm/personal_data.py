"""PII detection by bootstrapped contextual extraction, based on Snowball (Agichtein and Gravano, DL 2000).

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The phrases next to them
are patterns, and every identifier-like string next to a pattern is one of its instances. Confidence is propagated
iteratively over the bipartite pattern-instance graph, and instances of high-confidence patterns are added.

A pattern is scored on all its occurrences in the corpus: "call me on" is followed almost only by phone numbers,
whereas "the" is followed by some phone numbers but mostly by ordinary words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small
from tradelake.llm import arrays
from tradelake.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_release_shuffles,
)
from tradelake.llm.identifiers import KINDS, find_candidate_spans, find_validated_spans
from tradelake.llm.words import Words

MAX_PHRASE_WORDS = 3
# Penalty to a pattern for an identifier of unknown kind, relative to a penalty of 1 for an ordinary word.
UNKNOWN_WEIGHT = 0.2

_CHUNK_BYTES = 2**19
_FILTER_SLOTS = 2**23
_MENTIONS_SCHEMA = (
    "doc_id long, mentions array<struct<start: long, end: long, kind: string, instance: long,"
    " patterns: array<struct<phrase: long, before: boolean>>>>"
)
_PATTERNS_TYPE = pa.list_(pa.struct([("phrase", pa.int64()), ("before", pa.bool_())]))
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "instance": pa.int64(),
        "patterns": _PATTERNS_TYPE,
    }
)


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, min_support: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, `validated` spans, and `spans` (validated plus discovered).

    A span has `start` and exclusive `end` in code points, a `kind` from `identifiers.KINDS` and a `confidence`;
    spans are ordered by start and kind. A pattern is trusted if it reaches `min_confidence` and has at least
    `min_support` distinct instances. A discovered identifier is marked wherever it occurs. Intermediate tables
    hold hashes and offsets, never the identifiers themselves.

    A null or empty text has no spans. Rows are deduplicated by id, and rows with a null id are dropped. Empty
    input returns no rows, and other columns are ignored regardless of their names.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    doc_mentions = texts.mapInArrow(
        lambda batches: map(
            _extract_mentions, arrays.split_batches(batches, _CHUNK_BYTES)
        ),
        _MENTIONS_SCHEMA,
    )
    doc_mentions = materialize_and_release_shuffles(doc_mentions)
    mentions = doc_mentions.select("doc_id", F.inline("mentions"))
    known_instances = _bootstrap_instances(
        _build_pattern_graph(texts, mentions, min_confidence, min_support),
        mentions,
        min_confidence,
    )

    span = F.struct("start", "end", "kind", "confidence")
    discovered = (
        mentions.filter("kind IS NULL")
        .drop("kind")
        .join(broadcast_if_small(known_instances), "instance")
    )
    discovered = discovered.groupBy("doc_id").agg(F.collect_list(span).alias("added"))
    validated = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: mention.dropFields("instance", "patterns").withField(
            "confidence", F.lit(1.0)
        ),
    )
    # The sort is stable, and validated spans with the same start are already ordered by kind.
    spans = F.array_sort(
        F.concat("validated", "added"),
        lambda a, b: F.sign(a["start"] - b["start"]).cast("int"),
    )
    result = doc_mentions.select("doc_id", validated.alias("validated")).join(
        discovered, "doc_id", "left"
    )
    return result.select(
        "doc_id", "validated", F.coalesce(spans, "validated").alias("spans")
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Build the edges from patterns (`phrase`, `before`) to instances, pruning patterns that can never be trusted.

    `doubt` is a pattern's fixed penalty, independent of how its instances are classified: the number of ordinary
    words in its slot, scaled from mentions to distinct instances, plus 1 for smoothing.
    """
    edges = materialize_and_release_shuffles(
        mentions.select("instance", F.inline("patterns"))
        .groupBy("phrase", "before", "instance")
        .count()
    )
    patterns = edges.groupBy("phrase", "before").agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    patterns = materialize_and_release_shuffles(
        patterns.filter(F.col("instances") >= min_support)
    )
    non_mention_count = F.greatest(F.col("occurrences") - F.col("mentions"), F.lit(0))
    patterns = patterns.join(_count_phrase_occurrences(texts, patterns), "phrase")
    patterns = patterns.withColumn(
        "doubt", 1 + non_mention_count / F.col("mentions") * F.col("instances")
    )
    patterns = patterns.filter(
        F.col("instances") / (F.col("instances") + F.col("doubt")) >= min_confidence
    )
    patterns = broadcast_if_small(
        patterns.select("phrase", "before", "instances", "doubt")
    )
    return materialize_and_release_shuffles(
        edges.drop("count").join(patterns, ["phrase", "before"])
    )


def _count_phrase_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the patterns' phrases in all texts. A fixed-size hash filter selects them, with a few false positives."""
    slots = (
        patterns.select(F.pmod("phrase", _FILTER_SLOTS).cast("int"))
        .distinct()
        .toArrow()
        .column(0)
        .to_numpy()
    )
    phrase_filter = np.zeros(_FILTER_SLOTS, bool)
    phrase_filter[slots] = True
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(phrase_filter)

    def filter_phrases(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        for phrase_hashes, is_within_text in _hash_phrases(Words(chunk["text"])):
            yield phrase_hashes[
                is_within_text & broadcast_filter.value[phrase_hashes % _FILTER_SLOTS]
            ]

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                hashes
                for chunk in arrays.split_batches([batch], _CHUNK_BYTES)
                for hashes in filter_phrases(chunk)
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(matches), return_counts=True)),
                ["phrase", "count"],
            )

    counts = texts.mapInArrow(count_phrases, "phrase long, count long")
    return counts.groupBy("phrase").agg(F.sum("count").alias("occurrences"))


def _bootstrap_instances(
    graph: DataFrame, mentions: DataFrame, min_confidence: float
) -> DataFrame:
    """Return each trusted `instance` with its `kind` and `confidence`, expanding from the seeds until convergence.

    An instance's confidence is fixed when it is discovered, which prevents a pattern from reinforcing itself.
    """
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    known_instances = materialize_and_release_shuffles(
        seeds.withColumn("confidence", F.lit(1.0))
    )
    pattern_key = ["phrase", "before"]
    while True:
        # Sum as decimals so that row order cannot affect whether a pattern reaches the threshold.
        votes = [
            F.sum(
                F.when(F.col("kind") == kind, F.col("confidence").cast("decimal(7, 6)"))
            )
            for kind in KINDS
        ]
        support = sum(F.coalesce(vote, F.lit(0)) for vote in votes).cast("double")
        confidence = support / (
            support + UNKNOWN_WEIGHT * (F.col("instances") - support) + F.col("doubt")
        )
        top_vote = F.greatest(
            *(
                F.struct(vote.alias("n"), F.lit(name).alias("kind"))
                for vote, name in zip(votes, KINDS)
            )
        )
        scored_patterns = graph.join(known_instances, "instance").groupBy(
            *pattern_key, "instances", "doubt"
        )
        scored_patterns = scored_patterns.agg(
            confidence.alias("confidence"), top_vote["kind"].alias("kind")
        )
        trusted_patterns = scored_patterns.filter(
            F.col("confidence") >= min_confidence
        ).select(*pattern_key, "confidence", "kind")

        candidates = graph.join(known_instances, "instance", "left_anti").join(
            broadcast_if_small(trusted_patterns), pattern_key
        )
        best_matches = candidates.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_instances = materialize_and_release_shuffles(
            best_matches.select("instance", "best.kind", "best.confidence")
        )
        if new_instances.isEmpty():
            return known_instances
        known_instances = known_instances.union(new_instances)


def _hash_phrases(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word n-gram hashes for each n from 1, with a mask of the n-grams that lie within a single text."""
    word_hashes = phrase_hashes = words.hashes()
    for extra_words in range(MAX_PHRASE_WORDS):
        yield phrase_hashes.view(np.int64), words.text_numbers[
            : len(phrase_hashes)
        ] == words.text_numbers[extra_words:]
        phrase_hashes = (
            arrays.splitmix64_hash(phrase_hashes[:-1]) + word_hashes[extra_words + 1 :]
        )


def _extract_mentions(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Extract each document's validated and candidate spans, with the phrases immediately before and after them."""
    texts = docs["text"].to_pylist()
    spans = [
        (validated := find_validated_spans(text))
        + find_candidate_spans(text, validated)
        for text in texts
    ]
    words = Words(
        pa.array([text if doc_spans else "" for text, doc_spans in zip(texts, spans)])
    )
    phrases = list(enumerate((hashes for hashes, _ in _hash_phrases(words)), start=1))

    def build_mention(doc_index: int, start: int, end: int, kind: str | None) -> tuple:
        doc_start, doc_end = words.offsets[doc_index : doc_index + 2]
        before = doc_start + np.searchsorted(
            words.ends[doc_start:doc_end], start, "right"
        )
        after = doc_start + np.searchsorted(words.starts[doc_start:doc_end], end)
        patterns = [
            (hashes[before - size], True)
            for size, hashes in phrases
            if before - size >= doc_start
        ]
        patterns += [
            (hashes[after], False)
            for size, hashes in phrases
            if after + size <= doc_end
        ]
        return (
            start,
            end,
            kind,
            xxhash.xxh3_64_intdigest(texts[doc_index][start:end].encode()) - 2**63,
            patterns,
        )

    mentions = [
        [build_mention(doc_index, *span) for span in doc_spans]
        for doc_index, doc_spans in enumerate(spans)
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "mentions": pa.array(mentions, pa.list_(_MENTION_TYPE)),
        }
    )
