"""Similarity digests from statistically improbable features, based on sdhash (Roussev, IFIP 2010).

Each sliding window of bytes is ranked by how rare its entropy is in the corpus. A window is selected as a feature if
it is the rarest in enough consecutive neighborhoods. Features are inserted in order into a sequence of small Bloom
filters, and two digests are compared by how many more bits their filters share than expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm import arrays

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1000
# To be a feature, a window must be the rarest in at least this many of the WINDOW_BYTES neighborhoods containing it.
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

_CHUNK_BYTES = 2**17
# Fixed-point lookup table for n log n. Integer sums are exact, so a window's class never depends on preceding data.
_N_LOG_N = np.rint(
    64 * np.arange(WINDOW_BYTES + 1) * np.log2(np.arange(WINDOW_BYTES + 1).clip(1))
).astype(np.int32)


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency across all windows of every `text`, with 0 for the rarest.

    Fingerprints are comparable only if built with the same ranks, so store the ranks alongside them. Null texts have
    no windows, duplicate rows are all counted, and other columns are ignored. Empty input still yields ranks.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for chunk in arrays.split_batches(batches, _CHUNK_BYTES):
            counts += np.bincount(
                _compute_entropy_classes(*_to_padded_bytes(chunk["text"])),
                minlength=len(counts),
            )
        seen_classes = np.flatnonzero(counts[:-1])
        yield pa.record_batch({"class": seen_classes, "windows": counts[seen_classes]})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    window_counts = dict(
        texts.mapInArrow(count_classes, "class long, windows long")
        .groupBy("class")
        .sum("windows")
        .collect()
    )
    # Rank low-entropy windows, such as horizontal rules and padding, last: they are rare but uninformative.
    order = sorted(
        range(ENTROPY_CLASSES),
        key=lambda class_id: (
            class_id < ENTROPY_CLASSES / 10,
            window_counts.get(class_id, 0),
        ),
    )
    return np.argsort(order)


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """Return the base64 digest of the full text, with one 256-byte Bloom filter per roughly 3.5 kB of text.

    Identical texts have identical digests. A null or empty text yields an empty digest, and a text shorter than one
    window is treated as a single feature.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end]
            for start, end in arrays.text_chunk_ranges(texts, _CHUNK_BYTES)
        )
        return pa.array(
            [digest for chunk in chunks for digest in _compute_digests(chunk, ranks)],
            pa.string(),
        )

    return F.arrow_udf(fingerprint_batch, "string")(F.coalesce(text, F.lit("")))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Estimate the fraction of features that two fingerprints share, from 0 to 1. Identical fingerprints score 1.

    An empty fingerprint scores 0 against any non-empty one. Returns null if either input is null.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_digest_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return F.arrow_udf(compare_batch, "double")(one, other)


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, padding short non-empty texts to one window with 0xFF (unused in UTF-8)."""
    data, offsets = arrays.to_utf8_bytes(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(WINDOW_BYTES - lengths, 0), 0)
    return np.insert(
        data, np.repeat(offsets[1:], padding), 0xFF
    ), arrays.lengths_to_offsets(lengths + padding)


def _compute_entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, or ENTROPY_CLASSES if it overruns its text."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    # Rolling sum of n log n over the window's byte counts: apply one increment as a byte enters and one as it leaves.
    increments = np.diff(_N_LOG_N)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    classes = np.empty(len(data), np.int32)
    classes[: len(sums)] = (_N_LOG_N[-1] - sums) * (ENTROPY_CLASSES - 1) // _N_LOG_N[-1]
    classes[offsets[1:][np.diff(offsets) > 0, None] - np.arange(1, WINDOW_BYTES)] = (
        ENTROPY_CLASSES
    )
    return classes


def _select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start offsets of the windows that reach `MIN_POPULARITY`.

    A neighborhood never contains windows from two texts, and ties go to the earliest window.
    """
    window_ranks = np.append(ranks, ENTROPY_CLASSES).take(
        _compute_entropy_classes(data, offsets)
    )
    rolling_min = np.concatenate(
        [
            np.full(WINDOW_BYTES - 1, np.iinfo(np.int64).max),
            window_ranks << 32 | np.arange(len(data)),
        ]
    )
    for level in range(WINDOW_BYTES.bit_length() - 1):
        rolling_min = np.minimum(rolling_min[: -(2**level)], rolling_min[2**level :])
    run_starts = np.flatnonzero(arrays.run_start_mask(rolling_min))
    selected = rolling_min[
        run_starts[np.diff(run_starts, append=len(rolling_min)) >= MIN_POPULARITY]
    ]
    return selected[selected >> 32 < ENTROPY_CLASSES] & 0xFFFFFFFF


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    data, offsets = _to_padded_bytes(texts)
    starts = _select_features(data, offsets, ranks)
    features = data[starts[:, None] + np.arange(WINDOW_BYTES)].view("<u8")
    hashes = arrays.splitmix64_hash(
        arrays.splitmix64_hash(features)
        @ arrays.make_hash_multipliers(features.shape[1])
    ).view(np.int64)

    feature_counts = np.diff(np.searchsorted(starts, offsets))
    filter_offsets = arrays.lengths_to_offsets(
        -(-feature_counts // FEATURES_PER_FILTER)
    )
    filter_idx = (
        arrays.expand_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, feature_counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    bits[
        filter_idx[:, None],
        hashes[:, None] // FILTER_BITS ** np.arange(BITS_PER_FEATURE) % FILTER_BITS,
    ] = True
    packed = np.packbits(bits, axis=1)
    return [
        base64.b64encode(packed[start:end].tobytes())
        for start, end in pairwise(filter_offsets)
    ]


def _digest_similarity(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    if one == other or not one or not other:
        return float(one == other)
    digests = [
        np.frombuffer(base64.b64decode(encoded), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for encoded in (one, other)
    ]
    bit_counts = [
        np.bitwise_count(digest).sum(axis=1, dtype=np.float64) for digest in digests
    ]
    scores = [np.zeros(len(digest)) for digest in digests]
    for start in range(0, len(digests[0]), 64):
        rows = slice(start, start + 64)
        overlap = np.bitwise_count(digests[0][rows, None] & digests[1]).sum(
            axis=2, dtype=np.float64
        )
        left_counts = bit_counts[0][rows, None]
        right_counts = bit_counts[1]
        expected = left_counts * right_counts / FILTER_BITS
        # Treat overlap within four standard deviations of the expected random overlap as noise.
        noise_margin = 4 * np.sqrt(
            expected * (1 - np.maximum(left_counts, right_counts) / FILTER_BITS)
        )
        excess = np.where(overlap > expected + noise_margin, overlap - expected, 0)
        scores[0][rows] = (excess / (left_counts - expected)).max(axis=1)
        scores[1] = np.maximum(
            scores[1], (excess / (right_counts - expected)).max(axis=0)
        )
    return float(
        min(
            (scores[0] @ bit_counts[0] + scores[1] @ bit_counts[1])
            / (bit_counts[0].sum() + bit_counts[1].sum()),
            1.0,
        )
    )
