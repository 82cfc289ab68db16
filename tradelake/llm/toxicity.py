"""Toxic span detection and document scoring with a conditional random field (CRF).

Labels are document-level, but the tagger needs token-level labels, so it is trained with weak supervision. Words
and stems that are significantly overrepresented in toxic documents are selected as cues, and tokens that match a
cue in a toxic document are labelled toxic. The CRF is trained on those labels and its marginals define the spans.
A logistic regression, fitted to the document labels, maps each document's top marginals to its score.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm import arrays, minhash
from tradelake.llm.crf import TokenSequences, Crf, fit_crf
from tradelake.llm.documents import select_id_and_text
from tradelake.llm.words import Words

THRESHOLD = 0.7
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

_FEATURE_KINDS = 1 + len(STEM_LENGTHS)
_CHUNK_BYTES = 2**18
# Evidence saturates at this many occurrences of a word in a document; further occurrences are not counted.
_MIN_CUE_OCCURRENCES = 3


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Crf
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_chars: int = 6_000_000,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has `toxic` set to 0 or 1 in `labels`, using only their text as input.

    Each class is randomly sampled, without truncating texts, up to `max_documents` and `max_chars` code points.
    Null labels are ignored, an ID with conflicting labels is treated as toxic, and near-duplicates are removed.
    Unless both classes have examples, the model gives every text the same score.
    """
    model = _fit(*_sample_training_data(docs, labels, max_documents, max_chars))
    _release_unused_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1], `predicted` (1 if score >= `threshold`) and toxic `spans` for each row.

    A span is a run of words whose toxicity probabilities all exceed 0.5. It has a `start` and an exclusive `end` in
    code points, and its maximum `probability`. Each input row yields one output row, including duplicates and rows
    with a null ID. Null or empty text has no spans and gets the baseline score for no evidence of toxicity. Empty
    input yields no rows, and extra columns are ignored regardless of their names.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches, _CHUNK_BYTES):
            sequences, doc_indices = _featurize_words(words := Words(chunk["text"]))
            marginals = broadcast_model.value.tagger.marginals(sequences)
            # Round because a marginal's low-order bits depend on the text's position in its batch.
            scores = _sigmoid(
                _compute_evidence(marginals, doc_indices, len(chunk))
                @ broadcast_model.value.calibration
            ).round(9)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": scores,
                    "spans": _extract_toxic_spans(words, marginals),
                }
            )

    schema = "doc_id long, score double, spans array<struct<start: long, end: long, probability: double>>"
    scored = select_id_and_text(docs).mapInArrow(score_batches, schema)
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "spans",
    )


def _release_unused_memory() -> None:
    """Return training memory (about 100 MB) to the OS; the allocators would otherwise hold it for the whole job."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> tuple[pa.Table, float]:
    """Return a bounded, shuffled sample of `text` and `toxic`, and the smoothed toxic rate of all labelled documents."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    toxic_count, total_count = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    sample_key = F.xxhash64("doc_id")
    class_samples = (
        labels.filter(F.col("toxic") == label).orderBy(sample_key).limit(max_documents)
        for label in (0, 1)
    )
    texts = select_id_and_text(docs).filter(F.length("text") <= max_chars)
    texts = texts.join(F.broadcast(reduce(DataFrame.union, class_samples)), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy(sample_key)
    )
    texts = texts.withColumn("so_far", cumulative_chars).filter(
        F.col("so_far") <= max_chars
    )
    sample = (
        texts.select("text", "toxic", F.xxhash64(sample_key).alias("turn"))
        .toArrow()
        .sort_by("turn")
    )
    return _drop_near_duplicates(sample.combine_chunks()), (toxic_count + 1) / (
        total_count + 2
    )


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop texts that share a MinHash band with an earlier one, so heavily duplicated texts do not create false cues."""
    shingles = (
        minhash.word_shingles(batch["text"], 3)
        for batch in arrays.split_batches(sample.to_batches(), _CHUNK_BYTES)
    )
    signatures = np.vstack(
        [
            np.empty((0, 12), np.uint64),
            *(minhash.compute_signatures(chunk, 12) for chunk in shingles),
        ]
    )
    first_indices = (
        np.unique(band, return_index=True)[1]
        for band in minhash.band_keys(signatures, rows=3).T
    )
    return sample.take(reduce(np.intersect1d, first_indices))


def _fit(sample: pa.Table, toxic_prior: float) -> ToxicityModel:
    batches = list(arrays.split_batches(sample.to_batches(), _CHUNK_BYTES))
    token_batches = [_featurize_words(Words(batch["text"])) for batch in batches]
    label_batches = [batch["toxic"].to_numpy() for batch in batches]
    cues = np.concatenate(
        [
            _select_cue_features(token_batches, label_batches, kind)
            for kind in range(_FEATURE_KINDS)
        ]
    )
    tagger = fit_crf(
        [
            (
                sequences,
                np.isin(sequences.features, cues).any(axis=0)
                & (labels[doc_indices] == 1),
            )
            for (sequences, doc_indices), labels in zip(token_batches, label_batches)
        ]
    )
    evidence = (
        _compute_evidence(tagger.marginals(sequences), doc_indices, len(labels))
        for (sequences, doc_indices), labels in zip(token_batches, label_batches)
    )
    evidence = np.vstack([np.empty((0, 2)), *evidence])
    evidence[:, 1:] *= len(cues) > 0
    return ToxicityModel(
        tagger, _calibrate(evidence, sample["toxic"].to_numpy(), toxic_prior)
    )


def _featurize_words(words: Words) -> tuple[TokenSequences, np.ndarray]:
    """Return each word's hashed features (the word and its stems) and the index of its document."""
    hashes = np.stack(
        [words.hashes(prefix_length) for prefix_length in (None, *STEM_LENGTHS)]
    )
    features = (hashes + arrays.make_hash_multipliers(len(hashes))[:, None]).astype(
        np.uint32
    )
    return TokenSequences(
        features, arrays.run_start_mask(words.text_numbers)
    ), words.text_numbers.astype(np.int32)


def _select_cue_features(
    token_batches: list[tuple[TokenSequences, np.ndarray]],
    label_batches: list[np.ndarray],
    kind: int,
) -> np.ndarray:
    """Select the features of one kind that are strongly overrepresented in toxic documents, correcting for multiple testing."""
    # Encode each feature occurrence as one integer, with the document label in the lowest bit.
    occurrences = [np.empty(0, np.int64)]
    for (sequences, doc_indices), labels in zip(token_batches, label_batches):
        pairs, counts = np.unique(
            doc_indices.astype(np.int64) << 32 | sequences.features[kind],
            return_counts=True,
        )
        occurrences.append(
            np.repeat(
                2 * (pairs & 0xFFFFFFFF) + labels[pairs >> 32],
                np.minimum(counts, _MIN_CUE_OCCURRENCES),
            )
        )
    occurrences = np.concatenate(occurrences)
    occurrences.sort()
    is_toxic = occurrences.astype(np.uint8) & 1
    if is_toxic.all() or not is_toxic.any():
        return np.empty(0, np.uint32)
    occurrences >>= 1
    starts = np.flatnonzero(arrays.run_start_mask(occurrences))
    total_counts = np.diff(starts, append=len(occurrences))
    toxic_counts = np.add.reduceat(is_toxic, starts, dtype=np.int32)
    is_candidate = total_counts > _MIN_CUE_OCCURRENCES
    observed = np.array(
        [(total_counts - toxic_counts)[is_candidate], toxic_counts[is_candidate]]
    )
    class_priors = np.array([[1 - is_toxic.mean()], [is_toxic.mean()]])
    log_ratio = (
        observed
        * np.log(np.maximum(observed, 1) / (class_priors * observed.sum(axis=0)))
    ).sum(axis=0)
    clean_rate, toxic_rate = observed / class_priors
    is_cue = (toxic_rate >= 10 * clean_rate) & (
        log_ratio >= np.log1p(_FEATURE_KINDS * len(log_ratio))
    )
    return occurrences[starts[is_candidate][is_cue]].astype(np.uint32)


def _compute_evidence(
    marginals: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return an intercept and the sum of the top marginals per document. Summing all of them would add length bias."""
    remaining = marginals.copy()
    starts = np.flatnonzero(arrays.run_start_mask(doc_indices))
    top_sum = np.zeros(num_docs)
    for _ in range(_MIN_CUE_OCCURRENCES):
        doc_max = np.zeros(num_docs)
        doc_max[doc_indices[starts]] = np.maximum.reduceat(remaining, starts)
        max_indices = np.flatnonzero(remaining == doc_max[doc_indices])
        remaining[max_indices[arrays.run_start_mask(doc_indices[max_indices])]] = 0
        top_sum += doc_max
    return np.column_stack([np.ones(num_docs), top_sum])


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method, reweighting the classes to match `toxic_prior`."""
    weights = (
        np.where(labels, toxic_prior, 1 - toxic_prior)
        * len(labels)
        / np.bincount(labels, minlength=2)[labels]
    )
    coefficients = np.zeros(evidence.shape[1])
    l2_penalty = 0.1
    for _ in range(25):
        fitted = _sigmoid(evidence @ coefficients)
        hessian = evidence.T * (
            weights * fitted * (1 - fitted)
        ) @ evidence + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian,
            evidence.T @ (weights * (labels - fitted)) - l2_penalty * coefficients,
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _extract_toxic_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    run_starts = np.flatnonzero(
        arrays.run_start_mask(
            toxic_indices
            - np.arange(len(toxic_indices))
            + words.text_numbers[toxic_indices]
        )
    )
    run_ends = run_starts + np.diff(run_starts, append=len(toxic_indices)) - 1
    max_probabilities = np.maximum.reduceat(marginals[toxic_indices], run_starts).round(
        9
    )
    fields = [
        words.starts[toxic_indices[run_starts]],
        words.ends[toxic_indices[run_ends]],
        max_probabilities,
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return arrays.to_list_array(
        spans, np.searchsorted(toxic_indices[run_starts], words.offsets)
    )
