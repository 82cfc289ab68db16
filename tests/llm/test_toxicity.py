"""Test the CRF tagger against brute-force enumeration, and toxicity scoring on held-out documents. Insults are made up."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_dict,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tradelake.llm import queries, toxicity
from tradelake.llm.crf import FEATURE_SLOTS, TokenSequences, Crf, fit_crf
from tradelake.llm.toxicity import fit_toxicity, score_toxicity
from tradelake.llm.words import Words

INSULTS = ["blorthead", "blortface", "snargle"]


def labels(spark, *pairs):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", *pairs))


@pytest.fixture(scope="module")
def model(spark):
    texts = []
    for doc_id in range(300):
        words = random_text(doc_id, 60).split() + random.Random(doc_id).choices(
            INSULTS, k=3 * (doc_id % 5 == 0)
        )
        texts.append(" ".join(random.Random(doc_id).sample(words, len(words))))
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (300, 0),
        (301, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        with_duplicate_and_null_ids(documents(spark, texts + EDGE_CASE_TEXTS)),
        labels(spark, *label_rows, *label_rows),
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6]])
def test_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(sum(lengths))
    is_first = np.array(
        [position == 0 for length in lengths for position in range(length)]
    )
    sequences = TokenSequences(
        rng.integers(2**32, size=(2, len(is_first)), dtype=np.uint32), is_first
    )
    crf = Crf(rng.normal(size=FEATURE_SLOTS), rng.normal(size=(2, 2)))
    expected = []
    for weights in np.split(
        crf.weights[sequences.slots()].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        tag_sequences = np.array(list(product((0, 1), repeat=len(weights))))
        potentials = np.exp(
            [
                tags @ weights + crf.transitions[[0, *tags[:-1]], tags].sum()
                for tags in tag_sequences
            ]
        )
        expected += list(potentials @ tag_sequences / potentials.sum())
    assert crf.marginals(sequences) == pytest.approx(expected)


def enumerate_tag_sequences(weights, transitions):
    """Return the probability of every possible tag sequence, given the token weights of one sequence."""
    potentials = {
        tags: math.exp(
            np.dot(tags, weights)
            + sum(transitions[transition] for transition in pairwise((0, *tags)))
        )
        for tags in product((0, 1), repeat=len(weights))
    }
    return {
        tags: potential / sum(potentials.values())
        for tags, potential in potentials.items()
    }


def test_fit_crf_matches_brute_force_adagrad():
    features = np.array([[7, 8, 9, 8, 7, 7, 9]], np.uint32)
    tags = np.array([0, 1, 1, 1, 0, 0, 1])
    sequences = TokenSequences(features, np.isin(range(7), (0, 3)))
    doc_slices = [slice(0, 3), slice(3, 7)]
    # Parameters are keyed by feature slot or by (previous tag, next tag) transition.
    parameters = Counter(dict.fromkeys([(0, 1), (1, 1)], math.log(5 / 4)))
    squared_gradients = Counter()
    for _ in range(5):
        gradient = Counter()
        for doc_slice in doc_slices:
            slots = sequences.slots().T[doc_slice].tolist()
            expected = enumerate_tag_sequences(
                [
                    sum(parameters[slot] for slot in token_slots)
                    for token_slots in slots
                ],
                parameters,
            )
            for tag_sequence, weight in [
                (tags[doc_slice].tolist(), 1),
                *((candidate, -prob) for candidate, prob in expected.items()),
            ]:
                active_slots = [
                    slot
                    for token_slots, tag in zip(slots, tag_sequence)
                    if tag
                    for slot in token_slots
                ]
                for key in [*pairwise((0, *tag_sequence)), *active_slots]:
                    gradient[key] += weight
        for key, grad in gradient.items():
            squared_gradients[key] += grad**2
            parameters[key] += (
                (0.2 if isinstance(key, tuple) else 0.8)
                * grad
                / math.sqrt(1 + squared_gradients[key])
            )
    crf = fit_crf([(sequences, tags == 1)], steps=5, rate=0.8)
    fitted = {
        key: (crf.transitions if isinstance(key, tuple) else crf.weights)[key]
        for key in parameters
    }
    assert fitted == pytest.approx(dict(parameters), abs=1e-5)


def test_score_is_logistic_function_of_top_three_marginals(spark, model):
    def reference_score(text):
        sequences, _ = toxicity._featurize_words(Words(pa.array([text])))
        probabilities = enumerate_tag_sequences(
            model.tagger.weights[sequences.slots()].sum(axis=0),
            model.tagger.transitions,
        )
        marginals = sum(np.array(tags) * prob for tags, prob in probabilities.items())
        return 1 / (1 + math.exp(-model.calibration @ [1, sum(sorted(marginals)[-3:])]))

    texts = [
        "fine",
        "you snargle",
        "a snargle and a blorthead",
        "snargle blortface so snargle very blorthead snargle",
    ]
    scores = [
        score
        for _, score in rows(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)), abs=1e-5)


def test_spans_locate_insults_even_at_end_of_long_text(spark, model):
    clean_text = random_text(1000, 100_000)
    texts = [
        "🙂 İyi, you SNARGLE blorthead! Such a blortface.",
        f"{clean_text} snargle a blortface b snargle",
        clean_text,
    ]
    scored = rows(score_toxicity(documents(spark, texts), model))
    assert [predicted for _, _, predicted, _ in scored] == [1, 1, 0]
    assert [
        [texts[doc_id][span.start : span.end] for span in spans]
        for doc_id, _, _, spans in scored
    ] == [
        ["SNARGLE blorthead", "blortface"],
        ["snargle", "blortface", "snargle"],
        [],
    ]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored = rows(
        score_toxicity(
            with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS)), model
        )
    )
    assert len(scored) == 3 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score < 0.2 and not predicted and not spans
        for _, score, predicted, spans in scored
    )
    assert rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(3, 0), (4, 0)], [(4, 1)]])
def test_score_is_constant_when_labels_lack_a_class(spark, marks):
    docs = documents(spark, EDGE_CASE_TEXTS)
    ((score,),) = set(
        rows(score_toxicity(docs, fit_toxicity(docs, labels(spark, *marks))), "score")
    )
    assert 0 < score < 1


def test_toxicity_threshold_is_inclusive(spark, model):
    docs = documents(spark, ["you snargle"])
    ((score,),) = rows(score_toxicity(docs, model), "score")
    predictions = [
        rows(score_toxicity(docs, model, threshold), "predicted")
        for threshold in (score, score + 1e-12)
    ]
    assert predictions == [[(1,)], [(0,)]]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = [
        random_text(doc_id, 30) + " snargle blort" * (doc_id % 4 == 0)
        for doc_id in range(120)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    def compute_scores(flipped_fold):
        label_rows = [
            (
                doc_id,
                int(
                    (doc_id % 4 == 0)
                    != (zlib.crc32(b"%d" % doc_id) % 3 == flipped_fold)
                ),
            )
            for doc_id in range(len(texts))
        ]
        labels(spark, *label_rows).write.parquet(
            f"{tmp_path}/labels.parquet", "overwrite"
        )
        return rows(queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score")

    assert (
        compute_scores(flipped_fold=None)
        == compute_scores(flipped_fold=1)
        != compute_scores(flipped_fold=0)
    )


def test_held_out_precision_and_recall_meet_targets(spark, folder):
    label_by_id = read_input_as_dict(folder, "labels", "doc_id", "toxic")
    scored = queries.toxicity_scores(spark, folder).collect()
    assert len(scored) == len(read_input_as_dict(folder, "documents", "doc_id", "text"))
    outcomes = [
        (row.predicted, label_by_id[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in label_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.95
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.7
