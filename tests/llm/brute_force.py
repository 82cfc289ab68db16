"""Brute-force reference implementations of the corpus operators. They share no code with the library."""

import base64
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import chain, groupby
from operator import mul
from pathlib import Path

import numpy as np
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def load_tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngram_set(items, width):
    return (
        {tuple(items[i : i + width]) for i in range(max(len(items) - width + 1, 1))}
        if items
        else set()
    )


def word_shingles(text):
    return ngram_set(
        words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), 5
    )


def jaccard_components(sets, threshold_percent):
    """Map each key to the smallest key in its connected component, comparing all pairs of overlapping sets."""
    inverted_index = defaultdict(list)
    parent = {key: key for key in sets}

    def find_root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for key, members in sets.items():
        for other, overlap in Counter(
            other for member in members for other in inverted_index[member]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(members) + len(sets[other]) - overlap
            ):
                low, high = sorted((find_root(key), find_root(other)))
                parent[high] = low
        for member in members:
            inverted_index[member].append(key)
    return {key: find_root(key) for key in sets}


def remove_duplicate_lines(texts):
    lines = {
        (doc_id, i): line
        for doc_id, text in sorted(texts.items())
        for i, line in enumerate((text or "").split("\n"))
    }
    first_positions = {
        line: position for position, line in reversed(lines.items()) if words(line)
    }
    roots = jaccard_components(
        {position: ngram_set(line, 8) for line, position in first_positions.items()}, 80
    )
    kept_lines = defaultdict(list)
    for position, line in lines.items():
        if not words(line) or roots.get(position) == position:
            kept_lines[position[0]].append(line)
    return {
        doc_id: text and "\n".join(kept_lines[doc_id]) for doc_id, text in texts.items()
    }


def find_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(float(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [span for _, _, span in sorted(matches)]


def brute_force_neighbours(vectors, query_ids, k):
    """Return the top-k (id, inner product) pairs for each query."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = {}
    for query in query_ids:
        scores = (matrix * np.array(vectors[query], np.float64)).sum(axis=1)
        neighbours[query] = [
            (ids[i], scores[i])
            for i in np.lexsort((ids, -scores))[: k + 1]
            if ids[i] != query
        ][:k]
    return neighbours


def top_k_inner_products(embeddings, query_ids, k, scale=64):
    """Return (query id, rank, vector id, score) rows. Scores use arbitrary-precision integers, then clamp to int64."""
    limit = 2**63 - 1
    quantized = {
        vec_id: [max(-limit - 1, min(math.floor(scale * x), limit)) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id in sorted(quantized.keys() & query_ids):
        products = {
            vec_id: sum(map(mul, quantized[query_id], vector))
            for vec_id, vector in quantized.items()
        }
        scores = {
            vec_id: max(-limit, min(score, limit))
            for vec_id, score in products.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def group_conversations(rows):
    """Group (id, turn, role, text) rows into an ordered list of turns per conversation id."""
    sorted_rows = sorted(
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    return {
        conv_id: [row[3:] for row in group]
        for conv_id, group in groupby(sorted_rows, lambda row: row[0])
    }


def build_trie_nodes(conversations):
    """Build prefix trie rows, each with a digest of the conversation ids that end there. Nodes are keyed by full prefix."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_bytes = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def build_row(node, ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        counts = len(ids), len(children[node]), leaf_counts[node], saved_bytes[node]
        return (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            *counts,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(node, ids) for node, ids in members.items())


def reference_importance_sample(
    texts, targets, percent, seed, min_words=20, max_words=1, buckets=10_000
):
    """Return (id, feature count, weight, score, rank) for each text."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + size]
            for size in range(1, max_words + 1)
            for i in range(len(tokens) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    def gumbel_noise(doc_id):
        uniform = (
            int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        return math.floor(-1000 * math.log(-math.log(uniform)))

    features = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    corpus_counts = Counter(chain(*features.values()))
    target_counts = Counter(chain(*map(hash_ngrams, targets)))
    corpus_size = corpus_counts.total() + buckets
    target_size = target_counts.total() + buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_size
        / ((corpus_counts[bucket] + 1) * target_size)
        for bucket in corpus_counts
    }
    weights = {
        doc_id: sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in features[doc_id]
        )
        for doc_id in texts
    }
    scores = {
        doc_id: weight + gumbel_noise(doc_id) for doc_id, weight in weights.items()
    }
    eligible = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, text in texts.items()
        if len(tokenize(text)) >= min_words
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: len(eligible) * percent // 100], 1
        )
    }
    return [
        (
            doc_id,
            len(features[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in sorted(texts)
    ]
