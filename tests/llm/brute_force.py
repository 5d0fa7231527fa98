"""Brute-force reference implementations of the corpus operators. ``texts`` maps document ids to texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_groups(texts: dict, threshold: str) -> dict[int, tuple[int, int]]:
    """Map each id to its shingle count and the smallest id in its connected component of near-duplicates."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels, min_jaccard = {doc_id: doc_id for doc_id in texts}, Fraction(threshold)
    for a, b in combinations(texts, 2):
        if (
            labels[a] != labels[b]
            and (overlap := len(shingle_sets[a] & shingle_sets[b]))
            and overlap >= min_jaccard * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in texts}


def without_repeats(
    texts: dict, window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicate substrings, mapping each id to its maximal removed byte spans and its remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        removed_spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = removed_spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def nearest(vectors: dict, query_id: int, k: int) -> list[tuple[float, int]]:
    """Return (distance, id) for the ``k`` nearest neighbors of the query vector, excluding itself."""
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    distances = np.linalg.norm(
        np.array([vectors[i] for i in ids], float) - np.array(vectors[query_id], float),
        axis=1,
    )
    return sorted(zip(distances.tolist(), ids))[:k]


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_len = len(os.path.commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def spelling_variants(
    words: list[str], min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> list[tuple]:
    """Return (word, canonical form, root form, count, one-edit neighbor count, canonical form's count) per word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    canonical = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(canonical[word]) if word in canonical else word

    return [
        (
            w,
            canonical.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(canonical.get(w)),
        )
        for w, n in counts.items()
    ]


def apply_fill_in_middle(
    doc_id: int | None, text: str | None, unit: str = "line", fim_percent: int = 100
) -> tuple:
    """Apply fill-in-the-middle and return (unit count, format, prefix length, middle length, output text)."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else text
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_unigram_stats(text: str | None, counts: Counter) -> tuple[int, int, float]:
    """Return the text's token count, in-vocabulary token count and smoothed log10 probability under ``counts``."""
    doc_tokens = tokens(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return (
        len(doc_tokens),
        sum(t in counts for t in doc_tokens),
        math.fsum(math.log10((counts[t] + 0.5) / smoothed_total) for t in doc_tokens),
    )


def byte_probabilities(network, text: str) -> np.ndarray:
    """Return per-byte class probabilities from a bidirectional GRU."""
    data = text.encode()
    logits = np.tile(network.bias.T.astype(float), (len(data), 1))
    for direction, positions in enumerate(
        (range(len(data)), reversed(range(len(data))))
    ):
        hidden = np.zeros(network.recurrent.shape[-1])
        for position in positions:
            input_proj = network.inputs[direction, :, data[position]]
            hidden_proj = hidden @ network.recurrent[direction]
            update_gate, reset_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            hidden = (1 - update_gate) * hidden + update_gate * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[position] += network.readout[direction] @ hidden
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
