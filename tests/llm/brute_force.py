"""Brute-force reference implementations of the operators, over ``{doc_id: text}`` dicts."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def windows(tokens: list, width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        if kind == "card":
            luhn_doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
            return (
                12 <= len(digits) <= 19
                and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    starts = [
        start for start, window in enumerate(windows(tokens, 8)) if counts[window] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(8)}),
    )


def build_shingle_sets(texts: dict, width: int) -> dict[int, frozenset]:
    """Return the set of distinct shingles for each document."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = lowercase_words(text)
        shingle_sets[doc_id] = frozenset(
            windows(tokens, min(width, len(tokens))) if tokens else ()
        )
    return shingle_sets


def find_jaccard_pairs(shingle_sets: dict, percent: int) -> list[tuple[int, int]]:
    """Return the id pairs whose Jaccard similarity is at least ``percent`` percent."""
    pairs = []
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(set_a), len(set_b)) < percent * max(len(set_a), len(set_b), 1):
            continue
        overlap = len(set_a & set_b)
        if 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            pairs.append((a, b))
    return pairs


def find_jaccard_groups(
    texts: dict, width: int, percent: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest id in its connected component."""
    shingle_sets = build_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in find_jaccard_pairs(shingle_sets, percent):
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def strip_repeated_passages(texts: dict, width: int) -> dict[int, tuple[int, int, str]]:
    """Return each document's word count, removed word count, and remaining text."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        starts = [
            start
            for start, window in enumerate(windows(tokens, width))
            if window in seen
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        remaining = [
            word for position, word in enumerate(tokens) if position not in removed
        ]
        result[doc_id] = len(tokens), len(removed), " ".join(remaining)
        seen.update(windows(tokens, width))
    return result


def compute_unigram_scores(
    train_texts: list, texts: dict
) -> dict[int, tuple[int, int, float]]:
    """Return each document's token count, known-token count, and log10 probability.

    Uses a unigram model with add-one smoothing.
    """
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    result = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        result[doc_id] = (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            score,
        )
    return result


def ppm_code_length(train_texts: list[str], text: str, order: int) -> float:
    """Return the PPM code length of a text in bits, using escape method C and full exclusion."""

    def to_context_pairs(doc: str) -> list[tuple[bytes, int]]:
        data = b" " * order + doc.lower().encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    context_counts: dict[bytes, Counter] = {}
    for context, byte in (
        pair for doc in train_texts for pair in to_context_pairs(doc)
    ):
        for skip in range(order + 1):
            context_counts.setdefault(context[skip:], Counter())[byte] += 1
    bits = 0.0
    for context, byte in to_context_pairs(text):
        excluded: set[int] = set()
        for counts in filter(
            None, (context_counts.get(context[skip:]) for skip in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fewest_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            substitution_cost = prev_costs[column] + (passage_char != text_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[column] + 1)
            )
    return min(costs)


def allocate_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate a budget by weight, redistributing any excess over each source's epoch cap."""
    targets = dict.fromkeys(sizes, 0.0)
    while budget > 1e-9 and (
        below_cap := [s for s in sizes if targets[s] < max_epochs * sizes[s]]
    ):
        per_weight = budget / sum(weights[source] for source in below_cap)
        for source in below_cap:
            increment = min(
                per_weight * weights[source],
                max_epochs * sizes[source] - targets[source],
            )
            targets[source] += increment
            budget -= increment
    return targets
