"""Brute-force reference implementations of the operators in plain Python, not intended to scale."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_shared_lines(
    docs: Sequence[tuple], min_documents: int = 2, keep_first: bool = True
) -> list[tuple]:
    """Return (id, deduplicated text, original line count, dropped line count) for each (id, text)."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[ascii_lower(line.strip(WHITESPACE))].add(doc_id)

    def should_keep(doc_id, line: str) -> bool:
        key = ascii_lower(line.strip(WHITESPACE))
        if len(key) < 10 or len(doc_ids_by_line[key]) < min_documents:
            return True
        return keep_first and doc_id == min(doc_ids_by_line[key] - {None})

    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each node's degree and the minimum id in its connected component."""
    degrees = Counter()
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees.update((left, right))
            if components[left] is not components[right]:
                components[left] |= components[right]
                for node in components[right]:
                    components[node] = components[left]
    component_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return [
        (degrees[node], component_id) for node, component_id in enumerate(component_ids)
    ]


def find_jaccard_components(
    docs: Sequence[tuple], threshold_percent: int = 80, width: int = 5
) -> list[tuple]:
    """Return (id, shingle count, component id, degree) for each (id, text)."""
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingle_set(text, width) for _, text in docs]

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = find_connected_components(ids, is_similar)
    return [
        (doc_id, len(shingles), component_id, degree)
        for doc_id, shingles, (degree, component_id) in zip(
            ids, shingle_sets, components
        )
    ]
