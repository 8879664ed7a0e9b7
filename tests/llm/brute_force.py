"""Brute-force reference implementations that share no code with the operators under test."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def repeated_positions(items: Sequence, width: int, counts: Counter) -> set[int]:
    """Return the positions covered by any window that occurs more than once in `counts`."""
    starts = (
        i
        for i, window in enumerate(sliding_windows(items, width))
        if counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(width)}


def edit_distance(pattern: Sequence, text: Sequence, *, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to `text`, or to its closest substring if `anywhere`."""
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def remove_repeated_spans(texts: Sequence[str | None], k: int) -> list[list[str]]:
    counts = Counter(
        window for text in texts for window in sliding_windows(words(text), k)
    )
    positions_to_remove = [repeated_positions(words(text), k, counts) for text in texts]
    return [
        [word for position, word in enumerate(words(text)) if position not in removed]
        for text, removed in zip(texts, positions_to_remove, strict=True)
    ]


def removed_lines(
    texts: Sequence[str], max_edits: int, min_words: int
) -> list[list[int]]:
    def is_near_duplicate(left: list[str], right: list[str]) -> bool:
        long_enough = min(len(left), len(right)) >= min_words
        return left == right or (
            long_enough and edit_distance(left, right) <= max_edits
        )

    seen_lines = []
    removed_by_doc = [[] for _ in texts]
    for text, removed in zip(texts, removed_by_doc, strict=True):
        for line_no, line in enumerate(map(words, text.split("\n"))):
            if line and any(is_near_duplicate(line, other) for other in seen_lines):
                removed.append(line_no)
            seen_lines.append(line)
    return removed_by_doc


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    lowered = words((text or "").encode().lower().decode())
    return set(sliding_windows(lowered, min(width, len(lowered)))) if lowered else set()


def cluster_near_duplicates(
    texts: Mapping[int, str | None], percent: int = 75
) -> dict[int, int]:
    """Map each id to its connected component's minimum id, skipping pairs that share no shingle."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), count))
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), shared in overlaps.items():
        if b not in groups[a] and 100 * shared >= percent * (
            len(sets[a]) + len(sets[b]) - shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def compute_text_stats(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            repeated_positions(tokens, 5, Counter(sliding_windows(tokens, 5)))
        ),
    }


def find_strong_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
