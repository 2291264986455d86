"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def expected_substring_dedup(rows: list[tuple], n: int) -> list[tuple]:
    """Return (doc_id, word count, removed count, remaining text) per row after substring dedup."""
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in ngrams(split_words(text), n):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for i, window in enumerate(ngrams(words, n)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed.update(range(i, i + n))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), remaining_text))
    return results


def expected_line_dedup(rows: list[tuple], n: int) -> list[tuple]:
    """Return (doc_id, remaining text, removed line numbers) per row after line deduplication."""

    def get_passages(text: str) -> list[tuple]:
        nonblank_lines = [
            (i, line) for i, line in enumerate(text.split("\n")) if split_words(line)
        ]
        return [tuple(zip(*window)) for window in ngrams(nonblank_lines, n)]

    first_seen = {}
    for doc_id, text in (row for row in rows if None not in row):
        for start, (_, passage) in enumerate(get_passages(text)):
            first_seen[passage] = min(
                first_seen.get(passage, (doc_id, start)), (doc_id, start)
            )
    results = [(*row, []) for row in rows if None in row]
    for doc_id, text in (row for row in rows if None not in row):
        duplicates = (
            indices
            for start, (indices, passage) in enumerate(get_passages(text))
            if first_seen[passage] < (doc_id, start)
        )
        removed = set().union(*duplicates)
        remaining_text = "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )
        results.append((doc_id, remaining_text, sorted(removed)))
    return results


def expected_passage_dedup(
    rows: list[tuple], min_lines: int, min_words: int, min_docs: int
) -> list[tuple]:
    """Like `expected_line_dedup`, but also deduplicate some passages shorter than `min_lines`.

    These must have at least `min_words` words or occur in at least `min_docs` documents.
    """

    def get_passages(text: str) -> list[tuple]:
        nonblank_lines = [
            (i, line) for i, line in enumerate(text.split("\n")) if split_words(line)
        ]
        windows_by_size = (
            enumerate(ngrams(nonblank_lines, n + 1)) for n in range(min_lines)
        )
        return [
            (start, *zip(*window))
            for windows in windows_by_size
            for start, window in windows
        ]

    occurrences = defaultdict(list)
    for doc_id, text in (row for row in rows if None not in row):
        for start, _, passage in get_passages(text):
            occurrences[passage].append((doc_id, start))
    first_seen = {
        passage: min(positions)
        for passage, positions in occurrences.items()
        if len(passage) == min_lines
        or len(split_words(" ".join(passage))) >= min_words
        or len({doc_id for doc_id, _ in positions}) >= min_docs
    }
    results = [(*row, []) for row in rows if None in row]
    for doc_id, text in (row for row in rows if None not in row):
        duplicates = (
            indices
            for i, indices, passage in get_passages(text)
            if passage in first_seen and first_seen[passage] < (doc_id, i)
        )
        removed = set().union(*duplicates)
        remaining_text = "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )
        results.append((doc_id, remaining_text, sorted(removed)))
    return results


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def expected_duplicate_groups(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    """Return (doc_id, shingle count, component id, whether the two ids are equal) per row.

    The component id is the lowest `doc_id` in the row's connected component.
    """
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(left) + len(right) - n_shared
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, len(shingles), min(components[node]), node == min(components[node]))
        for node, shingles in shingle_sets
    ]


def expected_quality_metrics(text: str | None) -> tuple:
    """Return the quality metrics for `text`.

    In order, these count words, word characters, symbols, duplicate lines, and the words and
    characters covered by repeated 5-grams.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeat_starts = [
        i for i, window in enumerate(ngrams(words, 5)) if ngram_counts[window] > 1
    ]
    repeated_indices = {i + offset for i in repeat_starts for offset in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        sum(len(words[i]) for i in repeated_indices),
    )


def expected_pii_spans(text: str) -> list[tuple]:
    """Return the valid matches of `BASE_PATTERNS`, ordered by kind and start offset."""

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def expected_mix_targets(rows: list[tuple]) -> dict:
    """Return the target word count per source for (source, text) rows.

    Weights cycle through 1, 2, 3, and each source is capped at 3 passes.
    """
    word_counts = defaultdict(int)
    for source, text in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            sum(word_counts.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]
