"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import bisect
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def text_measures(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def license_mentions(text: str | None) -> tuple:
    """Return (n_words, n_base, first_word, last_word, base_labels)."""
    words = PLAIN_WORD.findall(_ascii_lower(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = {
        i: label
        for label, phrase in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    }
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        sorted(set(matches.values())),
    )


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(_digits(value)))
    )
    return 12 <= len(_digits(value)) <= 19 and luhn_sum % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII rule match, sorted by start offset."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ipv4_address),
        "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = WORD.findall(_ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def similarity_components(
    texts: Mapping[int, str | None], width: int, threshold: float
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) per document, using exact pairwise Jaccard similarity."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    cutoff = Fraction(str(threshold))
    inverted_index = defaultdict(list)
    neighbors = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap * cutoff.denominator >= cutoff.numerator * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                neighbors[doc_id].append(other_id)
                neighbors[other_id].append(doc_id)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    ]


def top_k(
    queries: Mapping[int, Sequence[int]],
    candidates: Mapping[int, Sequence[int]],
    k: int,
) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's top `k` candidates by dot product, excluding itself."""
    hits = []
    for query_id, query in queries.items():
        others = [
            (vec_id, vector)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing, placing one item at a time."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)
