"""Naive Python reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from itertools import combinations, product

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A simple regex for each kind of PII.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def covered_positions(words, width, is_match):
    match_starts = [
        i for i, window in enumerate(sliding_windows(words, width)) if is_match(window)
    ]
    return {start + offset for start in match_starts for offset in range(width)}


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(sliding_windows(words, 8))
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(covered_positions(words, 8, lambda window: window_counts[window] > 1)),
    )


def remove_repeated_windows(texts, width):
    """Return each text's words, excluding those covered by a window repeated in the corpus."""
    tokenized = [split_words(text) for text in texts]
    counts = Counter(
        window for words in tokenized for window in sliding_windows(words, width)
    )
    repeated = [
        covered_positions(words, width, lambda window: counts[window] > 1)
        for words in tokenized
    ]
    return [
        [w for i, w in enumerate(words) if i not in positions]
        for words, positions in zip(tokenized, repeated)
    ]


def benchmark_hits(texts, items, width=10):
    """Return the word count, matched word positions and matched item IDs for each text."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_window = {}
    for item_id, text in items:
        if words := tokenize(text):
            for window in sliding_windows(words, min(width, len(words))):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    results = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_window)):
            matched_positions |= covered_positions(
                words, size, item_ids_by_window.__contains__
            )
            matched_ids.update(
                *(
                    item_ids_by_window.get(window, ())
                    for window in sliding_windows(words, size)
                )
            )
        results.append(
            (len(words), sorted(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def build_shingles(text, width=5):
    words = split_words((text or "").translate(_LOWER))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def similarity_groups(docs, width=5, min_percent=80):
    """Return each document's ID, shingle count and the smallest ID in its near-duplicate group."""
    shingle_sets = [build_shingles(text, width) for _, text in docs]
    labels = list(range(len(docs)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        is_similar = overlap and 100 * overlap >= min_percent * (
            len(a) + len(b) - overlap
        )
        if is_similar and labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {}
    for (doc_id, _), label in zip(docs, labels):
        ids_by_label.setdefault(label, set()).add(doc_id)
    return [
        (doc_id, len(shingles), min(ids_by_label[label] - {None}, default=None))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
    ]


def _is_valid(kind, value):
    digits = [int(char) for char in value if char in string.digits]
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def revealing_terms(texts, min_disclosure, min_texts):
    """Return the maximum disclosure score of each risky term, per distinct text.

    Assumes that the texts contain only plain words and addresses.
    """
    terms = {text: set(re.findall(r"[^\W_]+", text.lower())) for text in texts}
    entities = {
        text: {text[start:end] for _, start, end in find_pii_spans(text)}
        for text in terms
    }
    doc_freq = Counter(
        item for text in terms for item in [*terms[text], *entities[text]]
    )
    pairs = {text: list(product(entities[text], terms[text])) for text in terms}
    cooccurrences = Counter(pair for text in terms for pair in pairs[text])

    scores_by_text = {text: {} for text in terms}
    for text, term_scores in scores_by_text.items():
        for entity, term in pairs[text]:
            prior = doc_freq[entity] / len(terms)
            disclosure = math.log(
                cooccurrences[entity, term] / doc_freq[term] / prior
            ) / -math.log(prior)
            if (
                cooccurrences[entity, term] >= min_texts
                and disclosure >= min_disclosure
            ):
                term_scores[term] = max(term_scores.get(term, 0), disclosure)
    return scores_by_text
