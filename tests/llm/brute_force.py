"""Unoptimised pure-Python reference implementations of the operators."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


def measures(text):
    """Return the text metrics (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text, width=5):
    tokens = words((text or "").translate(LOWER))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links(texts, threshold=Fraction(4, 5), width=5):
    """Given texts by ID, map each similar pair (smaller ID first) to its intersection size and Jaccard similarity."""
    shingle_sets = {
        doc_id: {hash(shingle) for shingle in shingles(text, width)}
        for doc_id, text in texts.items()
    }
    similar_pairs = {}
    for left_id, right_id in combinations(sorted(texts), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if intersection_size and intersection_size >= threshold * union_size:
            similar_pairs[left_id, right_id] = (
                intersection_size,
                intersection_size / union_size,
            )
    return similar_pairs


def similar_groups(texts, threshold=Fraction(4, 5), width=5):
    """Given texts by ID, map each ID to its shingle count and the smallest ID in its connected component."""
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in links(texts, threshold, width):
        min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
        parent[max_root] = min_root
    return {
        doc_id: (len(shingles(text, width)), find_root(doc_id))
        for doc_id, text in texts.items()
    }


def compute_source_targets(
    sizes, weight_pattern=(5, 2, 1), budget_ratio=Fraction(3, 2), max_epochs=2
):
    """Given sizes by source, return each source's target size, ordered by source."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(weight_pattern),
        )
    )
    capped = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in targets if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return {source: (capped | targets)[source] for source in weights}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def allocate_sainte_lague(votes, num_seats):
    """Return the winner of each seat in order, using the Sainte-Laguë method. Ties go to the first party."""
    seat_counts, winners = Counter(), []
    for _ in range(num_seats):
        winners.append(
            max(votes, key=lambda party: votes[party] / (2 * seat_counts[party] + 1))
        )
        seat_counts[winners[-1]] += 1
    return winners
