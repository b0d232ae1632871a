"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter, defaultdict


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def find_duplicate_groups(texts, shingle_size, min_jaccard_percent):
    """Map each document id to its shingle count and the smallest id in its connected component."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    postings, component_ids = defaultdict(list), {doc_id: doc_id for doc_id in texts}
    for current_id, shingle_set in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingle_set for other_id in postings[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= min_jaccard_percent * (
                len(shingle_set) + len(shingle_sets[other_id]) - overlap
            ):
                min_id, max_id = sorted(
                    (component_ids[current_id], component_ids[other_id])
                )
                component_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in component_ids.items()
                }
        for shingle in shingle_set:
            postings[shingle].append(current_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }


def mark_repeated_units(sequences, window, counts=lambda ngram: True):
    """Return a mask per document id, flagging units covered by an n-gram that occurred earlier."""
    seen, masks = set(), {}
    for doc_id, units in sorted(sequences.items()):
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - window + 1):
            if (ngram := units[start : start + window]) in seen:
                masks[doc_id][start : start + window] = [True] * window
            elif counts(ngram):
                seen.add(ngram)
    return masks


def without_repeated_substrings(texts, window):
    """Map each document id to its removed spans and remaining bytes."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            [match.span() for match in re.finditer(b"\x01+", bytes(mask))],
            bytes(
                byte
                for byte, is_repeated in zip(encoded_texts[doc_id], mask)
                if not is_repeated
            ),
        )
        for doc_id, mask in mark_repeated_units(encoded_texts, window).items()
    }


def without_repeated_lines(texts, window=3):
    lines = {doc_id: tuple(text.split("\n")) for doc_id, text in texts.items() if text}
    masks = mark_repeated_units(
        lines, window, counts=lambda ngram: "".join(ngram).strip(" \t\r")
    )
    return texts | {
        doc_id: "\n".join(
            line
            for line, is_repeated in zip(lines[doc_id], masks[doc_id])
            if not is_repeated
        )
        for doc_id in lines
    }


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def contamination(text, items, window=13):
    """Return a text's word count, matched word count, matched item ids and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        if words := tokenize_words(item_text):
            for start in range(max(len(words) - window + 1, 1)):
                item_ids_by_ngram[words[start : start + window]].add(item_id)
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if (ngram := words[start : start + size]) in item_ids_by_ngram:
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[ngram]
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )
