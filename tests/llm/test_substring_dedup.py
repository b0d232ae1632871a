import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubemill.llm import queries, substring_dedup
from cubemill.llm.anchors import find_anchor_spans
from cubemill.llm.batches import lengths_to_bounds
from cubemill.llm.substring_dedup import remove_repeated_substrings
from cubemill.llm.suffix_arrays import permuted_lcp, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    get_executed_plan,
    prose,
    read_texts,
    uncoalesced,
    with_conflicting_columns,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab" * 5, b"\0", b"\xff"]), max_size=80
)


@settings(deadline=None, max_examples=300)
@given(st.binary(max_size=200) | REPETITIVE_CHUNKS.map(b"".join))
def test_suffix_array_and_lcp_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = [b"", *(data[start:] for start in order)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp(text, order)[order].tolist() == expected_lcp


def test_every_window_has_one_anchor_and_equal_windows_share_it():
    passage = prose(0, 300)
    texts = [
        text.encode()
        for text in (passage, "", "short", prose(1, 4500) + passage, "ab" * 200)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    spans = find_anchor_spans(
        data, lengths_to_bounds([len(text) for text in texts]), 100
    )
    anchors, windows = {}, []
    for text_idx, start, stop, anchor, _ in zip(*spans):
        for offset in range(start, stop):
            windows.append((text_idx, offset))
            assert (
                anchors.setdefault(texts[text_idx][offset : offset + 100], anchor)
                == anchor
            )
    assert windows == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 99)
    ]
    assert len(spans.anchor) < len(windows) / 25


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = read_texts(data_dir)
    expected = [
        (
            n,
            len(texts[n].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            digest.hexdigest(),
        )
        for n, (spans, deduplicated) in brute_force.without_repeated_substrings(
            texts, 100
        ).items()
        for digest in [hashlib.sha256(deduplicated)]
    ]
    result = queries.repeated_substrings(spark, data_dir)
    assert sorted(result.collect()) == expected
    assert "ReusedExchange" in get_executed_plan(result), "the texts are shuffled once"


@pytest.mark.parametrize("min_bytes, crowd_size", [(100, 1000), (100, 3), (12, 5)])
def test_injected_duplicates_match_brute_force(spark, min_bytes, crowd_size):
    rng = random.Random(2)
    passages = [prose(n, words) for n, words in enumerate([3, 8, 13, 14, 15, 40, 700])]
    passages += ["-" * 100, "-" * 101, "na" * 3000, "x" * 99, "\0" * 130, "日本語" * 12]
    texts = {
        n: "".join(rng.choices(passages, k=rng.randrange(6))) for n in range(-3, 90)
    }
    texts |= {
        100 + n: prose(100 + n, 20) + passages[5] + prose(200 + n, 20)
        for n in range(40)
    }
    texts[999] = prose(7, 30_000) + passages[6] + prose(7, 400)
    with uncoalesced(spark):
        docs = documents(spark, list(texts.items())[::-1])
        rows = remove_repeated_substrings(docs, min_bytes, crowd_size).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }
    assert actual == brute_force.without_repeated_substrings(texts, min_bytes)


def test_handles_null_empty_and_duplicate_rows(spark):
    text = "".join(map(str, range(10, 70)))
    full_span, data = [(0, 120)], text.encode()
    rows = [*[(1, text), (2, text)] * 2, (2, "own"), (None, text), (3, None), (4, "")]
    cleaned = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(cleaned) == [
        *[(1, 120, [], data)] * 2,
        *[(2, 120, full_span, b"")] * 2,
        (2, 3, [], b"own"),
        (3, 0, [], b""),
        (4, 0, [], b""),
        (None, 120, [], data),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def count_cross_shard_rows(spark, monkeypatch, texts, crowd_size):
    """Count the rows the shards emit for ``texts`` and assert the result matches brute force."""
    original_settle = substring_dedup._settle_across_shards
    row_counts = []

    def settle_spy(shard_results, *args):
        row_counts.append(shard_results.count())
        return original_settle(shard_results, *args)

    monkeypatch.setattr(substring_dedup, "_settle_across_shards", settle_spy)
    with uncoalesced(spark):
        docs = documents(spark, list(texts.items()))
        rows = remove_repeated_substrings(docs, 100, crowd_size).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }
    assert actual == brute_force.without_repeated_substrings(texts, 100)
    return row_counts[0]


@pytest.mark.parametrize("common_bytes", [70, 1500])
def test_common_text_does_not_emit_one_row_per_window(spark, monkeypatch, common_bytes):
    common_text = prose(0, 400)[:common_bytes]
    texts = {n: prose(n, 20) + common_text + prose(1000 + n, 20) for n in range(1, 201)}
    assert count_cross_shard_rows(spark, monkeypatch, texts, crowd_size=50) < 20 * len(
        texts
    )
