import math
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from cubemill.llm import inputs, queries
from cubemill.llm.token_counts import PreTokenTrie, UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    read_texts,
    with_conflicting_columns,
)

SMALL_VOCABULARY = UnigramVocabulary(
    {"▁": -2.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -1.0, "bab": -3.5}
)


def make_segmentation_oracle(vocabulary):
    """Return a function that finds the minimum (cost, token count) over a string's segmentations."""

    @cache
    def min_cost(suffix):
        if not suffix:
            return 0, 0
        prefixes = [
            (stop, round(-vocabulary.log_probs[suffix[:stop]] * 1e6), 1)
            for stop in range(1, len(suffix) + 1)
            if suffix[:stop] in vocabulary.log_probs
        ]
        if suffix[0] not in vocabulary.log_probs:
            n_bytes = len(suffix[0].encode())
            prefixes.append(
                (1, round(-vocabulary.byte_log_prob * 1e6) * n_bytes, n_bytes)
            )
        return min(
            (cost + min_cost(suffix[i:])[0], n + min_cost(suffix[i:])[1])
            for i, cost, n in prefixes
        )

    return min_cost


def summarize_tokenization(text, oracle):
    word_stats = [oracle("▁" + word.decode()) for word in (text or "").encode().split()]
    return (
        len(word_stats),
        sum(n for _, n in word_stats),
        -sum(cost for cost, _ in word_stats) / 1e6,
    )


def test_query_matches_brute_force_and_approximates_sentencepiece_count(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.001"
    model_file = inputs.tokenizer_file("piece_bpe_32k.model")
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    texts = read_texts(data_dir)
    assert sum(map(math.exp, vocabulary.log_probs.values())) == pytest.approx(1)

    result = queries.token_counts(spark, data_dir)
    oracle = make_segmentation_oracle(vocabulary)
    actual = {row.doc_id: row[1:] for row in result.collect()}
    assert actual == {
        doc_id: summarize_tokenization(text, oracle) for doc_id, text in texts.items()
    }
    reference_count = sum(
        map(
            len,
            SentencePieceProcessor(model_file=model_file).encode(list(texts.values())),
        )
    )
    assert sum(tokens for _, tokens, _ in actual.values()) == pytest.approx(
        reference_count, rel=0.06
    )
    assert "Exchange" not in get_executed_plan(result)


def test_trie_stores_shared_prefix_once():
    trie = PreTokenTrie(["tea", "team", "teams", "ten", "to"])
    assert trie.branches == [(0, "tea"), (3, "m"), (4, "s"), (2, "n"), (1, "o")]


def test_counts_tokens_for_edge_case_rows(spark):
    texts = [None, "", " \n", "aab", "aab", "abab ab\tbab", "é日a", "a\xa0b"]
    rows = [(None if n % 2 else 1, text) for n, text in enumerate(texts)]
    result = count_tokens(
        with_conflicting_columns(documents(spark, rows)), SMALL_VOCABULARY
    ).collect()
    assert [(row.n_pre_tokens, row.n_tokens, row.log_prob) for row in result] == [
        summarize_tokenization(text, make_segmentation_oracle(SMALL_VOCABULARY))
        for text in texts
    ]
    assert result[3].n_tokens == 2, "of two equally likely cuts, the shorter"
    assert result[3].value == "theirs"


def test_very_long_word_is_not_truncated(spark):
    docs = documents(spark, [(1, "a" + "bab" * 100_000)])
    assert count_tokens(docs, SMALL_VOCABULARY).first().n_tokens == 100_001


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), SMALL_VOCABULARY).collect() == []
