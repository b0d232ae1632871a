"""Token counting under a unigram model, using a pre-token trie to share work across prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of the distinct pre-tokens in a batch, runs the forward (Viterbi) recurrence once per node,
and records the token count at each terminal node. A document's count is the sum over its
pre-tokens. No shuffle is required.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from cubemill.llm.batches import MIB, split_words
from cubemill.llm.frames import with_derived_columns, map_texts

WORD_START = "▁"

# A path's score is packed into one integer: cost in millionths of a nat in the high bits, token
# count in the low bits. Sums are exact, and ties go to the segmentation with fewer tokens.
_UNITS_PER_NAT = 1_000_000
_COUNT_BITS = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """A vocabulary of subword pieces and their log probabilities.

    Out-of-vocabulary characters use byte fallback: one token per UTF-8 byte, each with log
    probability ``byte_log_prob``.
    """

    log_probs: Mapping[str, float]
    byte_log_prob: float = -30.0

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the vocabulary of a SentencePiece model, excluding special pieces.

        Unigram models provide log probabilities. BPE models only rank their pieces, so
        probabilities are assigned by Zipf's law and token counts only approximate the model's own.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        ranked = sorted(scores, key=scores.get, reverse=True)
        total = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return cls(
            {piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)}
        )

    def steps(self) -> dict[str, int]:
        """Map each piece to its encoded cost, and each prefix that is not itself a piece to 0."""
        prefixes = {
            piece[:stop]: 0 for piece in self.log_probs for stop in range(1, len(piece))
        }
        return prefixes | {
            piece: _encode_token_cost(log_prob)
            for piece, log_prob in self.log_probs.items()
        }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_pre_tokens``, plus the ``n_tokens`` and ``log_prob`` of the most likely segmentation.

    A pre-token is a word of any length, delimited by ASCII whitespace and prefixed with ``▁``.
    Null, empty and blank texts give zeros. Each row is counted independently, regardless of its id.
    """
    piece_costs = docs.sparkSession.sparkContext.broadcast(vocabulary.steps())
    byte_cost = _encode_token_cost(vocabulary.byte_log_prob)
    counts = map_texts(
        col("text"),
        lambda texts: _count_batch_tokens(texts, piece_costs.value, byte_cost),
        "n_pre_tokens long, n_tokens long, log_prob double",
        limit=20 * MIB,
    )
    columns = ("n_pre_tokens", "n_tokens", "log_prob")
    return with_derived_columns(
        docs, counts, lambda result: {name: result[name] for name in columns}
    )


class PreTokenTrie:
    """A path-compressed trie stored in depth-first order.

    Each branch is a ``(depth, suffix)`` pair: the length of the prefix shared with the previous
    pre-token, and the remaining characters leading to this pre-token's terminal node.
    """

    def __init__(self, sorted_pre_tokens: Iterable[str]):
        self.branches: list[tuple[int, str]] = []
        previous = ""
        for pre_token in sorted_pre_tokens:
            depth = 0
            for char, prev_char in zip(pre_token, previous):
                if char != prev_char:
                    break
                depth += 1
            self.branches.append((depth, pre_token[depth:]))
            previous = pre_token

    def terminal_scores(
        self, piece_costs: Mapping[str, int], byte_cost: int
    ) -> list[int]:
        """Return the Viterbi score at each terminal node, visiting every node once.

        A node stores its forward score and the partial piece matches that may still be extended,
        each with the score at its start. Only the nodes on the current path are kept in memory.
        """
        get_cost, scores = piece_costs.get, []
        path: list[list[tuple[str, int]]] = [[("", 0)]]
        for depth, suffix in self.branches:
            del path[depth + 1 :]
            node = path[-1]
            for char in suffix:
                char_cost = get_cost(char) or byte_cost * len(char.encode())
                best_score = node[-1][1] + char_cost
                partial_matches = []
                for piece, start_score in node:
                    piece += char
                    if (cost := get_cost(piece)) is not None:
                        partial_matches.append((piece, start_score))
                        if cost and start_score + cost < best_score:
                            best_score = start_score + cost
                partial_matches.append(("", best_score))
                path.append(node := partial_matches)
            scores.append(node[-1][1])
        return scores


def _encode_token_cost(log_prob: float) -> int:
    return (round(-log_prob * _UNITS_PER_NAT) << _COUNT_BITS) + 1


def _count_batch_tokens(
    texts: pa.Array, piece_costs: Mapping[str, int], byte_cost: int
) -> pa.StructArray:
    words = split_words(texts)
    order = pc.sort_indices(words.distinct).to_numpy()
    sorted_words = words.distinct.take(order).to_numpy(zero_copy_only=False)
    trie = PreTokenTrie(WORD_START + word for word in sorted_words)
    scores = trie.terminal_scores(piece_costs, byte_cost)
    costs, n_tokens = np.zeros((2, len(order)), np.int64)
    costs[order] = [score >> _COUNT_BITS for score in scores]
    n_tokens[order] = [score % (1 << _COUNT_BITS) for score in scores]
    columns = [
        np.diff(words.bounds),
        words.total(n_tokens),
        -words.total(costs) / _UNITS_PER_NAT,
    ]
    return pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens", "log_prob"])
