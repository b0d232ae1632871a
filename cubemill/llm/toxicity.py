"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (see :mod:`cubemill.llm.abuse_grammar`) gives every clause a weight: high for a threat
or an insult aimed at the reader, low for one that is negated or in reported speech. A text's score
increases with the sum of these weights and decreases slowly with its length. Labels are used to
extend the insult lexicon to the corpus's languages and fit the weights. Scoring needs no shuffle.
"""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, sqrt

from cubemill.llm import abuse_grammar
from cubemill.llm.abuse_grammar import PRIOR_WEIGHTS, ClauseMatcher
from cubemill.llm.batches import MIB, TokenizedTexts, run_bounds, split_batches
from cubemill.llm.frames import (
    Batches,
    bounded_sample,
    with_derived_columns,
    map_batches,
    map_texts,
    materialise,
)
from cubemill.llm.logistic import fit_logistic, sigmoid

# The log odds are: bias + gain * log(floor + total clause weight) - dilution * log(length).
_PRIOR_LINK = {"bias": -0.5, "gain": 3.0, "dilution": 0.8}
_LINK_SPREAD = [2.0, 2.0, 0.3]
_WEIGHT_SPREAD = 0.7
_WEIGHT_FLOOR = 0.1
_SHORT_TEXT_TOKENS = 50

_STEM_LENGTHS = range(3, 9)
_MAX_CUE_LENGTH = 40
_MIN_PRECISION = 0.5
_MIN_NEW_DOCUMENTS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a lexicon and grammar, pattern weights and a link function.

    The defaults detect explicit abuse in four languages without any labels.
    """

    matcher: ClauseMatcher = field(default_factory=ClauseMatcher)
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    link: tuple[float, ...] = tuple(_PRIOR_LINK.values())

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        max_candidates: int = 2000,
    ) -> "ToxicityModel":
        """Fit a model on at most ``sample_rows`` of the ``labels`` (``doc_id``, ``toxic``).

        New insults are selected from the ``max_candidates`` words and stems most associated with
        the label. Null labels are ignored, a document with conflicting labels is toxic, and texts
        are deduplicated. Returns the default model unless both classes have examples.
        """
        examples = _build_training_examples(docs, labels, sample_rows)
        totals = dict(examples.groupBy("is_toxic").count().collect())
        if len(totals) < 2:
            return cls()
        matcher = ClauseMatcher(
            _learn_insults(examples, totals[True], totals[False], max_candidates)
        )
        schema = "is_toxic boolean, amounts array<double>, tokens long"
        rows = sorted(
            map_batches(
                examples, partial(_match_examples, matcher=matcher), schema
            ).collect()
        )
        is_toxic, amounts, tokens = (np.array(column, float) for column in zip(*rows))

        # Fit the weights in log space to keep them positive.
        prior = np.concatenate([np.log(cls.weights), cls.link])
        prior_scale = np.array([_WEIGHT_SPREAD] * len(cls.weights) + _LINK_SPREAD)
        fitted = fit_logistic(
            partial(_log_odds, amounts, tokens), is_toxic, prior, prior_scale
        )
        log_weights, link = np.split(fitted, [len(cls.weights)])
        return cls(matcher, tuple(np.exp(log_weights).tolist()), tuple(link.tolist()))

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``n_clauses`` of each text in a batch."""
        amounts, n_clauses, tokens = self.matcher.match(texts)
        log_odds, _ = _log_odds(
            amounts, tokens, np.concatenate([np.log(self.weights), self.link])
        )
        scores = np.where(n_clauses > 0, sigmoid(log_odds), 0.0)
        return pa.StructArray.from_arrays([scores, n_clauses], ["score", "n_clauses"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``n_clauses``, the number of matched clauses.

    Only ``text`` is read. Null texts, empty texts and texts with no matched clause score 0. Each
    row is scored independently.
    """
    columns = ("score", "n_clauses")
    return with_derived_columns(
        docs,
        _score_column(model),
        lambda result: {name: result[name] for name in columns},
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, leaving the columns unchanged."""
    return docs.filter(_score_column(model)["score"] < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return map_texts(col("text"), model.score, "score double, n_clauses long")


def _log_odds(
    amounts: np.ndarray, tokens: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log odds and the Jacobian w.r.t. the log weights and link parameters."""
    *log_weights, bias, gain, length_penalty = parameters
    weighted = amounts * np.exp(log_weights)
    total_weight = _WEIGHT_FLOOR + weighted.sum(axis=1)
    link_grad = [
        np.ones(len(tokens)),
        np.log(total_weight),
        -np.log1p(tokens / _SHORT_TEXT_TOKENS),
    ]
    log_odds = bias + gain * link_grad[1] + length_penalty * link_grad[2]
    return log_odds, np.column_stack(
        [gain * weighted / total_weight[:, None], *link_grad]
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("is_toxic"))
    )
    sample = broadcast(bounded_sample(doc_labels, ["doc_id"], sample_rows))
    texts = docs.select("doc_id", col("text").cast("string")).filter("text != ''")
    deduped = texts.join(sample, "doc_id").groupBy("text").agg(bool_or("is_toxic"))
    return materialise(deduped.toDF("text", "is_toxic"), "examples")


def _learn_insults(
    examples: DataFrame, n_toxic: int, n_clean: int, max_candidates: int
) -> dict[str, float]:
    """Extend the built-in insult lexicon with cues that cover the remaining toxic examples.

    Each cue maps to its smoothed precision: the fraction of examples containing it that are toxic.
    """
    built_in = abuse_grammar.built_in_insults()
    support = col("toxic") + col("clean")
    association = (col("toxic") / n_toxic - col("clean") / n_clean) / sqrt(support)
    candidates = (
        map_batches(examples, _count_cues, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (col("toxic") >= _MIN_NEW_DOCUMENTS)
            & (col("toxic") >= _MIN_PRECISION * support)
        )
        .orderBy(association.desc(), "cue")
        .limit(max_candidates)
    )
    cues = list(dict.fromkeys([*built_in, *(row.cue for row in candidates.collect())]))

    bitmaps = map_batches(
        examples, partial(_find_cues, cues=cues), "is_toxic boolean, cues binary"
    )
    table = bitmaps.toArrow()
    is_toxic = table["is_toxic"].to_numpy()
    bits = np.frombuffer(b"".join(table["cues"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
    has_cue = np.unpackbits(bits, axis=1, count=len(cues)).view(bool)
    toxic_matches = has_cue[is_toxic]
    clean_counts = has_cue[~is_toxic].sum(axis=0)
    precision = (toxic_matches.sum(axis=0) + 1) / (has_cue.sum(axis=0) + 1)
    selected = _greedy_cover(toxic_matches, clean_counts, cues, len(built_in))
    return {cues[cue_idx]: float(precision[cue_idx]) for cue_idx in selected}


def _greedy_cover(
    toxic_matches: np.ndarray, clean_counts: np.ndarray, cues: list[str], n_seeds: int
) -> list[int]:
    """Select cue indices by greedy set cover, always including the first ``n_seeds`` cues.

    Each selected cue halves the residual weight of the toxic examples that contain it. This skips
    benign words that toxic texts share by chance. Ties go to the longest cue.
    """
    example_idx, cue_idx = np.nonzero(toxic_matches)
    residuals = np.ones(len(toxic_matches))
    selected = []
    tie_breaker = 1e-6 * np.array([len(cue.rstrip("*")) for cue in cues])
    while True:
        coverage = np.bincount(cue_idx, residuals[example_idx], len(cues))
        gains = coverage * coverage / (coverage + clean_counts + 1e-9) + tie_breaker
        best = len(selected) if len(selected) < n_seeds else int(gains.argmax())
        if len(selected) >= n_seeds and gains[best] < _MIN_NEW_DOCUMENTS:
            return selected
        selected.append(best)
        residuals[toxic_matches[:, best]] /= 2
        # A longer or shorter form of the selected cue would double-count the same words.
        overlaps = np.array(
            [_subsumes(cue, cues[best]) or _subsumes(cues[best], cue) for cue in cues]
        )
        is_new = ~(overlaps[cue_idx] & toxic_matches[example_idx, best])
        example_idx = example_idx[is_new]
        cue_idx = cue_idx[is_new]


def _subsumes(cue: str, other: str) -> bool:
    return cue == other or (cue.endswith("*") and other.startswith(cue[:-1]))


def _distinct_pairs(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | codes)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return pairs >> 32, pairs & (2**32 - 1)


def _tokens_by_text(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(tokens.bounds)
    return _distinct_pairs(np.repeat(np.arange(len(lengths)), lengths), tokens.codes)


def _count_cues(batches: Batches) -> Batches:
    """Count the toxic and clean examples that contain each word and stem, per batch."""
    for batch in split_batches(batches, "text", 8 * MIB):
        tokens = abuse_grammar.tokenize(batch["text"])
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        text_idx, codes = _tokens_by_text(tokens)
        is_short = pc.less_equal(pc.utf8_length(tokens.distinct), _MAX_CUE_LENGTH)
        words = pc.if_else(is_short, tokens.distinct, None)
        for terms in (
            words,
            *(abuse_grammar.extract_stems(tokens.distinct, n) for n in _STEM_LENGTHS),
        ):
            cues = terms.dictionary_encode(null_encoding="encode")
            example_idx, cue_idx = _distinct_pairs(
                text_idx, cues.indices.to_numpy()[codes]
            )
            support = np.bincount(cue_idx, minlength=len(cues.dictionary))
            n_toxic = np.bincount(
                cue_idx[is_toxic[example_idx]], minlength=len(support)
            )
            counts = {
                "cue": cues.dictionary,
                "toxic": n_toxic,
                "clean": support - n_toxic,
            }
            yield pa.record_batch(counts).drop_null()


def _find_cues(batches: Batches, cues: list[str]) -> Batches:
    """Yield each example's label and a bitmap of the ``cues`` it contains."""
    for batch in split_batches(batches, "text", 8 * MIB):
        tokens = abuse_grammar.tokenize(batch["text"])
        text_idx, codes = _tokens_by_text(tokens)
        has_cue = np.zeros((len(batch), len(cues) + 1), bool)
        for token_idx, cue_idx in abuse_grammar.match_cues(tokens.distinct, cues):
            token_to_cue = np.full(len(tokens.distinct), len(cues))
            token_to_cue[token_idx] = cue_idx
            has_cue[text_idx, token_to_cue[codes]] = True
        bitmaps = [row.tobytes() for row in np.packbits(has_cue[:, :-1], axis=1)]
        yield pa.record_batch({"is_toxic": batch["is_toxic"], "cues": bitmaps})


def _match_examples(batches: Batches, matcher: ClauseMatcher) -> Batches:
    for batch in split_batches(batches, "text", 8 * MIB):
        amounts, _, tokens = matcher.match(batch["text"])
        columns = {
            "is_toxic": batch["is_toxic"],
            "amounts": list(amounts),
            "tokens": tokens,
        }
        yield pa.record_batch(columns)
