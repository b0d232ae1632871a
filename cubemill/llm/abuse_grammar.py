"""Detect abusive clauses with a lexicon and a composition of five finite-state transducers."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cubemill.llm.batches import TokenizedTexts, split_words
from cubemill.llm.transducers import Arc, Transducer

SYMBOLS = range(10)
WORD, STOP, QUOTE, REPORTER, NEGATOR, TARGET, INTENT, VIOLENCE, INSULT, AIMED_INSULT = (
    SYMBOLS
)

# Each pattern's contribution to a clause's weight, before any fitting.
PRIOR_WEIGHTS = {
    "insult": 1.0,
    "aimed": 2.0,
    "threat": 4.0,
    "negated": 0.25,
    "reported": 0.25,
}

# Lexicon for each token class in English, German, French and Spanish, a line or two per language.
_CLASS_WORDS = {
    STOP: ". ! ? ; … 。",
    QUOTE: '" “ ” „ « »',
    REPORTER: """said says called calls wrote writes told claimed claims shouted yelled quoted
        sagte sagt nannte schrieb behauptete
        dit disait traité écrit déclaré
        dijo llamó escribió afirmó""",
    NEGATOR: """not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't
        wouldn't can't cannot
        nicht kein keine nie niemals
        pas jamais aucun
        nunca jamás ningún""",
    TARGET: """you your you're yourself yourselves
        dich dir dein deine bist euch
        tu toi vous êtes
        tú eres usted ustedes sois""",
    INTENT: """will i'll we'll gonna going shall should deserve deserves
        werde werden sollte
        vais allons
        voy vamos""",
    VIOLENCE: """kill murder hurt stab shoot strangle lynch
        töten umbringen erschießen
        tuer frapper
        matar golpear""",
    INSULT: """idiot idiots moron morons imbecile cretin stupid dumb loser losers scum pathetic
        worthless jerk bastard
        dummkopf trottel vollidiot abschaum
        imbécile crétin abruti connard
        idiota imbécil estúpido escoria""",
}

# Scope, in tokens, of a negator, a target and a threat component.
_NEGATION_REACH = 3
_TARGET_REACH = 4
_THREAT_REACH = 3


def _reported_speech_arc(state: str, symbol: int) -> Arc:
    """Treat abuse in quotes or after a reporting verb as reported speech and emit ``WORD``."""
    if symbol == QUOTE:
        return Arc("direct" if state == "quoted" else "quoted", WORD)
    if symbol == REPORTER and state == "direct":
        return Arc("indirect", WORD)
    if symbol in (INSULT, VIOLENCE) and state != "direct":
        return Arc(state, WORD, ("reported",) if symbol == INSULT else ())
    return Arc(state, symbol)


def _negation_arc(remaining_scope: int, symbol: int) -> Arc:
    """Treat abuse within a negator's scope as negated and emit ``WORD``."""
    if symbol == NEGATOR:
        return Arc(_NEGATION_REACH, WORD)
    if symbol in (INSULT, VIOLENCE) and remaining_scope:
        return Arc(remaining_scope, WORD, ("negated",) if symbol == INSULT else ())
    return Arc(max(remaining_scope - 1, 0), symbol)


def _target_arc(remaining_scope: int, symbol: int) -> Arc:
    """Emit ``AIMED_INSULT`` for an insult within the scope of a second-person word."""
    if symbol == TARGET:
        return Arc(_TARGET_REACH, TARGET)
    if symbol == INSULT and remaining_scope:
        return Arc(remaining_scope, AIMED_INSULT)
    return Arc(max(remaining_scope - 1, 0), symbol)


def _insult_arc(state: None, symbol: int) -> Arc:
    """Weight each insult left by the earlier stages, with extra weight if it is targeted."""
    weights = {INSULT: ("insult",), AIMED_INSULT: ("insult", "aimed")}
    return Arc(state, symbol, weights.get(symbol, ()))


def _threat_arc(state: tuple[frozenset[int], int], symbol: int) -> Arc:
    """Detect a threat: intent, violence and target tokens close together, in any order."""
    seen_symbols, remaining_scope = state
    initial_state = (frozenset(), 0)
    if symbol not in (INTENT, VIOLENCE, TARGET):
        return Arc(
            (
                (seen_symbols, remaining_scope - 1)
                if remaining_scope > 1
                else initial_state
            ),
            symbol,
        )
    if len(seen_symbols := seen_symbols | {symbol}) == 3:
        return Arc(initial_state, symbol, ("threat",))
    return Arc((seen_symbols, _THREAT_REACH), symbol)


def clause_grammar() -> Transducer:
    """Compose the reported speech, negation, target, insult and threat transducers in order."""
    cascade = [
        ("direct", _reported_speech_arc),
        (0, _negation_arc),
        (0, _target_arc),
        (None, _insult_arc),
        ((frozenset(), 0), _threat_arc),
    ]
    return reduce(
        Transducer.compose,
        (
            Transducer.of(initial_state, SYMBOLS, rule)
            for initial_state, rule in cascade
        ),
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, quotes and clause delimiters. A newline ends a clause."""
    chunks = split_words(pc.replace_substring(texts, "\n", " . "))
    normalised = pc.replace_substring(pc.utf8_lower(chunks.distinct), "’", "'")
    punctuation = "".join((_CLASS_WORDS[STOP] + _CLASS_WORDS[QUOTE]).split())
    normalised = pc.replace_substring_regex(
        normalised, rf"([{punctuation}])|[^\pL\pM\pN']", r" \1 "
    )
    parts = split_words(normalised)
    tokens = pc.utf8_trim(parts.distinct, "'").dictionary_encode()
    codes_by_chunk = pa.LargeListArray.from_arrays(
        parts.bounds, tokens.indices.take(parts.codes)
    )
    ordered_codes = codes_by_chunk.take(chunks.codes)
    bounds = ordered_codes.offsets.to_numpy()[chunks.bounds]
    return TokenizedTexts(tokens.dictionary, ordered_codes.values.to_numpy(), bounds)


def built_in_insults() -> dict[str, float]:
    """Return the default insult lexicon, which needs no labelled data, with all strengths at 1."""
    return dict.fromkeys(_CLASS_WORDS[INSULT].split(), 1.0)


def match_cues(
    tokens: pa.Array, cues: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching tokens and their cues: shortest stems first, whole words last.

    A cue is a word, or a stem followed by the wildcard ``*``, which matches one or more characters.
    """
    cue_array = pa.array(cues, pa.string())
    stem_lengths = sorted({len(cue) - 1 for cue in cues if cue.endswith("*")})
    for candidates in (
        *(extract_stems(tokens, length) for length in stem_lengths),
        tokens,
    ):
        cue_indices = pc.index_in(candidates, value_set=cue_array)
        yield np.flatnonzero(cue_indices.is_valid()), cue_indices.drop_null().to_numpy()


def extract_stems(tokens: pa.Array, length: int) -> pa.Array:
    """Return each token's first ``length`` characters plus ``*``; null unless it is longer."""
    stems = pc.utf8_replace_slice(tokens, length, 2**31, "*")
    return pc.if_else(pc.greater(pc.utf8_length(tokens), length), stems, None)


@dataclass(frozen=True)
class ClauseMatcher:
    """Matches texts against the grammar. ``insults`` maps cues to their strength, from 0 to 1."""

    insults: Mapping[str, float] = field(default_factory=built_in_insults)
    grammar: Transducer = field(default_factory=clause_grammar, repr=False)

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern scores, matched clause count and token count for each text."""
        tokens = tokenize(texts)
        classes, strengths = self._look_up(tokens.distinct)
        symbols = classes[tokens.codes]
        is_start = np.append(True, symbols == STOP)
        is_start[tokens.bounds] = True
        starts = np.flatnonzero(is_start)

        # Skip clauses with no insult or violence token, since their paths have zero weight.
        clauses = np.unique(
            starts.searchsorted(np.flatnonzero(symbols >= VIOLENCE), "right") - 1
        )
        text_indices = tokens.bounds.searchsorted(starts[clauses], "right") - 1
        pattern_scores = np.zeros((len(texts), len(PRIOR_WEIGHTS)))
        match_counts = np.zeros(len(texts), np.int64)
        for text_idx, start, stop in zip(
            text_indices, starts[clauses], starts[clauses + 1]
        ):
            codes = tokens.codes[start:stop]
            if weights := self.grammar.path_weights(
                classes[codes].tolist(), strengths[codes]
            ):
                pattern_scores[text_idx] += [
                    weights[pattern] for pattern in PRIOR_WEIGHTS
                ]
                match_counts[text_idx] += 1
        return pattern_scores, match_counts, np.diff(tokens.bounds)

    def _look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        classes = np.full(len(tokens), WORD, np.uint8)
        strengths = np.ones(len(tokens))
        cue_strengths = np.array(list(self.insults.values()))
        for token_indices, cue_indices in match_cues(tokens, list(self.insults)):
            classes[token_indices], strengths[token_indices] = (
                INSULT,
                cue_strengths[cue_indices],
            )
        word_to_symbol = {
            word: symbol
            for symbol, words in _CLASS_WORDS.items()
            for word in words.split()
            if symbol != INSULT
        }
        for token_indices, word_indices in match_cues(tokens, list(word_to_symbol)):
            classes[token_indices], strengths[token_indices] = (
                np.array(list(word_to_symbol.values()))[word_indices],
                1.0,
            )
        return classes, strengths
