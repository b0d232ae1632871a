"""Weighted finite-state transducers with one input and one output symbol per arc."""

from collections import Counter
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: its target state, output symbol and the named weights it adds to a path."""

    target: Hashable
    output: int
    weights: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer, with an arc for every state and symbol.

    Weights are referenced by name so that their values can be fitted after the paths are known.
    """

    start: Hashable
    alphabet: Collection[int]
    arcs: Mapping[tuple[Hashable, int], Arc]

    @classmethod
    def of(
        cls,
        start: Hashable,
        alphabet: Collection[int],
        transition: Callable[[Hashable, int], Arc],
    ) -> "Transducer":
        """Tabulate ``transition(state, symbol)`` for every state reachable from ``start``."""
        arcs, seen, stack = {}, {start}, [start]
        while stack:
            state = stack.pop()
            for symbol in alphabet:
                arc = arcs[state, symbol] = transition(state, symbol)
                if arc.target not in seen:
                    seen.add(arc.target)
                    stack.append(arc.target)
        return cls(start, alphabet, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other`` and adds their weights."""

        def compose_arcs(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            first = self.arcs[states[0], symbol]
            second = other.arcs[states[1], first.output]
            return Arc(
                (first.target, second.target),
                second.output,
                first.weights + second.weights,
            )

        return Transducer.of((self.start, other.start), self.alphabet, compose_arcs)

    def path_weights(
        self, symbols: Iterable[int], scales: Iterable[float]
    ) -> Counter[str]:
        """Sum the per-arc ``scales`` by weight name along the path for ``symbols``."""
        state, totals = self.start, Counter()
        for symbol, scale in zip(symbols, scales):
            state, _, weights = self.arcs[state, symbol]
            for name in weights:
                totals[name] += scale
        return totals
