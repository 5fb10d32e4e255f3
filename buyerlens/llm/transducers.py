"""Composable deterministic weighted transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function, ``arc``, that maps a state and an input symbol to a single arc."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. Arc weights are multiplied."""

        def composed_arc(states: tuple, symbol: int) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        return Transducer((self.start, other.start), composed_arc)

    def table(self, alphabet: Sequence[int]) -> list[list[Arc]]:
        """Build the transition table for reachable states, indexed by state ID and symbol. The start state has ID 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        # Most arcs are shared by many states, so cache them to store each only once.
        encode_arc = cache(lambda arc: arc._replace(target=state_ids[arc.target]))
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
            rows.append([encode_arc(arc) for arc in arcs])
        return rows
