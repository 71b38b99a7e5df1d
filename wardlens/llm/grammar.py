"""Finite-state transducers over symbols, and their composition into one table.

A transducer reads symbols one by one and writes none, one or several for each, so
it may hold a symbol back until it has seen what follows. Composing a chain of them
gives one machine that does the work of all in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

Step = Callable[[Hashable, str], tuple[Hashable, tuple[str, ...]]]


class Transducer(NamedTuple):
    """``step(state, symbol)`` gives the next state and the symbols written; it must reach finitely many states."""

    start: Hashable
    step: Step


def compose(chain: Iterable[Transducer]) -> Transducer:
    """One transducer that feeds what each of ``chain`` writes to the next."""
    chain = tuple(chain)

    def step(states, symbol):
        symbols, after = (symbol,), []
        for machine, state in zip(chain, states):
            written = []
            for s in symbols:
                state, out = machine.step(state, s)
                written += out
            after.append(state)
            symbols = tuple(written)
        return tuple(after), symbols

    return Transducer(tuple(m.start for m in chain), step)


def transitions(machine: Transducer, alphabet: Iterable[str]) -> list[dict[str, tuple[int, tuple[str, ...]]]]:
    """Table of all reachable states, the start first: per symbol, the next state's number and what is written."""
    alphabet, number, waiting, table = tuple(alphabet), {machine.start: 0}, [machine.start], []
    for state in waiting:
        row = {}
        for symbol in alphabet:
            after, written = machine.step(state, symbol)
            if after not in number:
                number[after] = len(number)
                waiting.append(after)
            row[symbol] = number[after], written
        table.append(row)
    return table
