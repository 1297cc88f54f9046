"""Minimum-cost repair of invalid chat role sequences.

A state machine defines the allowed role transitions; its state is the role of the current turn.
Each input turn maps to a matrix of minimum repair costs between states, and the optimal repair of
a conversation is a shortest path through those matrices. The min-plus product reduces a chunk of
turns to a single matrix, so chunks can be processed independently.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
_STATE_BY_ROLE = {name: state for state, name in ROLE_NAMES.items()}


def role_to_state(role: str | None) -> int:
    """Return a role's state, ignoring case and surrounding whitespace, or ``START`` if unknown."""
    return _STATE_BY_ROLE.get((role or "").strip().lower(), START)


def _find_filler_roles(state: int, target: int) -> tuple[int, ...] | None:
    """Return the fewest roles needed between ``state`` and ``target``, or None if unreachable."""
    queue, visited = deque([(state, ())]), {state}
    while queue:
        current, path = queue.popleft()
        if target in ALLOWED_TRANSITIONS[current]:
            return path
        queue += [
            (role, (*path, role))
            for role in ALLOWED_TRANSITIONS[current]
            if role not in visited
        ]
        visited.update(ALLOWED_TRANSITIONS[current])
    return None


class Transition(NamedTuple):
    """How a turn follows the current one: merged into it, or after any inserted empty turns."""

    cost: float
    merges: bool = False
    inserted: tuple[int, ...] = ()


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. By default, relabeling a turn is the most expensive."""

    merge: int = 1
    insert: int = 2
    relabel: int = 4
    end_with_assistant: bool = True

    def _move(self, state: int, target: int) -> Transition:
        options = [Transition(np.inf)]
        if (filler_roles := _find_filler_roles(state, target)) is not None:
            options.append(
                Transition(self.insert * len(filler_roles), inserted=filler_roles)
            )
        if state == target != START:
            options.append(Transition(self.merge, merges=True))
        return min(options)

    @cached_property
    def moves(self) -> list[list[Transition]]:
        return [[self._move(state, target) for target in STATES] for state in STATES]

    def ending(self, state: int) -> tuple[int, ...]:
        """Return the roles of the empty turns to append to a conversation ending in ``state``."""
        if state == ASSISTANT or not self.end_with_assistant:
            return ()
        return (*_find_filler_roles(state, ASSISTANT), ASSISTANT)

    @cached_property
    def _by_role(self) -> np.ndarray:
        costs = np.array(
            [[transition.cost for transition in row] for row in self.moves]
        )
        return np.stack(
            [costs + self.relabel * (np.array(STATES) != role) for role in STATES]
        )

    def matrices(self, roles: Sequence[int]) -> np.ndarray:
        """Return the cost matrices, indexed by ``[turn, from_state, to_state]``."""
        return self._by_role[list(roles)]

    def cheapest_states(
        self, matrices: np.ndarray, start: int, end: int | None
    ) -> list[int]:
        """Return ``start`` and the state after each matrix on the minimum-cost path to ``end``.

        If ``end`` is None, the path includes the cost of ending the conversation. Ties are broken
        by the order of ``STATES``.
        """
        if end is None:
            costs_to_go = [
                np.array([self.insert * len(self.ending(state)) for state in STATES])
            ]
        else:
            costs_to_go = [np.where(np.array(STATES) == end, 0, np.inf)]
        for matrix in matrices[:0:-1]:
            costs_to_go.append((matrix + costs_to_go[-1]).min(axis=1))
        states = [start]
        for matrix, cost_to_go in zip(matrices, reversed(costs_to_go)):
            states.append(int((matrix[states[-1]] + cost_to_go).argmin()))
        return states


def min_plus_product(matrices: np.ndarray) -> np.ndarray:
    """Return the minimum path cost through all matrices for each pair of states."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)
