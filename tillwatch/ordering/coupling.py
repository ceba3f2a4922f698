"""Parallel execution of state machines whose runs from different initial states quickly converge.

Each block is first run from a set of guessed states, and the resulting final states become the candidate initial
states of the next block. A candidate run stops once it converges with the run of a guess, whose final state is known,
so it processes only a short prefix of the block. An extra pass is needed only if the actual run never converges.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from tillwatch.ordering.folds import Fold, State, BlockVisitor, evaluate_each_block

_FIRST_STRETCH, _LONGEST_STRETCH = 2_048, 65_536

_StateTransitions = dict[State, State]
"""Maps each evaluated initial state of a block to its final state."""


class CoupledFold(Fold):
    """A fold with hashable states, where a run from any state is likely to converge with a run from one of ``guesses``."""

    guesses: Collection[State]

    def closings(
        self, n_blocks: int, known_states: dict[int, State], visit: BlockVisitor
    ) -> list[State]:
        def compute_transitions(
            block: int, columns: list[np.ndarray]
        ) -> _StateTransitions:
            *_, final_states = self._side_by_side(
                [known_states[block]] if block in known_states else self.guesses,
                columns,
            )
            return final_states

        transitions = evaluate_each_block(visit, range(n_blocks), compute_transitions)
        while True:
            reachable, pending = _propagate_candidate_states(transitions, known_states)
            if not pending:
                return [state for (state,) in reachable]
            results = evaluate_each_block(
                visit,
                pending,
                lambda block, columns: self._until_met(pending[block], columns),
            )
            for block, (converged, final_states) in results.items():
                transitions[block] |= final_states | {
                    initial: transitions[block][guess]
                    for initial, guess in converged.items()
                }

    def _side_by_side(
        self, initial_states: Collection[State], columns: list[np.ndarray]
    ) -> Iterator[_StateTransitions]:
        """Yield the current state of each run after each chunk. Chunks grow in size, and converged runs execute once."""
        states, offset, chunk_size = (
            {initial: initial for initial in initial_states},
            0,
            _FIRST_STRETCH,
        )
        while offset < len(columns[0]):
            chunk = [column[offset : offset + chunk_size] for column in columns]
            next_states = {
                state: self.run(state, *chunk)[1] for state in set(states.values())
            }
            states = {initial: next_states[state] for initial, state in states.items()}
            yield states
            offset, chunk_size = offset + chunk_size, min(
                2 * chunk_size, _LONGEST_STRETCH
            )

    def _until_met(
        self, initial_states: set[State], columns: list[np.ndarray]
    ) -> tuple[_StateTransitions, _StateTransitions]:
        """Run until every initial state converges with a guess, or until the block ends.

        Return ``(matching guesses, {})`` if all converge and ``({}, final states)`` otherwise, keyed by initial state.
        """
        for states in self._side_by_side({*initial_states, *self.guesses}, columns):
            guess_by_state = {states[guess]: guess for guess in self.guesses}
            if all(states[initial] in guess_by_state for initial in initial_states):
                return {
                    initial: guess_by_state[states[initial]]
                    for initial in initial_states
                }, {}
        return {}, {initial: states[initial] for initial in initial_states}


def _propagate_candidate_states(
    transitions: dict[int, _StateTransitions], known_states: dict[int, State]
) -> tuple[list[set[State]], dict[int, set[State]]]:
    """Return each block's candidate final states, and the candidate initial states that have not been evaluated."""
    reachable, pending = [], {}
    for block, block_transitions in sorted(transitions.items()):
        initial_states = (
            {known_states[block]} if block in known_states else reachable[-1]
        )
        if missing := initial_states - block_transitions.keys():
            pending[block], initial_states = missing, block_transitions.keys()
        reachable.append({block_transitions[initial] for initial in initial_states})
    return reachable, pending
