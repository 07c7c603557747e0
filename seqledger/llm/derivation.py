"""Minimum-weight derivations using Knuth's hypergraph generalisation of Dijkstra's algorithm (1977).

An item ``(n, state)`` means that the state is reachable after the first ``n`` steps. Each transition
in a step is an axiom, and the inference rule combines two antecedents::

    (n, p): (cost, audit)      step n moves from p to q: (step_cost, step_audit)
    ----------------------------------------------------------------------------
                 (n + 1, q): (cost + step_cost, audit + step_audit)

Weights are ordered by cost, then by audit string. A conclusion never weighs less than the item it
extends, so the weight function is *superior*. It is also *monotone*, provided that no audit is a
prefix of another with the same cost for the same item. An item's weight is therefore final the
first time it is popped from the priority queue.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import batched

Weight = tuple[int, str]
# Transition table: source state -> target state -> weight.
Step = dict[str, dict[str, Weight]]

# Items store their audit strings, so queue memory grows quadratically with the number of steps.
MAX_STEPS = 4096


def find_min_weight_derivation(steps: Sequence[Step], start: str, goal: str) -> Weight:
    """Return the minimum weight from ``start`` to ``goal``, which must be reachable via ``steps``."""
    while len(steps) > MAX_STEPS:
        steps = [compose_steps(batch) for batch in batched(steps, MAX_STEPS)]
    return next(
        weight for state, weight in _iter_finalised_items(steps, start) if state == goal
    )


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose steps into one equivalent step holding the minimum weights between all states."""
    return {start: dict(_iter_finalised_items(steps, start)) for start in steps[0]}


def _iter_finalised_items(
    steps: Sequence[Step], start: str
) -> Iterator[tuple[str, Weight]]:
    """Yield each state reachable after all steps with its minimum weight, lowest weight first."""
    queue, visited = [(0, "", 0, start)], set()
    while queue:
        cost, audit, step_index, state = heapq.heappop(queue)
        if (step_index, state) in visited:
            continue
        visited.add((step_index, state))
        if step_index == len(steps):
            yield state, (cost, audit)
            continue
        for next_state, (step_cost, step_audit) in steps[step_index][state].items():
            if (step_index + 1, next_state) not in visited:
                heapq.heappush(
                    queue,
                    (cost + step_cost, audit + step_audit, step_index + 1, next_state),
                )
