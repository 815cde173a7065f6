"""The cheapest edits that bring a row of chat turns into order.

A conversation in order is empty, or an optional system turn and then user and
assistant turns in pairs. A machine with four states reads it: 0 at the start,
1 after the system turn, 2 after a user turn, 3 after an assistant turn; it may
end in 0 or 3. Each turn is kept, gets the role that is due, or is deleted, and
a turn with an empty text may be inserted anywhere.

A turn is one letter, since only its role and its fault matter: the first letter
of its role (``x`` for any other than these three), a capital if its text is
truncated, or ``-`` if it must be deleted. The cost from a turn to the end is a
vector with one number for each state. Vectors are texts of four digits, relative
to the smallest, since only differences decide. So few of them occur that steps
are remembered.
"""

from __future__ import annotations

from functools import lru_cache

ROLES = {"s": "system", "u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: The role that is due in each state, and the state that a role leads to.
_DUE = {0: "u", 1: "u", 2: "a", 3: "u"}
_AFTER = {"s": 1, "u": 2, "a": 3}
#: Costs at the end: what must be inserted to end in state 0 or 3.
AT_END = "0420"


def new_role(state: int, edit: str, role: str | None) -> tuple[str | None, int]:
    """The role of a turn after its edit, and the state that follows; a deleted
    turn has none."""
    if edit == DELETE:
        return None, state
    if edit != KEEP:
        role = ROLES[_DUE[state]]
    return role, _AFTER[role[0]]


def _moves(letter: str, state: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of the ways to deal with a turn."""
    moves = [(DELETE, COSTS[DELETE], state)]
    if letter == "-":
        return moves
    initial, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
    if initial == _DUE[state] or (initial == "s" and state == 0):
        moves.append((KEEP, extra, _AFTER[initial]))
    moves.append((REROLE, COSTS[REROLE] + extra, _AFTER[_DUE[state]]))
    return moves


@lru_cache(maxsize=None)
def _costs(letter: str, behind: str) -> tuple[int, ...]:
    """Least cost from each state before a turn, given the vector behind it."""
    costs = [min(cost + int(behind[to]) for _, cost, to in _moves(letter, q)) for q in range(4)]
    for _ in range(3):
        costs = [min(costs[q], COSTS[INSERT] + costs[_AFTER[_DUE[q]]]) for q in range(4)]
    return tuple(costs)


@lru_cache(maxsize=None)
def _before(letter: str, behind: str) -> str:
    costs = _costs(letter, behind)
    return "".join(str(c - min(costs)) for c in costs)


def cost_vector(letters: str, behind: str) -> str:
    """The vector before some turns, given the one behind them."""
    for letter in reversed(letters):
        behind = _before(letter, behind)
    return behind


@lru_cache(maxsize=None)
def _cheapest(letter: str, behind: str, state: int) -> tuple[str, int]:
    """The edits of one turn on a cheapest way, the first in ASCII order, and
    the state that they lead to."""
    costs, edits = _costs(letter, behind), ""
    while True:
        ways = [(e, to) for e, cost, to in _moves(letter, state) if cost + int(behind[to]) == costs[state]]
        due = _AFTER[_DUE[state]]
        if COSTS[INSERT] + costs[due] == costs[state]:
            ways.append((INSERT, due))
        edit, state = min(ways)
        edits += edit
        if edit != INSERT:
            return edits, state


def trace(letters: str, behind: str, state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each turn, from ``state`` on, and the state after them.

    ``last``: the conversation ends here, so the last turn's edits complete it.
    """
    vectors = [behind]
    for letter in reversed(letters[1:]):
        vectors.append(_before(letter, vectors[-1]))
    edits = []
    for letter, vector in zip(letters, reversed(vectors), strict=True):
        some, state = _cheapest(letter, vector, state)
        edits.append(some)
    while last and state in (1, 2):
        edits[-1] += INSERT
        state = _AFTER[_DUE[state]]
    return edits, state
