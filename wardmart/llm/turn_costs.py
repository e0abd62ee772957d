"""Cheapest edits that make a conversation run: an optional system turn, then user and assistant by turns.

Each turn is kept (free), given another role (2) or deleted (3), and empty turns can be inserted (2); a
truncated turn that stays costs 1 more. Costs are worked out from the end: a vector holds, for each state
of the conversation so far, what the rest costs at least. Only differences within a vector matter for the
choice of edits, so vectors are kept with a smallest entry of 0, and few different ones ever occur.
"""

from __future__ import annotations

from functools import cache

RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
PRICE = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}
#: Turns are written as marks: their role's initial, in upper case if truncated, or one of these.
BLANK, DUPLICATE, OTHER, OTHER_TRUNCATED = " ", "=", "?", "!"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The turn that can be written into any state.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

Vector = tuple[int, ...]
#: What is left to pay after the last turn: a conversation ends with an assistant turn or is empty.
END: Vector = (0, 2 * INSERT, INSERT, 0)


def truncated(mark: str) -> bool:
    return mark.isupper() or mark == OTHER_TRUNCATED


def levelled(vector: Vector) -> Vector:
    return tuple(x - min(vector) for x in vector)


@cache
def row_costs(mark: str, after: Vector) -> tuple[dict[str, tuple[int, int]], ...]:
    """For each state, the edits of this turn with what they and the rest cost, and the state they lead to."""
    out = []
    for state in range(4):
        edits = {"D": (DELETE + after[state], state)}
        if mark not in (BLANK, DUPLICATE):
            extra = TRUNCATED * truncated(mark)
            kept = KEPT.get((mark.lower(), state))
            if kept is not None:
                edits["K"] = (extra + after[kept], kept)
            edits["R"] = (RENAME + extra + after[NEXT[state]], NEXT[state])
        out.append(edits)
    return tuple(out)


@cache
def whole_costs(mark: str, after: Vector) -> Vector:
    """The costs before a turn, not levelled; turns may be inserted before it."""
    least = [min(cost for cost, _ in edits.values()) for edits in row_costs(mark, after)]
    user, assistant = least[USER], least[ASSISTANT]
    least[USER], least[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return tuple(min(least[s], INSERT + least[USER]) if s in (START, SYSTEM) else least[s] for s in range(4))


@cache
def before(mark: str, after: Vector) -> Vector:
    """The levelled cost vector before a turn from the one after it."""
    return levelled(whole_costs(mark, after))


@cache
def choice(mark: str, after: Vector, state: int) -> tuple[str, int]:
    """The first cheapest edits in alphabetical order up to and with this turn's own, and the state they lead to."""
    inserted = ""
    while True:
        costs, edits = whole_costs(mark, after), row_costs(mark, after)[state]
        options = {edit: to for edit, (cost, to) in edits.items() if cost == costs[state]}
        if "D" not in options and INSERT + costs[NEXT[state]] == costs[state]:
            inserted, state = inserted + "I", NEXT[state]
            continue
        edit = min(options)
        return inserted + edit, options[edit]


def vector_before(marks: str, after: Vector) -> Vector:
    """The cost vector before a stretch of turns."""
    for mark in reversed(marks):
        after = before(mark, after)
    return after


def corrected(marks: str, guessed: Vector, result: Vector, after: Vector) -> Vector:
    """The vector before a stretch that gave ``result`` for ``guessed``, now for ``after``: only as far back as the two differ."""
    for mark in reversed(marks):
        if guessed == after:
            return result
        guessed, after = before(mark, guessed), before(mark, after)
    return after


def traced(marks: str, after: Vector, state: int) -> tuple[list[str], int]:
    """The edits of each turn, with those inserted before it, and the state after the last one."""
    vectors = [after]
    for mark in reversed(marks[1:]):
        vectors.append(before(mark, vectors[-1]))
    edits = []
    for mark, vector in zip(marks, reversed(vectors)):
        edit, state = choice(mark, vector, state)
        edits.append(edit)
    return edits, state


def closing(state: int) -> str:
    """The edits after the last turn."""
    return "I" * (END[state] // INSERT)
