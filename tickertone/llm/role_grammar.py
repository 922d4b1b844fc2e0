"""Find the minimum-cost edits that make a chat role sequence valid, using generalised LR parsing.

With ``s``, ``u`` and ``a`` for system, user and assistant, a conversation is empty or a Dialogue::

    Dialogue -> Exchange | s Exchange | Dialogue Exchange
    Exchange -> u a

Each candidate edit creates a parse branch. Branches share their lower stack nodes, and branches
with the same top state are merged by keeping the lowest ``(cost, audit)``. This preserves the
optimal result because, in this grammar, the top state determines all valid continuations. At most
four branches are therefore active at a time.

The audit string records one letter per edit: K (keep), R (rerole), D (delete) or I (insert).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
ROLES = {"u": "user", "a": "assistant"}

# States in which the parser expects a role, each named after the shortest sequence that reaches it.
START_STATE = ""
STACK_TOP_STATES = (START_STATE, "s", "u", "ua")
_ACCEPTING_STATES = (START_STATE, "ua")

# LR(0) parse tables: transitions by state and symbol, and reductions for the remaining states.
_GOTO = {
    START_STATE: {"s": "s", "u": "u", "Exchange": "first exchange", "Dialogue": "ua"},
    "s": {"u": "u", "Exchange": "next exchange"},
    "u": {"a": "answered"},
    "ua": {"u": "u", "Exchange": "next exchange"},
}
_REDUCTIONS = {
    "answered": ("Exchange", 2),
    "first exchange": ("Dialogue", 1),
    "next exchange": ("Dialogue", 2),
}


class EditCosts(NamedTuple):
    """Cost of each edit operation, plus the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class _StackNode(NamedTuple):
    state: str
    below: _StackNode | None


class ParseBranch(NamedTuple):
    """A candidate parse of the turns consumed so far. ``roles`` holds the role after each edit."""

    cost: int
    audit: str
    roles: str
    top: _StackNode

    def after(self, edit: str, role: str, cost: int) -> Iterator[ParseBranch]:
        """Yield this branch extended by one edit, or nothing if the grammar rejects the role."""
        top = self.top if edit == "D" else _shift_reduce(self.top, role)
        if top:
            yield ParseBranch(
                self.cost + cost, self.audit + edit, self.roles + role, top
            )


@lru_cache(maxsize=4096)
def parse(
    entry: str, initials: str, faults: str, costs: EditCosts
) -> dict[str, ParseBranch]:
    """Parse turns from state ``entry`` and return the best branch for each reachable top state.

    Inserts are only applied before a turn, so no audit string is a prefix of another.
    """
    branches = {entry: create_branch(entry)}
    for turn in zip(initials, faults):
        expanded = _expand_with_inserts(branches, costs).values()
        branches = _merge_branches(
            successor
            for branch in expanded
            for successor in _consume_turn(branch, *turn, costs)
        )
    return branches


def create_branch(top: str) -> ParseBranch:
    """Create a branch with no edits and the given top state."""
    return ParseBranch(
        0, "", "", reduce(_shift_reduce, top, _StackNode(START_STATE, None))
    )


def complete_branch(branch: ParseBranch, costs: EditCosts) -> ParseBranch:
    """Return the branch extended with the inserts needed to reach an accepting state."""
    branches = _expand_with_inserts({branch.top.state: branch}, costs)
    return min(branches[state] for state in _ACCEPTING_STATES if state in branches)


def _consume_turn(
    branch: ParseBranch, role_initial: str, fault: str, costs: EditCosts
) -> Iterator[ParseBranch]:
    yield from branch.after("D", role_initial, costs.delete)
    if fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated if fault == TRUNCATED else 0
        yield from branch.after("K", role_initial, penalty)
        for role in ROLES:
            yield from branch.after("R", role, penalty + costs.rerole)


def _expand_with_inserts(
    branches: dict[str, ParseBranch], costs: EditCosts
) -> dict[str, ParseBranch]:
    while True:
        extended = (
            successor
            for branch in branches.values()
            for role in ROLES
            for successor in branch.after("I", role, costs.insert)
        )
        branches, previous = _merge_branches([*branches.values(), *extended]), branches
        if branches == previous:
            return branches


def _merge_branches(branches: Iterable[ParseBranch]) -> dict[str, ParseBranch]:
    worst_first = sorted(
        branches, key=lambda branch: (branch.cost, branch.audit), reverse=True
    )
    return {branch.top.state: branch for branch in worst_first}


def _shift_reduce(top: _StackNode, symbol: str) -> _StackNode | None:
    """Shift ``symbol``, apply any reductions and return the new top, or None on a syntax error."""
    if symbol not in _GOTO[top.state]:
        return None
    top = _StackNode(_GOTO[top.state][symbol], top)
    if top.state not in _REDUCTIONS:
        return top
    nonterminal, rule_length = _REDUCTIONS[top.state]
    for _ in range(rule_length):
        top = top.below
    return _shift_reduce(top, nonterminal)
