"""Find the minimum-cost edits that give a conversation a valid role sequence, using a word graph of signatures.

A *signature* encodes each message as two characters: its role and its defect code. The optimal edits from any message
onwards depend only on the remaining suffix and the grammar state. Signatures are therefore merged by suffix into a
directed acyclic word graph with one node per distinct suffix. Each node's cost-to-go and optimal edits are computed
once per state and reused by all conversations with that suffix.
"""

from collections.abc import Iterable, Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Penalty for a truncated message that is not deleted.
TRUNCATION_COST = 1

# Defect codes: the second character of each message in a signature.
SOUND, TRUNCATED, BLANK, DUPLICATE = "-tbd"

# A valid conversation is empty, or an optional system message followed by one or more exchanges. END is a sentinel state.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
END = len(STATES)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)


class Path(NamedTuple):
    """The optimal edit path from a node and state: its total ``cost``, first ``edit``, and shared tail (``rest``).

    ``role`` is the role assigned by the edit. Paths leaving a state begin with distinct edits, so tuple comparison
    selects the lowest cost and breaks ties by the lexicographic order of the edits.
    """

    cost: int
    edit: str = ""
    role: str | None = None
    rest: "Path | None" = None

    def steps(self) -> Iterator[tuple[str, str | None, int, int]]:
        """Yield each edit with its role, its individual cost, and the number of input messages before it."""
        path, message_index = self, 0
        while path.rest:
            yield path.edit, path.role, path.cost - path.rest.cost, message_index
            path, message_index = path.rest, message_index + (path.edit != INSERT)


Node = dict[int, Path]


def solve_signatures(signatures: Iterable[tuple[int, str]]) -> Iterator[Node]:
    """Yield the node for each ``(target state, signature)`` pair, omitting states that cannot reach the target.

    If the input is sorted by state and reversed signature, each node is built once, with only one chain held in memory.
    """
    previous_symbols, chain = [], []
    for target, signature in signatures:
        symbols = [
            target,
            *(signature[end - 2 : end] for end in range(len(signature), 0, -2)),
        ]
        del chain[len(commonprefix([previous_symbols, symbols])) :]
        for symbol in symbols[len(chain) :]:
            chain.append(
                prepend(symbol, chain[-1]) if chain else _build_sink_node(target)
            )
        previous_symbols = symbols
        yield chain[-1]


def prepend(symbol: str, after: Node) -> Node:
    """Build the node for the message ``symbol`` followed by the suffix that ``after`` represents."""
    role_code, defect = symbol
    node = {}
    for state in STATES:
        role, next_state = _expected_transition(state)
        transitions = [(DELETE, None, state, 0)]
        if defect not in (BLANK, DUPLICATE):
            extra = TRUNCATION_COST * (defect == TRUNCATED)
            transitions.append(
                (KEEP, None, next_state, extra)
                if role_code == role[0]
                else (REROLE, role, next_state, extra)
            )
            if (state, role_code) == (START, "s"):
                transitions.append((KEEP, None, AFTER_SYSTEM, extra))
        if paths := [
            _prepend_edit(edit, new_role, after[to_state], extra)
            for edit, new_role, to_state, extra in transitions
            if to_state in after
        ]:
            node[state] = min(paths)
    return _with_insertions(node)


def find_best_route(segments: Sequence[Sequence[tuple[int, int, int]]]) -> list[int]:
    """Return the states at a conversation's segment boundaries along the minimum-cost path from START to END.

    Each segment lists its transitions as ``(entry state, exit state, cost)``, sorted lexicographically by their edits.
    """
    cost_to_go, exits_by_segment = {END: 0}, []
    for transitions in reversed(segments):
        costs, exits = {}, {}
        for entry, target, cost in transitions:
            if target in cost_to_go and (
                entry not in costs or cost + cost_to_go[target] < costs[entry]
            ):
                costs[entry], exits[entry] = cost + cost_to_go[target], target
        cost_to_go = costs
        exits_by_segment.append(exits)
    route = [START]
    for exits in reversed(exits_by_segment):
        route.append(exits[route[-1]])
    return route


def _expected_transition(state: int) -> tuple[str, int]:
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _prepend_edit(edit: str, role: str | None, rest: Path, extra: int = 0) -> Path:
    return Path(EDIT_COSTS[edit] + extra + rest.cost, edit, role, rest)


def _build_sink_node(target: int) -> Node:
    # Insertions at a segment boundary belong to the later segment.
    return (
        _with_insertions(dict.fromkeys(ACCEPTING_STATES, Path(0)))
        if target == END
        else {target: Path(0)}
    )


def _with_insertions(node: Node) -> Node:
    # Every insertion leads to AFTER_USER or AFTER_ASSISTANT, and cycling between them never lowers the cost.
    for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
        role, next_state = _expected_transition(state)
        if next_state in node:
            insertion_path = _prepend_edit(INSERT, role, node[next_state])
            node[state] = min(insertion_path, node.get(state, insertion_path))
    return node
