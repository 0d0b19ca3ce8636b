"""Find the minimum-cost conversation repair as a shortest path in a DAG with packed integer weights.

A node pairs a position between two rows with a state of the role grammar ``(s?(ua)+)?``. The high digits of a path's
weight store its cost. A fixed number of low digits encode its edit script (``audit``), left-aligned and zero-padded.
The smallest integer therefore identifies the minimum-cost path, breaks ties by the ASCII order of the edit script,
and contains the script itself, so no tuple comparisons or backpointers are needed.

A block of rows reduces to one minimum-cost edge per pair of states, and the same algorithm merges blocks. This
preserves tie-breaking: insertions belong to the row they precede, so no edit script of a block is a prefix of another.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = _LETTERS = "DIKR"

# A row is encoded as its role's initial, uppercased if its text is truncated. These are the remaining codes.
OTHER_ROLE = "o"
UNUSABLE = "-"
OPENING = "^"
CLOSING = "$"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
_KEEP_TRANSITIONS = {
    "s": {_START: _AFTER_SYSTEM},
    "u": {
        _START: _AFTER_USER,
        _AFTER_SYSTEM: _AFTER_USER,
        _AFTER_ASSISTANT: _AFTER_USER,
    },
    "a": {_AFTER_USER: _AFTER_ASSISTANT},
    OTHER_ROLE: {},
}
# Each state allows either user or assistant next, never both, so insertions and role changes are deterministic.
_INSERT_TRANSITIONS = _KEEP_TRANSITIONS["u"] | _KEEP_TRANSITIONS["a"]

_DIGIT_BITS = 4
_TO_DIGITS = str.maketrans(_LETTERS, "1234")
_TO_LETTERS = str.maketrans("1234", _LETTERS, "0")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, and a truncated row incurs a penalty unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated row at least 0"
            )


class Edge(NamedTuple):
    """A state transition over a row or a block of rows."""

    source: int
    target: int
    cost: int
    audit: str


def lightest_edges(steps: Sequence[Sequence[Edge]]) -> list[Edge]:
    """Return the shortest path through consecutive steps for each connected pair of start and end states."""
    audit_bits = _DIGIT_BITS * sum(
        max(len(edge.audit) for edge in step) for step in steps
    )
    audit_mask = (1 << audit_bits) - 1

    def prepend_edge(edge: Edge, suffix_weight: int) -> int:
        digits = (
            int(edge.audit.translate(_TO_DIGITS) or "0", 16) << audit_bits
            | suffix_weight & audit_mask
        )
        return (
            edge.cost + (suffix_weight >> audit_bits)
        ) << audit_bits | digits >> _DIGIT_BITS * len(edge.audit)

    paths = []
    for end_state in {edge.target for edge in steps[-1]}:
        weights = {end_state: 0}
        for step in reversed(steps):
            suffix_weights, weights = weights, {}
            for edge in step:
                if edge.target in suffix_weights:
                    weight = prepend_edge(edge, suffix_weights[edge.target])
                    weights[edge.source] = min(weight, weights.get(edge.source, weight))
        for source, weight in weights.items():
            paths.append(
                Edge(
                    source,
                    end_state,
                    weight >> audit_bits,
                    f"{weight & audit_mask:x}".translate(_TO_LETTERS),
                )
            )
    return paths


def build_edges_by_code(costs: EditCosts) -> dict[str, list[Edge]]:
    """Map each row code to its transition edges."""
    edges_by_code = {
        OPENING: [Edge(_START, _START, 0, "")],
        UNUSABLE: [
            Edge(state, state, costs.delete, DELETE) for state in _INSERT_TRANSITIONS
        ],
        CLOSING: [
            Edge(state, _END, missing_turns * costs.insert, missing_turns * INSERT)
            for state, missing_turns in (
                (_START, 0),
                (_AFTER_SYSTEM, 2),
                (_AFTER_USER, 1),
                (_AFTER_ASSISTANT, 0),
            )
        ],
    }
    for role_code in _KEEP_TRANSITIONS:
        for code, penalty in ((role_code, 0), (role_code.upper(), costs.truncated)):
            edges_by_code[code] = lightest_edges(
                [
                    [
                        *edges_by_code[UNUSABLE],
                        *_generate_keep_edges(role_code, penalty, costs),
                    ]
                ]
            )
    return edges_by_code


def _generate_keep_edges(
    role_code: str, penalty: int, costs: EditCosts
) -> Iterator[Edge]:
    """Yield the edges that keep a row or change its role, optionally preceded by one insertion.

    Two insertions before a row never help. Insert-then-delete is omitted because the equivalent delete-then-insert
    sorts first in ASCII order.
    """
    for source, state_after_insert in _INSERT_TRANSITIONS.items():
        for state, cost, audit in (
            (source, penalty, ""),
            (state_after_insert, penalty + costs.insert, INSERT),
        ):
            yield Edge(
                source, _INSERT_TRANSITIONS[state], cost + costs.rerole, audit + REROLE
            )
            if state in _KEEP_TRANSITIONS[role_code]:
                yield Edge(
                    source, _KEEP_TRANSITIONS[role_code][state], cost, audit + KEEP
                )
