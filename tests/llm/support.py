"""Helpers for the corpus tests. All texts, chat turns, URLs and archives in these tests are synthetic."""

import heapq
import random
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from ferrybook.llm.conversations.weights import EditCosts

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi ru te lo sa ne vi du"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with substitutions, insertions or deletions at random positions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) or 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = [f"x{rng.randrange(10**6)}"] * num_added
    return words


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_components(
    docs: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int, int]]:
    """Return each document's ID, shingle count and minimum ID in its component, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in docs.items()
    }
    edges = [
        (src, dst)
        for src, src_set in shingles.items()
        for dst, dst_set in shingles.items()
        if src < dst
        and not src_set.isdisjoint(dst_set)
        and 100 * len(src_set & dst_set) >= threshold_pct * len(src_set | dst_set)
    ]
    component_ids = {doc_id: doc_id for doc_id in docs}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in docs
    }


@contextmanager
def session_with(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark session config values for the duration of the block, and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def reference_repair(
    rows: list[tuple[int | None, str, str]], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[tuple]]:
    """Return the report and repaired turns for (turn, role, text) rows, using best-first search over all edits."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    messages = [row[1:] for row in rows]
    last_chars = [text.rstrip(" \t\n\v\f\r")[-1:] for _, text in messages]
    defects = [
        (
            "blank"
            if not last_char
            else (
                "duplicate"
                if messages.index(message) < index
                else "truncated" if last_char not in ".!?" else None
            )
        )
        for index, (message, last_char) in enumerate(zip(messages, last_chars))
    ]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (next_role, _) in pairwise(messages)
    )

    frontier, visited = [(0, "", 0, [])], set()
    while True:
        cost, edit_script, index, turns = heapq.heappop(frontier)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (index, role_codes[-1:]) in visited
        ):
            continue
        visited.add((index, role_codes[-1:]))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return (
                gaps,
                *map(defects.count, ("blank", "duplicate", "truncated")),
                invalid_transitions,
                cost,
                edit_script,
            ), turns
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            edits.append((costs.delete, "D", 1, []))
            if defects[index] in (None, "truncated"):
                penalty = costs.truncated * (defects[index] == "truncated")
                edits.append((penalty, "K", 1, [messages[index]]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(role, messages[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, rows_consumed, added_turns in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    index + rows_consumed,
                    turns + added_turns,
                ),
            )
