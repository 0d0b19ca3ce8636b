"""Repair conversations so that user and assistant turns alternate, after at most one system turn.

No task collects all rows of a conversation. Large conversations are numbered in slices, and each row is encoded as
one character for the search. Bounded-size blocks are solved in parallel and then merged with a tree reduction.
Texts are represented by digests, and are shuffled only to break ties or to populate the repaired turns.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrybook.llm.batches import BatchFunction, make_batched_udf, sanitize_text
from ferrybook.llm.conversations import weights
from ferrybook.llm.conversations.weights import (
    EditCosts,
    Edge,
    lightest_edges,
    build_edges_by_code,
)
from ferrybook.operators.batch_apply import iter_arrow_rows, chunks
from ferrybook.operators.joins import attach
from ferrybook.operators.running import (
    OrderedGroups,
    lead_value,
    lag_value,
    preceding_count,
)
from ferrybook.session import configure, materialize, materialize_with_metrics

ROWS_PER_BLOCK = 512
PARTS_PER_MERGE = 32

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_LEGAL_PAIRS = ("su", "ua", "au")
_FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ("gaps", *_FAULTS, "illegal")

_EDGES = "array<struct<source: int, target: int, cost: bigint, audit: string>>"
_EDGE = pa.struct(
    {
        "source": pa.int32(),
        "target": pa.int32(),
        "cost": pa.int64(),
        "audit": pa.string(),
    }
)
_REMEMBERED_BLOCKS = 4_096
_ROWS_PER_TRANSFER = 10_000


class ConversationRepair:
    """Compute the minimum-cost repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are ordered by ``turn``, nulls first, with ties broken by role and text in code point order. A null role or
    text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored. Roles
    are identified by their first letter. ``turns`` is read more than once, so it should be a persisted table.

    Only the first matching violation is counted per row: *blank* if its text is all whitespace, *duplicate* if an
    earlier row has the same role and text (including exact duplicate rows), and *truncated* if it does not end in
    ``.``, ``!`` or ``?``.

    Blank and duplicate rows are deleted. Other rows may be kept, deleted or reassigned to user or assistant, and
    empty turns may be inserted. Text length is unlimited. Empty input produces empty results.
    """

    def __init__(self, turns: DataFrame, costs: EditCosts = EditCosts()) -> None:
        configure(turns.sparkSession)
        self._turns = _add_turn_features(turns)
        self._rows, max_position = _materialize_ordered_turns(self._turns)
        blocks = _solve_blocks(_flag_violations(self._rows), costs)
        max_block_index = max_position // ROWS_PER_BLOCK
        while max_block_index:
            blocks = _combined(blocks)
            max_block_index = max_block_index // PARTS_PER_MERGE
        self._plans = materialize(
            blocks.select("conversation", *_COUNTS, F.inline("edges"))
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with its violation counts and repair plan.

        ``gaps`` counts missing turn numbers (null on bigint overflow), and ``illegal`` counts invalid transitions
        between adjacent roles. ``blank``, ``duplicate`` and ``truncated`` are row counts. ``audit`` is the edit script
        with the lowest ``cost``, one initial per edit (Delete, Insert, Keep, Rerole). Ties are broken in ASCII order.
        """
        counts = [F.col(name).try_cast("bigint").alias(name) for name in _COUNTS]
        return self._plans.select("conversation.conv_id", *counts, "cost", "audit")

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and the applied ``edit``."""
        plans = self._plans.select("conversation", "audit")
        edits = _map_partition_rows(
            plans,
            _generate_edits,
            "place bigint, turn bigint, edit string, due_role string",
        )
        inserted = edits.where(F.isnull("place"))
        retained = edits.join(self._rows.drop("turn"), ["conversation", "place"])
        texts = self._turns.groupBy("content", "conversation").agg(
            F.first("text").alias("text")
        )
        return (
            retained.join(texts, ["content", "conversation"])
            .unionByName(inserted, allowMissingColumns=True)
            .select(
                "conversation.conv_id",
                "turn",
                F.when(F.col("edit") == weights.KEEP, F.col("role"))
                .otherwise(F.col("due_role"))
                .alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
                "edit",
            )
        )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the newline-separated ``role:text`` lines for each ``conv_id`` in the repaired turns.

    The digest must be computed sequentially, so each conversation streams through one task, one batch at a time.
    """

    def hash_transcripts(lines: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_lines in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256(next(conv_lines)[1])
            for _, line in conv_lines:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return _map_partition_rows(
        ordered.selectExpr("conv_id", "binary(concat(role, ':', text))"),
        hash_transcripts,
        "sha256 string",
    )


def _add_turn_features(turns: DataFrame) -> DataFrame:
    """Add the features used by the search: role initial, text digest and last non-whitespace character."""
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return rows.withColumns(
        {
            "initial": F.substring("role", 1, 1),
            "content": F.unhex(F.sha2("text", 256)),
            "ending": F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)),
        }
    )


def _materialize_ordered_turns(turns: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the numbered rows without their text, and return them with the maximum position.

    Rows are renumbered only if different texts share a turn and role, and only those texts are included in the sort.
    """
    numbered = _assign_positions(turns.drop("text"), "content")
    rows, metrics = materialize_with_metrics(
        numbered, last_place=F.zeroifnull(F.max("place")), ties=F.count_if("is_tie")
    )
    if metrics["ties"]:
        join_key = F.struct("conversation", "turn", "role").alias("slot")
        flagged = attach(
            turns.select("*", join_key),
            rows.where("is_tie").select(join_key, "is_tie").distinct(),
            ["slot"],
        )
        tied_texts = flagged.withColumn(
            "text", F.when(F.col("is_tie"), F.col("text"))
        ).drop("slot", "is_tie")
        rows = materialize(_assign_positions(tied_texts, "text").drop("text"))
    return rows.drop("is_tie"), metrics["last_place"]


def _assign_positions(rows: DataFrame, tie_breaker: str) -> DataFrame:
    """Add the zero-based position (``place``), previous turn and initial (``before``) and has-next flag (``goes_on``).

    ``is_tie`` flags rows that only ``tie_breaker`` orders after a previous row with different text.
    """
    ordered = OrderedGroups.of(rows, ["conversation"], ["turn", "role", tie_breaker])
    previous_row = lag_value(F.struct("turn", "initial", "role", "content"))
    numbered = ordered.with_running(
        place=preceding_count(), before=previous_row, goes_on=lead_value(F.lit(True))
    ).rows
    is_tie = F.expr(
        "before.turn <=> turn AND before.role = role AND before.content <> content"
    )
    return numbered.withColumns(
        {"is_tie": is_tie, "before": F.col("before").dropFields("role", "content")}
    )


def _flag_violations(rows: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each row's first matching violation."""
    dedup_keys = ["conversation", "role", "content"]
    occurrences = rows.groupBy(*dedup_keys).agg(
        F.min("place").alias("first_place"), F.count("*").alias("copies")
    )
    violation = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("first_place") < F.col("place"), "duplicate")
        .when(~F.col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )
    return attach(rows, occurrences.where("copies > 1"), dedup_keys).withColumn(
        "fault", violation
    )


def _solve_blocks(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute violation counts and minimum-cost ``edges`` for each block (``part``) of a conversation."""

    def make_solver() -> BatchFunction:
        edges_by_code = build_edges_by_code(costs)
        solve = lru_cache(_REMEMBERED_BLOCKS)(
            lambda codes: lightest_edges([edges_by_code[code] for code in codes])
        )
        return lambda batch: pa.array(map(solve, batch.to_pylist()), pa.list_(_EDGE))

    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(
        weights.OTHER_ROLE
    )
    code = F.concat_ws(
        "",
        F.when(F.col("place") == 0, weights.OPENING),
        F.when(F.isnull("fault"), role)
        .when(F.col("fault") == "truncated", F.upper(role))
        .otherwise(weights.UNUSABLE),
        F.when(F.isnull("goes_on"), weights.CLOSING),
    )
    is_illegal = ~F.concat("before.initial", "initial").isin(*_LEGAL_PAIRS)
    blocks = rows.groupBy(
        "conversation", F.expr(f"place DIV {ROWS_PER_BLOCK}").alias("part")
    ).agg(
        F.sum(F.expr("greatest(CAST(turn AS DECIMAL(20)) - before.turn - 1, 0)")).alias(
            "gaps"
        ),
        *[F.count_if(F.col("fault") == name).alias(name) for name in _FAULTS],
        F.count_if(is_illegal).alias("illegal"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))["code"],
            "",
        ).alias("codes"),
    )
    return blocks.withColumn("edges", make_batched_udf(make_solver, _EDGES)("codes"))


def _combined(blocks: DataFrame) -> DataFrame:
    """Run one level of the tree reduction, merging up to ``PARTS_PER_MERGE`` consecutive blocks into one."""

    def merge_edges(groups: pa.Array) -> pa.Array:
        steps = (
            [[Edge(**edge) for edge in step] for step in group]
            for group in groups.to_pylist()
        )
        return pa.array(map(lightest_edges, steps), pa.list_(_EDGE))

    merged = blocks.groupBy(
        "conversation", F.expr(f"part DIV {PARTS_PER_MERGE}").alias("part")
    ).agg(
        *[F.sum(name).alias(name) for name in _COUNTS],
        F.sort_array(F.collect_list(F.struct("part", "edges")))["edges"].alias("steps"),
    )
    return merged.withColumn(
        "edges", make_batched_udf(lambda: merge_edges, _EDGES)("steps")
    )


def _generate_edits(plans: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one row per repaired turn. Expected roles alternate backwards from the final assistant turn."""
    for conversation, audit in plans:
        position = -1
        turn = 0
        num_turns = len(audit) - audit.count(weights.DELETE)
        for edit in audit:
            position += edit != weights.INSERT
            if edit != weights.DELETE:
                expected_role = "assistant" if (num_turns - turn) % 2 else "user"
                yield conversation, (
                    None if edit == weights.INSERT else position
                ), turn, edit, expected_role
                turn += 1


def _map_partition_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    extra_schema: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields the first column plus the ``extra_schema`` fields."""
    schema = StructType(
        [rows.schema[0], *StructType.fromDDL(extra_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(
            transform(row for batch in batches for row in iter_arrow_rows(batch)),
            _ROWS_PER_TRANSFER,
        ):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    configure(rows.sparkSession)
    return rows.mapInArrow(map_batches, schema)
