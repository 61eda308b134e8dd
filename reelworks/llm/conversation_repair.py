"""Repair conversations so that user and assistant roles alternate after an optional system message.

Spark sorts the messages, detects defects and encodes each conversation as a signature. The distinct signatures are
sorted by suffix, so each task builds its own branches of the ``repair_automaton`` word graph; only the single chain of
nodes at a partition boundary is built by both tasks. The edits are then joined back to the messages.

Conversation sizes may be arbitrarily skewed, so the sorted messages are split into segments of bounded length. A
multi-segment conversation is solved for each grammar state at its segment boundaries, and the partial results are
combined into a minimum-cost path.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelworks.llm import repair_automaton as automaton
from reelworks.llm.batches import Batches, iter_chunks
from reelworks.llm.corpus import text_or_empty, get_column_type
from reelworks.llm.repair_automaton import (
    DELETE,
    EDIT_COSTS,
    END,
    INSERT,
    SOUND,
    START,
    STATES,
)
from reelworks.operators.relational import join_skew_aware, with_group_totals
from reelworks.sources.scratch import materialize, release

SEGMENT_MESSAGES = 1024
# Spark samples keys to choose range boundaries, so partition on a text prefix only. Sorting still uses the full text.
HEAD_CHARS = 32
ROWS_PER_BATCH = 256

SEGMENT_KEYS = ["conversation", "segment"]
DEFECT_TYPES = ("blank", "duplicate", "truncated")
WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

SEGMENT_PATHS_SCHEMA = """signature string, target int, entry int, cost int,
    steps array<struct<edit string, new_role string, cost int, n_before int>>"""


def plan_repairs(
    messages: DataFrame, segment_messages: int = SEGMENT_MESSAGES
) -> DataFrame:
    """Return the minimum-cost edits for each conversation, one row per edit.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and is ordered by turn (nulls first), role and text.
    A message's ``fault`` is the first that applies: ``blank``, ``duplicate`` of an earlier role and text, or
    ``truncated`` if it does not end in one of ``.!?``. Roles are identified by their first letter. ``edit`` is K (keep,
    cost 0), R (relabel as user or assistant, 2), D (delete, 3; required for blanks and duplicates) or I (insert an
    empty message, 2). Retaining a truncated message costs 1 more. Ties go to the alphabetically first edit sequence.

    The output columns are ``conv_id``, the sort key ``place``, ``edit``, ``cost``, ``turn``, ``old_role``, ``role``,
    ``text``, ``fault`` and ``n_repeats``: the number of additional identical rows, which are also deleted and included
    in the cost. Null roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation, and
    other columns are ignored. ``segment_messages`` does not affect the edits.
    """
    ranked = materialize(_rank_messages(messages))
    defects = materialize(_detect_defects(ranked))
    segments = materialize(_build_segments(defects, segment_messages))
    release(defects)
    paths = materialize(_compute_segment_paths(segments))
    steps = materialize(_explode_edit_steps(_select_best_paths(segments, paths)))
    release(segments, paths)

    insertions = steps.where(F.col("edit") == INSERT).withColumns(
        {"text": F.lit(""), "n_repeats": F.lit(0)}
    )
    message_edits = steps.where(F.col("edit") != INSERT).join(
        ranked.drop("conv_id"), "rank"
    )
    return message_edits.unionByName(insertions, allowMissingColumns=True).selectExpr(
        "conv_id",
        "place",
        "edit",
        f"cost + {EDIT_COSTS[DELETE]} * n_repeats AS cost",
        "turn",
        "role AS old_role",
        "coalesce(new_role, role) AS role",
        "text",
        "fault",
        "n_repeats",
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the ``conv_id``, ``place``, ``role`` and ``text`` of the messages that remain after the edits."""
    return edits.where(F.col("edit") != DELETE).select(
        "conv_id", "place", "role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Return defect counts, the repair ``cost`` and the sequence of edit codes (``audit``) for each ``conv_id``.

    ``gaps`` counts missing turns between the first and last turn, ``illegal`` counts invalid role transitions, and
    ``blank``, ``duplicate`` and ``truncated`` count the rows with each defect. The text column is not read.
    """
    defect = F.col("fault")
    n_repeats = F.col("n_repeats")
    repeat_defect = F.when(defect == "blank", "blank").otherwise("duplicate")
    sum_cols = {
        name: defect.eqNullSafe(name).cast("int")
        + (repeat_defect == name).cast("int") * n_repeats
        for name in DEFECT_TYPES
    }
    sum_cols["cost"] = F.col("cost")
    code_cols = {
        "audit": F.concat("edit", F.repeat(F.lit(DELETE), n_repeats)),
        "roles": F.when(
            F.col("edit") != INSERT, F.repeat(_role_code("old_role"), n_repeats + 1)
        ),
    }
    summary = edits.withColumns(
        sum_cols
        | code_cols
        | {"conversation": F.struct("conv_id"), "segment": edits.place.segment}
    )
    for group_keys, order_col in (
        (SEGMENT_KEYS, "place"),
        (["conversation"], "segment"),
    ):
        concat_aggs = [
            _concat_ordered(order_col, name).alias(name) for name in code_cols
        ]
        summary = summary.groupBy(group_keys).agg(
            *concat_aggs, *(F.sum(name).alias(name) for name in sum_cols)
        )

    missing_turns = F.try_subtract(F.max("turn").cast("long"), F.min("turn")) - (
        F.count_distinct("turn") - 1
    )
    gaps = edits.groupBy(F.struct("conv_id").alias("conversation")).agg(
        F.when(F.count("turn") > 0, missing_turns).otherwise(0).alias("gaps")
    )
    illegal = (
        (
            F.length("roles")
            - 1
            - F.regexp_count("roles", F.lit(VALID_ROLE_PAIR_PATTERN))
        )
        .cast("long")
        .alias("illegal")
    )
    return summary.join(gaps, "conversation").select(
        "conversation.conv_id", "gaps", *DEFECT_TYPES, illegal, "cost", "audit"
    )


def hash_transcripts(repaired: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the ``sha256`` of its newline-joined ``role:text`` lines.

    SHA-256 does not support partial aggregation, so each conversation is streamed through one task in small chunks.
    """
    lines = repaired.select(
        "conv_id",
        "place",
        F.concat("role", F.lit(":"), "text").cast("binary").alias("text"),
    )
    schema = StructType.fromDDL(
        f"conv_id {get_column_type(lines, 'conv_id')}, sha256 string"
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversation(conv_id: object, messages: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(messages)["text"])
        for message in messages:
            hasher.update(b"\n" + message["text"])
        return {"conv_id": conv_id, "sha256": hasher.hexdigest()}

    def hash_partition(batches: Batches) -> Batches:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        for records in batched(
            (
                hash_conversation(*group)
                for group in groupby(rows, itemgetter("conv_id"))
            ),
            ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return sorted_lines.drop("place").mapInArrow(hash_partition, schema)


def _rank_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``rank`` that increases in message order and is consecutive within a partition."""
    df = messages.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        df.groupBy(df.columns)
        .agg((F.count("*") - 1).alias("n_repeats"))
        .repartitionByRange(
            "conv_id", "turn", "role", F.substring("text", 1, HEAD_CHARS)
        )
        .sortWithinPartitions(df.columns)
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .withColumn("ending", F.substring(F.rtrim("text", F.lit(WHITESPACE)), -1, 1))
    )


def _detect_defects(ranked: DataFrame) -> DataFrame:
    keyed = ranked.select(
        "rank", "ending", F.struct("conv_id", "role", "digest").alias("said")
    )
    defect = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("rank") > F.col("first_said"), "duplicate")
        .when(~F.col("ending").isin(*".!?"), "truncated")
    )
    with_first_rank = with_group_totals(
        keyed, ["said"], "rank", first_said=F.min("rank")
    )
    return with_first_rank.select(
        "rank",
        F.struct("said.conv_id").alias("conversation"),
        "said.role",
        defect.alias("fault"),
    )


def _role_code(role_col: str) -> Column:
    initial = F.substring(role_col, 1, 1)
    return F.when(initial.isin(*"sua"), initial).otherwise("?")


def _concat_ordered(order_col: str, value_col: Column | str) -> Column:
    entries = F.sort_array(
        F.collect_list(F.struct(order_col, F.concat(value_col).alias("letters")))
    )
    return F.array_join(entries["letters"], "")


def _build_segments(defects: DataFrame, segment_messages: int) -> DataFrame:
    """Group messages into segments, each with a ``signature``, ``first_rank``, ``is_first`` and ``is_last``."""
    # The bits of a rank above the lowest 33 hold the partition ID, and a segment must not span partitions.
    df = defects.withColumn(
        "segment", F.expr(f"rank - rank % shiftleft(1L, 33) % {segment_messages}")
    )
    symbol = F.concat(
        _role_code("role"), F.coalesce(F.substring("fault", 1, 1), F.lit(SOUND))
    )
    segments = df.groupBy(SEGMENT_KEYS).agg(
        F.min("rank").alias("first_rank"),
        _concat_ordered("rank", symbol).alias("signature"),
    )
    bounds = df.groupBy("conversation").agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")
    )
    return join_skew_aware(
        segments, bounds.where("first < last"), ["conversation"]
    ).selectExpr(
        *segments.columns,
        "(segment = first) IS NOT FALSE AS is_first",
        "(segment = last) IS NOT FALSE AS is_last",
    )


def _with_target_states(segments: DataFrame) -> DataFrame:
    return segments.withColumn(
        "target",
        F.explode(F.when(F.col("is_last"), F.lit([END])).otherwise(F.lit([*STATES]))),
    )


def _compute_segment_paths(segments: DataFrame) -> DataFrame:
    """Compute the minimum-cost path for each distinct signature and each required ``entry`` and ``target`` state."""
    schema = StructType.fromDDL(SEGMENT_PATHS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(batches: Batches) -> Batches:
        rows, solver_rows = tee(row for batch in batches for row in batch.to_pylist())
        paths = (
            row | {"entry": entry, "cost": path.cost, "steps": list(path.steps())}
            for row, node in zip(
                rows,
                automaton.solve_signatures(
                    map(itemgetter("target", "signature"), solver_rows)
                ),
            )
            for entry, path in node.items()
            if entry == START or not row["only_first"]
        )
        for records in batched(paths, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    suffix_order = ["target", F.reverse("signature")]
    signatures = (
        _with_target_states(segments)
        .groupBy("signature", "target")
        .agg(F.bool_and("is_first").alias("only_first"))
    )
    return (
        signatures.repartitionByRange(*suffix_order)
        .sortWithinPartitions(*suffix_order)
        .mapInArrow(solve_partition, schema)
    )


def _select_best_paths(segments: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each segment to its ``steps`` in the minimum-cost repair of its conversation."""
    is_single_segment = F.col("is_first") & F.col("is_last")
    transition = F.struct(
        F.array_join("steps.edit", ""),
        F.array("entry", "target", "cost").alias("numbers"),
    )
    boundary_states = (
        _with_target_states(segments.where(~is_single_segment))
        .join(paths, ["signature", "target"])
        .groupBy(SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list(transition))["numbers"].alias("ways"))
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list(F.struct("segment", "ways"))).alias("parts"))
        .withColumn("route", F.arrow_udf(_find_best_routes, "array<int>")("parts.ways"))
        .select(
            "conversation", "route", F.posexplode("parts.segment").alias("n", "segment")
        )
        .selectExpr(*SEGMENT_KEYS, "route[n] AS entry", "route[n + 1] AS target")
    )
    single_segment = segments.where(is_single_segment).withColumns(
        {"entry": F.lit(START), "target": F.lit(END)}
    )
    multi_segment = segments.where(~is_single_segment).join(
        boundary_states, SEGMENT_KEYS
    )
    return single_segment.unionByName(multi_segment).join(
        paths, ["signature", "entry", "target"]
    )


def _explode_edit_steps(best_paths: DataFrame) -> DataFrame:
    """Return one row per edit, with its message's ``rank`` and the ``fault`` decoded from the signature."""
    defect_names = F.create_map(
        *(F.lit(item) for name in DEFECT_TYPES for item in (name[0], name))
    )
    defect = F.when(
        F.col("step.edit") != INSERT,
        defect_names[F.expr("substring(signature, 2 * step.n_before + 2, 1)")],
    )
    return best_paths.select("*", F.posexplode("steps").alias("number", "step")).select(
        "conversation.conv_id",
        F.struct("segment", "number").alias("place"),
        "step.*",
        (F.col("first_rank") + F.col("step.n_before")).alias("rank"),
        defect.alias("fault"),
    )


def _find_best_routes(conversations: pa.Array) -> pa.Array:
    return pa.array(
        [automaton.find_best_route(segments.as_py()) for segments in conversations],
        pa.list_(pa.int32()),
    )
