"""Format conversations as training text with a loss mask, using only native DataFrame functions.

After a single shuffle, the template's state machine is folded over each conversation's turns. A conversation
too large for one row is split into parts. Each part is summarized as a mapping from entry state to exit state,
and a parallel prefix scan over those mappings (Hillis and Steele, 1986) determines the entry state of
each part. No task needs to hold more than one part at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    REJECTED,
    START,
    ChatTemplate,
)
from coursegauge.llm.corpus import stage, sanitize_text
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.ordering import with_running_totals, with_rank

COMPLETE = "complete"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"

PART_BYTES = 4 << 20
_TURN_OVERHEAD_BYTES = 1 << 10

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_bytes: int = PART_BYTES,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Apply the chat template, returning one row per conversation, or per 1-based ``part`` if over ``part_bytes``.

    * ``segments``: ``(role, text, loss)`` for each marker and each escaped text; ``text`` is their concatenation;
    * ``status``: whether the conversation is complete, unfinished or out of order as of the end of this part;
    * ``rejected_at``: the 1-based position within the part of the turn that violated the order, otherwise null;
    * ``whole``: whether the row is known to contain the entire conversation.

    Each input row is one turn. Out-of-order conversations are also formatted in full; filter on ``status``
    to exclude them. Turns are sorted by number (nulls last), then by role and text, and duplicate rows are kept
    as separate turns. A null role or text is treated as an empty string, and null is a valid id. Turns are never
    split, regardless of length. Other columns are ignored, and empty input returns an empty result.
    """
    turns_df = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("conversation"),
        F.col(turn_col).isNull().alias("unnumbered"),
        F.col(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    sizes_df = turns_df.groupBy("conversation").agg(
        F.sum(_estimate_turn_bytes()).alias("bytes")
    )
    oversized_ids_df = stage(
        sizes_df.filter(F.col("bytes") > part_bytes).select("conversation")
    )
    if oversized_ids_df.isEmpty():
        parts_df = _group_as_single_part(turns_df, template)
    else:
        regular_df, oversized_df = (
            join_skewed(turns_df, oversized_ids_df, "conversation", how)
            for how in ("left_anti", "left_semi")
        )
        parts_df = _group_as_single_part(regular_df, template).unionByName(
            _split_into_parts(oversized_df, template, part_bytes)
        )
    return _run_state_machine(parts_df, template, id_col)


def compute_audit_digests(
    formatted_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    id_col: str = "conv_id",
) -> DataFrame:
    """Compute per-conversation audit digests using only the output of :func:`format_chats`.

    ``n_turns`` and ``turns_sha256`` (over role, LF, text, LF per turn) are derived by parsing the formatted text.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Per-part SHA-256 digests
    cannot be merged, so a long conversation's parts are concatenated first, subject to Spark's 2 GB limit.
    """
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss)["text"], ""
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    parts_df = formatted_df.withColumn(
        "turns", template.parse(F.col("text"))
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "spoken": transcript,
            "learned": template.unescape(loss_text),
            "formatted_chars": F.length("text").cast("bigint"),
        }
    )

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        ).alias(name)

    sums = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    final_status = F.max_by("status", "part").alias("status")
    merged_df = (
        parts_df.filter("NOT whole")
        .groupBy(id_col)
        .agg(*sums, concat_parts("spoken"), concat_parts("learned"), final_status)
    )
    return merged_df.union(parts_df.filter("whole").select(*merged_df.columns)).select(
        id_col,
        "n_turns",
        F.sha2("spoken", 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "status",
    )


def _estimate_turn_bytes() -> Column:
    return (
        F.octet_length("role").cast("bigint")
        + F.octet_length("text")
        + _TURN_OVERHEAD_BYTES
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")


def _group_as_single_part(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    single_part_cols = {
        "part": F.lit(1).cast("bigint"),
        "whole": F.lit(True),
        "entry": F.lit(template.states.index(START)),
    }
    return (
        turns_df.repartition("conversation")
        .groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumns(single_part_cols)
    )


def _split_into_parts(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Return ``(conversation, turns, part, whole, entry)`` rows; a part exceeds ``part_bytes`` by at most one turn."""
    with_row_id_df = stage(turns_df.withColumn("copy", F.monotonically_increasing_id()))
    cumulative_df = with_running_totals(
        with_row_id_df,
        [*_TURN_ORDER, "copy"],
        {"filled": _estimate_turn_bytes()},
        ["conversation"],
    )
    chunk_id = F.call_function(
        "div", F.col("filled") - _estimate_turn_bytes(), F.lit(part_bytes)
    ).alias("stretch")
    chunks_df = stage(
        cumulative_df.groupBy("conversation", chunk_id).agg(_collect_sorted_turns())
    )

    states = F.sequence(F.lit(0), F.lit(len(template.states) - 1))
    exit_states = F.transform(
        states, lambda state: F.aggregate("turns.role", state, template.step)
    ).alias("exits")
    transitions_df = with_rank(
        chunks_df.select("conversation", "stretch", exit_states),
        ["stretch"],
        ["conversation"],
        "part",
    )
    parts_df = chunks_df.join(
        _resolve_entry_states(stage(transitions_df), template),
        ["conversation", "stretch"],
    )
    return parts_df.drop("stretch").withColumn("whole", F.lit(False))


def _resolve_entry_states(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's ``entry`` state by a prefix scan over ``exits``, which maps entry states to exit states."""

    def with_lagged_exits(transitions_df: DataFrame, offset: int) -> DataFrame:
        lagged_df = transitions_df.select(
            "conversation", F.col("part") + offset, "exits"
        )
        return transitions_df.join(
            lagged_df.toDF("conversation", "part", "earlier"),
            ["conversation", "part"],
            "left",
        )

    (max_part,) = parts_df.agg(F.max("part")).first()
    for power in range((max_part - 1).bit_length()):
        composed_exits = F.coalesce(
            F.transform("earlier", lambda state: F.col("exits")[state]), "exits"
        )
        parts_df = stage(
            with_lagged_exits(parts_df, 1 << power)
            .withColumn("exits", composed_exits)
            .drop("earlier")
        )
    start_state = template.states.index(START)
    entry_state = F.coalesce(F.col("earlier")[start_state], F.lit(start_state)).alias(
        "entry"
    )
    return with_lagged_exits(parts_df, 1).select(
        "conversation", "stretch", "part", entry_state
    )


def _run_state_machine(
    parts_df: DataFrame, template: ChatTemplate, id_col: str
) -> DataFrame:
    def append_next_state(path: Column, role: Column) -> Column:
        return F.array_append(path, template.step(F.element_at(path, -1), role))

    def emit_segments(turn: Column, idx: Column) -> Column:
        return template.emit(F.col("path")[idx], turn.role, turn.text)

    with_path_df = parts_df.withColumn(
        "path",
        F.aggregate(
            "turns.role", F.array("entry").cast("array<int>"), append_next_state
        ),
    )
    status_by_state = {REJECTED: OUT_OF_ORDER} | dict.fromkeys(template.final, COMPLETE)
    status = F.lit(
        [status_by_state.get(state, UNFINISHED) for state in template.states]
    )[F.element_at("path", -1)]
    rejected_at = F.array_position("path", template.states.index(REJECTED)) - 1
    segments_df = with_path_df.select(
        F.col("conversation.id").alias(id_col),
        "part",
        "whole",
        status.alias("status"),
        F.when(rejected_at > 0, rejected_at).alias("rejected_at"),
        F.flatten(F.transform("turns", emit_segments)).alias("segments"),
    )
    return segments_df.withColumn("text", F.array_join("segments.text", ""))
