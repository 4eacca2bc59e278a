"""Build training examples from multi-speaker conversations: one per participant, with that participant as assistant.

Only built-in Spark functions are used. Examples are rendered in ChatML format:

    <|im_start|>user name=ada\\nHello<|im_end|>\\n<|im_start|>assistant\\nHi<|im_end|>\\n
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import alias_exprs, once, quoted, struct, text
from tabprep.operators.lookup import Lookup
from tabprep.operators.ordered import with_running_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNNAMED = "system", "unknown"

_NEW_LINE = text("\n")
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "text"]


def _escape_turn_markers(expr: str) -> str:
    """Escape ChatML turn markers so that text cannot inject a turn from another speaker."""
    return f"replace({expr}, '<|im_', '< |im_')"


def _assign_segments(turns: DataFrame, max_turns: int | None) -> DataFrame:
    """Split conversations into segments of ``max_turns`` turns. Only oversized ones are ranked, across tasks."""
    unsegmented = turns.withColumn("segment", F.lit(0).cast("long"))
    if max_turns is None:
        return unsegmented
    turn_counts = turns.groupBy("conv_id").agg(*alias_exprs(n_rows="count(1)"))
    oversized = Lookup(
        turn_counts.filter(f"n_rows > {max_turns}"),
        ["conv_id"],
        size="n_rows",
        n_turns="sum(n_rows)",
    )
    if not oversized.measures["n_turns"]:
        return unsegmented
    ranked = with_running_sums(
        oversized.join(turns, "left_semi").distinct(),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        at_most=oversized.measures["n_turns"],
        turns="1",
    )
    segmented = ranked.select(
        *turns.columns, *alias_exprs(segment=f"turns_before div {max_turns}")
    )
    return (
        oversized.join(turns, "left_anti")
        .withColumn("segment", F.lit(0))
        .unionByName(segmented)
    )


def render_per_participant(
    conversations: DataFrame, speaker: str = "role", max_turns: int | None = None
) -> DataFrame:
    """Render every conversation once for each participant.

    ``conversations`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``. The result has one
    row per ``conv_id``, ``segment`` and ``participant``, with

    - ``messages``: role, name and content. The participant is the assistant and every other speaker is a named user.
      The "system" speaker keeps the system role and gets no example of its own;
    - ``text``: the messages rendered as ChatML;
    - ``loss_spans``: the loss mask, as code point ranges of ``text`` (end exclusive) covering the participant's own
      message contents and end markers.

    By default each conversation is rendered as a single segment 0, regardless of length. If ``max_turns`` is set,
    longer ones are split into segments of that size, numbered from 0, each rendered separately for its own speakers.
    Turns are deduplicated and ordered by turn number (nulls last), then speaker and text. A null speaker becomes
    "unknown" and a null text becomes an empty string. Rows with a null ``conv_id`` are dropped.
    """
    columns = alias_exprs(
        unnumbered="turn IS NULL",
        speaker=f"coalesce(string({quoted(speaker)}), {text(UNNAMED)})",
        text="coalesce(string(text), '')",
    )
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *columns
    )
    dialogues = (
        _assign_segments(turns, max_turns)
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS))).alias("turns"))
        .selectExpr(
            "*",
            f"explode(array_remove(array_distinct(turns.speaker), {text(SYSTEM)})) AS participant",
        )
    )

    role = f"CASE t.speaker WHEN participant THEN 'assistant' WHEN {text(SYSTEM)} THEN 'system' ELSE 'user' END"
    name = f"if({role} = 'user', regexp_replace({_escape_turn_markers('t.speaker')}, {text(r'\s')}, '_'), NULL)"
    messages = f"transform(turns, t -> {struct(role=role, name=name, content=_escape_turn_markers('t.text'))})"

    header = (
        f"concat({text(TURN_START)}, concat_ws(' name=', m.role, m.name), {_NEW_LINE})"
    )
    rendered = f"transform(messages, m -> concat({header}, m.content, {text(TURN_END)}, {_NEW_LINE}))"
    # Compute prefix sums with doubling strides; appending one sum per turn would copy the array each time.
    strides = "transform(sequence(0, int(log2(size(rendered)))), power -> shiftleft(1, power))"
    scan_step = "transform(sums, (own, i) -> own + coalesce(get(sums, i - stride), 0))"
    end_offsets = f"aggregate({strides}, transform(rendered, turn -> length(turn)), (sums, stride) -> {scan_step})"
    assistant_span = struct(
        start=f"ends[i] - length(m.content) - {len(TURN_END) + 1}", end="ends[i] - 1"
    )
    loss_spans = f"array_compact(transform(messages, (m, i) -> if(m.role = 'assistant', {assistant_span}, NULL)))"

    keys = ["conv_id", "segment", "participant"]
    return (
        dialogues.selectExpr(*keys, once(messages=messages))
        .selectExpr("*", once(rendered=rendered))
        .selectExpr("*", once(ends=end_offsets))
        .select(
            *keys,
            "messages",
            *alias_exprs(text="array_join(rendered, '')", loss_spans=loss_spans),
        )
    )
