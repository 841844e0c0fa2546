"""Formatting conversations with tool calls as canonical JSON, with built-in functions alone.

A message is a row of (conv_id, turn, role, text), and may have `tool_calls` or, with the role `tool`, the
`tool_call_id` that it answers. A call names in `depends_on` the calls whose results it needs.

Calls and results are hash-joined by conversation and identifier. The calls of a message are put in topological
order, and their results follow that message in the same order, whenever they arrived. Arguments are checked against
the tool's JSON Schema. The JSON has sorted keys and no spaces, so equal conversations give equal texts.

Nothing is dropped for being faulty; the record names what is wrong:

- `no_conversation`, `no_turn`, `unknown_role`: null ids form one conversation, and null turns sort first.
- `repeated_turn`: different messages share a turn, and are ordered by their JSON. Repeated rows count once.
- `unknown_tool`, `invalid_arguments`, `malformed_arguments`: arguments that are no JSON are kept as a string.
- `missing_result`, `repeated_result`, `repeated_call_id`: results go to the first call of an identifier.
- `orphan_result`, `early_result`: a result without a call keeps its turn; one that came before its call is moved.
- `unknown_dependency`, `dependency_cycle`: a call needs one that neither its own nor an earlier turn makes, or
  cannot be ordered and comes last.

A null text is empty content, and a null identifier links to nothing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.json_schema import matches_schema, parse_strict_json
from wickline.llm.texts import text_or_empty
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import with_row_number
from wickline.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")
CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
CALLS_TYPE = f"array<{CALL_TYPE}>"
MAX_MESSAGES = 2048

_CALL_JOIN_KEYS = ["conversation", "call_id"]


def format_chats(
    messages: DataFrame, tools: Mapping[str, Mapping], max_messages: int = MAX_MESSAGES
) -> DataFrame:
    """One record per conversation: (conv_id, part, n_messages, n_calls, valid, faults, json).

    `tools` gives each tool's JSON Schema by name. A conversation of more than `max_messages` is sorted across the
    cluster and continues in further parts, counted from 0, so that no task gathers it whole.
    """
    entries = _link_tool_results(materialize(_render_messages(messages, tools)))
    sizes = messages.groupBy(F.struct("conv_id").alias("conversation")).count()
    oversized = materialize(
        sizes.filter(F.col("count") > max_messages).select("conversation")
    )
    if oversized.isEmpty():
        return _build_conversation_records(entries.withColumn("part", F.lit(0)))
    placed = with_row_number(
        lookup_join(entries, oversized, "conversation", "left_semi").distinct(),
        ["conversation"],
        ["entry"],
    )
    parts = placed.select(
        "conversation",
        "entry",
        F.floor((F.col("place") - 1) / max_messages).cast("int"),
    )
    return _build_conversation_records(
        lookup_join(entries, oversized, "conversation", "left_anti")
        .withColumn("part", F.lit(0))
        .union(parts)
    )


def topological_order(calls: Column) -> Column:
    """(ordered, stuck): Kahn's algorithm over one message's calls, taking all that are ready at each step.

    Calls of one step keep their order. Those in a cycle, or behind one, are left `stuck`.
    """

    def take_ready(state: Column, _: Column) -> Column:
        waiting = state["stuck"]

        def blocked(call: Column) -> Column:
            return F.arrays_overlap(call["depends_on"], waiting["id"]).eqNullSafe(True)

        ordered = F.concat(
            state["ordered"], F.filter(waiting, lambda call: ~blocked(call))
        )
        advanced = F.struct(
            ordered.alias("ordered"), F.filter(waiting, blocked).alias("stuck")
        )
        return F.when(F.size(waiting) > 0, advanced).otherwise(state)

    return F.aggregate(
        calls,
        F.struct(F.slice(calls, 1, 0).alias("ordered"), calls.alias("stuck")),
        take_ready,
    )


def _render_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """All that a message tells by itself: its JSON, its own faults, and its calls in order."""
    given_calls = (
        F.col("tool_calls") if "tool_calls" in messages.columns else F.lit(None)
    )
    given_id = (
        F.col("tool_call_id") if "tool_call_id" in messages.columns else F.lit(None)
    )
    role = F.col("role").cast("string")
    calls = F.col("calls")
    rows = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        role,
        text_or_empty("text").alias("content"),
        role.eqNullSafe("tool").alias("is_result"),
        F.when(role == "tool", given_id.cast("string")).alias("call_id"),
        F.inline(
            F.array(
                topological_order(F.coalesce(given_calls.cast(CALLS_TYPE), F.array()))
            )
        ),
    )

    def parsed(call: Column) -> Column:
        return call.withField("value", parse_strict_json(call["arguments"]))

    def serialised(call: Column) -> Column:
        arguments = F.coalesce(call["value"], call["arguments"].cast("variant")).alias(
            "arguments"
        )
        needs = F.when(
            F.size(call["depends_on"]) > 0,
            F.sort_array(F.array_distinct(call["depends_on"])),
        )
        return F.struct(
            arguments,
            needs.alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    def call_fault(call: Column) -> Column:
        fault = F.when(call["value"].isNull(), "malformed_arguments")
        for name, schema in tools.items():
            fault = fault.when(
                call["name"] == name,
                F.when(~matches_schema(call["value"], schema), "invalid_arguments"),
            )
        return fault.otherwise("unknown_tool")

    tool_calls = F.when(F.size(calls) > 0, F.transform(calls, serialised)).alias(
        "tool_calls"
    )
    message = F.struct(
        "content", "role", F.col("call_id").alias("tool_call_id"), tool_calls
    )
    faults = _validation_errors(
        no_conversation=F.isnull("conversation.conv_id"),
        no_turn=F.isnull("turn"),
        unknown_role=role.isNull() | ~role.isin(*ROLES),
        dependency_cycle=F.size("stuck") > 0,
    )
    return rows.withColumn(
        "calls", F.transform(F.concat("ordered", "stuck"), parsed)
    ).select(
        *_CALL_JOIN_KEYS,
        "turn",
        "is_result",
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        calls["id"].alias("made"),
        F.array_distinct(F.flatten(F.array_compact(calls["depends_on"]))).alias(
            "needed"
        ),
        F.concat(faults, F.array_compact(F.transform(calls, call_fault))).alias(
            "faults"
        ),
    )


def _link_tool_results(rows: DataFrame) -> DataFrame:
    """(conversation, entry) for each message. Entries sort into the final order; only calls and results shuffle."""
    is_result = F.col("is_result")
    has_calls = F.size("made") > 0
    turn = F.col("turn")
    rows = rows.withColumn("message", F.xxhash64("turn", "json"))
    results = rows.filter(is_result)
    spoken = rows.filter(~is_result)
    callers = spoken.filter(has_calls)
    others = spoken.filter(~has_calls)

    calls = callers.select(
        "conversation", "turn", "message", F.posexplode("made").alias("rank", "call_id")
    )
    place = F.struct("turn", "message", "rank")
    first_calls = calls.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min(place).alias("call"), (F.min(place) != F.max(place)).alias("reused")
    )
    answers = results.groupBy(*_CALL_JOIN_KEYS).agg(
        (F.min("message") != F.max("message")).alias("answered_twice")
    )
    links = first_calls.join(
        answers.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
    ).hint("shuffle_hash")

    no_call = F.isnull("call")
    of_calls = _validation_errors(
        missing_result=F.isnull("answered_twice"),
        repeated_result=F.col("answered_twice"),
        repeated_call_id=F.col("reused"),
    )
    of_needs = _validation_errors(
        unknown_dependency=no_call | (F.col("call.turn") > turn)
    )
    needs = callers.select(
        "conversation", "turn", "message", F.explode("needed").alias("call_id")
    )
    mentions = calls.unionByName(needs, allowMissingColumns=True).join(
        links, _CALL_JOIN_KEYS, "left"
    )
    found = mentions.withColumn(
        "fault", F.explode(F.when(F.isnull("rank"), of_needs).otherwise(of_calls))
    )
    found = found.groupBy("conversation", "message").agg(
        F.collect_set("fault").alias("link_faults")
    )
    callers = callers.join(found, ["conversation", "message"], "left")

    of_results = _validation_errors(
        orphan_result=no_call, early_result=turn < F.col("call.turn")
    )
    after_turn = F.when(no_call, turn).otherwise(F.col("call.turn"))
    rank = F.coalesce("call.rank", F.lit(-1))
    return (
        _build_entries(others, turn, F.lit(-1), F.array())
        .union(
            _build_entries(
                callers, turn, F.lit(-1), F.coalesce("link_faults", F.array())
            )
        )
        .union(
            _build_entries(
                results.join(links, _CALL_JOIN_KEYS, "left"),
                after_turn,
                rank,
                of_results,
            )
        )
    )


def _build_entries(
    rows: DataFrame, at_turn: Column, rank: Column, more_faults: Column
) -> DataFrame:
    position = [at_turn.alias("at_turn"), rank.alias("rank"), "turn", "json"]
    faults = F.sort_array(F.concat("faults", more_faults)).alias("faults")
    return rows.select(
        "conversation",
        F.struct(*position, F.size("made").alias("n_calls"), faults).alias("entry"),
    )


def _build_conversation_records(entries: DataFrame) -> DataFrame:
    once = entries.repartition("conversation", "part").distinct()
    records = once.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    turns = F.array_compact("entries.turn")
    repeated = _validation_errors(
        repeated_turn=F.size(F.array_distinct(turns)) < F.size(turns)
    )
    faults = F.sort_array(
        F.array_distinct(F.concat(F.flatten("entries.faults"), repeated))
    )
    return records.select(
        "conversation.conv_id",
        "part",
        F.size("entries").alias("n_messages"),
        F.aggregate(
            "entries.n_calls", F.lit(0), lambda total, count: total + count
        ).alias("n_calls"),
        (F.size(faults) == 0).alias("valid"),
        faults.alias("faults"),
        F.concat(
            F.lit('{"messages":['), F.array_join("entries.json", ","), F.lit("]}")
        ).alias("json"),
    )


def _validation_errors(**conditions: Column) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
