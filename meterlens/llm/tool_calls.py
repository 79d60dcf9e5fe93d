"""Convert chat logs with tool calls into ordered, validated training records.

Each message has a ``conv_id``, an integer ``turn``, a ``role`` and a ``text``. Messages that call
tools also have ``tool_calls`` (see ``TOOL_CALLS_SCHEMA``), and tool results have a
``tool_call_id``. A log without these two columns is treated as plain chat. Conversations can be
arbitrarily long, so no step collects a whole conversation. Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.columns import let, index_range
from meterlens.llm.json_values import parse_json_strict, find_schema_violations
from meterlens.llm.staging import materialize
from meterlens.operators.joins import join_lookup, salted_join
from meterlens.sources.scratch import scratch_space

# `arguments` is a JSON string. `depends_on` lists the IDs of calls whose results this call needs.
TOOL_CALLS_SCHEMA = "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>>"

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return ``(conv_id, place, kind, json, problems)`` for each message, tool call and result.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Sorting by ``place`` puts a
    conversation in topological order: messages are ordered by turn, each call follows its message
    and its dependencies, and each result directly follows its call, regardless of where it was
    logged. ``json`` is the event as canonical JSON.

    Invalid events are flagged in ``problems``, not dropped. A call can be flagged ``unanswered``,
    ``duplicate_call`` (an earlier call has the same ID), ``unknown_tool``, ``malformed_arguments``,
    ``invalid_argument`` (with the path and keyword), ``dependency_cycle`` or ``unknown_dependency``
    (the dependency is not a call in this or an earlier message). A result flagged
    ``orphan_result`` or ``duplicate_result`` stays at its original turn.

    Rows are deduplicated and extra columns are ignored. Null turns sort first, and ties within a
    turn are broken by content hash. Rows with a null ``conv_id`` form one conversation, a null call
    ID never matches, and a null role or text is serialized as null. Text is never truncated, and
    empty input produces no events.
    """
    return _build_events(messages, tools).distinct()


def build_chat_records(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_record: int = 64,
    events_per_record: int = 4096,
) -> DataFrame:
    """Group the events of :func:`link_tool_calls`, in order, into canonical JSON records.

    Each record covers ``turns_per_record`` turns starting at ``first_turn``, and results stay in
    the same record as their calls. If those turns contain more than ``events_per_record`` logged
    events, each turn is split into as many records as needed, numbered by ``part``. Returns
    ``(conv_id, first_turn, part, n_events, n_calls, problems, is_valid, json)``. Plain messages are
    shuffled only once, when they are grouped into records.
    """
    turn = F.col("place.turn")
    block_key = F.struct(
        "conv_id", (turn - F.pmod(turn, F.lit(turns_per_record))).alias("turn")
    )
    events = _build_events(messages, tools).withColumn("block", block_key)
    part_counts = events.groupBy("block").agg(
        F.ceil(F.count("*") / events_per_record).alias("n_parts")
    )
    events = join_lookup(events, part_counts.filter("n_parts > 1"), "block", "left")

    n_parts = F.col("n_parts")
    first_turn = F.when(n_parts.isNull(), F.col("block.turn")).otherwise(turn)
    part = F.coalesce(F.floor((F.col("place.tie") / 2.0**64 + 0.5) * n_parts), F.lit(0))
    records = events.groupBy(
        "conv_id", first_turn.alias("first_turn"), part.alias("part")
    ).agg(
        F.sort_array(
            F.collect_set(F.struct("place", "kind", "json", "problems"))
        ).alias("events")
    )
    problems = F.sort_array(F.array_distinct(F.flatten("events.problems")))
    output_columns = {
        "n_events": F.size("events"),
        "n_calls": F.size(F.filter("events.kind", lambda kind: kind == "tool_call")),
        "problems": problems,
        "is_valid": F.size(problems) == 0,
        "json": F.concat(
            F.lit('{"events":['), F.array_join("events.json", ","), F.lit("]}")
        ),
    }
    return records.withColumns(output_columns).drop("events")


def _build_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Build all message, tool call and tool result events without deduplicating them."""
    keyed_df = _with_sort_keys(messages)
    message_columns = _event_columns(
        "message", F.array(), content=F.col("text"), role=F.col("role")
    )
    message_events = keyed_df.filter("id IS NULL").select(
        "conv_id", _place().alias("place"), *message_columns
    )
    with scratch_space(messages.sparkSession, "calls") as scratch_dir:
        return message_events.unionByName(
            materialize(_build_tool_events(keyed_df, tools, scratch_dir), "tool-events")
        )


def _build_tool_events(
    messages: DataFrame, tools: Mapping[str, Mapping], scratch_dir: str
) -> DataFrame:
    place, content = _place(), F.col("text")
    sorted_calls = _sort_topologically(F.col("tool_calls"))
    calls = materialize(
        messages.select("conv_id", "turn", "tie", F.inline(sorted_calls)),
        "calls",
        scratch_dir,
    )
    results = messages.filter("id IS NOT NULL").drop("tool_calls")
    links = materialize(_join_calls_to_results(calls, results), "links", scratch_dir)

    call_place = F.col("call_place")
    is_linked = call_place.isNotNull() & (place == F.col("result_place"))
    problem = F.when(call_place.isNull(), "orphan_result").when(
        ~is_linked, "duplicate_result"
    )
    place_after_call = call_place.withField("step", call_place.step + 1)
    result_events = _with_links(results, links).select(
        "conv_id",
        F.when(is_linked, place_after_call).otherwise(place).alias("place"),
        *_event_columns(
            "tool_result", F.array(problem), call_id=F.col("id"), content=content
        ),
    )
    return _validate_calls(calls, links, tools).unionByName(result_events)


def _with_sort_keys(messages: DataFrame) -> DataFrame:
    def col_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    calls = col_or_null("tool_calls", TOOL_CALLS_SCHEMA).alias("tool_calls")
    content_columns = [
        "role",
        "text",
        calls,
        col_or_null("tool_call_id", "string").alias("id"),
    ]
    return messages.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        F.xxhash64(F.to_json(F.struct(*content_columns))).alias("tie"),
        F.lit(0).alias("step"),
        *content_columns,
    )


def _place() -> Column:
    return F.struct("turn", "tie", "step")


def _sort_topologically(calls: Column) -> Column:
    """Sort a message's calls by dependency, adding ``step`` and ``is_stuck`` (blocked by a cycle).

    Uses Kahn's algorithm: each pass emits, in input order, the calls with no pending dependencies.
    Calls that never become ready go last. Steps are odd so each result can take the next even step.
    """

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def advance_state(ready: Column) -> Column:
            return _state(
                F.concat(state.taken, ready),
                F.array_except(state.waiting, ready),
                ready,
            )

        def find_ready_calls(pending_ids: Column) -> Column:
            def is_ready(index: Column) -> Column:
                return ~F.coalesce(
                    F.arrays_overlap(calls[index].depends_on, pending_ids), F.lit(False)
                )

            return F.filter(state.waiting, is_ready)

        ready = let(
            F.transform(state.waiting, lambda index: calls[index].id), find_ready_calls
        )
        return F.when(F.size(state.latest) > 0, let(ready, advance_state)).otherwise(
            state
        )

    def build_sorted_calls(state: Column) -> Column:
        def annotate_call(index: Column, rank: Column) -> Column:
            call = F.coalesce(
                calls[index], F.from_json(F.lit("[{}]"), TOOL_CALLS_SCHEMA)[0]
            )
            return call.withField("step", 2 * rank + 1).withField(
                "is_stuck", rank >= n_emitted
            )

        n_emitted = F.size(state.taken)
        return F.transform(F.concat(state.taken, state.waiting), annotate_call)

    all_indices = index_range(F.lit(0), F.size(calls))
    return F.aggregate(
        calls,
        _state(F.array(), all_indices, all_indices),
        emit_ready_calls,
        build_sorted_calls,
    )


def _state(emitted: Column, pending: Column, last_emitted: Column) -> Column:
    fields = {"taken": emitted, "waiting": pending, "latest": last_emitted}
    return F.struct(
        *(indices.cast("array<int>").alias(name) for name, indices in fields.items())
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join the first call and first result for each ID, so duplicates cannot cause fan-out."""

    def get_first_occurrences(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.struct("conv_id", "id").alias("key")).agg(
            F.min(F.when(F.col("id").isNotNull(), _place())).alias(f"{name}_place"),
            F.count("*").alias(f"n_{name}s"),
        )

    first_results = get_first_occurrences(results, "result").hint("shuffle_hash")
    joined_df = get_first_occurrences(calls, "call").join(first_results, "key", "full")
    n_rows = F.greatest("n_calls", "n_results").alias("n_rows")
    return joined_df.select("key", "call_place", "result_place", n_rows)


def _with_links(df: DataFrame, links: DataFrame) -> DataFrame:
    keyed_df = df.withColumn("key", F.struct("conv_id", "id"))
    return salted_join(keyed_df, links.drop("n_rows"), ["key"], links, "left")


def _validate_calls(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    place, call_place = _place(), F.col("call_place")
    dependencies = calls.withColumn("id", F.explode("depends_on"))
    is_known = F.coalesce(
        call_place.dropFields("step") <= F.struct("turn", "tie"), F.lit(False)
    )
    call_key = F.struct("conv_id", "turn", "tie", "step").alias("call")
    unmet_df = (
        _with_links(dependencies, links)
        .filter(~is_known)
        .select(call_key, F.lit(True).alias("is_unmet"))
    )
    linked_df = (
        _with_links(calls, links)
        .select("*", call_key)
        .join(unmet_df.distinct(), "call", "left")
    )

    parsed_args = F.col("value")
    violations = F.array().cast("array<string>")
    for name, schema in tools.items():
        violations = F.when(
            F.col("name") == name, find_schema_violations(parsed_args, schema)
        ).otherwise(violations)
    duplicate_check = F.when(place != call_place, "duplicate_call")
    problems = F.concat(
        F.array(
            duplicate_check.when(F.isnull("result_place"), "unanswered"),
            F.when(
                ~F.coalesce(F.col("name").isin(*tools), F.lit(False)), "unknown_tool"
            ),
            F.when(parsed_args.isNull(), "malformed_arguments"),
            F.when(F.col("is_stuck"), "dependency_cycle"),
            F.when(F.col("is_unmet"), "unknown_dependency"),
        ),
        F.transform(
            violations,
            lambda violation: F.concat(F.lit("invalid_argument "), violation),
        ),
    )
    call_columns = _event_columns(
        "tool_call",
        problems,
        arguments=F.coalesce(parsed_args, F.col("arguments").cast("variant")),
        depends_on=F.sort_array(F.array_distinct(F.coalesce("depends_on", F.array()))),
        id=F.col("id"),
        name=F.col("name"),
    )
    parsed_df = linked_df.withColumn("value", parse_json_strict(F.col("arguments")))
    return parsed_df.select("conv_id", place.alias("place"), *call_columns)


def _event_columns(kind: str, problems: Column, **fields: Column) -> list[Column]:
    fields["type"] = F.lit(kind)
    sorted_struct = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return [
        F.lit(kind).alias("kind"),
        F.to_json(sorted_struct, _KEEP_NULLS_OPTIONS).alias("json"),
        F.array_compact(problems.cast("array<string>")).alias("problems"),
    ]
