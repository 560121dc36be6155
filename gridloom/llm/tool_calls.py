"""Convert chat logs with tool calls into ordered, validated, canonical JSON using only Spark SQL.

A log has ``conv_id``, ``turn``, ``role`` and ``text`` columns. A message may have ``tool_calls``, an array of
(``id``, ``name``, ``arguments`` as a JSON string, ``depends_on`` as call ids), and a result references its call
by ``tool_call_id``. A log without those two columns is treated as plain chat. Other columns are ignored. Texts
are preserved in full, including empty ones, and an empty log produces no rows.

Rows are deduplicated on these columns; nothing else is dropped. A null ``conv_id`` is treated as a regular
conversation, a null turn sorts first, a null role or text becomes JSON null, and a null call id never matches.
Ties are broken by id and then by JSON. Validation errors are listed in each message's ``problems``:

* calls: ``missing_id``, ``duplicate_id`` (all but the earliest call), ``missing_result``, ``unknown_tool``,
  ``malformed_schema``, ``malformed_arguments``, each violated schema keyword, ``unknown_dependency``, and
  ``dependency_cycle`` (in or downstream of a cycle; these calls keep their logged position);
* results: ``orphan_result`` and ``duplicate_result``, which also keep their logged position.

Canonical JSON has sorted keys, no whitespace and no trailing zeros in decimals. Arguments that are invalid JSON
or contain duplicate keys are kept as a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.frames import with_row_index
from gridloom.llm.json_schema import find_violations
from gridloom.operators.joins import (
    SaltedFrame,
    broadcast_if_small,
    broadcast_with_metrics,
    salted_join,
)
from gridloom.workspace import materialise, materialise_with_metrics

CALL_FIELDS = {
    "id": "string",
    "name": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
MESSAGES_PER_PART = 512
MESSAGES_PER_TASK = 10_000


def _to_sorted_json(**members: Column) -> Column:
    return F.to_json(_sorted_struct(**members), {"ignoreNullFields": "false"})


def _sorted_struct(**members: Column) -> Column:
    return F.struct(*(members[name].alias(name) for name in sorted(members)))


def _build_flags(**conditions: str) -> Column:
    return F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in conditions.items())
        )
    )


def _call_join_key(id_col: str) -> Column:
    """Build the join key for calls and results. Ids only need to be unique within a conversation."""
    return F.expr(
        f"IF({id_col} IS NULL, NULL, named_struct('conv_id', conv_id, 'id', {id_col}))"
    )


def _deduplicate_messages(log_df: DataFrame) -> DataFrame:
    input_fields = (
        log_df.schema["tool_calls"].dataType.elementType.names
        if "tool_calls" in log_df.columns
        else []
    )

    def normalise_call(call: Column) -> Column:
        fields = (
            (call[name] if name in input_fields else F.lit(None)).cast(dtype)
            for name, dtype in CALL_FIELDS.items()
        )
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, CALL_FIELDS))
        )

    calls = F.transform(
        F.col("tool_calls") if input_fields else F.array(), normalise_call
    )
    call_id = F.col("tool_call_id") if "tool_call_id" in log_df.columns else F.lit(None)
    tool_cols = calls.alias("tool_calls"), call_id.cast("string").alias("call_id")
    return log_df.select("conv_id", "turn", "role", "text", *tool_cols).distinct()


def _extract_calls(messages_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Return each call with its JSON and row-level validation errors. ``logged`` distinguishes calls sharing an id."""
    schemas_df = tools_df.groupBy("name").agg(
        F.expr("min(parameters) AS parameters"), F.expr("true AS known")
    )
    calls_df = messages_df.selectExpr(
        "*", "posexplode(tool_calls) AS (place, call)"
    ).selectExpr(
        "conv_id",
        "role",
        "call.*",
        "struct(turn, place, xxhash64(role, text, tool_calls, call_id) AS tie) AS logged",
    )
    calls_df = calls_df.join(
        broadcast_if_small(schemas_df), "name", "left"
    ).withColumns(
        {
            "parsed": F.try_parse_json("arguments"),
            "schema": F.try_parse_json("parameters"),
        }
    )
    arguments = F.coalesce("parsed", F.col("arguments").cast("variant"))
    call = _sorted_struct(arguments=arguments, id=F.col("id"), name=F.col("name"))
    flags = _build_flags(
        missing_id="id IS NULL",
        unknown_tool="known IS NULL",
        malformed_schema="parameters IS NOT NULL AND schema IS NULL",
        malformed_arguments="parsed IS NULL",
    )
    return calls_df.select(
        *("conv_id", "logged", "name", "depends_on"),
        _call_join_key("id").alias("key"),
        _to_sorted_json(role=F.col("role"), tool_call=call).alias("message"),
        F.concat(flags, find_violations(F.col("parsed"), F.col("schema"))).alias(
            "problems"
        ),
    )


def _rank_by_dependencies(calls_df: DataFrame) -> DataFrame:
    """Return a topological ``rank`` (cyclic, turn, depth) and an ``unknown_dependency`` flag for each ``key``.

    Each call starts at its logged turn. Each iteration propagates the ranks that last changed, so that calls rank
    above their dependencies. Dependencies on earlier turns cause no updates, so even a long trace converges
    immediately if it is already in order. A call updated through a chain that contains itself is in a cycle.
    """
    deps_df = calls_df.selectExpr(
        "key", "key.conv_id AS conv_id", "explode(depends_on) AS needed_id"
    )
    edges = SaltedFrame(
        materialise(deps_df.select("key", _call_join_key("needed_id").alias("needed"))),
        ["needed"],
        "key",
    )
    unresolved_df = (
        edges.join(calls_df.selectExpr("key AS needed"), "left_anti")
        .select("key")
        .distinct()
    )
    ranks_df = calls_df.join(
        unresolved_df.withColumn("unknown_dependency", F.lit(True)), "key", "left"
    ).selectExpr(
        "key",
        "unknown_dependency",
        "named_struct('cyclic', false, 'turn', call.turn, 'depth', 0) AS rank",
        "array(key.id) AS chain",
        "true AS moved",
    )
    candidate_rank = (
        "named_struct('cyclic', rank.cyclic OR array_contains(chain, key.id), 'turn', rank.turn, "
        "'depth', rank.depth + 1)"
    )
    should_update = "coalesce(NOT rank.cyclic AND push.rank > rank, false)"
    while True:
        frontier_df = ranks_df.where("moved").selectExpr(
            "key AS needed", "rank", "chain"
        )
        max_candidate = F.expr(f"max(struct({candidate_rank} AS rank, chain)) AS push")
        candidates_df = edges.join(frontier_df).groupBy("key").agg(max_candidate)
        updated_df = ranks_df.join(candidates_df, "key", "left").selectExpr(
            "key",
            "unknown_dependency",
            f"IF({should_update}, push.rank, rank) AS rank",
            f"IF({should_update}, array_append(push.chain, key.id), chain) AS chain",
            f"{should_update} AS moved",
        )
        ranks_df, metrics = materialise_with_metrics(
            updated_df, moved="count_if(moved)"
        )
        if not metrics["moved"]:
            return ranks_df.select("key", "rank", "unknown_dependency")


def _join_calls_to_results(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the first ``call``, first ``result``, ``tool`` and dependency rank for each non-null call key.

    Both sides are deduplicated by key before the hash join, so a frequently repeated id cannot explode the join.
    """
    first_calls_df = (
        calls_df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.expr("min(struct(logged, name, depends_on)) AS first"))
    )
    first_calls_df = first_calls_df.selectExpr(
        "key", "first.logged AS call", "first.name AS tool", "first.depends_on"
    )
    first_results_df = results_df.groupBy("key").agg(F.expr("min(logged) AS result"))
    linked_df = materialise(
        first_calls_df.join(first_results_df.hint("shuffle_hash"), "key", "left")
    )
    return linked_df.drop("depends_on").join(_rank_by_dependencies(linked_df), "key")


def _with_position(
    df: DataFrame, messages_df: DataFrame, order_cols: list[str]
) -> DataFrame:
    """Add each row's ``position`` in its conversation. Conversations too long for one task are indexed in ranges."""
    length = F.expr("sum(1 + coalesce(array_size(tool_calls), 0)) AS length")
    lengths_df = messages_df.groupBy(F.col("conv_id").alias("long_id")).agg(length)
    long_ids_df, metrics = broadcast_with_metrics(
        lengths_df.where(F.col("length") > MESSAGES_PER_TASK), conversations="count(1)"
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_cols))
        .cast("long")
        - 1
    )
    if not metrics["conversations"]:
        return df.withColumn("position", position)
    df = materialise(df)
    short_df, long_df = (
        df.join(long_ids_df, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    indexed_long_df = with_row_index(long_df, "position", ["conv_id"], order_cols)
    return short_df.withColumn("position", position).unionByName(indexed_long_df)


def link_tool_calls(log_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``position``, ``kind``, ``call_id``, ``message`` (JSON) and ``problems`` for each message.

    Each call becomes a separate message after its accompanying text; ``kind`` is ``text``, ``call`` or ``result``.
    Calls that can run in parallel come first, then their results regardless of where they were logged, then the
    calls that depend on them. ``tools_df`` has each tool's ``name`` and the JSON Schema of its ``parameters``.
    A null schema accepts any arguments; if a tool has several schemas, the one that sorts first is used.
    """
    messages_df = materialise(_deduplicate_messages(log_df))
    is_result = F.expr("call_id IS NOT NULL OR role <=> 'tool'")
    log_position = F.expr(
        "struct(turn, 0 AS place, xxhash64(role, text, tool_calls) AS tie) AS logged"
    )
    calls_df = materialise(_extract_calls(messages_df, tools_df))
    results_df = messages_df.where(is_result).select(
        "conv_id", log_position, _call_join_key("call_id").alias("key"), "text"
    )

    events_df = calls_df.drop("name", "depends_on").withColumn("kind", F.lit("call"))
    events_df = events_df.unionByName(
        results_df.withColumn("kind", F.lit("result")), allowMissingColumns=True
    )
    events_df = salted_join(
        events_df,
        _join_calls_to_results(calls_df, results_df),
        ["key"],
        "logged",
        "left",
    )
    is_linked = "logged = IF(kind = 'call', call, result)"
    flags = _build_flags(
        duplicate_id="kind = 'call' AND logged != call",
        missing_result="kind = 'call' AND logged = call AND result IS NULL",
        unknown_dependency="kind = 'call' AND logged = call AND unknown_dependency",
        dependency_cycle="kind = 'call' AND logged = call AND rank.cyclic",
        orphan_result="kind = 'result' AND call IS NULL",
        duplicate_result="kind = 'result' AND logged != result",
    )
    result_json = _to_sorted_json(
        content=F.col("text"),
        name=F.col("tool"),
        role=F.lit("tool"),
        tool_call_id=F.col("key.id"),
    )
    tool_messages_df = events_df.select(
        "conv_id",
        F.expr(
            f"IF({is_linked}, IF(rank.cyclic, call.turn, rank.turn), logged.turn) AS turn"
        ),
        F.expr(
            f"IF({is_linked} AND NOT rank.cyclic, 2 * rank.depth, 0) + IF(kind = 'call', 1, 2) AS step"
        ),
        F.expr(f"IF({is_linked}, call.place, logged.place) AS place"),
        "kind",
        F.expr("key.id AS call_id"),
        F.coalesce("message", result_json).alias("message"),
        F.concat(F.coalesce("problems", F.array()), flags).alias("problems"),
    )
    texts_df = messages_df.where(
        ~is_result & F.expr("text != '' OR coalesce(array_size(tool_calls), 0) = 0")
    ).select(
        *("conv_id", "turn", F.lit(0), F.lit(0), F.lit("text"), "call_id"),
        _to_sorted_json(content=F.col("text"), role=F.col("role")),
        F.array(),
    )
    indexed_df = _with_position(
        tool_messages_df.union(texts_df),
        messages_df,
        ["turn", "step", "place", "call_id", "message", "problems"],
    )
    return indexed_df.select(
        "conv_id", "position", "kind", "call_id", "message", "problems"
    )


def build_transcripts(
    linked_df: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate linked messages into ``{"messages":[...]}``, splitting long conversations into multiple parts.

    Returns ``n_messages``, ``n_calls``, distinct ``problems`` and the ``transcript`` per ``conv_id`` and ``part``.
    """
    sorted_messages = "sort_array(collect_list(struct(position, message))).message"
    return linked_df.groupBy(
        "conv_id", F.expr(f"position DIV {messages_per_part}").alias("part")
    ).agg(
        F.expr("count(1) AS n_messages"),
        F.expr("count_if(kind = 'call') AS n_calls"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(problems)))) AS problems"
        ),
        F.concat(
            F.lit('{"messages":['),
            F.array_join(F.expr(sorted_messages), ","),
            F.lit("]}"),
        ).alias("transcript"),
    )
