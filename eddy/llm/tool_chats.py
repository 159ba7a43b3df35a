"""Chats with tool calls as canonical JSON messages in causal order.

Results are joined to their calls by identifier and placed right behind
them, also where they arrived late.  Arguments are checked against the tools'
parameters and written with sorted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON types of parameters, as prefixes of Spark's names for variant types.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL|FLOAT", "boolean": "BOOLEAN",
    "array": "ARRAY", "object": "OBJECT",
}
#: How arguments name the result of an earlier call: {"text": "$result:ID"}.
REFERENCE = r'"\$result:([^"\\]+)"'


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with a call, as an array of strings.

    ``tools`` gives each tool's parameters with type and whether required.
    Parameters beyond the tool's are errors, as are unknown tools and
    arguments that are no JSON object.  JSON null passes for a parameter
    that isn't required.
    """
    parsed = F.try_parse_json(arguments)
    checks = F.when(name.isNull() | ~name.isin(*tools), F.array(F.lit("unknown tool")))
    checks = checks.when(F.coalesce(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(True)), F.array(F.lit("arguments are no object")))
    for tool, parameters in tools.items():
        found = []
        for parameter, (kind, required) in parameters.items():
            value = F.schema_of_variant(F.try_variant_get(parsed, f"$['{parameter}']", "variant"))
            absent = value.isNull() | (value == "VOID")
            wrong = F.when(absent, F.lit(f"{parameter} is missing") if required else F.lit(None))
            found.append(wrong.when(~value.rlike(f"^({TYPES[kind]})"), F.lit(f"{parameter} is no {kind}")))
        extra = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, parameters)).cast("array<string>"))
        unknown = F.transform(extra, lambda p: F.concat(p, F.lit(" is unknown")))
        checks = checks.when(name == tool, F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown))
    return checks


def format_messages(messages: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row for each message: conv_id, turn, place, step, message, errors.

    ``messages`` has conv_id, turn, role, text, calls (array of id, name and
    arguments, a JSON string) and result_of (the id of the call that a tool
    message answers).  Ordered by place, step and turn, every result follows
    its call and comes before later turns; ``message`` is JSON with sorted
    keys and without null fields.  ``errors`` is empty for a sound message.
    It names invalid arguments, results without a call, and references to
    results of calls that were not made before.  If several calls of a chat
    share an id, the first counts.  Messages without a conv_id belong to no
    chat, so their results have no call.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "calls", "result_of")
    calls = rows.select("conv_id", "turn", F.posexplode("calls").alias("step", "call")).where("call.id IS NOT NULL")
    first = calls.groupBy("conv_id", F.col("call.id").alias("id")).agg(F.min(F.struct("turn", "step")).alias("made"))

    checked = F.transform(
        F.coalesce("calls", F.array().cast(messages.schema["calls"].dataType)),
        lambda c: F.transform(argument_errors(c["name"], c["arguments"], tools), lambda e: F.concat_ws(": ", c["id"], e)),
    )
    uses = calls.select("conv_id", "turn", F.explode(F.regexp_extract_all("call.arguments", F.lit(REFERENCE), F.lit(1))).alias("id"))
    early = uses.distinct().join(first, ["conv_id", "id"], "left").where("made IS NULL OR made.turn >= turn")
    early = early.groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_set(F.concat(F.lit("no earlier call "), "id"))).alias("unmade")
    )

    canonical = F.transform(
        "calls", lambda c: F.struct(F.coalesce(F.to_json(F.try_parse_json(c["arguments"])), c["arguments"]).alias("arguments"), c["id"].alias("id"), c["name"].alias("name"))
    )
    message = F.to_json(F.struct(
        F.col("text").alias("content"), "role", F.col("result_of").alias("tool_call_id"), F.when(F.size("calls") > 0, canonical).alias("tool_calls")
    ))
    linked = rows.join(first.withColumnRenamed("id", "result_of"), ["conv_id", "result_of"], "left").join(early, ["conv_id", "turn"], "left")
    orphan = F.when(F.col("result_of").isNotNull() & F.col("made").isNull(), F.array(F.lit("no call for this result")))
    none = F.array().cast("array<string>")
    return linked.select(
        "conv_id", "turn",
        F.coalesce("made.turn", "turn").alias("place"),
        F.coalesce(F.col("made.step") + 1, F.lit(0)).alias("step"),
        message.alias("message"),
        F.concat(F.flatten(checked), F.coalesce(orphan, none), F.when(F.size("calls") > 0, F.coalesce("unmade", none)).otherwise(none)).alias("errors"),
    )
