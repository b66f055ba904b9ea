"""Tool calls of chat records: linked to their results, ordered, validated and written as JSON.

Everything here is DataFrame operations, so it stays in Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.tables import stored

#: The type names of parsed JSON values that each parameter type accepts.
ACCEPTED = {
    "string": "STRING", "boolean": "BOOLEAN", "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": r"BIGINT|DOUBLE|DECIMAL.*", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """A topological order of calls: ``step`` 0 for calls that need no other, else one more than the needed call's.

    ``calls`` has distinct ``conv_id`` and ``call_id``, and ``after``, the call
    whose result it uses, or null.  Each round doubles how far every call has
    looked back, so a chain of a million calls takes 20 rounds.  Calls that
    wait for each other in a circle get a null ``step``.
    """
    key = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    links = stored(calls.select(*key, "after").join(known, ["conv_id", "after"], "left")
                   .select(*key, F.when(F.col("known"), F.col("after")).alias("after"),
                           F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step")), "tool-call-steps")
    reach, number = 1, links.count()
    while reach <= number and links.where("after is not null").limit(1).count():
        back = links.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("step").alias("more"))
        open_ = links.where("after is not null").join(back, ["conv_id", "after"]).select(
            *key, F.col("next").alias("after"), (F.col("step") + F.col("more")).alias("step"))
        links = stored(links.where("after is null").union(open_), "tool-call-steps")
        reach *= 2
    return links.select(*key, F.when(F.col("after").isNull(), F.col("step")).alias("step"))


def _errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (a map of parsed values) under a tool's ``parameters``."""
    accepted = F.create_map(*[F.lit(x) for pair in ACCEPTED.items() for x in pair])
    given = F.map_keys(arguments)
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["parameter"])),
                          lambda p: F.concat(F.lit("missing "), p["parameter"]))
    wrong = F.transform(
        F.filter(parameters, lambda p: F.array_contains(given, p["parameter"]) & ~F.regexp_like(
            F.schema_of_variant(F.element_at(arguments, p["parameter"])),
            F.concat(F.lit("^(?:"), F.coalesce(F.element_at(accepted, p["type"]), F.lit(".*")), F.lit(")$")))),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(" "), p["parameter"]))
    unknown = F.transform(F.array_except(given, F.transform(parameters, lambda p: p["parameter"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return F.array_sort(F.concat(missing, wrong, unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link tool calls with their results and check their arguments.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments``
    (JSON text) and ``after`` (the call whose result it uses, or null).
    ``results``: ``conv_id``, ``call_id``, ``turn``, ``content``.
    ``schemas``: ``tool``, ``parameter``, ``type`` (a JSON type name) and
    ``required``.  Other columns are ignored.

    Returns one row per call and per result without a call: ``conv_id``,
    ``call_id``, ``tool``, ``call_turn``, ``result_turn``, ``step`` (ordering
    by it puts every call after those it needs; null in a circle), ``status``
    (``linked``, ``no_result`` or ``no_call``), ``errors`` and ``message``:
    call and result as one JSON object with sorted keys and no spaces.

    Of calls or results that repeat an identifier within a conversation, the
    earliest turn counts.  Rows without ``conv_id`` or ``call_id`` are left
    out.  Arguments that aren't a JSON object give the error ``not an object``
    and are null in ``message``; a tool without a schema gives ``unknown tool``.
    Empty tables give an empty result.
    """
    key = ["conv_id", "call_id"]

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("first")
        return rows.where("conv_id is not null and call_id is not null").groupBy(*key).agg(first).select(*key, "first.*")

    asked = stored(earliest(calls, "tool", "arguments", "after"), "tool-calls")
    answered = earliest(results, "content").select(*key, F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    tools = (schemas.select("tool", "parameter", "type", F.coalesce("required", F.lit(False)).alias("required")).distinct()
             .groupBy("tool").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters")))

    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    linked = (asked.withColumn("parsed", F.when(is_object, parsed)).withColumn("called", F.lit(True))
              .join(call_steps(asked), key).join(tools, "tool", "left").join(answered, key, "full"))
    errors = (F.when(F.col("called").isNull(), F.array().cast("array<string>"))
              .when(F.col("parsed").isNull(), F.array(F.lit("not an object")))
              .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
              .otherwise(_errors(F.col("parsed").cast("map<string,variant>"), F.col("parameters"))))
    status = (F.when(F.col("called").isNull(), "no_call").when(F.col("answered").isNull(), "no_result").otherwise("linked"))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"),
                                 F.col("tool").alias("name"), F.col("content").alias("result")), {"ignoreNullFields": "false"})
    return linked.select(*key, "tool", F.col("turn").alias("call_turn"), "result_turn", "step",
                         status.alias("status"), errors.alias("errors"), message.alias("message"))
