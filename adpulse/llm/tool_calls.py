"""Link tool calls with their results, order and validate them, and write each as canonical JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

# How the types of a schema look in a parsed document.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def valid_arguments(schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """Whether the parsed column ``arguments`` fits the schema of ``tool``.

    A schema maps argument names to types; a type with "?" at its end is optional.
    Unknown tools, unknown arguments and anything but an object are invalid.
    """
    names = F.json_object_keys(F.to_json("arguments"))
    result = F.lit(False)
    for tool, schema in schemas.items():
        fits = F.size(F.array_except(names, F.array(*map(F.lit, schema)))) == 0
        for name, kind in schema.items():
            value = F.schema_of_variant(F.try_variant_get("arguments", f"$['{name}']", "variant"))
            right = value.rlike(f"^({TYPES[kind.rstrip('?')]})$")
            fits &= F.coalesce(right, F.lit(kind.endswith("?")))
        result = F.when(F.col("tool") == tool, fits).otherwise(result)
    return F.coalesce(result, F.lit(False))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row for each call_id of a conversation, with the call and its result as one JSON object.

    ``calls`` has conv_id, call_id, turn, tool, arguments (JSON text) and uses (ids of the calls
    whose results it needs); ``results`` has conv_id, call_id, turn and content.  Returns
    conv_id, call_id, turn, step, status and json.

    step is the topological order: calls that use no result have step 0, others come one
    step after the last call they use.  Sorting a conversation by step, turn and
    call_id puts every call behind what it depends on.  It takes one join for each step.
    status: "ok", "invalid" (arguments are no JSON or break the schema), "unanswered" (no
    result), "orphan" (a result without a call) or "cyclic" (calls that wait for each
    other or for a missing one; step is null).

    json has sorted keys and no blanks, so equal exchanges are equal strings.  Arguments that
    are no JSON stand in it as a string.

    No call or result is lost.  Of several with one id, the first turn is linked, and each
    different other one has a row of its own with status "repeated"; those without conv_id or
    call_id have status "unlinked".  Both have no step.  Equal rows count once.  Empty tables
    give an empty result.
    """
    ids = ["conv_id", "call_id"]
    calls = calls.select(*ids, F.struct("turn", "tool", "arguments", "uses").alias("call"))
    results = results.select(*ids, F.struct("turn", "content").alias("result"))
    named = "conv_id is not null and call_id is not null"
    asked = calls.where(named).groupBy(*ids).agg(F.min("call").alias("call"))
    given = results.where(named).groupBy(*ids).agg(F.min("result").alias("result"))
    both = stored(_exchanges(asked.join(given, ids, "full")))
    steps = _steps(both.where("called").select(*ids, "uses"))
    status = (F.when(~F.col("called"), "orphan").when(F.col("step").isNull(), "cyclic").when(~F.col("valid"), "invalid")
              .when(~F.col("answered"), "unanswered").otherwise("ok"))
    linked = both.join(steps, ids, "left").withColumn("valid", valid_arguments(schemas)).withColumn("status", status)
    others = (_others(calls, asked, "call").withColumn("result", F.lit(None).cast(results.schema["result"].dataType))
              .unionByName(_others(results, given, "result").withColumn("call", F.lit(None).cast(calls.schema["call"].dataType))))
    rest = _exchanges(others, "status").withColumn("step", F.lit(None).cast("int"))
    exchange = F.struct("arguments", "call_id", F.col("content").alias("result"), "tool")
    columns = [*ids, "turn", "step", "status", F.to_json(exchange, {"ignoreNullFields": "false"}).alias("json")]
    return linked.select(*columns).union(rest.select(*columns))


def _exchanges(pairs: DataFrame, *more: str) -> DataFrame:
    """The fields of calls and their results, with parsed arguments."""
    arguments = F.coalesce(F.try_parse_json("call.arguments"), F.col("call.arguments").cast("variant"))
    return pairs.select(
        "conv_id", "call_id", *more, F.coalesce("call.turn", "result.turn").alias("turn"), "call.tool", arguments.alias("arguments"), "call.uses",
        F.col("result.content").alias("content"), F.col("call").isNotNull().alias("called"), F.col("result").isNotNull().alias("answered"))


def _others(rows: DataFrame, linked: DataFrame, column: str) -> DataFrame:
    """The different rows that are not the linked ones, with the reason as status."""
    first = linked.withColumnRenamed(column, "first")
    found = rows.distinct().join(first, ["conv_id", "call_id"], "left").where(~F.col(column).eqNullSafe(F.col("first")))
    return found.select("conv_id", "call_id", column, F.when(F.col("first").isNull(), "unlinked").otherwise("repeated").alias("status"))


def _steps(calls: DataFrame) -> DataFrame:
    """The step of every call that can be ordered.  In each round, calls whose needs are all placed take the next step."""
    ids = ["conv_id", "call_id"]
    none = F.coalesce(F.size("uses"), F.lit(0)) <= 0
    done = stored(calls.where(none).select(*ids, F.lit(0).alias("step")))
    waiting = stored(calls.where(~none).select(*ids, F.explode(F.array_distinct("uses")).alias("need")))
    latest, step, parts = done, 0, [done]
    while waiting.limit(1).count():
        step += 1
        met = latest.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("met"))
        left = stored(waiting.join(met, ["conv_id", "need"], "left").select(*ids, "need", F.coalesce("met", F.lit(False)).alias("met")))
        state = left.groupBy(*ids).agg(F.bool_and("met").alias("ready"))
        latest = stored(state.where("ready").select(*ids, F.lit(step).alias("step")))
        if not latest.limit(1).count():
            break
        parts.append(latest)
        waiting = stored(left.where("not met").select(*ids, "need"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
