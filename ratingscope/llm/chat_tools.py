"""Format chats that use tools: link calls to results, order and check them.

Messages have ``conv_id, turn, role, text``, and for tools ``tool_calls`` (an
array of id, name and JSON arguments, on the message that makes the calls) and
``tool_call_id`` (on the message that brings a result).  An argument
``{"$result": "<id>"}`` stands for the result of another call of the conversation.

Each call is joined to its result by conversation and id, checked against the
tool's schema, and given a step: calls without references are step 1, others
follow the last call they refer to.  Every message, call and result becomes one
line of canonical JSON (sorted keys, no spaces).  Lines are rows, so that a
conversation of any length is never gathered in one place; ``turn, step, part,
call_id`` order them.

No row is lost.  Where calls or results of a conversation repeat an id, the
earliest call and the earliest result belong together; the others stand alone and
say so in ``problems``, as do those without an id.  Rows without a conversation
form one of their own.  Empty tables give no lines.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

REFERENCE = r'\{"\$result":"([^"]*)"\}'
# Type names of schemas, and the JSON values they admit.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def canonical(json: Column) -> Column:
    """The JSON with sorted keys and no spaces; null if it is not JSON."""
    return F.to_json(F.try_parse_json(json))


def _key(*parts: Column) -> Column:
    """One string for several values, never null, so that rows without a conversation can be joined."""
    return F.to_json(F.struct(*[part.alias(f"p{i}") for i, part in enumerate(parts)]), {"ignoreNullFields": "false"})


def link_calls(messages: DataFrame) -> DataFrame:
    """One row per call, with its canonical arguments and its result, and one per result without a call.

    ``key`` is unique.  It is made from conversation and id, and for calls and
    results that stand alone also from the row's number.
    """
    none = F.lit(None).cast("string")
    made = messages.select("conv_id", "turn", F.explode("tool_calls").alias("c")).select(
        "conv_id", F.col("c.id").alias("call_id"), "turn", F.lit(True).alias("called"), "c.name", F.col("c.arguments").alias("given"), none.alias("text"))
    brought = messages.filter("role = 'tool'").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", F.lit(False).alias("called"), none.alias("name"), none.alias("given"), "text")
    rows = stored(made.union(brought).withColumn("row", F.monotonically_increasing_id()).withColumn("key", _key(F.col("conv_id"), F.col("call_id"))))
    # Rows without an id are not grouped: there may be very many of them.
    first = rows.filter("call_id IS NOT NULL").groupBy("key").agg(
        F.min(F.when(F.col("called"), F.struct("turn", "row"))).alias("call"),
        F.min(F.when(~F.col("called"), F.struct("turn", "row", "text"))).alias("answer"))
    pairs = rows.join(first, "key", "left")
    leads = F.coalesce(F.col("row") == F.when(F.col("called"), F.col("call.row")).otherwise(F.col("answer.row")), F.lit(False))
    pairs = pairs.withColumn("leads", leads).filter("called OR NOT leads OR call IS NULL")
    answered = ~F.col("called") | (F.col("leads") & F.col("answer").isNotNull())
    return pairs.select(
        F.when(F.col("leads"), F.col("key")).otherwise(_key(F.col("conv_id"), F.col("call_id"), F.col("row"))).alias("key"),
        "conv_id", "call_id", "turn", "called", "name", "given", canonical(F.col("given")).alias("arguments"), answered.alias("answered"),
        F.when(F.col("called"), F.when(F.col("leads"), F.col("answer.text"))).otherwise(F.col("text")).alias("result"),
        (~F.col("leads") & F.col("call_id").isNotNull()).alias("repeated"))


def order_calls(linked: DataFrame) -> DataFrame:
    """The linked calls with ``step``: one more than the last call referred to, null if the references lead into a circle.

    Pointers from calls to those they refer to double their length in each round,
    so a chain of a thousand calls takes ten rounds.
    """
    refers = linked.filter("called").select("key", "conv_id", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("id"))
    known = linked.filter("called").select(F.col("key").alias("to"))
    pointers = stored(refers.withColumn("to", _key(F.col("conv_id"), F.col("id"))).join(known, "to").select(
        "key", "to", "conv_id", F.lit(1).cast("long").alias("length")))
    waiting = pointers.select(F.col("key").alias("to")).distinct().withColumn("open", F.lit(True))
    # Without a circle, no path is longer than its conversation has calls with references.
    longest = pointers.select("conv_id", "key").distinct().groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    pointers, reach = pointers.drop("conv_id"), 1
    while reach < longest:
        onward = pointers.select(F.col("key").alias("to"), F.col("to").alias("next"), F.col("length").alias("more"))
        pointers = stored(pointers.join(onward, "to", "left").groupBy("key", F.coalesce("next", "to").alias("to")).agg(
            F.max(F.col("length") + F.coalesce("more", F.lit(0))).alias("length")))
        reach *= 2
    ends = pointers.join(waiting, "to", "left").groupBy("key").agg(F.max("length").alias("length"), F.max("open").alias("open"))
    # A path that is still open here runs in a circle.
    step = F.when(F.col("open").isNull(), F.coalesce("length", F.lit(0)) + 1).cast("int")
    return linked.join(ends, "key", "left").withColumn("step", step).drop("length", "open")


def check_arguments(linked: DataFrame, schemas: DataFrame) -> DataFrame:
    """``key, problems``: what is wrong with a call's arguments; calls without problems are left out.

    ``schemas``: tool, parameter, type (a key of ``TYPES``), required.
    """
    calls = linked.filter("called AND name IS NOT NULL").select(
        "key", "name", F.from_json("arguments", "map<string,variant>").alias("values"))
    rules = schemas.groupBy(F.col("tool").alias("name")).agg(
        F.collect_list(F.struct("parameter", "type", "required")).alias("rules"))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    value = lambda r: F.try_element_at("values", r["parameter"])
    # A reference is checked when its result is known, not here.
    fits = lambda r: F.regexp_like(
        F.schema_of_variant(value(r)), F.concat(F.lit(r"^(?:OBJECT<`?\$result`?.*|"), F.try_element_at(pattern, r["type"]), F.lit(")$")))
    absent = lambda r: value(r).isNull() | (F.schema_of_variant(value(r)) == "VOID")
    wrong = F.transform("rules", lambda r: F.when(absent(r), F.when(r["required"], F.concat(F.lit("missing "), r["parameter"])))
                        .when(~F.coalesce(fits(r), F.lit(False)), F.concat(F.lit("wrong type of "), r["parameter"])))
    names = F.transform("rules", lambda r: r["parameter"])
    extra = F.transform(F.array_except(F.map_keys("values"), names), lambda k: F.concat(F.lit("unknown "), k))
    problems = F.when(F.col("rules").isNull(), F.array(F.lit("unknown tool"))).when(
        F.col("values").isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(F.array_compact(F.concat(wrong, extra)))
    return calls.join(rules, "name", "left").select("key", F.array_sort(problems).alias("problems")).filter(F.size("problems") > 0)


def format_chats(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, turn, step, part, call_id, line, problems``: one line per message, call and result.

    ``part`` is ``message``, ``call`` or ``result``.  Null texts are kept as JSON
    null.  A result without a call, a call without a result, a repeated id and a
    circular reference are named in ``problems``; nothing is dropped.
    """
    linked = stored(link_calls(messages))
    checked = order_calls(linked).join(check_arguments(linked, schemas), "key", "left")
    note = lambda when, what: F.when(when, F.lit(what))
    problems = F.array_compact(F.concat(F.coalesce("problems", F.array().cast("array<string>")), F.array(
        note(~F.col("called"), "result without call"), note(~F.col("answered"), "call without result"),
        note(F.col("called") & F.col("name").isNull(), "call without tool"), note(F.col("step").isNull(), "circular reference"),
        note(F.col("repeated"), "repeated id"))))
    keep = {"ignoreNullFields": "false"}
    arguments = F.when(F.col("arguments").isNotNull(), F.col("arguments")).otherwise(F.to_json(F.struct(F.col("given").alias("text")), keep))
    texts = F.to_json(F.struct(F.col("call_id").alias("id"), "name", F.lit("call").alias("role")), keep)
    call_line = F.concat(F.lit('{"arguments":'), arguments, F.lit(","), F.substring(texts, F.lit(2), F.length(texts)))
    result_line = F.to_json(F.struct(F.col("result").alias("content"), F.col("call_id").alias("id"), F.lit("tool").alias("role")), keep)
    tools = checked.withColumn("problems", problems)
    columns = ["conv_id", "turn", "step", "part", "call_id", "line", "problems"]
    called = tools.filter("called").withColumn("part", F.lit("call")).withColumn("line", call_line)
    answered = tools.filter("answered").withColumn("part", F.lit("result")).withColumn("line", result_line)
    plain = messages.filter("role IS NULL OR role != 'tool'").select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit("message").alias("part"), F.lit(None).cast("string").alias("call_id"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), keep).alias("line"), F.array().cast("array<string>").alias("problems"))
    return plain.union(called.select(*columns)).union(answered.select(*columns))
