"""Linking tool calls with their results in conversations, as canonical JSON for training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import join_to_groups, stage

# JSON types by the start of the SQL type that a parsed value has.
JSON_TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"),
              "boolean": ("BOOLEAN",), "array": ("ARRAY",), "object": ("OBJECT",)}


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's parsed arguments, given its tool's parameters; an empty array if nothing is."""
    given = arguments.cast("map<string,variant>")

    def wrong_type(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(given, p["name"]))
        fits = F.lit(False)
        for name, starts in JSON_TYPES.items():
            fits |= (p["type"] == name) & any_start(kind, starts)
        return ~fits

    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: F.map_contains_key(given, p["name"]) & wrong_type(p)),
                        lambda p: F.concat(F.lit("wrong type "), p["name"]))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return F.array_sort(F.concat(missing, wrong, unknown))


def any_start(text: Column, starts: tuple[str, ...]) -> Column:
    found = text.startswith(starts[0])
    for start in starts[1:]:
        found |= text.startswith(start)
    return found


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls must come before each one, following ``after``; null for calls that wait for each other.

    Every round doubles the distance that each call looks back, so a chain of
    n calls takes log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    chain = calls.join(known, ["conv_id", "after"], "left_semi").select(
        "conv_id", "call_id", "after", F.lit(1).cast("long").alias("depth"))
    chain = stage(calls.select("conv_id", "call_id").join(chain, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "after", F.coalesce("depth", F.lit(0)).alias("depth")), "call-depths")
    longest = chain.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    for _ in range(math.ceil(math.log2(longest)) + 1):
        if chain.where("after IS NOT NULL").isEmpty():
            break
        further = chain.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"),
                               F.col("depth").alias("more"))
        chain = stage(chain.join(further, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.col("next").alias("after"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
    return chain.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, others: DataFrame) -> DataFrame:
    """One row per message: tool calls, each joined with its result, and all other turns, with a place to replay them.

    ``calls``: ``conv_id``, ``call_id``, ``seq``, ``name``, ``arguments``
    (JSON text) and ``after`` (call whose result it uses, or null).
    ``results``: ``conv_id``, ``call_id``, ``seq``, ``content``. ``tools``:
    ``name`` and ``parameters`` (array of ``name``, ``type``, ``required``).
    ``others``: ``conv_id``, ``seq``, ``role``, ``content`` and ``after``
    (call that the turn follows, or null).

    Returns ``conv_id``, ``depth``, ``seq``, ``call_id`` (null for other
    turns) and ``message``, a JSON object with sorted keys and no white space.
    Ordered by ``depth``, ``seq`` and ``call_id``, every call follows the one
    it uses. Each row also has its conversation's ``n_messages``, ``n_calls``,
    ``n_linked`` (with a result) and ``n_invalid`` (with problems). Of calls or
    results repeated with one id the first stays. Arguments that are not a JSON
    object are kept as text and reported; so are unknown tools, calls waiting
    for each other (last in the order) and results without a call. Calls and
    results without ``conv_id`` or ``call_id``, and other turns without
    ``conv_id``, are left out.
    """
    def first(rows: DataFrame, *columns: str) -> DataFrame:
        whole = F.struct("seq", *columns)
        return rows.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
            F.min(whole).alias("row")).select("conv_id", "call_id", "row.*")

    calls = stage(first(calls, "name", "arguments", "after"), "tool-calls")
    answers = first(results, "content").withColumnRenamed("seq", "answered_at").withColumn("answered", F.lit(True))
    depths = call_depths(calls)
    linked = (calls.withColumn("called", F.lit(True)).hint("shuffle_hash")
              .join(answers, ["conv_id", "call_id"], "full_outer")
              .join(depths, ["conv_id", "call_id"], "left")
              .join(tools.select("name", "parameters").dropDuplicates(["name"]), "name", "left"))
    parsed = F.try_parse_json("arguments")
    sound = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    problems = (F.when(F.col("called").isNull(), F.array(F.lit("no call")))
                .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
                .when(~sound, F.array(F.lit("arguments are no JSON object")))
                .otherwise(argument_problems(F.when(sound, parsed), F.col("parameters"))))
    circular = F.when(F.col("called") & F.col("depth").isNull(), F.array(F.lit("circular"))).otherwise(
        F.array().cast("array<string>"))
    checked = linked.withColumn("problems", F.concat(problems, circular))
    message = F.to_json(F.struct(
        F.when(sound, parsed).alias("arguments"), F.when(~sound, F.col("arguments")).alias("arguments_text"),
        F.col("call_id").alias("id"), "name", F.when(F.size("problems") > 0, F.col("problems")).alias("problems"),
        F.col("content").alias("result")))
    linked_rows = checked.select(
        "conv_id", F.coalesce("depth", F.lit(2 ** 62)).alias("depth"), F.coalesce("seq", "answered_at").alias("seq"),
        "call_id", message.alias("message"), F.col("called").isNotNull().alias("called"),
        (F.col("called") & F.col("answered")).alias("linked"), (F.size("problems") > 0).alias("invalid"))
    other_rows = others.where("conv_id IS NOT NULL").join(
        depths.withColumnRenamed("call_id", "after"), ["conv_id", "after"], "left").select(
        "conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), "seq", F.lit(None).cast("string").alias("call_id"),
        F.to_json(F.struct("content", "role")).alias("message"), *[F.lit(False).alias(x) for x in (
            "called", "linked", "invalid")])
    rows = stage(linked_rows.unionByName(other_rows), "tool-messages")
    counts = rows.groupBy("conv_id").agg(
        F.count("*").alias("n_messages"), F.count_if("called").alias("n_calls"), F.count_if("linked").alias("n_linked"),
        F.count_if("invalid").alias("n_invalid"))
    return join_to_groups(rows.drop("called", "linked", "invalid"), stage(counts, "tool-counts"), "conv_id", "n_messages")
