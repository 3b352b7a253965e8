"""Conversations from messages that quote each other.

A message's lines are parted by their quote level (leading ``>`` signs). What it says itself and what it quotes
are normalised and hashed by line, by paragraph and as a whole, as replies often quote a part only. Each of them
is looked for in the latest earlier message that says it, before others one that in turn quotes what the reply
quotes second; a reply's parent is the message that shares most text with its quotes. Following the parents gives
each message its conversation and its place in it. Only hashes and ids are shuffled until the last join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betlake.llm.text import once

CHUNK = 4096
LEAST_SHARE = 0.08  # of what a reply quotes, by weight, has to come from its parent


def quote_levels(text: Column) -> Column:
    """(level, line) of every line of a text: how many ``>`` it starts with, and what follows them."""
    signs = lambda line: F.regexp_extract(line, r"^((?:[ \t]*>)*)", 1)
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(signs(line), "[^>]", "")).alias("level"),
        F.regexp_replace(line, r"^(?:[ \t]*>)+[ \t]?", "").alias("line")))


def _passage(levels: Column, level: int) -> Column:
    return F.array_join(F.transform(F.filter(levels, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def _plain(passage: Column) -> Column:
    """A passage without differences of case and white space."""
    return F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))


def _keys(passage: Column, context: Column, asked: bool) -> Column:
    """(key, weight) of a passage, its paragraphs and lines, each alone and together with what is quoted below the passage.

    The weight is the length, twice that if together, and 0 unless ``asked``.
    """
    pieces = F.concat(F.array(passage), F.split(passage, r"\n\s*\n"), F.split(passage, "\n"))
    units = F.array_distinct(F.filter(F.transform(pieces, _plain), lambda u: u != ""))
    weight = lambda u, times: (F.length(u) * times if asked else F.lit(0)).alias("weight")
    alone = lambda u: F.struct(F.xxhash64(u).alias("key"), weight(u, 1))
    within = lambda c: lambda u: F.struct(F.xxhash64(u, c).alias("key"), weight(u, 2))
    return once(F.struct(units.alias("units"), _plain(context).alias("context")), lambda x: F.concat(
        F.transform(x["units"], alone),
        F.transform(F.filter(x["units"], lambda u: x["context"] != ""), within(x["context"]))))


def _originals(parts: DataFrame) -> DataFrame:
    """(id, parent) of every message that quotes an earlier one.

    The last message before a reply with the same key is looked for within the reply's range of ids; if there is
    none, it is the last of the ranges before. So a text that many messages say is dealt over as many tasks as ids are.
    """
    said = F.when(F.col("weight") == 0, F.col("id"))
    events = parts.select("id", "range", F.inline("keys"))
    earlier = (Window.unboundedPreceding, -1)
    near = Window.partitionBy("key", "range").orderBy("id", F.desc("weight")).rowsBetween(*earlier)
    far = Window.partitionBy("key").orderBy("range").rowsBetween(*earlier)
    lasts = events.groupBy("key", "range").agg(F.max(said).alias("last"))
    carried = lasts.select("key", "range", F.max("last").over(far).alias("far")).where("far is not null")
    found = (events.withColumn("near", F.max(said).over(near)).where("weight > 0").join(carried, ["key", "range"], "left")
             .select("id", "weight", F.coalesce("near", "far").alias("original")))
    shared = found.groupBy("id", "original").agg(F.sum("weight").alias("shared"))
    known = F.when(F.col("original").isNotNull(), F.struct("shared", "original"))
    return (shared.groupBy("id").agg(F.max(known).alias("best"), F.sum("shared").alias("quoted"))
            .where(F.col("best.shared") >= F.col("quoted") * LEAST_SHARE).select("id", F.col("best.original").alias("parent")))


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """The rows of ``messages`` with their text freed from quotes, and ``conversation``, ``place``, ``parent``, ``depth``.

    Ids are long integers that grow with time: a message can only quote one with a smaller id. ``conversation`` is
    the id of the first message, ``place`` counts its messages from 1 in reply order (by depth, then id), ``parent``
    is null for a message that quotes no earlier one, or shares no more than a common line with it. Where several messages say and quote the same, the
    latest before the reply is the original, so conversations that open with a common text stay apart. A reply to
    several messages belongs to the one it quotes most of. Rows without an id are left out; of
    several rows with one id, the one with the smallest text stays; a null text is an empty one. Columns of the new
    names are replaced.
    """
    passages = lambda levels: F.struct(*[_passage(levels, i).alias(f"l{i}") for i in range(3)])
    parsed = once(once(quote_levels(F.col("text")), passages), lambda x: F.struct(
        F.trim(x["l0"]).alias("own"), F.concat(_keys(x["l0"], x["l1"], False), _keys(x["l1"], x["l2"], True)).alias("keys")))
    chosen = messages.where(messages[id_col].isNotNull()).groupBy(messages[id_col].alias("id")).agg(
        F.min(F.coalesce(messages[text_col], F.lit(""))).alias("text"))
    parts = (chosen.repartitionByRange("id").select("id", F.spark_partition_id().alias("range"), parsed.alias("p"))
             .select("id", "range", "p.*").checkpoint())
    linked = parts.select("id").join(_originals(parts), "id", "left").checkpoint()

    # every round doubles how far a message has looked up; those that have found their first message are done
    up = linked.select("id", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("int").alias("depth"),
                       F.col("parent").isNotNull().alias("open"))
    while not up.where("open").isEmpty():
        above = up.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("open").alias("further"))
        moved = up.where("open").join(above, "top").select("id", "higher", F.col("depth") + F.col("more"), "further")
        up = up.where("not open").union(moved).checkpoint()

    # places: counted by small chunks of ids, so that no task has to sort a whole conversation
    placed = up.select("id", F.col("top").alias("conversation"), "depth", F.floor(F.col("id") / CHUNK).alias("chunk"))
    chunks = placed.groupBy("conversation", "depth", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conversation").orderBy("depth", "chunk")) - F.col("n")
    chunks = chunks.withColumn("before", before).drop("n")
    within = F.row_number().over(Window.partitionBy("conversation", "depth", "chunk").orderBy("id"))
    placed = placed.withColumn("within", within).join(chunks, ["conversation", "depth", "chunk"])
    new = (placed.join(linked, "id").join(parts.select("id", "own"), "id")
           .select(F.col("id").alias("__id"), F.struct("own", "conversation", (F.col("within") + F.col("before")).alias("place"),
                                                       "parent", "depth").alias("__new")))
    rest = messages.withColumn("__text", F.coalesce(messages[text_col], F.lit("")))
    rest = rest.join(chosen.select(F.col("id").alias("__same"), F.col("text").alias("__chosen")),
                     (rest[id_col] == F.col("__same")) & (F.col("__text") == F.col("__chosen"))).dropDuplicates([id_col])
    return (rest.join(new, rest[id_col] == new["__id"])
            .withColumns({text_col: F.col("__new.own"), **{c: F.col(f"__new.{c}") for c in ("conversation", "place", "parent", "depth")}})
            .drop("__id", "__new", "__text", "__same", "__chosen"))
