"""Chat formatting from reply trees.

Messages point to the message they answer. Iterative self-joins find every path from a first
message to a last reply: each step doubles how far back a path reaches, so a thread of n turns
takes log2(n) steps. The paths of a tree are ranked by the scores of their messages, and each
chosen path becomes one conversation with turn markers and a mask of the assistant's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.session import fresh_dir

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string begins: every ``<|`` gets a backslash between its characters,
    and one more if it has some already, so that ``unescape`` restores the text exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def paths(messages: DataFrame) -> DataFrame:
    """(leaf, message, back): for each message without a reply, the messages up to its root and how far
    back each is.

    ``messages`` has unique ``id`` and ``parent`` (null, or an id that isn't there, for a root).
    Messages on a circle of parents have no root and are left out.
    """
    spark = messages.sparkSession
    folder = fresh_dir(spark, "reply-paths")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ids = messages.select(F.col("id").alias("parent"))
    jumps = stored(messages.select("id", "parent").join(ids, "parent", "left_semi").select("id", "parent"), "jumps-0")
    leaves = messages.select("id").join(jumps.select(F.col("parent").alias("id")), "id", "left_anti")
    reached = leaves.select(F.col("id").alias("leaf"), F.col("id").alias("message"), F.lit(0).alias("back"))
    step, reach = 0, 1
    # each jump leads ``reach`` messages back; without circles the jumps run out
    while not jumps.isEmpty() and reach <= 2**30:
        further = reached.join(jumps, reached["message"] == jumps["id"]).select(
            "leaf", F.col("parent").alias("message"), (F.col("back") + reach).alias("back"))
        step, reach = step + 1, reach * 2
        reached = stored(reached.union(further), f"reached-{step}")
        onward = jumps.select(F.col("id").alias("parent"), F.col("parent").alias("beyond"))
        jumps = stored(jumps.join(onward, "parent").select("id", F.col("beyond").alias("parent")), f"jumps-{step}")
    return reached


def format_threads(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation for each chosen path: (tree, leaf, rank, score, formatted, loss_spans).

    ``messages`` has tree, id, parent, turn (order among messages of equal depth never matters), role,
    text and score. Paths of a tree are ranked by the mean score of their messages, ties by leaf id;
    ``best`` keeps the first so many, None keeps all. A null text is empty, a null role is written as
    an empty one, a line end in a role as a space, a null score counts as 0. ``loss_spans`` lists (start, length) in characters, from 0,
    of each assistant text in ``formatted``, in order and as escaped there.
    """
    told = messages.select(
        F.col("id").alias("message"), "tree", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    turns = paths(messages).join(told, "message")
    threads = turns.groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"),
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "role", "text"))).alias("turns"))
    if best is not None:
        order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        threads = threads.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    else:
        threads = threads.withColumn("rank", F.lit(None).cast("int"))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learn")))
    tail = f"{END}\n"

    def add(state: Column, part: Column) -> Column:
        start = state["length"] + F.char_length(part["head"])
        size = F.char_length(part["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(tail)).alias("length"),
                        F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return threads.withColumn("parts", parts).select(
        "tree", "leaf", "rank", "score",
        F.concat_ws("", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail)))).alias("formatted"),
        F.aggregate("parts", empty, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, with their texts restored."""
    # what follows each start marker is role, line end, text, end marker and line end
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.char_length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text")))


def digest_threads(threads: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the text and its loss mask: counts and digests."""
    learned = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return threads.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))


def reply_chain(conversations: DataFrame) -> DataFrame:
    """Conversations stored turn by turn (conv_id, turn, role, text) as reply trees: each turn answers
    the one before it. Rows of one turn follow each other by role and text, nulls first, so repeated rows all stay."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(
        F.col("conv_id").alias("tree"), "role", "text", F.row_number().over(order).alias("at"))
    return numbered.select(
        "tree", F.struct("tree", "at").alias("id"), F.when(F.col("at") > 1, F.struct("tree", F.col("at") - 1)).alias("parent"),
        "role", "text", F.lit(1.0).alias("score"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, as read back from the result."""
    messages = reply_chain(conversations)
    folder = fresh_dir(conversations.sparkSession, "messages")
    messages.write.parquet(folder)  # numbered once; finding the paths reads ids only
    return digest_threads(format_threads(conversations.sparkSession.read.schema(messages.schema).parquet(folder)))
