"""Chat transcripts from reply trees.

Messages answer one another, so a conversation is a tree. Self-joins that double their reach
list every path from a root to a leaf; each conversation keeps its best scoring path, written
as one transcript whose template marks turns and whose mask covers what the assistant says.
Only DataFrame functions run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicube.llm.texts import kept

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What no text may contain as it stands: the template's marks and those of other chat templates.
CONTROL = r"(\|turn\|>|\|text\|>|\|end\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with a backslash behind the first character of every control string; one that
    has backslashes there already gets one more, so that ``unescaped`` restores any text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path of the trees as (conv_id, leaf, node, height): one row for each message on
    it, ``height`` steps above the leaf. ``messages`` has conv_id, node and parent, unique by
    conv_id and node; a message whose parent is null or missing is a root.

    Each round joins the paths found so far with the links to ancestors twice as far up, so
    the number of rounds is the logarithm of the longest path."""
    nodes = messages.select("conv_id", "node", "parent")
    parents = nodes.select("conv_id", F.col("parent").alias("node")).where("parent is not null").distinct()
    above = kept(nodes.join(nodes.select("conv_id", F.col("node").alias("parent")), ["conv_id", "parent"]).select("conv_id", "node", F.col("parent").alias("up")), "reply-links")
    paths = nodes.join(parents, ["conv_id", "node"], "left_anti").select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
    reach = 1
    while not above.isEmpty():
        higher = paths.join(above, ["conv_id", "node"]).select("conv_id", "leaf", F.col("up").alias("node"), (F.col("height") + reach).alias("height"))
        paths = kept(paths.unionByName(higher), "reply-paths")
        further = above.select("conv_id", F.col("node").alias("up"), F.col("up").alias("top"))
        above = kept(above.join(further, ["conv_id", "up"]).select("conv_id", "node", F.col("top").alias("up")), "reply-links")
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One transcript for each conversation: conv_id, formatted, and loss_spans, the [start,
    end) code points of the trained role's texts in it.

    ``messages`` has conv_id, node, parent, role, text and score. Of a conversation's branches
    the one with the highest summed score is written; ties go to the longer one, then to the
    smaller leaf. Null roles and texts are empty, null scores 0. Messages with a null conv_id
    form one conversation; more columns play no part."""
    own = kept(messages.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("null")).alias("key"), "conv_id", "node", "parent",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    paths = reply_paths(own.select(F.col("key").alias("conv_id"), "node", "parent")).withColumnRenamed("conv_id", "key")
    scored = paths.join(own.select("key", "node", "score"), ["key", "node"])
    branches = scored.groupBy("key", "leaf").agg(F.sum("score").alias("score"), F.count("*").alias("length"))
    best = branches.groupBy("key").agg(F.max_by("leaf", F.struct("score", "length", -F.col("leaf"))).alias("leaf"))
    turns = paths.join(best, ["key", "leaf"]).join(own, ["key", "node"])
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    pieces = turns.select("key", "conv_id", "height", (F.col("role") == trained_role).alias("trained"), head.alias("head"), escaped(F.col("text")).alias("body"))
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(Window.partitionBy("key").orderBy(F.desc("height"))) - len(END)
    placed = pieces.withColumn("end", end).withColumn("turn", F.struct(
        (-F.col("height")).alias("place"), F.concat("head", "body", F.lit(END)).alias("piece"),
        F.when(F.col("trained"), F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end"))).alias("span")))
    whole = placed.groupBy("key").agg(F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), F.filter("turns.span", lambda x: x.isNotNull()).alias("loss_spans"))


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of a table of turns, each the reply to the one before it. Turns follow their
    number, null first; equal ones their role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", node.alias("node"), "role", "text").select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def read_transcripts(formatted: DataFrame) -> DataFrame:
    """What transcripts say: conv_id, turns (role and text of each), trained (the texts under
    the mask, in order) and formatted."""
    parts = F.filter(F.split("formatted", r"<\|turn\|>"), lambda x: x != "")
    turns = F.transform(parts, lambda x: F.struct(
        unescaped(F.substring_index(x, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text")))
    trained = F.transform("loss_spans", lambda x: unescaped(F.substring(F.col("formatted"), (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))))
    return formatted.select("conv_id", turns.alias("turns"), trained.alias("trained"), "formatted")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Transcripts of a table of turns, written, read back and summed up: conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    texts = read_transcripts(kept(format_conversations(linear_replies(conversations)), "transcripts"))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return texts.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
