"""Chat texts from reply trees: the best-scored root-to-leaf paths, one conversation each.

Paths are followed by self-joins that double their reach: after k joins every message knows its
ancestor 2**k steps up and the score of the way there, so a thread of a thousand replies takes ten
joins. The same jumps then gather the messages of the chosen paths.

The template is ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed for each turn.
Control strings of this and other common templates inside a text get a backslash after their
first character (one more if they have some), so a text can neither open nor close a turn and is
read back unchanged. Roles are URL-encoded, which leaves plain names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitab.llm.durable import durable

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"(\|[^|<>\s]*\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors 1, 2, 4, ... steps up, and every message's depth and score from its root."""
    parents = messages.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    state = durable(messages.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).alias("depth"), "score"))
    levels, reach, n = [], 1, state.count()
    # A message that is its own ancestor never reaches a root; no path is longer than the table.
    while reach <= n and not state.where("up is not null").isEmpty():
        levels.append(state.where("up is not null").select("tree_id", "node_id", "up"))
        above = state.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("further"),
                             F.col("depth").alias("more_depth"), F.col("score").alias("more_score"))
        state = durable(state.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "node_id", F.col("further").alias("up"),
            (F.col("depth") + F.coalesce("more_depth", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score")))
        reach *= 2
    return levels, state.where("up is null").drop("up")


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The messages of each tree's root-to-leaf paths with the highest mean score.

    ``messages`` has ``tree_id``, ``node_id`` (unique in its tree), ``parent_id`` (null at a root)
    and ``score`` (null: 0). Returns ``tree_id``, ``path`` (1 is the best; ties go to the lower leaf),
    ``node_id`` and ``depth``. A message whose parent is missing counts as a root; messages in or
    below a circle of replies belong to no path.
    """
    messages = messages.where("tree_id is not null and node_id is not null").select(
        "tree_id", "node_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    levels, scored = _jumps(messages)
    inner = messages.select("tree_id", F.col("parent_id").alias("node_id"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("depth")), "node_id"))
    paths = (scored.join(inner, ["tree_id", "node_id"], "left_anti").withColumn("path", rank)
             .where(F.col("path") <= paths_per_tree).select("tree_id", "path", "node_id"))
    for level in levels:
        paths = durable(paths)
        paths = paths.union(paths.join(level, ["tree_id", "node_id"]).select("tree_id", "path", F.col("up").alias("node_id")))
    return paths.join(scored.select("tree_id", "node_id", "depth"), ["tree_id", "node_id"])


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One text for each path, with the places that a model should learn from.

    Returns ``tree_id``, ``path``, ``formatted`` and ``loss_spans``: start (from 0) and length, in code
    points, of each assistant text. A conversation is one row of text, so one task holds it whole.
    """
    turns = paths.join(messages.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = turns.select("tree_id", "path", "depth", F.col("role").eqNullSafe("assistant").alias("learn"),
                         head.alias("head"), body.alias("body"))
    turn = F.concat("head", "body", F.lit(TURN_END))
    after = F.sum(F.length(turn)).over(Window.partitionBy("tree_id", "path").orderBy("depth"))
    start = after - F.length("body") - len(TURN_END)
    turns = turns.select("tree_id", "path", F.struct(
        "depth", turn.alias("turn"), "learn", start.cast("int").alias("start"), F.length("body").alias("length")).alias("turn"))
    turns = turns.groupBy("tree_id", "path").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda t: t["learn"])
    return turns.select("tree_id", "path", F.array_join(F.col("turns.turn"), "").alias("formatted"),
                        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    inner = F.transform(parts, lambda t: F.substring(t, len(TURN_START) + 1, 2**31 - 1))
    return F.transform(inner, lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, F.lit("\n")) + 1, F.lit(2**31 - 1))).alias("text")))


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Turn tables as reply trees: each row answers the row before it, in order of turn, role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("node_id"), "role", "text",
        F.lit(0.0).alias("score")).withColumn("parent_id", F.expr("nullif(node_id - 1, 0)"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the formatted text.

    Null texts and roles are empty; repeated rows are turns of their own; rows without a
    conversation key are left out; other columns are ignored.
    """
    messages = durable(conversation_messages(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"]))), "")
    return (format_paths(best_paths(messages), messages)
            .withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned)
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
