"""Chat training texts from trees of replies.

The branches of a tree are its root-to-leaf paths.  Self-joins double the
distance every message looks up in each round, so a path of n messages takes
log2(n) rounds.  The best-scored branches are kept and each is written as one
text, with the spans that count for the training loss.  Built-in functions do
all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import stored

TURN, END = "<|turn|>", "</s>"

# Control strings of common chat templates, this one's included.
CONTROL_STRINGS = (TURN, END, "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>")
MARK = "␛"


def escaped(text: Column) -> Column:
    """Break control strings after their first character with a mark; a mark
    in the text itself is followed by 0."""
    text = F.replace(text, F.lit(MARK), F.lit(MARK + "0"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + MARK + control[1:]))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control[0] + MARK + control[1:]), F.lit(control))
    return F.replace(text, F.lit(MARK + "0"), F.lit(MARK))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees of one branch.

    Rows are ordered by turn, then role and text, and each replies to the one
    before it; repeated rows are turns of their own, a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.withColumn("_node", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree_id"), F.col("_node").alias("node_id"),
                    F.when(F.col("_node") > 1, F.col("_node") - 1).alias("parent_id"),
                    "role", "text", F.lit(1.0).alias("score")))


def best_branches(spark: SparkSession, replies: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree.

    ``replies`` holds tree_id, node_id, parent_id and score.  Branches are
    ranked by their mean score (a null counts as 0), then by length, then by
    the leaf's smaller id.  A reply whose parent is missing starts a tree of
    its own under the same tree_id; replies that form a circle have no root
    and are left out.  Returns tree_id, leaf_id, rank, node_id and depth.
    """
    ids = replies.where("tree_id is not null and node_id is not null").select(
        "tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    present = ids.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("_known")).distinct()
    state = stored(spark, ids.join(present, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"),
        F.col("score").cast("double").alias("total"), F.lit(1).cast("long").alias("depth")), "replies")
    parents = state.select("tree_id", F.col("up").alias("node_id")).where("node_id is not null").distinct()
    leaves = state.join(parents, ["tree_id", "node_id"], "left_anti").select("tree_id", "node_id")

    jumps, reach, n_replies = [], 1, state.count()
    while reach < 2 * n_replies and not state.where("up is not null").isEmpty():
        jumps.append(state.where("up is not null").select("tree_id", "node_id", "up"))
        above = state.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("higher"))
        # Replies that have reached their root keep their totals and join no more.
        climbed = state.where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("higher")).alias("depth"))
        state = stored(spark, state.where("up is null").unionByName(climbed), "replies")
        reach *= 2

    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node_id")
    chosen = (state.where("up is null").join(leaves, ["tree_id", "node_id"])
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
              .select("tree_id", F.col("node_id").alias("leaf_id"), "rank", "node_id"))
    # Every distance to the leaf is a sum of distinct powers of two, so each message is met once.
    for jump in reversed(jumps):
        chosen = stored(spark, chosen.union(chosen.join(jump, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", "rank", F.col("up").alias("node_id"))), "branches")
    return chosen.join(state.select("tree_id", "node_id", "depth"), ["tree_id", "node_id"])


def format_branches(spark: SparkSession, replies: DataFrame, branches: int = 1,
                    loss_role: str = "assistant") -> DataFrame:
    """Write the best branches of reply trees (tree_id, node_id, parent_id,
    role, text, score) as training texts.

    A turn is ``<|turn|>``, the role, a line break, the text and ``</s>``;
    control strings inside roles and texts are escaped, null ones are empty.
    Returns tree_id, rank, n_turns, formatted and loss_spans: for each text
    of ``loss_role`` its turn (from 0), its start inside the turn and in the
    whole text, and its length, in code points.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(MARK + "n"))
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    before = Window.partitionBy("tree_id", "rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = (best_branches(spark, replies, branches)
             .join(replies.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
             .select("tree_id", "rank", "depth", head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"),
                     (F.col("role") == loss_role).alias("learned"))
             .withColumn("size", F.length("head") + F.length("body") + len(END))
             .withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0))))
    span = F.when(F.col("learned"), F.struct(
        (F.col("depth") - 1).alias("turn"), F.length("head").cast("long").alias("skip"),
        (F.col("first") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    return (turns.groupBy("tree_id", "rank").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
        .select("tree_id", "rank", "n_turns", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts recovered from formatted texts and their spans:
    tree_id, rank, formatted, turns (role, text) and learned (texts)."""
    pieces = F.split("formatted", F.lit(END))

    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit("\n"))
        role = F.replace(F.substring(piece, F.lit(len(TURN) + 1), line - len(TURN) - 1), F.lit(MARK + "n"), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.substring(piece, line + 1, F.length(piece))).alias("text"))

    def learned(held: Column) -> Column:
        return F.transform("loss_spans", lambda s: unescaped(
            F.substring(F.get(held, s["turn"].cast("int")), (s["skip"] + 1).cast("int"), s["length"].cast("int"))))

    return formatted.select(
        "tree_id", "rank", "formatted",
        F.transform(F.filter(pieces, lambda p: p != ""), turn).alias("turns"),
        F.transform(F.array(pieces), learned)[0].alias("learned"))
