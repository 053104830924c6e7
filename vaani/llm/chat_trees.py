"""Conversations from reply trees: one formatted text per chosen branch.

Messages point to the message they answer. Self-joins that double their reach
every round give each message its distance from the root and the scores along
the way, so a thread of n messages takes log2(n) rounds. The best leaves of a
tree are chosen by mean score, their paths are walked back over the same jump
tables, and each path is formatted as one conversation.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn. Control strings
inside roles and texts get a backslash behind their first character, and a
backslash becomes two, so reading a conversation back restores every character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaani.llm.workspace import stored

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\]|/?SYS\])")
ESCAPED = re.compile(r"([\\<\[])\\")


def escape(text: str) -> str:
    return CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``: drop the backslash behind each marked character."""
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The conversation and its loss mask: flat [start, end, ...] of the assistant texts."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        at += len(head)
        if role == "assistant":
            mask += [at, at + len(body)]
        parts += [head, body, END]
        at += len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``format_turns`` was given."""
    turns = [turn.removesuffix(END).split(SEPARATOR, 1) for turn in formatted.split(START)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def choose_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id and
    score. Returns tree_id, leaf_id, message_id and depth (0 at the root). A
    message whose parent is null or missing is a root. Messages in a loop of
    replies reach no root and lie on no path. Ties go to the longer branch,
    then to the smaller leaf id.
    """
    parents = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    jumps = [stored(nodes.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), "total",
        F.lit(1).cast("long").alias("steps")), "jumps")]
    limit = messages.count()
    while jumps[-1].where("up is not null").limit(1).count() and 1 << (len(jumps) - 1) <= limit:
        # Messages that have reached their root stay as they are; others may still jump to them.
        there = reduce(DataFrame.unionByName, [j.where("up is null") for j in jumps[:-1]], jumps[-1])
        above = there.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"),
                             F.col("total").alias("more"), F.col("steps").alias("farther"))
        jumps.append(stored(jumps[-1].where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("further").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("steps") + F.col("farther")).alias("steps")), "jumps"))
    reached = reduce(DataFrame.unionByName, [j.where("up is null") for j in jumps])
    answered = messages.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id"))
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message_id")
    leaves = reached.join(answered.distinct(), ["tree_id", "message_id"], "left_anti")
    paths = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id")
    for jump in reversed(jumps[:-1]):
        up = jump.where("up is not null").select("tree_id", "message_id", "up")
        paths = paths.unionByName(paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id")))
        paths = stored(paths, "paths")
    return paths.join(reached.select("tree_id", "message_id", (F.col("steps") - 1).alias("depth")),
                      ["tree_id", "message_id"])


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: tree_id, leaf_id, ``formatted`` and ``loss_mask``.

    ``messages`` (tree_id, message_id, parent_id, score, role, text) may hold
    null roles and texts, which count as empty. A conversation is one value,
    so its own length is the only size that a task must hold.
    """
    paths = choose_paths(messages, branches)
    turns = paths.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    grouped = turns.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list(F.struct(
        "depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.list_(pa.int64()))],
                ["tree_id", "leaf_id", "formatted", "loss_mask"])

    return grouped.mapInArrow(run, "tree_id long, leaf_id long, formatted string, loss_mask array<long>")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees.

    Each turn answers the one before it; turns are ordered by number (nulls
    first), equal numbers by role and text. Turns without a conv_id are left
    out, as nothing tells which of them belong together.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return conversations.where("conv_id is not null").select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "*", F.expr("case when message_id > 1 then message_id - 1 end").alias("parent_id"), F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, taken from the texts alone."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, mask in zip(*(column.to_pylist() for column in batch.columns)):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2]))
                rows.append({"conv_id": conv, "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             "loss_chars": len(loss), "loss_sha256": digest(loss), "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.select("tree_id", "formatted", "loss_mask").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, read back and digested."""
    return read_back(format_trees(threads(conversations)))
