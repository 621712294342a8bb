"""Format reply trees as conversations.

Messages point to the one they answer.  Repeated self-joins, each doubling
the distance, list the ancestors of every leaf, so a path of ``n`` messages
takes about ``log2(n)`` joins.  The branches of a tree are ranked by their mean
score, and each chosen path becomes one conversation.

Template: every turn is ``### role:`` and a line break, the text, and
``</turn>`` with a line break.  A backslash breaks up every ``###`` and
``</turn>`` inside texts and roles and doubles every backslash, so no text can
open or close a turn, and taking those backslashes away restores it.

A message whose parent is null or absent starts a tree.  Null texts and roles
are empty.  Equal scores rank by leaf id.  A circle of replies raises an error.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns
from agora.operators.materialize import materialize

OPEN, AFTER_ROLE, CLOSE = "### ", ":\n", "</turn>\n"
CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)|:(?=\n)")
IN_TEXT = re.compile(r"\\|#(?=##)|<(?=/turn>)")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation, and the spans of code points to learn from: the texts
    whose role is ``learn``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = OPEN + CONTROL.sub(r"\g<0>\\", role or "") + AFTER_ROLE
        body = IN_TEXT.sub(r"\g<0>\\", text or "")
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`format_turns` was given."""
    turns = [part[len(OPEN):].partition(AFTER_ROLE) for part in formatted.split(CLOSE)[:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def ancestors(messages: DataFrame) -> DataFrame:
    """``(leaf, message, distance)`` for every leaf and each message above it,
    itself included, from ``(message, parent)``."""
    ids = messages.select(F.col("message").alias("parent"))
    known = messages.join(ids, "parent", "left_semi")
    links = materialize(known.select("message", F.col("parent").alias("above")))
    leaves = messages.select("message").join(known.select(F.col("parent").alias("message")), "message", "left_anti")
    paths = materialize(leaves.select(F.col("message").alias("leaf"), "message", F.lit(0).alias("distance")))
    step, most = 1, 2 * max(messages.count(), 1)
    while not links.isEmpty():
        if step > most:
            raise ValueError("messages answer each other in a circle")
        further = paths.join(links, "message").select("leaf", F.col("above").alias("message"),
                                                      (F.col("distance") + step).alias("distance"))
        paths = materialize(paths.unionByName(further))
        links = materialize(links.alias("a").join(links.alias("b"), F.col("a.above") == F.col("b.message"))
                            .select("a.message", "b.above"))
        step *= 2
    return paths


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``(leaf, tree, rank, turns)`` with the turns from the root down.

    ``messages`` has ``message``, ``parent``, ``role``, ``text`` and ``score``;
    ``branches`` keeps so many paths of each tree, best first (default: all).
    """
    steps = ancestors(messages.select("message", "parent")).join(
        messages.select("message", "role", "text", "score"), "message")
    turn = F.struct((-F.col("distance")).alias("at"), "message", "role", "text")
    paths = steps.groupBy("leaf").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.coalesce(F.avg("score"), F.lit(0.0)).alias("score"))
    paths = paths.withColumn("tree", F.col("turns")[0]["message"])
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = paths.select("leaf", "tree", "score").withColumn("rank", F.row_number().over(best))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    return paths.drop("tree", "score").join(ranked, "leaf")


def format_paths(paths: DataFrame) -> DataFrame:
    """``(leaf, tree, rank, formatted, learn)``: the conversation as one
    string, and the spans ``[first, end)`` of it to learn from."""
    kinds = dict(paths.select("leaf", "tree", "rank").dtypes)

    def run(leaves: list, trees: list, ranks: list, roles: list, texts: list) -> dict:
        done = [format_turns(list(zip(r, t, strict=True))) for r, t in zip(roles, texts, strict=True)]
        return {"leaf": leaves, "tree": trees, "rank": ranks, "formatted": [f for f, _ in done],
                "learn": [[{"first": a, "end": b} for a, b in spans] for _, spans in done]}

    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return map_columns(paths.select(*kinds, "turns.role", "turns.text"), run,
                       f"{schema}, formatted string, learn array<struct<first:int,end:int>>")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each answers the turn before.

    Turns go by ``turn``, null first, and equal ones by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return (conversations.select("conv_id", "role", "text", at.alias("at"))
            .select(F.struct("conv_id", "at").alias("message"),
                    F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from it."""
    import hashlib

    formatted = format_paths(reply_paths(materialize(linear_replies(conversations))))

    def run(ids: list, texts: list, spans: list) -> dict:
        out = {name: [] for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for text, own in zip(texts, spans, strict=True):
            turns = read_turns(text)
            learnt = "".join(unescape(text[s["first"]:s["end"]]) for s in own)
            for name, value in zip(out, (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt),
                                         digest(learnt), len(text)), strict=True):
                out[name].append(value)
        return {"conv_id": ids} | out

    return map_columns(formatted.select("tree.conv_id", "formatted", "learn"), run,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")
