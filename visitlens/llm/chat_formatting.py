"""Format conversations as training windows of limited length.

Prefix sums of turn tokens place every turn in exactly one window, whole. A
later window opens with the system turn and with as much recent history as the
limit allows; loss covers assistant texts only, and only where they are new, so
every assistant text is a target once.

A turn is written ``<turn>role<text>text</turn>``. Texts may hold any string:
``\\`` is written ``\\s`` and ``<`` is written ``\\l``, so no text contains a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.operators.prefix import prefix_aggregate

#: Tokens (words and one mark) of new turns in a window, and of repeated history.
BUDGET = 384
HISTORY = 96
#: Turn numbers that are summed together.
TURNS_PER_BUCKET = 1000
TARGET, SYSTEM = "assistant", "system"


def escape(text: Column) -> Column:
    """Write a text without backslashes of its own and without ``<``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def _placed_turns(turns: DataFrame, budget: int) -> DataFrame:
    """Give each turn its start in tokens and its window.

    Turns that lie within one stretch of ``budget`` tokens share a window. A
    turn across the end of a stretch gets a window of its own, so only a single
    turn can exceed the budget.

    Each turn is one value ``t``, also for sorting: every reader of the result
    then wants the same columns, and Spark shuffles the texts once for all.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    tokens = (F.regexp_count(text, F.lit(r"\S+")).cast("long") + 1).alias("tokens")
    rows = turns.select(F.struct("conv_id").alias("conv"), F.struct("turn", role, text, tokens).alias("t"))
    bucket = [F.floor(F.col("t.turn") / TURNS_PER_BUCKET)]
    rows = prefix_aggregate(rows, ["conv"], [F.col("t")], bucket, F.col("t.tokens"), "sum", "start", inclusive=False)
    rows = rows.select("conv", "start", "t.role", "t.text", "t.tokens")
    stretch, last = F.floor(F.col("start") / budget), F.floor((F.col("start") + F.col("tokens") - 1) / budget)
    return rows.withColumn("window", 2 * stretch + (last > stretch).cast("long"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Turn rows (conv_id, turn, role, text) into windows.

    Returns per window: conv_id, window (rising within a conversation),
    formatted, n_repeated (leading turns that an earlier window has already),
    and loss_spans (start and length, in characters of ``formatted``).

    Turns are ordered by number, null first; equal numbers by role and text.
    Null roles and texts count as empty, null conv_ids as one conversation.
    Repeated rows are turns of their own; other columns are ignored. A turn
    longer than the budget stays whole. The system turn, if first, comes on top
    of both limits.
    """
    placed = _placed_turns(turns, budget)
    new = placed.select("conv", "window", "start", "role", "text", F.lit(False).alias("repeated"))
    starts = placed.groupBy("conv", "window").agg(F.min("start").alias("opens"))
    first_system = (F.col("start") == 0) & (F.col("role") == SYSTEM)
    reach = 2 * F.floor((F.col("start") + history) / budget) + 1
    recent = placed.where(~first_system & (F.col("window") < reach)).withColumn("window", F.explode(F.sequence(F.col("window") + 1, reach)))
    recent = recent.join(starts, ["conv", "window"]).where(F.col("opens") - F.col("start") <= history)
    system = placed.where(first_system).drop("window").join(starts.where("opens > 0"), "conv")
    again = recent.select("conv", "window", "start", "role", "text").unionByName(system.select("conv", "window", "start", "role", "text"))
    rows = new.unionByName(again.withColumn("repeated", F.lit(True)))

    head = F.concat(F.lit("<turn>"), escape(F.col("role")), F.lit("<text>"))
    body = escape(F.col("text"))
    rows = rows.select(
        "conv", "window", F.struct("start", F.concat(head, body, F.lit("</turn>")).alias("piece"), F.length(head).alias("head"),
                                   F.length(body).alias("body"), "repeated", (~F.col("repeated") & (F.col("role") == TARGET)).alias("target")).alias("t"),
    )
    windows = rows.groupBy("conv", "window").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # Walk over the window's turns: characters so far, and the spans found.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    step = lambda done, t: F.struct(
        (done["at"] + F.length(t["piece"])).alias("at"),
        F.when(t["target"], F.array_append(done["spans"], F.struct((done["at"] + t["head"]).alias("start"), t["body"].alias("length"))))
        .otherwise(done["spans"]).alias("spans"),
    )
    return windows.select(
        F.col("conv.conv_id").alias("conv_id"), "window",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its windows, as digests.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, newline, text,
    newline for every turn; length and digest of all text under the loss mask;
    and the characters of all windows. Reads nothing but the formatted text,
    the spans and the number of repeated turns. A digest needs a conversation's
    text in one place, so memory follows the longest conversation.
    """
    pieces = F.split("formatted", "</turn>")
    turns = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))
    plain = F.transform(turns, lambda t: F.concat(
        unescape(F.substring_index(F.substring_index(t, "<text>", 1), "<turn>", -1)), F.lit("\n"), unescape(F.substring_index(t, "<text>", -1)), F.lit("\n")))
    targets = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id", F.struct("window", F.array_join(plain, "").alias("turns"), F.array_join(targets, "").alias("loss")).alias("w"),
        F.size(turns).cast("long").alias("n"), F.length("formatted").cast("long").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    turns, loss = F.array_join("w.turns", ""), F.array_join("w.loss", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
