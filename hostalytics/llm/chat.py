"""Logged conversations as training texts: snapshots that a longer conversation continues are left out before rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hostalytics.llm.components import cut

BEGIN, END = "<|im_start|>", "<|im_end|>"


def _turns(chats: DataFrame, part: int) -> DataFrame:
    """Distinct turns with two hashes of their number, role and text; null roles and texts count as empty."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = chats.where("conv_id is not null and turn is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text")).distinct()
    own = ["turn", "role", "text"]
    return turns.withColumns({"part": F.floor(F.col("turn") / part), "h1": F.xxhash64(*own), "h2": F.xxhash64(F.lit("second"), *own)})


def maximal(chats: DataFrame, part: int = 1000) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id`` and ``n_turns``. Of equal ones the smallest conv_id stays.

    ``chats`` has (conv_id, turn, role, text). The hash of a beginning is the XOR of its turns' hashes,
    which hold the turn's number. It is summed within parts of ``part`` turn numbers and then over parts, so that
    a conversation of any length is spread over tasks. Rows without conv_id or turn belong to no conversation.
    """
    hashes = cut(_turns(chats, part).select("conv_id", "turn", "role", F.xxhash64("text").alias("text"), "part", "h1", "h2"))
    own = lambda name: F.bit_xor(name).alias(name)
    parts = hashes.groupBy("conv_id", "part").agg(own("h1"), own("h2"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    sums = {f"before{i}": F.coalesce(F.bit_xor(f"h{i}").over(earlier), F.lit(0)) for i in (1, 2)} | {f"all{i}": F.bit_xor(f"h{i}").over(whole) for i in (1, 2)}
    parts = parts.withColumns(sums).select("conv_id", "part", *sums)
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rolling = hashes.withColumns({f"h{i}": F.bit_xor(f"h{i}").over(so_far) for i in (1, 2)}).join(parts, ["conv_id", "part"])
    beginnings = rolling.select(*(F.col(f"h{i}").bitwiseXOR(F.col(f"before{i}")).alias(f"h{i}") for i in (1, 2)), "all1", "all2")
    beginnings = beginnings.where("h1 <> all1 or h2 <> all2").select("h1", "h2").distinct()
    full = hashes.groupBy("conv_id").agg(own("h1"), own("h2"), F.count("*").alias("n_turns"))
    full = full.groupBy("h1", "h2").agg(F.min(F.struct("conv_id", "n_turns")).alias("first"))
    return full.join(beginnings, ["h1", "h2"], "left_anti").select("first.*")


def render(chats: DataFrame, part: int = 1000) -> DataFrame:
    """Maximal conversations as text: ``conv_id``, ``n_turns`` and ``text``, turns in order between role markers.

    Turns are joined within parts of ``part`` turn numbers and the parts then to one text. Markers inside a
    turn's text are broken up, so that it can't pose as another role.
    """
    kept = maximal(chats, part)
    plain = F.replace(F.replace("text", F.lit(BEGIN), F.lit("<| im_start |>")), F.lit(END), F.lit("<| im_end |>"))
    turn = F.concat(F.lit(BEGIN), F.col("role"), F.lit("\n"), plain, F.lit(END + "\n"))
    rows = _turns(chats, part).join(kept.select("conv_id"), "conv_id", "left_semi")
    sorted_turns = F.array_sort(F.collect_list(F.struct("turn", "role", turn.alias("text"))))
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.array_join(F.transform(sorted_turns, lambda t: t["text"]), "").alias("text"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "text"))), lambda p: p["text"]), "")
    return parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), whole.alias("text"))
