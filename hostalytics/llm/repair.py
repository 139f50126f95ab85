"""Repair of damaged conversations with the fewest edits.

A conversation is reduced to a signature, one letter for the role and fault of
each turn. Signatures are read from their end, so that conversations with the
same last turns share the nodes of one automaton, a DAWG of suffixes. The cheapest
way to the end is worked out once for each node and each state of the role
grammar, and a conversation only follows the choices from its first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hostalytics.session import run_dir

#: A turn's letter is its role's initial (x for other roles), a capital if the text is truncated; these letters stand for turns that must go.
BLANK, DUPLICATE = "b", "d"
SPACE = " \t\n\x0b\x0c\r"

#: Grammar of roles, an optional system turn and then pairs of user and assistant: the next state by state and role.
#: The states are: begin, after system, after user, after assistant. A conversation may end in the first and the last.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: Role that a new or changed turn gets, by state.
WANTED = ("user", "user", "assistant", "user")

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
NEVER = 1 << 40

#: Turns whose letters are joined at once, and rows of an output batch.
PART, BATCH = 4096, 10_000


def _after(state: int, edit: str, letter: str = "") -> int:
    """State of the grammar after an edit of a turn."""
    if edit == DELETE:
        return state
    return NEXT[state][letter.lower() if edit == KEEP else WANTED[state][0]]


def _node(letter: str, costs_after: list[int]) -> tuple[list[int], str]:
    """Cost to the end and first edit, by state, of a turn followed by a suffix of the given costs.

    Of edits with equal costs the first in the alphabet wins. The suffix has
    settled its ties in the same way, so the whole list of edits comes first, too.
    """
    ways = []
    for state in range(4):
        kept = () if letter in (BLANK, DUPLICATE) else (KEEP, REROLE) if letter.lower() in NEXT[state] else (REROLE,)
        ways.append({edit: COST[edit] + (edit != DELETE and letter.isupper()) + costs_after[_after(state, edit, letter)] for edit in (DELETE, *kept)})
    return _with_inserts(ways)


def _with_inserts(ways: list[dict[str, int]]) -> tuple[list[int], str]:
    costs = [min(own.values(), default=NEVER) for own in ways]
    for _ in range(2):  # two turns at most are missing at one place
        costs = [min(cost, COST[INSERT] + costs[_after(state, INSERT)]) for state, cost in enumerate(costs)]
    inserted = [{INSERT: COST[INSERT] + costs[_after(state, INSERT)]} for state in range(4)]
    return costs, "".join(min(edit for edit, cost in (own | more).items() if cost == costs[state]) for state, (own, more) in enumerate(zip(ways, inserted)))


def cheapest_edits(signatures: Iterator[str]) -> Iterator[Iterator[tuple[str, str | None]]]:
    """For each signature, written from its last turn to its first, the (edit, new role) of its turns in order.

    Only the nodes of the signature at hand are held. The next one takes over those
    of the turns that both end with, so sorted signatures meet each node once.
    Each result must be used up before the next one.
    """
    last, end = "", _with_inserts([{" ": 0} if state in ENDS else {} for state in range(4)])
    nodes = [end]

    def follow() -> Iterator[tuple[str, str | None]]:
        left, state = len(last), 0
        while (edit := nodes[left][1][state]) != " ":
            yield edit, WANTED[state] if edit in (INSERT, REROLE) else None
            state = _after(state, edit, last[left - 1:left])
            left -= edit != INSERT

    for signature in signatures:
        del nodes[len(commonprefix([last, signature])) + 1:]
        for letter in signature[len(nodes) - 1:]:
            nodes.append(_node(letter, nodes[-1][0]))
        last = signature
        yield follow()


def _to_batches(rows: Iterator[tuple], fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), fields.values())], names=list(fields))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of whole conversations (conv_id, parts, signature), one row each."""
    first = next(batches, None)
    if first is None:
        return
    now: dict = {}

    def signatures() -> Iterator[str]:
        for batch in chain([first], batches):
            for row in batch.to_pylist():
                now.update(row)
                yield row["signature"]

    def rows() -> Iterator[tuple]:
        for edits in cheapest_edits(signatures()):
            ids = chain.from_iterable(range(part["first"], part["first"] + len(part["letters"])) for part in now["parts"])
            letters, at = reversed(now["signature"]), now["parts"][0]["first"]
            for place, (edit, role) in enumerate(edits):
                if edit == INSERT:
                    yield now["conv_id"], place, -1 - at, None, edit, COST[edit], role
                else:
                    at, letter = next(ids), next(letters)
                    yield now["conv_id"], place, at, letter, edit, COST[edit] + (edit != DELETE and letter.isupper()), role

    yield from _to_batches(rows(), {"conv_id": first.schema.field("conv_id").type, "place": pa.int64(), "at": pa.int64(), "letter": pa.string(),
                                    "edit": pa.string(), "cost": pa.int64(), "new_role": pa.string()})


def _initial(role: Column) -> Column:
    return F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("x")


def repair(turns: DataFrame) -> DataFrame:
    """The edits that mend each conversation for the least cost, one row each.

    ``turns`` has conv_id, turn, role and text. A mended conversation is empty, or
    pairs of a user and an assistant turn, after a system turn or not. A turn is
    blank without text, a duplicate if its role and text came before in the
    conversation, and truncated if its text doesn't end in one of ``.!?``; the first
    of these is its fault. Edits are D (delete, 3), I (insert an empty turn, 2),
    K (keep, 0) and R (make it a user or assistant turn, 2). Blank and duplicate
    turns must go; a truncated one that stays costs 1 more.

    Returns ``conv_id``, ``place`` (from 0), ``edit``, ``cost``, ``fault``, ``turn``, ``was`` (role
    before, null for inserted turns), ``role`` and ``text``; all but the rows with edit D
    are the mended conversation. Turns go by number, nulls first, and equal
    numbers by role and text, so repeated rows follow each other. Null roles and
    texts count as empty, a null conv_id is a conversation like any other, and
    further columns are ignored.

    Rows are sorted by range, which spreads a very long conversation over many
    tasks; only its signature, one letter a turn, comes together in one.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv_id", "turn", "role", "text")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    letter = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), _initial(F.col("role"))).otherwise(F.upper(_initial(F.col("role"))))
    digest = F.unhex(F.sha2(F.concat_ws("\n", "role", "text"), 256))
    path = f"{run_dir(turns.sparkSession, 'repair')}/turns"
    rows.select(F.monotonically_increasing_id().alias("at"), "*", letter.alias("letter"), digest.alias("digest")).write.parquet(path)
    rows = turns.sparkSession.read.parquet(path)

    before = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("at")) > 1
    letters = rows.select("conv_id", "at", F.when(before & (F.col("letter") != BLANK), DUPLICATE).otherwise(F.col("letter")).alias("letter"))
    parts = letters.groupBy("conv_id", F.floor(F.col("at") / PART)).agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "letter"))).alias("own"))
    parts = parts.select("conv_id", F.struct("first", F.array_join("own.letter", "").alias("letters")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    whole = whole.withColumn("signature", F.reverse(F.array_join("parts.letters", "")))
    whole = whole.repartitionByRange(F.left("signature", F.lit(64)), "conv_id").sortWithinPartitions("signature")

    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = whole.mapInArrow(_plan, f"conv_id {id_type}, place long, at long, letter string, edit string, cost long, new_role string")
    fault = F.when(F.col("letter") == BLANK, "blank").when(F.col("letter") == DUPLICATE, "duplicate").when(F.col("letter") != F.lower("letter"), "truncated")
    return edits.withColumn("fault", fault).join(rows.select("at", "turn", F.col("role").alias("was"), "text"), "at", "left").select(
        "conv_id", "place", "edit", "cost", "fault", "turn", "was", F.coalesce("new_role", "was").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return

    def rows() -> Iterator[tuple]:
        edits = (row for batch in chain([first], batches) for row in batch.to_pylist())
        for conv_id, own in groupby(edits, lambda row: row["conv_id"]):
            faults, illegal, cost, audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
            lowest = highest = was = None
            n_turns, text, sep = 0, hashlib.sha256(), b""
            for row in own:
                audit.append(row["edit"])
                cost += row["cost"]
                if row["edit"] != INSERT:
                    if row["fault"]:
                        faults[row["fault"]] += 1
                    illegal += was is not None and was + row["was"][:1] not in ("su", "ua", "au")
                    was = row["was"][:1]
                    if row["turn"] is not None and row["turn"] != highest:
                        lowest, highest, n_turns = row["turn"] if lowest is None else lowest, row["turn"], n_turns + 1
                if row["edit"] != DELETE:
                    text.update(sep + f"{row['role']}:{row['text']}".encode())
                    sep = b"\n"
            gaps = highest - lowest + 1 - n_turns if n_turns else 0
            yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()

    yield from _to_batches(rows(), {"conv_id": first.schema.field("conv_id").type, **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()),
                                    "audit": pa.string(), "repaired_sha256": pa.string()})


def summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result.

    Missing turn numbers (``gaps``), turns by fault, adjacent turns whose roles can't
    follow each other (``illegal``), cost and letters of all edits (``audit``), and the
    SHA-256 of the mended conversation, one ``role:text`` a line. Turns stream through
    in order, so a long conversation needs no memory but for its audit.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(_sum_up, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
