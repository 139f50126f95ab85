"""Repair of conversations against a search over all edits, on small made-up conversations with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from hostalytics.llm import repair

SCHEMA = "role string, conv_id long, turn long, text string, place int"
FOLLOWS = {"": {"system": "s", "user": "u"}, "s": {"user": "u"}, "u": {"assistant": "a"}, "a": {"user": "u"}}


def search(turns):
    """(cost, audit, repaired text) of the cheapest edits, by trying them all; also the fault of each turn."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(repair.SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, state, inserted):
        ways = [(0, "", ())] if at == len(turns) and state in ("", "a") else []
        if at < len(turns):
            role, text = turns[at]
            cost, audit, left = best(at + 1, state, 0)
            ways.append((cost + 3, "D" + audit, left))
            for new, after in FOLLOWS[state].items() if faults[at] in (None, "truncated") else ():
                keep = role[:1] == new[0]
                if keep or new != "system":
                    cost, audit, left = best(at + 1, after, 0)
                    ways.append((cost + 2 * (not keep) + (faults[at] is not None), "RK"[keep] + audit, (f"{role if keep else new}:{text}", *left)))
        for new, after in FOLLOWS[state].items() if inserted < 3 else ():
            if new != "system":
                cost, audit, left = best(at, after, inserted + 1)
                ways.append((cost + 2, "I" + audit, (f"{new}:", *left)))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0), faults


def made_up():
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        roles = rng.choice([["system", "user", "assistant"], ["user", "assistant"], ["user", "tool", "assistant", "", "system"]])
        rows += [(rng.choice(roles), conv, rng.choice([i, i, i, i + 1, None]), rng.choice(["Yes.", "No!", "so ", " \t", "", "Why?\n", f"ñ{i}."]), 7) for i in range(rng.randint(0, 9))]
    rows += [(None, None, None, None, None), ("user", None, 1, "a.", 1), ("user", None, 1, "a.", 1)]
    return rows + [(("user", "assistant")[i % 2], 900, i, f"line {i}" + "." * (i % 5 > 0), 0) for i in range(9000)]


def test_repair_equals_search(spark):
    rows = made_up()
    got = {r.conv_id: r for r in repair.summary(repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(7))).collect()}
    assert set(got) == {r[1] for r in rows}
    for conv in set(got) - {900}:
        own = sorted(((r[2], r[0] or "", r[3] or "") for r in rows if r[1] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        (cost, audit, left), faults = search([r[1:] for r in own])
        numbers, illegal = {r[0] for r in own} - {None}, sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert tuple(got[conv]) == (conv, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())
    assert (got[900].cost, got[900].audit) == (1800, "K" * 9000)


def test_mended_turns_and_empty_table(spark):
    rows = [("user", 1, 0, "Hi.", 0), ("user", 1, 1, "Well.", 0), ("assistant", 1, 2, "Bye", 0)]
    got = repair.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.edit, r.cost, r.fault, r.turn, r.was, r.role, r.text) for r in got] == [
        ("K", 0, None, 0, "user", "user", "Hi."), ("I", 2, None, None, None, "assistant", ""),
        ("K", 0, None, 1, "user", "user", "Well."), ("K", 1, "truncated", 2, "assistant", "assistant", "Bye")]
    assert repair.summary(repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0


def test_shared_ends_are_worked_out_once(monkeypatch):
    made = []
    node = repair._node
    monkeypatch.setattr(repair, "_node", lambda *own: made.append(own) or node(*own))
    signatures = sorted("".join(random.Random(i).choices("uasUbd", k=6))[::-1] for i in range(500))
    audits = ["".join(edit for edit, _ in edits) for edits in repair.cheapest_edits(iter(signatures))]
    assert len(audits) == 500 and len(made) == len({s[:n] for s in signatures for n in range(1, 7)})
