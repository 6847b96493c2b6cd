import hashlib
import random
import re
from itertools import groupby

import pytest

from tessera.llm import conversations
from tessera.llm.conversations import FINISHED, START, cheapest_edits, costs_through, repair_conversations

# All conversations here are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string"


def all_repairs(rows, budget):
    """Every way to edit ``(role, text, fault)`` rows within a budget, as (cost, edits, turns)."""
    if not rows:
        yield 0, "", []
    for role in ("user", "assistant") if budget >= 2 else ():
        for cost, edits, turns in all_repairs(rows, budget - 2):
            yield cost + 2, "I" + edits, [(role, ""), *turns]
    if not rows:
        return
    (role, text, fault), rest = rows[0], rows[1:]
    choices = [(3, "D", None)]
    if fault not in ("blank", "duplicate"):
        more = fault == "truncated"
        choices += [(more, "K", role), (2 + more, "R", "user"), (2 + more, "R", "assistant")]
    for price, edit, new_role in choices:
        if price <= budget:
            for cost, edits, turns in all_repairs(rest, budget - price):
                yield cost + price, edit + edits, ([(new_role, text)] if new_role else []) + turns


def brute_force(rows):
    rows = sorted(((turn, role or " ", " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, *r))
    seen, judged = set(), []
    for _, role, text in rows:
        fault = ("blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen
                 else None if text.rstrip("\x20\t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
        judged.append((role, text, fault))
    initials = [r[0] for r, _, _ in judged]
    turns = [t for t, _, _ in rows if t is not None]
    for budget in range(0, 3 * len(rows) + 1):
        good = [(c, e, t) for c, e, t in all_repairs(judged, budget) if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in t))]
        if good:
            break
    cost, edits, turns_out = min(good, key=lambda g: g[:2])
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            **{f: sum(x == f for _, _, x in judged) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns_out).encode()).hexdigest()}


def some_conversations():
    rng, rows = random.Random(3), []
    for c in range(60):
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No", f"Made up {turn}!", f"Cut {turn}", "", None, "é? \n"])
            rows += [(c, rng.choice([turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("block_rows", [4096, 2])
def test_equals_the_best_of_all_repairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversations, "BLOCK_ROWS", block_rows)
    rows = some_conversations()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as result", "1 as copies", "'y' as `_c`", "2 as digest").repartition(3)
    found = {r["conv_id"]: r.asDict() for r in repair_conversations(docs).collect()}
    assert len(found) == 60
    for c, own in groupby(rows, key=lambda r: r[0]):
        assert found[c] == {"conv_id": c} | brute_force([r[1:] for r in own])


def test_edits_of_a_long_run_add_up_to_the_least_cost():
    rng = random.Random(4)
    codes = "".join(rng.choices("suaoSUAx", k=700))
    edits, state = cheapest_edits(codes, FINISHED, START)
    rows, cost = iter(codes), FINISHED[state]
    for edit, _ in edits:
        cut_off = edit != "I" and next(rows).isupper() and edit != "D"
        cost += {"I": 2, "D": 3, "K": 0, "R": 2}[edit] + cut_off
    assert cost == costs_through(codes, FINISHED)[START] and next(rows, None) is None


def test_one_long_conversation_of_many_copies(spark):
    pairs = spark.range(6000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Made up ', id, '.') text")
    copies = spark.range(5000).selectExpr("7L conv_id", "6000L turn", "'user' role", "'Same.' text")
    found = repair_conversations(pairs.union(copies)).collect()
    assert len(found) == 1
    row = found[0]
    assert (row["duplicate"], row["illegal"], row["gaps"]) == (4999, 4999, 0)
    assert row["cost"] == 5000 * 3 - 3 + 2 and row["audit"] == "K" * 6000 + "K" + "D" * 4999 + "I"


def test_conversations_without_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == []
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    found = repair_conversations(none, ids).collect()
    assert {r["conv_id"] for r in found} == {1, None} and len(found) == 2
    assert all((r["cost"], r["audit"], r["repaired_sha256"]) == (0, "", hashlib.sha256().hexdigest()) for r in found)
