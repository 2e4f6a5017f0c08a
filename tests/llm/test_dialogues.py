"""Conversation repair against a search through all edits; all turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from loglens.llm import dialogues

ROWS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows, inserts=2):
    """Cost, letters and turns of the best repair, by trying all edits."""
    best = None

    def go(at, left, cost, letters, roles, lines):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best[:2]):
            best = (cost, letters, lines)
        if left:
            for role in ("user", "assistant"):
                go(at, left - 1, cost + 5, letters + "I", roles + role[0], [*lines, f"{role}:"])
        if at < len(rows):
            role, text, fault = rows[at]
            go(at + 1, left, cost + 2, letters + "D", roles, lines)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                go(at + 1, left, cost + more, letters + "K", roles + role[:1], [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    go(at + 1, left, cost + 1 + more, letters + "R", roles + new[0], [*lines, f"{new}:{text}"])

    go(0, inserts, 0, "", "", [])
    return best


@pytest.mark.parametrize("flush", [64, 2])
def test_repair_equals_a_search_through_all_edits(monkeypatch, flush):
    monkeypatch.setattr(dialogues, "_FLUSH", flush)
    rng = random.Random(flush)
    for _ in range(300):
        roles = rng.choices(["system", "user", "assistant", " ", ""], [1, 4, 4, 1, 1], k=rng.randint(0, 6))
        faults = rng.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 1], k=len(roles))
        rows = [(role, f"text {i}.", fault) for i, (role, fault) in enumerate(zip(roles, faults))]
        repair = dialogues.Repair()
        for row in rows:
            repair.add(*row)
        cost, letters, lines = cheapest(rows)
        assert repair.finish() == (cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "clash"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi!", "x"),
        (2, 0, "user", "Why?", "x"), (2, 0, "user", "Why?", "x"), (2, 3, "assistant", "It rains.", "x"),
        (3, 0, "user", "Cut off", "x"), (3, 1, "user", " \t\n", "x"),
        (4, None, None, None, None), (4, 5, "assistant", "One.", "x"), (4, 6, "assistant", "Two.", "x"),
        (None, 0, "user", "Who?", "x"), (None, 1, "assistant", "You.", "x"),
    ]
    table = spark.createDataFrame(rows, ROWS)
    repairs = dialogues.repair_conversations(table).cache()
    found = {row["conv_id"]: tuple(row)[1:8] for row in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 0, 1, 2, "KDK"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 1, 0, 0, 2, 3, "DRK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = {}
    for row in sorted(dialogues.repaired_turns(table, repairs).collect(), key=lambda row: row["turn"]):
        turns.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert turns[4] == ["user:One.", "assistant:Two."] and 3 not in turns
    for row in repairs.collect():
        text = "\n".join(turns.get(row["conv_id"], []))
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert dialogues.repair_conversations(table.limit(0)).count() == 0


def test_long_conversation_over_many_batches(spark):
    rng = random.Random(3)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Turn {i}.", "x") for i in range(25_000)]
    found = dialogues.repair_conversations(spark.createDataFrame(rows, ROWS)).first()
    repair = dialogues.Repair()
    for _, _, role, text, _ in rows:
        repair.add(role, text, None)
    assert (found["cost"], found["audit"], found["repaired_sha256"]) == repair.finish()
    assert len(found["audit"]) == 25_000
