"""Repair of conversations against every possible repair. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from playpulse.llm.conversation_repair import COST, EDITS, repair_conversations, repair_report, repaired

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, edit int"


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """(cost, audit, role initials) of the best repair of (role, fault) turns, by trying them all."""
    found = []
    for inserts in range(4):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            for edits in itertools.product("KRD", repeat=len(turns)):
                cost, audit, options = 3 * inserts, "", []
                for i in range(len(turns) + 1):
                    audit += "I" * places.count(i)
                    options += ["ua"] * places.count(i)
                    if i == len(turns):
                        break
                    (role, fault), edit = turns[i], edits[i]
                    if edit != "D" and fault in ("blank", "duplicate"):
                        break
                    audit += edit
                    cost += COST[EDITS[edit]] + 3 * (edit != "D" and fault == "truncated")
                    options += {"K": [role[:1] or "-"], "R": ["ua"], "D": []}[edit]
                else:
                    continue
                if i < len(turns):
                    continue
                for roles in itertools.product(*options):
                    if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                        found.append((cost, audit, "".join(roles)))
    return min(found)


@pytest.mark.parametrize("block", [1, 2, 64])
def test_the_cheapest_repair_is_found(block):
    rng = random.Random(block)
    for _ in range(150):
        roles = rng.choices(["user", "assistant", "system", "tool", ""], [4, 4, 2, 1, 1], k=rng.randint(0, 4))
        turns = [(role, rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for role in roles]
        rows = list(repaired(({"turn": i, "role": r, "text": f"t{i}", "fault": f} for i, (r, f) in enumerate(turns)), block))
        cost, audit, initials = cheapest(turns)
        assert sum(row["cost"] for row in rows) == cost
        assert "".join(row["edit"][0] for row in rows) == audit
        assert "".join(row["role"][0] for row in rows if row["edit"] != "Delete") == initials
        assert [row["text"] for row in rows if row["edit"] != "Insert"] == [f"t{i}" for i in range(len(turns))]


def test_blocks_change_nothing():
    rng = random.Random(3)
    for roles in (["user"] * 300, rng.choices(["user", "assistant", "system"], k=500)):
        faults = rng.choices([None, "truncated", "blank"], [6, 1, 1], k=len(roles))
        turns = [{"turn": i, "role": r, "text": "x", "fault": f} for i, (r, f) in enumerate(zip(roles, faults))]
        assert list(repaired(turns, 16)) == list(repaired(turns, 1000))


def test_report_of_odd_conversations(spark):
    long = "word " * 200_000 + "."
    rows = [
        (1, None, "user", "Hello?"), (1, 0, "assistant", "Yes."), (1, 3, "user", "Bye \n"), (1, 3, "user", "Bye \n"),
        (2, 5, None, None), (2, 6, "user", "\t"),
        (None, 0, "user", long), (None, 1, "assistant", "Fine!"),
    ]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)  # with columns named like its own
    found = {row.conv_id: row for row in repair_report(turns).collect()}
    assert len(found) == 3
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 1, 1)
    assert (first.cost, first.audit) == (8, "KKDD")
    assert first.repaired_sha256 == hashlib.sha256(b"user:Hello?\nassistant:Yes.").hexdigest()
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (2, "DD", hashlib.sha256(b"").hexdigest())
    whole = hashlib.sha256(f"user:{long}\nassistant:Fine!".encode()).hexdigest()
    assert (found[None].cost, found[None].repaired_sha256) == (0, whole)
    assert repair_report(turns.where("false")).count() == 0
    assert {row.edit for row in repair_conversations(turns).collect()} == {"Keep", "Delete"}
