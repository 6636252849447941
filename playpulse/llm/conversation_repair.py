"""Repair of damaged conversations at the lowest cost, as a lightest derivation.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in alternation. Each turn can be kept, given the other role or deleted, and empty turns
can be inserted. What is provable about a conversation is an item with a value, the pair (cost, audit):

* use(i, edit): turn i is used in this way;
* path(i, last): the first i turns are repaired, and the last role so far is `last`.

path(i, last) and use(i, edit) together prove a path(i + 1, ...); an insertion needs a path alone.
Both add costs and append audits, so no conclusion is lighter than its premises. Knuth's algorithm may
therefore settle items in the order of their values, and is done once the goal is settled.

A task reads one conversation after another, in blocks of turns. The few derivations that can still win at the
end of a block go on into the next; turns leave as soon as these agree on them.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.llm.storage import whole_text

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
EDITS = {name[0]: name for name in (KEEP, REROLE, DELETE, INSERT)}
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added where a truncated turn stays.
TRUNCATED_COST = 3
#: The role initials that may follow each last one; "" stands for no turn yet.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What an inserted turn, or one with a new role, becomes after each last role.
GIVEN_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
ENDS = ("", "a")
#: From the lightest path of a block, every end can be had for this much more. Heavier paths can't win.
SLACK = 7
BLOCK_TURNS = 64
ROWS_AT_ONCE, BYTES_AT_ONCE = 4096, 2 << 20

BLANKS = " \t\n\x0b\x0c\r"
Value = tuple[int, str]


def _uses(turn: dict) -> Iterator[tuple[str, int]]:
    """The edits open to a turn, with their costs."""
    if turn["fault"] not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if turn["fault"] == "truncated" else 0
        yield KEEP, COST[KEEP] + extra
        yield REROLE, COST[REROLE] + extra
    yield DELETE, COST[DELETE]


def _after(last: str, edit: str, initial: str) -> str | None:
    """The last role initial after an edit; None if the grammar forbids it."""
    if edit == DELETE:
        return last
    if edit == KEEP:
        return initial if initial and initial in FOLLOWING[last] else None
    return GIVEN_ROLE[last][0]


def lightest_paths(turns: list[dict], start: dict[str, Value], whole: bool) -> dict[str, Value]:
    """The lightest values of path(len(turns), last), from those before the block.

    With `whole` only the goal counts, the lightest path that ends a sound conversation.
    """
    # Agenda entries: value, turn number, then the last role of a path, or "" and the edit of a use.
    agenda = [(cost, audit, 0, last, "") for last, (cost, audit) in start.items()]
    agenda += [(cost, edit[0], i, "", edit) for i, turn in enumerate(turns) for edit, cost in _uses(turn)]
    heapq.heapify(agenda)
    paths: list[dict[str, Value]] = [{} for _ in range(len(turns) + 1)]
    uses: list[dict[str, Value]] = [{} for _ in turns]
    bound = None

    def conclude(i: int, last: str, edit: str) -> None:
        after = _after(last, edit, turns[i]["role"][:1])
        if after is not None and after not in paths[i + 1]:
            (cost, audit), (more, letter) = paths[i][last], uses[i][edit]
            heapq.heappush(agenda, (cost + more, audit + letter, i + 1, after, ""))

    while agenda:
        cost, audit, i, last, edit = heapq.heappop(agenda)
        if bound is not None and cost > bound:
            break
        if edit:
            uses[i][edit] = cost, audit
            for last in list(paths[i]):
                conclude(i, last, edit)
            continue
        if last in paths[i]:
            continue
        paths[i][last] = cost, audit
        if i == len(turns):
            if whole and last in ENDS:
                return {last: (cost, audit)}
            if not whole and bound is None:
                bound = cost + SLACK
        else:
            for edit in list(uses[i]):
                conclude(i, last, edit)
        after = GIVEN_ROLE[last][0]
        if after not in paths[i]:
            heapq.heappush(agenda, (cost + COST[INSERT], audit + INSERT[0], i, after, ""))
    return paths[-1]


def _edited(audit: str, turns: list[dict], last: str) -> tuple[list[dict], str]:
    """The rows that an audit makes of the turns it uses, and the last role after them."""
    rows, used = [], 0
    for edit in (EDITS[letter] for letter in audit):
        if edit == INSERT:
            row = {"turn": None, "found_role": None, "fault": None, "role": GIVEN_ROLE[last], "text": "", "cost": COST[edit]}
            last = row["role"][0]
        else:
            turn = turns[used]
            used += 1
            row = turn | {"found_role": turn["role"], "cost": dict(_uses(turn))[edit]}
            if edit == REROLE:
                row["role"] = GIVEN_ROLE[last]
            last = _after(last, edit, turn["role"][:1])
        rows.append(row | {"edit": edit})
    return rows, last


def repaired(turns: Iterable[dict], block: int = BLOCK_TURNS) -> Iterator[dict]:
    """One conversation's turns with their edits, inserted and deleted ones included, in order."""
    start: dict[str, Value] = {"": (0, "")}
    held: list[dict] = []
    fresh: list[dict] = []
    last = ""
    for turn in turns:
        if len(fresh) == block:
            start = lightest_paths(fresh, start, whole=False)
            held += fresh
            fresh = []
            agreed = os.path.commonprefix([audit for _, audit in start.values()])
            rows, last = _edited(agreed, held, last)
            yield from rows
            held = held[len(agreed) - agreed.count(INSERT[0]) :]
            start = {end: (cost, audit[len(agreed) :]) for end, (cost, audit) in start.items()}
        fresh.append(turn)
    ((_, audit),) = lightest_paths(fresh, start, whole=True).values()
    yield from _edited(audit, held + fresh, last)[0]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Each conversation id with its rows; a conversation lies in one piece."""
    rows = (row for batch in batches for part in range(0, len(batch), 512) for row in batch.slice(part, 512).to_pylist())
    row = next(rows, None)

    def same(conversation) -> Iterator[dict]:
        nonlocal row
        while row is not None and row["conv_id"] == conversation:
            yield row
            row = next(rows, None)

    while row is not None:
        conversation = row["conv_id"]
        members = same(conversation)
        yield conversation, members
        for _ in members:  # whatever the caller left
            pass


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row.get("text") or "")
        if len(found) == ROWS_AT_ONCE or size > BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(found, schema)
            found, size = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found, schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def judged_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault (blank, duplicate, truncated or NULL), each conversation in order.

    Turns are ordered by number, those without one first, and equal numbers by role and text. A missing
    role or text is an empty one. One shuffle by conversation serves the search for duplicates and the order.
    """
    rows = turns.select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    body = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(body == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    judged = rows.repartition("conv_id").withColumn("fault", fault)
    return judged.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) after repair, each conversation in order.

    Returns conv_id, turn, role, text, edit, cost, found_role and fault. Deleted turns stay in the result with the edit
    Delete, and inserted ones have no number. Of equally cheap repairs, the one whose edits' initials come
    first in the alphabet is taken. A missing conversation id is an id like others; a role without a
    letter never fits; an empty table gives no rows. Other columns are left out.
    """
    judged = judged_turns(turns)
    kinds = {field.name: field.dataType for field in judged.schema}
    schema = T.StructType([T.StructField(name, kinds[name]) for name in ("conv_id", "turn", "role", "text")])
    schema = schema.add("edit", "string").add("cost", "long").add("found_role", "string").add("fault", "string")
    arrow = _arrow(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row | {"conv_id": key} for key, members in _conversations(batches) for row in repaired(members))
        yield from _batches(rows, arrow)

    return judged.mapInArrow(repair, schema)


def _summary(rows: Iterator[dict]) -> dict:
    """Faults, cost, audit and digest of one repaired conversation."""
    total = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, started = [], hashlib.sha256(), False
    role = first = latest = None
    numbers = 0
    for row in rows:
        audit.append(row["edit"][0])
        total["cost"] += row["cost"]
        if row["edit"] != DELETE:
            digest.update((("\n" if started else "") + row["role"] + ":" + row["text"]).encode())
            started = True
        if row["edit"] == INSERT:
            continue
        if row["fault"]:
            total[row["fault"]] += 1
        if role is not None:
            total["illegal"] += role[:1] + row["found_role"][:1] not in ("su", "ua", "au")
        role = row["found_role"]
        if row["turn"] is not None and row["turn"] != latest:
            latest, numbers = row["turn"], numbers + 1
            first = latest if first is None else first
    if numbers:
        total["gaps"] = latest - first + 1 - numbers
    return total | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, and the cost, audit and digest of its repair.

    `gaps` counts the turn numbers missing between the smallest and the largest, `illegal` the neighbours whose roles
    may not follow each other. The digest is the SHA-256 of the repaired turns as `role:text` lines.
    """
    rows = repair_conversations(turns)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([rows.schema["conv_id"], *[T.StructField(name, T.LongType()) for name in counts]])
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = _arrow(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(({"conv_id": key} | _summary(members) for key, members in _conversations(batches)), arrow)

    return rows.mapInArrow(report, schema)
