"""Cheapest repair of the turn structure of conversations.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns have faults, and each turn is kept, given another role or deleted; empty turns
can be inserted anywhere. The cheapest edits are found by iterative-deepening A*: a depth-first search
that tries edits in the order of their initials, under a cost bound that grows until a path is
accepted. States that failed with some budget are remembered, so they are not searched again with no
more. The first accepted path is the cheapest one whose initials come first in ASCII order.

Long conversations are searched in blocks, from the last to the first: what the rest of a conversation
costs from each state is known when a block is searched, so the parts add up to the cheapest whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from observa.session import ensure_checkpoint_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Faults of a turn; only the first that applies counts.
SOUND, BLANK, DUPLICATE, CUT_OFF = "", "blank", "duplicate", "truncated"
#: States of the role pattern, and the role that each accepts next: nothing yet, after system, after user, after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_ACCEPTED = {EMPTY: 0, ASSISTANT: 0}
_BLOCK_TURNS = 32
_SPACES = " \t\n\x0b\x0c\r"

Turn = tuple[str, str]


def _choices(turn: Turn, state: int) -> Iterator[tuple[str, str, int, int]]:
    """Edits of a turn in ASCII order: initial, role initial it leaves, cost, next state."""
    role, fault = turn
    yield "D", "-", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED if fault == CUT_OFF else 0
    if role in _NEXT[state]:
        yield "K", role, KEEP + extra, _NEXT[state][role]
    for new in "ua":
        if new in _NEXT[state]:
            yield "R", new, REROLE + extra, _NEXT[state][new]


def _least(turn: Turn) -> int:
    """What a turn costs at least, whatever surrounds it."""
    return DELETE if turn[1] else KEEP if turn[0] in ("s", "u", "a") else REROLE


def search_block(turns: list[Turn], start: int, rest: dict[int, int], last: bool) -> tuple[int, list[str], list[str], int]:
    """The cheapest edits from state ``start``, when leaving in state ``s`` costs ``rest[s]`` more.

    Returns the cost, per turn the edits' initials and the role initials they leave, and the state that
    is left in. Insertions stand before a turn; only in the ``last`` block also behind the last one.
    """
    ahead = [min(rest.values())]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + _least(turn))
    ahead.reverse()
    path: list[tuple[int, str, str]] = []
    failed: dict[tuple[int, int], int] = {}

    def walk(at: int, state: int, budget: int) -> int | None:
        """The state in which the first path within ``budget`` leaves; its edits are put on ``path``."""
        if ahead[at] > budget or failed.get((at, state), -1) >= budget:
            return None
        if at == len(turns) and rest.get(state, budget + 1) <= budget:
            return state
        edits = list(_choices(turns[at], state)) if at < len(turns) else []
        if at < len(turns) or last:
            # "I" comes after "D", which is always the first choice.
            edits[1:1] = [("I", role, INSERT, to) for role, to in _NEXT[state].items() if role != "s"]
        for initial, role, cost, to in edits:
            path.append((at, initial, role))
            left = walk(at + (initial != "I"), to, budget - cost)
            if left is not None:
                return left
            path.pop()
        failed[at, state] = budget
        return None

    for bound in count(ahead[0]):
        end = walk(0, start, bound)
        if end is not None:
            break
    edits, roles = [""] * len(turns), [""] * len(turns)
    for at, initial, role in path:
        edits[min(at, len(turns) - 1)] += initial
        roles[min(at, len(turns) - 1)] += role
    return bound, edits, roles, end


def repair_turns(turns: list[Turn]) -> tuple[int, list[str], list[str]]:
    """Cost of the cheapest repair, and per turn the edits' initials and the role initials they leave."""
    starts = range(0, len(turns), _BLOCK_TURNS)
    rest, plans = _ACCEPTED, []
    for start in reversed(starts):
        block = turns[start : start + _BLOCK_TURNS]
        entered = [EMPTY] if start == 0 else range(4)
        plans.append({state: search_block(block, state, rest, start == starts[-1]) for state in entered})
        rest = {state: plan[0] for state, plan in plans[-1].items()}
    state, edits, roles = EMPTY, [], []
    for plan in reversed(plans):
        _, block_edits, block_roles, state = plan[state]
        edits += block_edits
        roles += block_roles
    return rest[EMPTY], edits, roles


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (``conv_id, turn, role, text``) with their faults and cheapest repair.

    Adds ``position`` (from 1, by turn; turns without a number come first, equal numbers are ordered by
    role and text), ``fault``, ``edits`` (initials of keep, rerole, delete and insert: insertions stand
    before or behind the turn's own edit) and ``roles`` (the role initial that each edit leaves, ``-``
    for none). A turn is blank without a character other than white space, a duplicate if an earlier
    turn has its role and text, and truncated if its last such character is not ``.``, ``!`` or ``?``.
    Null roles and texts are empty; null ids form one conversation; other columns are left out. A task
    holds a few bytes per turn of a conversation, never its texts.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    shown = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(shown == "", BLANK).when(F.row_number().over(copies) > 1, DUPLICATE).when(~shown.substr(-1, 1).isin(".", "!", "?"), CUT_OFF)
    numbered = (
        turns.repartition("conv_id").withColumn("fault", F.coalesce(fault, F.lit(SOUND)))
        .withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))).checkpoint()
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            same: dict[Turn, Turn] = {}
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                codes = [same.setdefault((role, fault), (role, fault)) for _, _, role, fault in rows]
                _, edits, roles = repair_turns(codes)
                yield from ((conv_id, position, *both) for position, both in enumerate(zip(edits, roles), 1))

        schema = pa.schema([("conv_id", ids), ("position", pa.int32()), ("edits", pa.string()), ("roles", pa.string())])
        yield from _record_batches(repaired(), schema)

    conv_type = numbered.schema["conv_id"].dataType
    ids = to_arrow_type(conv_type)
    ordered = numbered.select("conv_id", "position", F.substring("role", 1, 1).alias("role"), "fault").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    found = ordered.mapInArrow(search, f"conv_id {conv_type.simpleString()}, position int, edits string, roles string")
    same_turn = numbered["conv_id"].eqNullSafe(found["conv_id"]) & (numbered["position"] == found["position"])
    return numbered.join(found, same_turn).select(numbered["*"], "edits", "roles")


def repaired_lines(role: str, text: str, edits: str, roles: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that stand in place of one turn after its edits."""
    names = {"u": "user", "a": "assistant"}
    for edit, left in zip(edits, roles):
        if edit != "D":
            yield role if edit == "K" else names[left], "" if edit == "I" else text


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what mended it, from ``repair_conversations``.

    ``conv_id``; ``gaps``: numbers missing between the first and last turn; ``blank, duplicate,
    truncated``: turns by fault; ``illegal``: neighbouring turns whose roles may not follow each other;
    ``cost`` and ``audit``: the repair's cost and the initials of its edits; ``repaired_sha256``: digest of
    the repaired turns' ``role:text`` lines. Texts stream through, so a conversation of any length fits.
    """
    costs = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                digest, audit, faults = hashlib.sha256(), [], dict.fromkeys((SOUND, BLANK, DUPLICATE, CUT_OFF), 0)
                first = last = before = None
                numbers = illegal = cost = lines = 0
                for _, turn, role, text, fault, edits, roles in rows:
                    if turn is not None:
                        first = turn if first is None else first
                        numbers += turn != last
                        last = turn
                    illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                    faults[fault] += 1
                    audit.append(edits)
                    cost += sum(map(costs.get, edits)) + (TRUNCATED if fault == CUT_OFF and "D" not in edits else 0)
                    for line in repaired_lines(role, text, edits, roles):
                        digest.update(("\n" * (lines > 0) + ":".join(line)).encode("utf-8", "surrogatepass"))
                        lines += 1
                gaps = 0 if first is None else last - first + 1 - numbers
                yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], illegal, cost, "".join(audit), digest.hexdigest()

        schema = pa.schema([("conv_id", ids), *((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from _record_batches(conversations(), schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    conv_type = repaired.schema["conv_id"].dataType
    ids = to_arrow_type(conv_type)
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    columns = ", ".join(f"{name} long" for name in counts)
    return ordered.select("conv_id", "turn", "role", "text", "fault", "edits", "roles").mapInArrow(
        report, f"conv_id {conv_type.simpleString()}, {columns}, audit string, repaired_sha256 string"
    )
