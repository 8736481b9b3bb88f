"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from observa.llm import turn_repair
from observa.llm.turn_repair import repair_conversations, repair_report, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """Cheapest cost and its first string of initials, by expanding all edit strings in that order."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if len(roles) > len(turns) + 3:
            continue
        steps = [("I", 5, at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append(("D", 2, at + 1, ""))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                steps += [("K", extra, at + 1, role), *(("R", 1 + extra, at + 1, r) for r in "ua")]
        for initial, more, then, role in steps:
            heapq.heappush(queue, (cost + more, edits + initial, then, roles + role))


def made_up_turns(pick, size):
    return [(pick.choice("uuuaaast"), pick.choice(["", "", "", "", "blank", "duplicate", "truncated"])) for _ in range(size)]


def test_repair_equals_brute_force(monkeypatch):
    pick = random.Random(8)
    for block in (32, 2, 1):
        monkeypatch.setattr(turn_repair, "_BLOCK_TURNS", block)
        for _ in range(150):
            turns = made_up_turns(pick, pick.randrange(7))
            cost, edits, _ = repair_turns(turns)
            assert (cost, "".join(edits)) == brute_force(turns), turns


def test_long_conversations_need_time_in_proportion(monkeypatch):
    pick = random.Random(9)
    turns = made_up_turns(pick, 20_000)
    cost, edits, roles = repair_turns(turns)
    assert len(edits) == len(turns) and cost > 0
    monkeypatch.setattr(turn_repair, "_BLOCK_TURNS", 20)
    assert repair_turns(turns) == (cost, edits, roles)
    assert re.fullmatch(r"s?(ua)+", "".join(roles).replace("-", ""))


def test_report_of_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", " \t"), (2, 5, "assistant", "So"), (2, None, None, "Odd."),
        (3, None, "user", None), (4, 7, "user", "Ça va?"), (None, 1, "assistant", "Alone."), (None, 2, "user", "Why?"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("other"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(repair_conversations(table)).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello. \n"))
    # Odd, Why, Why again, blank, cut off: the first becomes the user's, the second the assistant's.
    assert found[2] == (3, 1, 1, 1, 3, 8, "RRDDD", digest("user:Odd.", "assistant:Why?"))
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", digest())
    assert found[4] == (0, 0, 0, 0, 0, 2, "D", digest())
    assert found[None] == (0, 0, 0, 0, 0, 2, "RR", digest("user:Alone.", "assistant:Why?"))
    assert repair_report(repair_conversations(table.limit(0))).count() == 0
