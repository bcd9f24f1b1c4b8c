"""Repair of made-up conversations against a search of all edits, cheapest and first by name."""

import heapq
import random
from hashlib import sha256

import pytest

from brickyard.llm import conversation_repair as repair

MAY_FOLLOW = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest_by_search(symbols):
    """Symbols as the operator has them: role 0 to 3 (s, u, a, other), 4 more if cut short, 8 must go."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(symbols) and last in ("", "a"):
            return cost, edits
        due = [r for r in MAY_FOLLOW[last] if r != "s"]
        for role in due:
            heapq.heappush(heap, (cost + 2, edits + "I", at, role))
        if at == len(symbols):
            continue
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
        if symbols[at] < 8:
            cut, role = divmod(symbols[at], 4)
            for role in [r for r in MAY_FOLLOW[last] if r == "sua?"[role]]:
                heapq.heappush(heap, (cost + cut, edits + "K", at + 1, role))
            for role in due:
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", at + 1, role))


def test_edits_are_the_cheapest_and_first_by_name():
    rng = random.Random(2)
    for _ in range(4000):
        symbols = bytes(rng.randrange(9) for _ in range(rng.randint(0, 11)))
        assert repair.cheapest_edits(symbols) == cheapest_by_search(symbols), list(symbols)


def test_conversations(spark):
    # Made-up chats; columns named as the operator names its own.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 1, "user", "One."), (2, 2, "user", "Two."), (2, 2, "user", "Two."), (2, 5, "assistant", "no end"),
        (3, 0, "user", None), (3, None, None, "Who?"),
        (4, 0, "user", " \n"), (4, 0, "user", ""),
        (None, 7, "assistant", "Alone."),
    ]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], "id long, number int, role string, text string, edits string, digest string").repartition(5)
    args = ("id", "number", "role", "text")
    found = {r["id"]: r for r in repair.repaired_with_digests(table, *args).collect()}
    assert [found[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert found[1].sha256 == sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello.").hexdigest()
    assert [found[2][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")] == [2, 0, 1, 1, 2, 6, "KIKDK"]
    assert found[3].blank == 1 and found[3].gaps == 0 and found[3].edits == "DD"
    assert (found[4].blank, found[4].edits, found[4].sha256) == (2, "DD", sha256(b"").hexdigest())
    assert (found[None].cost, found[None].edits) == (2, "IK")
    assert repair.repaired_with_digests(table.limit(0), *args).count() == 0


@pytest.mark.parametrize("turns", [1, 5000])
def test_long_conversations_keep_their_order(spark, turns):
    rows = [(1, i, "ua"[i % 2] + "x", f"turn {i}.") for i in range(2 * turns)]
    table = spark.createDataFrame(rows, "c long, n long, r string, t string").repartition(7)
    row = repair.repaired_with_digests(table, "c", "n", "r", "t").first()
    assert (row.cost, row.edits) == (0, "K" * 2 * turns)
    assert row.sha256 == sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows).encode()).hexdigest()
