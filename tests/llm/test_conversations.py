"""Repair of chat transcripts, against an exhaustive search and on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import conversations

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest_by_exhaustion(codes: bytes) -> tuple[int, str]:
    """Grow all ways in the order of (cost, letters) until one ends soundly."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(ways)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(codes) and last in ("", "a"):
            return cost, letters
        for role in "ua":
            if (last, role) in FOLLOWS:
                heapq.heappush(ways, (cost + 5, letters + "I", at, role))
        if at < len(codes):
            fault, own = divmod(codes[at], 4)
            heapq.heappush(ways, (cost + 2, letters + "D", at + 1, last))
            for role, letter, price in [("sua "[own], "K", 0), ("u", "R", 1), ("a", "R", 1)]:
                if fault < 2 and (last, role) in FOLLOWS:
                    heapq.heappush(ways, (cost + price + 5 * fault, letters + letter, at + 1, role))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 9, 14]), max_size=14), st.sampled_from([1, 3, 4096]))
def test_search_finds_the_cheapest_and_least_edits(codes, block):
    before, conversations._BLOCK = conversations._BLOCK, block
    try:
        assert conversations.cheapest_edits(bytes(codes)) == cheapest_by_exhaustion(bytes(codes))
    finally:
        conversations._BLOCK = before


# made-up chats: (conv_id, turn, role, text)
CHATS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello."),
    (1, 2, "assistant", "Hi!"),
    # the assistant's first answer is missing; the last one has the wrong role
    (2, 0, "user", "One?"),
    (2, 2, "user", "Two?"),
    (2, 3, "user", "Two. "),
    # a repeated, an empty and a cut-off turn
    (3, 1, "user", "Go on."),
    (3, 1, "user", "Go on."),
    (3, 2, "assistant", "\t "),
    (3, 3, "assistant", "Well, I"),
    (4, None, None, None),
    (None, 5, "user", "Who?"),
    (None, 6, "tool", "Me."),
]


def test_faults_edits_and_texts(spark):
    rows = spark.createDataFrame([(*c, i) for i, c in enumerate(CHATS)], "conv_id long, turn long, role string, text string, place int")
    plans, repaired = conversations.repair_conversations(rows)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 0, 0, 2, 3, "DKR"),
        3: (0, 1, 1, 1, 2, 8, "DDDD"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    turns = [tuple(r) for r in repaired.collect()]
    assert sorted(t for t in turns if t[0] == 2) == [(2, 0, "user", "Two?"), (2, 1, "assistant", "Two. ")]
    assert sorted(t for t in turns if t[0] is None) == [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    assert {t[0] for t in turns} == {1, 2, None}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.transcript_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:Two?\nassistant:Two. ").hexdigest()
    assert set(digests) == {1, 2, None}


def test_a_missing_turn_is_inserted_where_deleting_costs_more(spark):
    chat = [(7, i, role, f"Turn {i}.") for i, role in enumerate(["system", "assistant", "user", "assistant"] * 3)]
    plans, repaired = conversations.repair_conversations(spark.createDataFrame(chat, "conv_id int, turn int, role string, text string"))
    plan = plans.first()
    codes = bytes("sua".index(role[0]) for _, _, role, _ in chat)
    assert (plan.cost, plan.audit) == cheapest_by_exhaustion(codes)
    roles = [r.role[0] for r in repaired.collect()]
    assert "".join(roles).removeprefix("s") in {"ua" * n for n in range(8)}


def test_no_conversations(spark):
    plans, repaired = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.count() == repaired.count() == conversations.transcript_digests(repaired).count() == 0
