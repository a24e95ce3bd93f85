"""Repair and formatting of conversations; all turns are made up for these tests."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest

from dimforge.llm.chat_format import format_conversations, locate_turns, marked_turns, read_conversations, read_turns
from dimforge.llm.turn_repair import Lattice, apply_edits, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_by_recursion(roles, faults):
    """Least (cost, audit) over all ways to edit, tried one by one."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at, last, inserted):
        ways = [(0, "")] if at == len(roles) and last in ("", "a") else []
        role = following[last]

        def add(edit, cost, rest):
            if rest is not None:
                ways.append((cost + rest[0], edit + rest[1]))

        if inserted < 3:
            add("I", 2, best(at, role, inserted + 1))
        if at < len(roles):
            add("D", 3, best(at + 1, last, 0))
            if faults[at] not in ("blank", "duplicate"):
                cut = int(faults[at] == "truncated")
                if roles[at] == role or (last == "" and roles[at] == "s"):
                    add("K", cut, best(at + 1, roles[at], 0))
                add("R", 2 + cut, best(at + 1, role, 0))
        return min(ways) if ways else None

    return best(0, "", 0)


def test_cheapest_edits_equal_all_ways_tried():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randrange(9)
        roles = [rng.choice("suuaat") for _ in range(n)]
        faults = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(Lattice(roles, faults)) == cheapest_by_recursion(tuple(roles), tuple(faults)), (roles, faults)


def test_edits_lead_to_a_sound_conversation():
    turns = [("system", "Be kind."), ("assistant", "Hello."), ("user", "Why?"), ("user", "And how?"), ("assistant", "So.")]
    cost, audit = cheapest_edits(Lattice([r[0] for r, _ in turns], [None] * len(turns)))
    repaired = apply_edits(turns, audit)
    assert (cost, audit) == (4, "KIKKIKK")
    assert [r for r, _ in repaired] == ["system", "user", "assistant", "user", "assistant", "user", "assistant"]


def test_long_conversation_is_repaired_as_a_whole():
    roles = (["u", "a"] * 3000)[1:]
    assert cheapest_edits(Lattice(roles, [None] * len(roles))) == (2, "I" + "K" * len(roles))


def test_faults_of_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 4, "assistant", "Yes"), (1, None, "system", "Start!"),
        (2, 7, None, None), (2, 9, "user", " \t\n"),
        (3, None, "user", "What?"), (3, None, "assistant", "That. \n"),
        (None, 1, "user", "No number."),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'extra' AS cost", "1 AS audit")
    found = {r.conv_id: r for r in repair_conversations(docs).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {i: tuple(r[c] for c in columns) for i, r in found.items()} == {
        1: (2, 0, 1, 1, 1, 4, "KKKD"),
        2: (1, 2, 0, 0, 1, 6, "DD"),
        # Without turn numbers, rows go by role.
        3: (0, 0, 0, 0, 0, 4, "IKKI"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert [tuple(t) for t in found[None].repaired] == [("user", "No number."), ("assistant", "")]
    assert repair_conversations(docs.limit(0)).collect() == []


ODD_TEXTS = ["", "plain", "\\### Assistant: </turn> ok", "</turn>\n### user: x", "####", "<\\/turn>", "\\", "#", "</turn", "ends with <", "é😀\n\n", "x", "y", "xy" * 40_000]


def test_marks_in_texts_do_not_open_or_close_turns():
    turns = [(role, text) for text in ODD_TEXTS for role in ("user", "assistant", "", "a: b", "#", "\\:")]
    written = marked_turns(turns)
    assert read_turns(written) == turns
    assert written.count("</turn>") == written.count("### ") == len(turns)
    with pytest.raises(ValueError):
        read_turns(written[:-1])


def test_spans_hold_each_text_once(spark):
    rows = [(i % 3, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(5, None, None, None), (5, 1, "assistant", None), (5, 1, "assistant", None)]
    written = format_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'extra' AS formatted"))
    for row in written.collect():
        assert row.rewritten_turn is None
        assert [s.start for s in row.spans[1:]] == [s.end for s in row.spans[:-1]]
        assert row.spans[-1].end == len(row.formatted)
    for row in read_conversations(written).collect():
        expected = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == expected
        assert row.learned == "".join(text for role, text in expected if role == "assistant")
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_templates_that_change_earlier_output_are_found():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]

    def only_last_answer(turns):
        """Keeps an answer only until the next question."""
        return "".join(f"{r}={t};" for i, (r, t) in enumerate(turns) if r == "user" or i == len(turns) - 1)

    assert locate_turns(only_last_answer, turns) == ("user=a;user=c;assistant=d;", 2, [])
    assert locate_turns(lambda t: "|".join(x for _, x in t) + "<end>", turns)[1] == 0

    def without_roles(turns):
        return "".join(text + "\n" for _, text in turns)

    assert locate_turns(without_roles, turns) == ("a\nb\nc\nd\n", None, [(0, 2, 0, 1), (2, 4, 2, 3), (4, 6, 4, 5), (6, 8, 6, 7)])
