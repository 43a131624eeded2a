"""Repair and formatting of conversations that are made up for the test."""

import random
from functools import lru_cache

import pytest

from bookfin.llm import alignment
from bookfin.llm.alignment import AFTER, align, new_roles
from bookfin.llm.chat_format import formatted_turns, parsed, turns_read_back, written
from bookfin.llm.conversation_repair import conversation_audits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string"


def cheapest(turns):
    """Cost and edits by trying all of them."""

    @lru_cache(None)
    def best(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in (0, 3) else []

        def add(cost, edit, *then):
            c, edits = best(*then)
            options.append((cost + c, edit + edits))

        if i < len(turns):
            add(4, "D", i + 1, state, 0)
            for speaker in "a" if state == 2 else "su" if state == 0 else "u":
                if turns[i].lower() == speaker:
                    add(3 * turns[i].isupper(), "K", i + 1, AFTER[speaker], 0)
                elif speaker != "s" and turns[i] != "-":
                    add(3 * turns[i].isupper() + 3, "R", i + 1, AFTER[speaker], 0)
        if inserted < 3:
            add(3, "I", i, 3 if state == 2 else 2, inserted + 1)
        return min(options, default=(10**9, ""))

    return best(0, 0, 0)


@pytest.mark.parametrize("block", [12, 3, 1])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    alignment._block.cache_clear()
    r = random.Random(block)
    for n in [*(k % 12 for k in range(1500)), 150]:
        turns = "".join(r.choices("suaSUAoO-", [1, 6, 6, 1, 1, 1, 1, 1, 2], k=n))
        assert align(turns) == cheapest(turns)


def test_new_roles():
    assert new_roles("KIDR") == [None, "user", None, "assistant"]
    assert new_roles("KI") == [None, "assistant"] and new_roles("DD") == [None, None] and new_roles("") == []


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi"),
        (2, None, "user", None), (2, 7, "bot", "Yes."),
        (3, 1, "user", "a."), (3, 2, "assistant", "b! \n"),
        (None, 1, "user", "x."),
    ]
    turns = spark.createDataFrame([(*r, "p", "e") for r in rows], SCHEMA).repartition(3)
    audits = conversation_audits(turns)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    found = sorted(tuple(r) for r in repaired_turns(turns, audits).where("conv_id = 1").collect())
    assert found == [(1, 0, "K", 0, "system", "Be kind."), (1, 1, "K", 1, "user", "Hello."), (1, 3, "K", 4, "assistant", "Hi")]
    empty = turns.limit(0)
    assert conversation_audits(empty).count() == 0 and repaired_turns(empty, audits.limit(0)).count() == 0


def test_inserted_turns_have_an_empty_text(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a."), (1, 1, "assistant", "b."), (1, 2, "user", "c."), (1, 3, "assistant", "d."), (1, 4, "user", "e.")], "conv_id long, turn long, role string, text string")
    found = sorted(repaired_turns(turns, conversation_audits(turns)).collect(), key=lambda r: r.step)
    assert "".join(r.edit for r in found) == "KKKKKI" and tuple(found[-1])[3:] == (None, "assistant", "")


def test_any_text_can_be_read_back():
    r = random.Random(2)
    parts = ["\\", "### ", "#", "</turn>", "</turn>\n", "<", ": ", ":", "a", " ", "\n", "assistant", "é"]
    turns = [("".join(r.choices(parts, k=r.randint(0, 3))), "".join(r.choices(parts, k=r.randint(0, 8)))) for _ in range(20_000)]
    assert parsed("".join(written(*t)[0] for t in turns)) == turns
    assert parsed("### user: never closed") is None and parsed("### user: a ### b</turn>\n") is None


def test_formatted_turns(spark):
    rows = [(1, 1, "assistant", "</turn>\\"), (1, 0, "user", "### x"), (1, None, None, None), (2, 0, "assistant", "C:\\d"), (2, 0, "assistant", "C:\\d"), (None, 0, "user", "y" * 100_000)]
    turns = spark.createDataFrame([(*r, "p", "e") for r in rows], SCHEMA).repartition(3)
    formatted = formatted_turns(turns)
    texts = {}
    for r in sorted(formatted.collect(), key=lambda r: r.place):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.formatted
    assert texts[2] == "### assistant: C:\\d</turn>\n" * 2
    assert {k: parsed(t) for k, t in texts.items()} == {1: [("", ""), ("user", "### x"), ("assistant", "</turn>\\")], 2: [("assistant", "C:\\d")] * 2, None: [("user", "y" * 100_000)]}
    read = {(r.conv_id, r.place): r.learned for r in turns_read_back(formatted).collect()}
    assert read == {(1, 1): None, (1, 2): None, (1, 3): "</turn>\\", (2, 1): "C:\\d", (2, 2): "C:\\d", (None, 1): None}
    assert formatted_turns(turns.limit(0)).count() == 0
