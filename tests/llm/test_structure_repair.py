import itertools
import random
import re

from shopfloor.llm import structure_repair
from shopfloor.llm.structure_repair import Edits, audit_conversations, cheapest_edits, repaired_turns

FORM = re.compile(r"(s?(ua)+)?\Z")


def brute_force(turns):
    """The cheapest edits of a short chat, by trying all of up to three inserts."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        cost = sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (e != "D" and fault == "truncated")
                   for e, (_, fault) in zip(edits, turns))
        if any(fault in ("blank", "duplicate") and e != "D" for e, (_, fault) in zip(edits, turns)):
            continue
        for n in range(4):
            if best and cost + 3 * n > best[0]:
                break
            for spots in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                letters, roles = "", [""]
                for i in range(len(turns) + 1):
                    letters += "I" * spots.count(i)
                    roles = [r + x for r in roles for x in map("".join, itertools.product("ua", repeat=spots.count(i)))]
                    if i < len(turns):
                        letters += edits[i]
                        given = {"K": turns[i][0] or "-", "R": "ua", "D": ("",)}[edits[i]]
                        roles = [r + x for r in roles for x in given]
                if any(FORM.match(r) for r in roles):
                    best = min(best or (99, ""), (cost + 3 * n, letters))
    return best


def test_cheapest_edits_equal_brute_force(monkeypatch):
    rng = random.Random(3)
    chats = [[(rng.choice("suauat "), rng.choice([None, None, None, "truncated", "blank", "duplicate"]))
              for _ in range(n)] for n in (0, 1, 2, 3, 4, 5) for _ in range(25)] + [[("", None), ("u", None)]]
    expected = [brute_force(chat) for chat in chats]
    assert [cheapest_edits(chat) for chat in chats] == expected
    monkeypatch.setattr(structure_repair, "HASH_MODULUS", 3)  # most hashes collide
    assert [cheapest_edits(chat) for chat in chats] == expected


def test_edits_compare_like_their_letters(monkeypatch):
    def linked(letters, shared={"": Edits()}):
        if letters not in shared:
            shared[letters] = Edits(linked(letters[:-1]), letters[-1])
        return shared[letters]

    rng = random.Random(4)
    words = ["".join(rng.choices("DKI", [1, 8, 1], k=rng.randrange(60))) for _ in range(150)]
    for a, b in itertools.product(words, words):
        assert (linked(a) < linked(b)) == (a < b)
    assert linked(words[0]).letters() == words[0]


# Made-up chat turns, some of them damaged: (conv_id, turn, role, text)
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Why?"),
         (2, None, "user", "No number."), (2, 1, "user", "cut"), (2, 1, "user", "cut"), (2, 4, "assistant", " \t"),
         (3, 0, None, None), (4, 0, "tool", "Ran."), (None, 0, "user", "Nobody."), (5, 0, "user", "End.\n\x0b"),
         (5, 1, "assistant", "é" * 100_000 + "?")]


def test_audit_and_repair(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'clash' AS audit", "'clash' AS content")
    audits = audit_conversations(turns)
    assert sorted(map(tuple, audits.collect())) == [
        (1, 2, 0, 0, 0, 0, 3, "KKKKI"), (2, 2, 1, 1, 1, 2, 14, "KRDD"), (3, 0, 1, 0, 0, 0, 4, "D"),
        (4, 0, 0, 0, 0, 0, 4, "D"), (5, 0, 0, 0, 0, 0, 0, "KK")]
    got = sorted(map(tuple, repaired_turns(turns, audits).collect()))
    assert got == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
                   (1, 3, "user", "Why?"), (1, 4, "assistant", ""), (2, 0, "user", "No number."),
                   (2, 1, "assistant", "cut"), (5, 0, "user", "End.\n\x0b"), (5, 1, "assistant", TURNS[-1][3])]


def test_long_chat_and_no_chat(spark):
    assert cheapest_edits([("u", None), ("a", None)] * 20_000)[0] == 0
    assert cheapest_edits([("u", None)] * 3_001) == (4_503, "KI" + "KR" * 1_500)
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_turns(empty, audit_conversations(empty)).count() == 0
