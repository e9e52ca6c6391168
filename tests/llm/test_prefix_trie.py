import hashlib
from collections import defaultdict

import numpy as np

from shopfloor.llm import prefix_trie as module
from shopfloor.llm.digests import joined_digests
from shopfloor.llm.prefix_trie import PerfectHash, conversation_prefixes, ending_conversations, prefix_trie

# Made-up chats: (conv_id, turn, role, text)
TURNS = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (2, 0, "user", "hello"), (2, 1, "assistant", "hi"),
         (2, 2, "user", "bye"), (3, 0, "user", "hello"), (3, 1, "assistant", "HI"), (4, None, None, None),
         (4, 0, "user", "hello"), (5, 7, "user", "hello"), (5, 9, "assistant", "hi"), (None, 0, "user", "x"),
         (6, 0, "use", "rhello"), (7, 3, "user", "long " * 20_000), (7, 3, "assistant", "é"), (7, 3, "user", "b")]
TURNS += [(i, t, "user", f"{t if t < 40 else i}") for i in (20, 21, 22) for t in range(60)]
MORE = [(8,), (1,), (9,)]


def expected(turns, ids):
    chats = {i: [] for i in ids if i is not None}
    for i, turn, role, text in turns:
        if i is not None:
            chats.setdefault(i, []).append((turn is not None, turn, role or "", text or ""))
    chats = {i: [t[2:] for t in sorted(chat, key=lambda t: (t[:2] if t[0] else (False, 0), digest(t)))]
             for i, chat in chats.items()}
    members = defaultdict(list)
    for i, chat in sorted(chats.items()):
        for d in range(len(chat) + 1):
            members[tuple(chat[:d])].append(i)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children),
                     len(leaves), saved))
    ends = sorted(",".join(str(i) for i in own if len(chats[i]) == len(node)) for node, own in members.items())
    return sorted(rows, key=repr), [e for e in ends if e]


def digest(turn):
    return hashlib.sha256(f"{len(turn[2])}:{turn[2]}:{turn[3]}".encode()).digest()


def test_trie_equals_brute_force(spark, monkeypatch):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'clash' AS depth", "'clash' AS digest")
    known = spark.createDataFrame(MORE, "conv_id long").union(turns.select("conv_id"))
    prefixes = conversation_prefixes(turns, known)
    rows, ends = expected(TURNS, [i for i, in MORE])
    for size in (module.SHARD_TURNS, 20):
        monkeypatch.setattr(module, "SHARD_TURNS", size)
        got = prefix_trie(prefixes).drop("node_a", "node_b").collect()
        assert sorted(map(tuple, got), key=repr) == rows
    assert sorted(r.part for r in ending_conversations(prefixes).collect()) == ends
    digests = {r.sha256 for r in joined_digests(ending_conversations(prefixes), ",").collect()}
    assert digests == {hashlib.sha256(e.encode()).hexdigest() for e in ends}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(conversation_prefixes(turns)).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64), axis=0)
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert (table.slots(keys + np.uint64(1)) == -1).all()
    assert len(PerfectHash(keys[:0]).slots(keys[:0])) == 0
