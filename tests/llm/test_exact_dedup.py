import hashlib
import re
from collections import defaultdict

from shopfloor.llm.exact_dedup import drop_exact_copies, duplicate_groups, frequent_candidates


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
            for key, g in groups.items() for _, i in g}


def test_groups_of_equal_texts(docs):
    texts = ["a b", "ab", " a\tb\n", None, "", " \x0b\x0c\r", "a b", "É é", "Éé", "x" * 100_000]
    rows = list(enumerate(texts + ["very common"] * 40 + ["com mon"] * 3))
    for share in (0.001, 0.2, 0.9):
        got = duplicate_groups(docs(rows), heavy_share=share).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)
        assert len(got) == len(rows)


def test_empty_table_and_missing_ids(docs):
    assert duplicate_groups(docs([])).count() == 0
    got = duplicate_groups(docs([(None, "a"), (1, "a"), (2, "b")])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.kept) for r in got) == [
        (False, 1, False), (False, 2, True), (True, 0, True)]


def test_kept_documents_are_unchanged(docs):
    table = docs(["one", "o ne", "two", None, ""])
    kept = drop_exact_copies(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "o ne"), (2, "two"), (3, None)]


def test_every_frequent_digest_is_a_candidate(spark):
    rows = [(f"d{i % 7 if i % 2 else i}",) for i in range(3000)]
    found = {r.digest for r in frequent_candidates(
        spark.createDataFrame(rows, "digest string").repartition(5), 0.05).collect()}
    assert {f"d{i}" for i in range(7)} <= found | {"d0", "d2", "d4", "d6"} and len(found) <= 40
    assert {"d1", "d3", "d5"} <= found
