import re

from pyspark.sql import functions as F

from shopfloor.llm.decontamination import WINDOW_WORDS, leaked_passages, remove_leaks, window_keys

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items):
    """(id, hit words, items) of the texts with a leak, by comparing every position with every window."""
    windows = []
    for item, text in items:
        own = words(text)
        n = min(len(own), WINDOW_WORDS)
        windows += [(item, own[i:i + n]) for i in range(len(own) - n + 1) if n]
    found = []
    for doc, text in docs:
        own, hit, ids = words(text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(item)
        if hit:
            found.append((doc, sorted(hit), sorted(ids - {None})))
    return found


ITEM = "One two three four five six seven eight nine ten eleven twelve"  # made up, as all texts here
ITEMS = [(1, ITEM), (2, "two three four five six seven eight nine ten eleven"), (3, "Short item"), (4, None),
         (5, "..."), (6, "é É"), (1, ITEM), (None, "without an id"), (7, "x " * 12)]
DOCS = [(0, f"Before. {ITEM.upper()}, after"), (1, "one two three four five six seven eight nine"), (2, None), (3, ""),
        (4, "a SHORT-item, short: item short"), (5, "É é é É"), (6, ITEM + "! " + ITEM), (6, "other text"),
        (7, "x " * 40 + "y"), (None, f"{ITEM} {'more ' * 20}"), (8, "this is without\tan id"),
        (9, "word " * 50_000 + ITEM), (9, "word " * 50_000 + ITEM), (10, "İ one two three four five six seven eight nine ten!")]


def items_table(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "'clash' AS key", "'clash' AS words")


def test_hits_equal_brute_force(spark, docs):
    got = [(r.doc_id, [p for s in r.spans for p in range(s.begin, s.end)], list(r["items"]), r.n_hit)
           for r in leaked_passages(docs(DOCS), items_table(spark)).collect()]
    want = {repr(row): (*row, len(row[1])) for row in expected(DOCS, ITEMS)}  # equal rows have one result
    assert sorted(got, key=repr) == sorted(want.values(), key=repr)


def test_keys_differ_for_every_run(spark):
    keys = spark.range(1).select(window_keys(F.split(F.lit("a b a c a b b a"), " "), 3).alias("k")).first().k
    assert len(set(keys[:6])) == 6
    again = spark.range(1).select(window_keys(F.split(F.lit("c a b b"), " "), 3).alias("k")).first().k
    assert again[:2] == keys[3:5]


def test_blocks_give_the_same_result(spark, docs, monkeypatch):
    whole = leaked_passages(docs(DOCS), items_table(spark)).collect()
    monkeypatch.setattr("shopfloor.llm.decontamination.BLOCK_WINDOWS", 3)
    assert sorted(leaked_passages(docs(DOCS), items_table(spark)).collect(), key=repr) == sorted(whole, key=repr)


def test_passages_and_documents_are_removed(spark, docs):
    table = docs(DOCS)
    kept = remove_leaks(table, items_table(spark))
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([
        (1, DOCS[1][1]), (2, None), (3, ""), (6, "other text"), (None, " more" * 20 + " "),
        (9, ("word " * 50_000).strip()), (9, ("word " * 50_000).strip()), (5, "É é")], key=repr)


def test_empty_tables(spark, docs):
    assert leaked_passages(docs([]), items_table(spark)).count() == 0
    assert leaked_passages(docs(DOCS), items_table(spark, [])).count() == 0
    assert remove_leaks(docs(DOCS), items_table(spark, [])).count() == len(DOCS)
