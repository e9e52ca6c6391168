"""Benchmark decontamination: training texts without the passages that test items have too.

Test items become windows of ten normalised words.  Their distinct windows are a
broadcast hash table, which the windows of every text look up where the text
lies; a hit counts only if the words themselves are equal.  Only hits are
shuffled.  A benchmark with more windows than a broadcast may hold is looked up
in blocks, each of a bounded size.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.quality_rules import bound
from shopfloor.llm.tables import read_table, written

WINDOW_WORDS = 10

# Windows in one broadcast table; each takes about 300 bytes.
BLOCK_WINDOWS = 500_000

# Words are runs of ASCII letters and digits and of everything outside ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def normalised_words(text: Column) -> Column:
    """The words of ``text`` (NULL: none) with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"{SEPARATOR}+"), "")


def window_keys(words: Column, length: int) -> Column:
    """A hash of ``length`` words from each position on; hashes of short runs make those of longer ones.

    The last ones reach past the end, and are told apart when words are compared.
    """
    def joined(keys: Column, step: int) -> Column:
        return bound(keys, lambda keys: F.transform(
            keys, lambda key, at: F.xxhash64(key, F.get(keys, at + step))))

    keys, size = F.transform(words, lambda word: F.xxhash64(word)), 1
    while size < length:
        step = min(size, length - size)
        keys, size = joined(keys, step), size + step
    return keys


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of the items, with the ids of the items that have them.

    An item of fewer words is one window; one without words has none.
    """
    def windows(words: Column) -> Column:
        last = F.greatest(F.size(words) - WINDOW_WORDS, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(
            F.sequence(F.lit(0), last), lambda at: F.slice(words, at + 1, WINDOW_WORDS)))

    return (items.select(F.col(id_col).alias("item"),
                         F.explode(bound(normalised_words(F.col(text_col)), windows)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select("window", F.size("window").alias("length"), "items"))


def leaked_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The texts of ``docs`` that share a window with an item.

    Rows are (id, digest, n_hit, spans, items): the SHA-256 of the text, how many
    of its words lie in shared windows, the stretches of such words as
    (begin, end) in word positions with ``end`` past the last, and the ids of the
    items, sorted.  Rows of ``docs`` that agree in id and text have one row here.
    An item without an id marks words but is not listed.  Empty tables give no
    rows; other columns are ignored.
    """
    table = written(item_windows(items, item_col, item_text_col), "item-windows")
    counts = {r.length: r["count"] for r in table.groupBy("length").count().collect()}  # ten lengths at most
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), text.alias("text"), normalised_words(text).alias("words"))

    def hits(length: int, block: int, blocks: int) -> DataFrame:
        part = table.where(F.col("length") == length).withColumn("key", window_keys(F.col("window"), length)[0])
        if blocks > 1:
            part = part.where(F.pmod("key", F.lit(blocks)) == block)
        equal = F.slice("words", F.col("at") + 1, F.col("length")) == F.col("window")
        # Keys get a step of their own: only then is the text not copied for every one of them.
        return (words.withColumn("keys", window_keys(F.col("words"), length))
                .select("id", "text", "words", F.posexplode_outer("keys").alias("at", "key"))
                .join(F.broadcast(part), "key").where(equal)
                .select("id", F.sha2("text", 256).alias("digest"), F.struct("at", "length").alias("hit"), "items"))

    blocks = {length: 1 + count // BLOCK_WINDOWS for length, count in counts.items()} or {WINDOW_WORDS: 1}
    found = [hits(length, block, n) for length, n in blocks.items() for block in range(n)]
    places = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["at"], hit["at"] + hit["length"] - 1)))
    return (reduce(DataFrame.unionByName, found)
            .groupBy("id", "digest").agg(F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
            .select(F.col("id").alias(id_col), "digest", F.sort_array(F.array_distinct(places)).alias("places"),
                    F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))
            .select(id_col, "digest", F.size("places").alias("n_hit"),
                    bound(F.col("places"), stretches).alias("spans"), "items"))


def stretches(places: Column) -> Column:
    """Ascending positions as (begin, end) of the runs without a gap."""
    begins = F.filter(places, lambda at, i: ~F.get(places, i - 1).eqNullSafe(at - 1))
    ends = F.filter(places, lambda at, i: ~F.get(places, i + 1).eqNullSafe(at + 1))
    return F.zip_with(begins, ends, lambda begin, end: F.struct(begin.alias("begin"), (end + 1).alias("end")))


def with_leaks(docs: DataFrame, leaks: DataFrame, columns: list[str], id_col: str, text_col: str) -> DataFrame:
    """``columns`` of ``docs`` as the struct ``doc``, with ``n_words`` and what ``leaks`` says of each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("doc"),
                       F.col(id_col).alias("own_id"), F.sha2(text, 256).alias("own_digest"),
                       F.size(F.array_remove(F.split(text, f"{SEPARATOR}+"), "")).cast("long").alias("n_words"))
    same = F.col("own_id").eqNullSafe(F.col(id_col)) & (F.col("own_digest") == F.col("digest"))
    return rows.join(leaks, same, "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "spans", "items")


def remove_leaks(docs: DataFrame, items: DataFrame, max_share: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without leaked passages, and without the rows that consist of them by over ``max_share``.

    A passage goes with the separators in front of its words.  Rows without a
    leak stay as they are, NULL texts and repeated rows included.
    """
    leaks = leaked_passages(docs, items, id_col, text_col, item_col, item_text_col)
    text = F.col("doc")[text_col]

    def cut(words: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.col("spans.end"))
        ends = F.concat(F.col("spans.begin"), F.array(F.size(words)))
        kept = F.zip_with(begins, ends, lambda begin, end: F.slice(words, begin + 1, end - begin))
        return F.concat(F.array_join(F.flatten(kept), ""), F.regexp_extract(text, f"{SEPARATOR}*$", 0))

    words = F.regexp_extract_all(text, F.lit(f"{SEPARATOR}*{LETTER}+"), F.lit(0))
    rows = with_leaks(docs, leaks, docs.columns, id_col, text_col).where(F.col("n_hit") <= F.col("n_words") * max_share)
    clean = F.when(F.col("n_hit") == 0, text).otherwise(bound(words, cut))
    return rows.select(*[(clean if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is in the benchmark, and a digest of the items concerned."""
    docs = read_table(spark, source_dir, "documents")
    leaks = leaked_passages(docs, read_table(spark, source_dir, "benchmark"))
    items = F.coalesce(F.array_sort(F.transform("items", lambda item: item.cast("string"))), F.array())
    return with_leaks(docs, leaks, ["doc_id"], "doc_id", "text").select(
        "doc.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
