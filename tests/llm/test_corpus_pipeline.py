import random

import corpus_pipeline
from shopfloor.llm import exact_dedup, language_id, simhash


def test_stages_take_effect(docs, spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        """Made-up prose in one language."""
        return " ".join("".join(rng.choices("thenaridosu", k=rng.randint(2, 8))) for _ in range(n))

    first, passage = prose(300), prose(70)
    texts = [first, "12 34", first.replace(" ", "\n"), first + " end", prose(90) + " " + passage,
             prose(90) + " " + passage, prose(40), None]
    table = docs(texts).select("doc_id", "text", "lang", "source", "n_chars").selectExpr(
        "* EXCEPT (lang)", "'en' AS lang").select("doc_id", "text", "lang", "source", "n_chars")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    kept = table
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
        kept = spark.createDataFrame(kept.collect(), table.schema)
        left.append({r.doc_id for r in kept.collect()})
    assert left == [{0, 2, 3, 4, 5, 6}, {0, 3, 4, 5, 6}, {0, 4, 5, 6}, {0, 4, 5, 6}]
    assert len({r.doc_id: r.text for r in kept.collect()}[5].split()) == 90
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 4, 5, 6} and all(len(r.ids) == 4 * r.length for r in packed)


def test_rows_with_missing_and_repeated_ids(docs, spark):
    """Rows are dropped one by one, never with another row of the same id."""
    prose = " ".join(f"word{i}" for i in range(3000))  # made up
    rows = [(1, prose), (1, "another text"), (2, prose), (None, prose), (None, prose), (3, "third"), (3, "third")]
    for stage, near in ((exact_dedup.drop_exact_copies, False), (simhash.drop_near_copies, True)):
        table = docs(rows + [(None, prose + " end")] * near).selectExpr("*", "'clash' AS row", "'clash' AS _id")
        kept = stage(table)
        assert kept.columns == table.columns
        assert sorted(r.text for r in kept.collect()) == ["another text", "third", prose]


def test_documents_without_language_labels_stay(docs):
    kept = language_id.drop_undetermined(docs(["some text", "12 34", None, ""]))
    assert [r.text for r in kept.collect()] == ["some text"]


def test_empty_table(docs, spark):
    table = docs([]).select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table, "").count() == 0
