import random
import re

from shopfloor.llm.quality_rules import document_quality, judge_quality
from shopfloor.llm.tables import read_table


def plain(text):
    """The measures, counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {r for r in runs if runs.count(r) > 1} if len(runs) < 3000 else set()
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    marked = {i + j for i, r in enumerate(runs) if r in again for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(marked),
            len(words) < 20 or 100 * len(marked) > 30 * len(words))


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_measures_match_plain_counts(docs):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a\x0bb\x0cc\rd", "x\n\nx\nx \n  \n", "é 日本語 #*$%&|<>    ",
             "a b c d e f g h", "a b c d e f g h i", "a " * 9, "a " * 500, "x" * 50_000 + " <y>",
             " ".join(map(str, range(2500)))]
    for _ in range(60):
        text = rng.choices("ab cd ef gh\n ij\t kl | # the".split(" "), k=rng.randint(5, 400))
        text += text[:rng.randint(0, 30)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(text))
    for r in judge_quality(docs(texts)).collect():
        assert tuple(r[n] for n in NAMES) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.kept == (not r.base_failed and not r.failed)


def test_only_built_in_functions(docs):
    plan = judge_quality(docs(["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
    assert judge_quality(docs([])).count() == 0


def test_labelled_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    judged = document_quality(spark, folder).where("NOT base_failed").join(
        read_table(spark, folder, "labels").where("quality IS NOT NULL"), "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    bad = [r.kept for r in judged if r.quality == 0]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.4


def test_other_languages_do_not_fail_for_their_stop_words(docs):
    texts = ["Вчера вечером мы долго гуляли вдоль реки и говорили о книгах, которые читали летом. Потом пошёл дождь, "
             "поэтому все вернулись домой раньше обычного.",
             "Wczoraj wieczorem długo spacerowaliśmy wzdłuż rzeki, rozmawiając o książkach, które czytaliśmy latem. "
             "Później zaczęło padać, więc wszyscy wrócili wcześniej niż zwykle.",
             "cheap tickets hotels flights London Paris Berlin booking offers discount summer winter travel deals online "
             "city breaks airport parking car hire insurance café"]
    got = {r.doc_id: r for r in judge_quality(docs(texts)).collect()}
    assert [got[i].kept for i in range(3)] == [True, True, False] and got[2].failed == ["stop_words"]
