import numpy as np

from shopfloor.llm import language_id
from shopfloor.llm.tables import read_table


def test_gradients_match_differences(monkeypatch):
    monkeypatch.setattr(language_id, "WINDOW_BYTES", 7)
    rng = np.random.default_rng(0)
    model = language_id.LanguageModel(["a", "b"], language_id.Direction(rng, 2), language_id.Direction(rng, 2))
    for side in (model.forward, model.backward):
        side.weights = [w.astype(np.float64) for w in side.weights]
    steps = language_id.windows(["hello", "été ou hiver"])[0].T
    real = steps != language_id.PAD

    def loss():
        return -np.log(model.scores(steps)[0][:, 1][real]).sum()

    traces = ([], [])
    errors, ahead, behind = model.scores(steps, traces)
    errors[:, 1] -= 1
    errors *= real[:, None]
    slopes = (model.forward.gradients(steps, traces[0], ahead, errors)
              + model.backward.gradients(steps[::-1], traces[1], behind, errors[::-1]))
    for weight, slope in zip(model.forward.weights + model.backward.weights, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weight[at]
        weight[at] = before + 1e-4
        up = loss()
        weight[at] = before - 1e-4
        assert abs((up - loss()) / 2e-4 - slope[at]) < 1e-3 * abs(slope[at]) + 1e-5
        weight[at] = before


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language_id.document_languages(spark, folder).where("held_out").join(
        read_table(spark, folder, "documents").where("lang IS NOT NULL AND n_chars > 40"), "doc_id").collect()
    assert len(found) > 200
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.97


def test_odd_texts_and_tables(docs):
    texts = [None, "", "123 !?\n", "é", "the and " * 20_000, "une"]
    got = {r.doc_id: r for r in language_id.identify(docs(texts), language_id.train(
        ["the and of", "une et des"] * 20, ["en", "fr"] * 20)).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and got[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].lang_pred in ("en", "fr")
    assert language_id.train_on(docs(texts)) is None
    assert {r.lang_pred for r in language_id.identify(docs(texts), None).collect()} == {"und"}
    table = docs(texts).selectExpr("* EXCEPT (lang)", "'xx' AS lang").select(docs([]).columns)
    kept = language_id.drop_undetermined(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5}
