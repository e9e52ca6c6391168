"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in windows, once from the front and
once from the back, and gives every byte a probability for each language.  The
mean over all bytes of the whole text is the text's own.  It is trained in
numpy by backpropagation through time on a bounded sample of labelled texts,
and is small enough to travel with the tasks that apply it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import read_table

WINDOW_BYTES = 128
PAD = 255  # never occurs in UTF-8
UNITS = 8
UNDETERMINED = "und"

# Training takes about this many labelled texts of each language, and of each
# an excerpt of this many characters.
TEXTS_PER_LANGUAGE = 600
EXCERPT_CHARS = 400
STEPS = 200
BATCH_WINDOWS = 128


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in padded windows (a row each), and each text's first row."""
    data = [text.encode() for text in texts]
    rows = np.array([max(1, -(-len(d) // WINDOW_BYTES)) for d in data], dtype=np.int64)
    padded = b"".join([d.ljust(n * WINDOW_BYTES, bytes([PAD])) for d, n in zip(data, rows.tolist())])
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.cumsum(rows) - rows


class Direction:
    """A gated recurrent layer that reads windows in one direction.

    Arrays hold a column per window, so that every step works on long rows.
    """

    def __init__(self, rng: np.random.Generator, classes: int):
        def start(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(UNITS)).astype(np.float32)

        # What a byte adds to the update gate, reset gate and candidate; what
        # the state adds to the gates and to the candidate; the classes' weights.
        self.weights = [start(3 * UNITS, 256), start(2 * UNITS, UNITS), start(UNITS, UNITS),
                        start(classes, UNITS)]
        self.weights[0][:UNITS, PAD] = -30  # a closed update gate: padding leaves the state alone

    def states(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each step; ``steps`` holds a byte of every window per row."""
        byte, gates, candidate, _ = self.weights
        h = np.zeros((UNITS, steps.shape[1]), byte.dtype)
        out = np.empty((len(steps), *h.shape), byte.dtype)
        for t, symbols in enumerate(steps):
            x = np.take(byte, symbols, axis=1, mode="clip")
            zr = gates @ h
            zr += x[:2 * UNITS]
            zr *= 0.5  # the logistic function by way of tanh, which is faster
            np.tanh(zr, out=zr)
            zr *= 0.5
            zr += 0.5
            c = candidate @ (zr[UNITS:] * h)
            c += x[2 * UNITS:]
            np.tanh(c, out=c)
            if trace is not None:
                trace.append((h, zr, c))
            np.add(h, zr[:UNITS] * (c - h), out=out[t])
            h = out[t]
        return out

    def gradients(self, steps: np.ndarray, trace: list, states: np.ndarray,
                  errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, from the errors of every step's class scores."""
        _, gates, candidate, scores = self.weights
        d_gates, d_candidate = np.zeros_like(gates), np.zeros_like(candidate)
        d_x = np.empty((len(steps), 3 * UNITS, steps.shape[1]), gates.dtype)
        d_h = np.zeros_like(states[0])
        for t in range(len(steps) - 1, -1, -1):
            h, zr, c = trace[t]
            z, r = zr[:UNITS], zr[UNITS:]
            d_h = d_h + scores.T @ errors[t]
            d_c = d_h * z * (1 - c * c)
            d_rh = candidate.T @ d_c
            d_zr = np.concatenate((d_h * (c - h), d_rh * h)) * zr * (1 - zr)
            d_x[t, :2 * UNITS], d_x[t, 2 * UNITS:] = d_zr, d_c
            d_gates += d_zr @ h.T
            d_candidate += d_c @ (r * h).T
            d_h = d_h * (1 - z) + d_rh * r + gates.T @ d_zr
        d_byte = np.stack([np.bincount(steps.ravel(), d_x[:, unit].ravel(), 256)
                           for unit in range(3 * UNITS)])
        d_byte[:, PAD] = 0
        return [d_byte, d_gates, d_candidate, np.einsum("tcb,tub->cu", errors, states)]


@dataclass
class LanguageModel:
    """A trained network and the languages it tells apart."""
    languages: list[str]
    forward: Direction
    backward: Direction

    def scores(self, steps: np.ndarray, traces: tuple[list, list] | None = None):
        """Probabilities of each language for every byte (byte, language, window), and the states."""
        ahead = self.forward.states(steps, traces and traces[0])
        behind = self.backward.states(steps[::-1], traces and traces[1])
        odds = self.forward.weights[3] @ ahead
        odds += self.backward.weights[3] @ behind[::-1]
        np.exp(odds, out=odds)  # states lie within 1, so this can't overflow
        odds /= odds.sum(axis=1, keepdims=True)
        return odds, ahead, behind

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over the bytes of each text."""
        rows, first = windows(texts)
        sums = []
        for start in range(0, len(rows), 2048):
            steps = np.ascontiguousarray(rows[start:start + 2048].T)
            odds = self.scores(steps)[0]
            odds *= (steps != PAD)[:, None]
            sums.append(odds.sum(axis=0).T)
        pooled = np.add.reduceat(np.concatenate(sums), first, axis=0)
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def train(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """A network fitted to labelled texts by backpropagation through time."""
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    model = LanguageModel(languages, Direction(rng, len(languages)), Direction(rng, len(languages)))
    rows, first = windows(texts)
    of_row = np.repeat([languages.index(label) for label in labels], np.diff([*first, len(rows)]))
    weights = model.forward.weights + model.backward.weights
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(rows), BATCH_WINDOWS)
        steps, traces = np.ascontiguousarray(rows[pick].T), ([], [])
        errors, ahead, behind = model.scores(steps, traces)
        errors[:, of_row[pick], np.arange(len(pick))] -= 1
        errors *= (steps != PAD)[:, None] / np.float32(steps.size)
        slopes = (model.forward.gradients(steps, traces[0], ahead, errors)
                  + model.backward.gradients(steps[::-1], traces[1], behind, errors[::-1]))
        for w, slope, m, v in zip(weights, slopes, mean, spread):  # Adam
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            rate = 0.02 * min(1.0, 2 * (1 - step / STEPS)) / (1 - 0.9**step)
            w -= (rate * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_on(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """A network trained on a sample of the rows that have a text and a language; None without any.

    The sample holds excerpts of about ``TEXTS_PER_LANGUAGE`` texts of every
    language, taken from random places in random texts.
    """
    text, rows = F.col(text_col), docs.where(F.col(lang_col).isNotNull() & (F.col(text_col) != ""))
    counts = {r["lang"]: r["n"] for r in
              rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, TEXTS_PER_LANGUAGE / n)])
    begin = F.floor(F.rand(2) * F.greatest(F.lit(1), F.char_length(text) - EXCERPT_CHARS)) + 1
    sample = (rows.where(F.rand(1) < F.element_at(shares, F.col(lang_col)))
              .select(F.substring(text, begin.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"),
                      F.col(lang_col).alias("lang")).toPandas())
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """The predicted language of ``text`` and its probability, as a struct (lang_pred, score)."""
    def run(column: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(column), UNDETERMINED, dtype=object), np.zeros(len(column))
        known = np.flatnonzero(column.notna() & (model is not None))
        for at in np.array_split(known, len(known) // 1000 + 1) if len(known) else []:
            odds = model.predict(column.iloc[at].tolist())
            lang[at] = np.array(model.languages, dtype=object)[odds.argmax(axis=1)]
            score[at] = np.minimum(odds.max(axis=1), 1)
        return pd.DataFrame({"lang_pred": lang, "score": score})

    letters = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    # Declared non-deterministic so that the planner never runs it twice for one row.
    predict = F.pandas_udf(run, "lang_pred string, score double").asNondeterministic()
    return predict(F.when(letters, text))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row of ``docs``.

    ``score`` is the probability of the predicted language.  A text that is
    NULL or has no letter gets ``und`` with score 0, and so does every text
    without a model.  NULL and repeated ids are kept as they come; other
    columns are ignored.
    """
    return docs.select(F.col(id_col), language_of(F.col(text_col), model).alias("found")).select(
        id_col, "found.lang_pred", "found.score")


def drop_undetermined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``docs`` without the texts that are in no language, and with the predicted language as theirs.

    Where no row names a language there is none to learn: texts without a letter
    go, and the others stay as they are.  NULL and repeated ids don't matter.
    """
    model = train_on(docs, text_col, lang_col)
    if model is None:
        return docs.where(F.regexp_like(text_col, F.lit(r"\p{L}")))
    found = docs.select(F.struct(*docs.columns).alias("row"), language_of(F.col(text_col), model).alias("found"))
    return found.where(F.col("found.lang_pred") != UNDETERMINED).select(*[
        F.col("found.lang_pred" if name == lang_col else f"row.{name}").alias(name) for name in docs.columns])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, told by a checksum of their id, is held out from
    training.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_on(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
