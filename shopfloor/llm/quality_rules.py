"""Quality rules for documents: a threshold table compiled into one projection.

Every measure of a text is a Spark expression, and every rule bounds one ratio
of measures from below or above.  The whole table becomes a single projection
of built-in functions over the text, with no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.exact_dedup import WHITE_SPACE
from shopfloor.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent short words of English, German, French, Spanish, Italian, Portuguese,
# Dutch and Indonesian.  They count as written here or with a capital first
# letter; text in capitals has none.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "der die und den von zu das mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les en un du une que pour est par qui dans avec sur pas au "
    "el y los se del las por con no su para es al lo "
    "il di che non sono della un per una con si o do da em um os as que "
    "het een van op dat niet te zijn yang dan di ini itu dengan untuk dari dalam tidak"
).split()
# Letters of those languages.  Texts with more than a few others are in another
# language, whose frequent words are not known.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿŒœẞ"
MAX_OTHER_LETTERS_PERCENT = 1


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure / per`` is below ``low`` or above ``high``."""
    name: str
    measure: str
    per: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_known_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    Rule("cut_lines", "n_cut_lines", "n_lines", high=0.3),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in runs of ``window`` words that the text has at least twice.

    Runs are compared by 64-bit hashes of their words.
    """
    def covered(runs: Column) -> Column:
        order = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def starts(runs: Column) -> Column:
            def same(run: Column, at: Column) -> Column:
                return (run["run"].eqNullSafe(F.get(runs, at - 1)["run"])
                        | run["run"].eqNullSafe(F.get(runs, at + 1)["run"]))

            return F.sort_array(F.transform(F.filter(runs, same), lambda run: run["at"]))

        return F.aggregate(
            bound(order, starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, at: F.struct((seen["n"] + at + window - F.greatest(at, seen["end"])).alias("n"),
                                      (at + window).alias("end")), lambda seen: seen["n"])

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))

    def joined(hashes: Column, step: int) -> Column:
        return bound(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h) - step),
            lambda run, later: F.xxhash64(run, later)))

    hashes, length = F.transform(words, lambda word: F.xxhash64(word)), 1
    while length < window:  # hashes of short runs make those of longer ones
        step = min(length, window - length)
        hashes, length = joined(hashes, step), length + step
    return F.when(F.size(words) <= window, 0).otherwise(bound(hashes, count))


def measures(text: Column) -> Column:
    """Every measure of ``text`` (NULL: empty) as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    white = f"[{WHITE_SPACE}]+"
    words = F.array_remove(F.split(text, white), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    stop_words = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]

    def count(words: Column) -> Column:
        return bound(lines, lambda lines: F.struct(*[value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            # All words, or none where the text is in a language without stop words here.
            "n_known_words": F.when(
                100 * F.regexp_count(text, F.lit(rf"[\p{{L}}&&[^{LETTERS}]]"))
                <= MAX_OTHER_LETTERS_PERCENT * F.char_length(text), F.size(words)).otherwise(0),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_cut_lines": F.size(F.filter(lines, lambda line: line.endswith("..."))),
        }.items()]))

    return bound(words, count)


def failed_rules(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a struct of measures breaks; nothing is broken per zero."""
    def breaks(rule: Rule) -> Column:
        ratio = F.try_divide(measured[rule.measure], measured[rule.per])
        tests = [ratio < rule.low] if rule.low is not None else []
        tests += [ratio > rule.high] if rule.high is not None else []
        return F.when(tests[0] if len(tests) == 1 else tests[0] | tests[1], rule.name)

    return F.array_compact(F.array(*[breaks(rule) for rule in rules]))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id, measures, ``base_failed``, ``failed`` and ``kept``.

    A text fails the base when it has under 20 words or when over 30 percent
    of its words lie in repeated runs of eight; ``failed`` names the broken
    rules of the table.  A NULL text has no words.  NULL and repeated ids are
    kept as they come; other columns are ignored.
    """
    m = F.col("measured")
    base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return (docs.select(F.col(id_col).alias("id"), measures(F.col(text_col)).alias("measured"))
            .select("id", "measured", base.alias("base_failed"), failed_rules(m, rules).alias("failed"))
            .select(F.col("id").alias(id_col), "measured.*", "base_failed", "failed",
                    (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(read_table(spark, source_dir, "documents"))
