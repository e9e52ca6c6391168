"""Link filtering by rules, and by gradient-boosted trees where no rule applies.

A rule names a host with all its subdomains and the beginning of a path, and
the longest rule that fits a link decides.  Links that a rule decides are
labelled examples for boosted trees over lexical features: lengths, depth,
digit ratio, entropy, parameter counts and what is known of the host's suffix.
The trees judge the links that no rule fits.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import read_table, written

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# The trees are fitted to about this many labelled links, drawn at random.
LABELLED_LINKS = 20_000
FEATURES = ("url_chars", "host_chars", "path_chars", "depth", "subdomains", "digit_ratio", "entropy",
            "parameters", "suffix_share", "suffix_blocked")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a link; both empty for NULL or without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, whole, i), F.lit("")) for i in (1, 2))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL if none does."""
    out = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda rule: len(rule[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def entropy(text: Column) -> Column:
    """Bits per character of ``text``; 0 for an empty one."""
    size = F.char_length(text)

    def share(char: Column) -> Column:
        return (size - F.char_length(F.replace(text, char, F.lit("")))) / size

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda bits, char: F.when(
        char == "", bits).otherwise(bits - share(char) * F.log2(share(char))))


def lexical_features(links: DataFrame) -> DataFrame:
    """``links`` (url, host, path) with the features that need nothing but the link."""
    url = F.coalesce("url", F.lit(""))
    return links.withColumns({
        "url_chars": F.char_length(url),
        "host_chars": F.char_length("host"),
        "path_chars": F.char_length("path"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda step: step != "")),
        "subdomains": F.size(F.split("host", r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "suffix": F.substring_index("host", ".", -1),
    })


def with_suffix_statistics(links: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``links`` with what the labelled sample says of their suffix; unseen suffixes are neutral."""
    return links.join(F.broadcast(suffixes), "suffix", "left").fillna(
        {"suffix_share": 0.0, "suffix_blocked": 0.5})


def train(labelled: DataFrame) -> tuple[Transformer, DataFrame] | None:
    """Boosted trees for links with a boolean ``blocked``, and their suffix statistics.

    Both come from a sample of about ``LABELLED_LINKS`` rows, so the statistics
    have no more rows than that.  None unless both verdicts occur.
    """
    total = labelled.count()
    if not total:
        return None
    sample = written(labelled.where(F.rand(3) < LABELLED_LINKS / total)
                     .withColumn("label", F.col("blocked").cast("double")), "labelled-links")
    seen = sample.agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).first()
    if seen["low"] == seen["high"]:
        return None
    suffixes = written(sample.groupBy("suffix").agg(
        (F.count(F.lit(1)) / seen["n"]).alias("suffix_share"),
        # One neutral example more keeps rare suffixes from being taken at their word.
        ((F.sum("label") + 0.5) / (F.count(F.lit(1)) + 1)).alias("suffix_blocked")), "suffixes")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        with_suffix_statistics(sample, suffixes))
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=3)
    return trees.fit(rows.select("features", "label")), suffixes


def judge_links(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of every row of ``pages``.

    The verdict is ``allow`` or ``block``: that of the longest fitting rule, or
    else that of the trees, whose probability of ``block`` is ``score``.  Where
    the rules label no links, or all alike, there is nothing to learn, the
    score is NULL and links without a rule are allowed.  A NULL link has an empty
    host and path.  NULL and repeated ids are kept as they come; other columns
    are ignored.
    """
    host, path = url_parts(F.col("url"))
    links = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
             .withColumns({"host": host, "path": path})
             .withColumn("fitting", matching_rule(F.col("host"), F.col("path"), rules)))
    links = lexical_features(links)
    model = train(links.where(F.col("fitting").isNotNull())
                  .withColumn("blocked", F.col("fitting.verdict") == "block"))
    if model is None:
        scored = links.withColumn("score", F.lit(None).cast("double"))
    else:
        trees, suffixes = model
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            with_suffix_statistics(links, suffixes))
        scored = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_col), "host", "path", F.col("fitting.rule").alias("rule"),
                         F.coalesce("fitting.verdict", learned).alias("verdict"), "score")


def page_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path and verdict of every page's link."""
    return judge_links(read_table(spark, source_dir, "pages"))
