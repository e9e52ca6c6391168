"""Splitting raw CSV lines into positional string fields with built-in functions.

Rules: one trailing carriage return is dropped; fields are separated by
commas outside double quotes; a field that starts with a quote runs to its
closing quote, a doubled quote inside stands for one quote, and the enclosing
quotes are removed; an unquoted ``\\N`` is NULL and an empty field is ''.
Missing trailing fields are NULL and extra fields are dropped.

The split is one regular expression evaluated by the JVM on each line, so it
runs inside the scan with no Python in the path.

Whole files (``read_pieces``) may also have line breaks inside quotes.  They are
still read in splits by many tasks: a split can't see whether it begins inside a
quoted field, but the number of quotes before it tells.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One field followed by its separator: a quoted field (possessive, so an
# unterminated quote runs to the end of the line) or an unquoted one.
_FIELD = r'("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+\z|[^,]*)(,|\z)'


def split_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings (NULL for an unquoted ``\\N``)."""
    tokens = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    seps = F.regexp_extract_all(line, F.lit(_FIELD), 2)
    # The pattern also matches the empty string after the last field; the real
    # fields end at the first one not followed by a comma.
    count = F.array_position(seps, F.lit(""))
    tokens = F.slice(tokens, 1, count.cast("int"))

    def unquote(tok: Column) -> Column:
        quoted = F.regexp_extract(tok, r'(?s)^"((?:[^"]|"")*+)("?)(.*)\z', 1)
        rest = F.regexp_extract(tok, r'(?s)^"((?:[^"]|"")*+)("?)(.*)\z', 3)
        return (F.when(tok.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest))
                .when(tok == F.lit("\\N"), F.lit(None).cast("string"))
                .otherwise(tok))

    return F.transform(tokens, unquote)


def stage_records(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Data records of ``(file, line_no, line)`` rows as positional string columns.

    Line 1 of each file (the header) and empty lines are skipped; the record
    keeps its file and line number.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = lines.where(F.col("line_no") != 1).withColumn("_text", text) \
        .where(F.col("_text") != "")
    fields = body.withColumn("_f", split_fields(F.col("_text")))
    return fields.select("file", "line_no", *[F.get(F.col("_f"), i).alias(c)
                                              for i, c in enumerate(columns)])


def quotes(text: Column) -> Column:
    """How many double quotes a text has."""
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, or of all files in a folder, as text: (file, block, value, starts, ends).

    A record that reaches over the end of a split comes in pieces; ``starts`` and
    ``ends`` say which ends of it the piece has.  Every file starts with a header,
    which is skipped.  Quotes must come in pairs.  Nothing but one row per split
    is shuffled.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"), "value"))
    # One row per split of some 100 MB, so even 100 TB have few enough to broadcast.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.sum(quotes(F.col("value"))).alias("quotes")).select(
        "file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))

    def join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, parts, starts, is_open = None, [], True, False
        for batch in batches:
            done = []
            for file, block, line, inside in batch.itertuples(index=False, name=None):
                if (file, block) != split:
                    if parts:
                        done.append((*split, "\n".join(parts), starts, False))
                    split, parts, starts, is_open = (file, block), [], not inside, inside
                    header = block == 0
                parts.append(line)
                is_open ^= line.count('"') % 2 == 1
                if not is_open:
                    if not header:
                        done.append((file, block, "\n".join(parts), starts, True))
                    parts, starts, header = [], True, False
            yield pd.DataFrame(done, columns=["file", "block", "value", "starts", "ends"])
        if parts:
            yield pd.DataFrame([(*split, "\n".join(parts), starts, False)],
                               columns=["file", "block", "value", "starts", "ends"])

    return lines.join(F.broadcast(splits), ["file", "block"]).select("file", "block", "value", "inside").mapInPandas(
        join_lines, "file string, block long, value string, starts boolean, ends boolean")


def whole_records(pieces: DataFrame, columns: list[str]) -> DataFrame:
    """The records of ``read_pieces`` as positional string columns, without empty lines.

    Only the pieces of cut records are shuffled, at most two for each split.
    ``pieces`` is read twice and should be a written table.
    """
    order = Window.partitionBy("file").orderBy("block", "starts")
    parts = F.transform(F.sort_array(F.collect_list(F.struct("block", "starts", "value"))), lambda p: p["value"])
    whole = F.col("starts") & F.col("ends")
    cut = (pieces.where(~whole).withColumn("record", F.sum(F.col("starts").cast("int")).over(order))
           .groupBy("file", "record").agg(F.array_join(parts, "\n").alias("value")))
    text = F.regexp_replace("value", r"\r\z", "")
    return (pieces.where(whole).select("value").unionByName(cut.select("value"))
            .select(text.alias("value")).where(F.col("value") != "")
            .select(split_fields(F.col("value")).alias("fields"))
            .select(*[F.get("fields", i).alias(name) for i, name in enumerate(columns)]))
