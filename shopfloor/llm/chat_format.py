"""Chats with several speakers, rendered once from the perspective of each.

For every participant of a dialogue there is one rendering in which that
speaker is the assistant and all others are users who are named.  Only the
assistant's own words are to be learned, and spans say where they are.  System
turns stay system turns and have no perspective of their own.

A rendering comes in parts of a bounded number of turns, so a dialogue of any
length is never gathered in one row; one of usual length is a single part.
Dialogues can be had whole where none is too long for a row.

Marks that frame turns lose their effect inside names and words, so no speaker
can put words into the mouth of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import read_table

TURNS_PER_PART = 256
SYSTEM = "system"
UNKNOWN = "unknown"
MARK = r"<\|(?=im_(start|end)\|>)"


def render(turns: Column, perspective: Column) -> Column:
    """``turns`` (structs of turn, speaker, content) as (messages, text, trained).

    ``trained`` has the begin and end of every stretch of ``text`` that the
    assistant is to learn: its words and the mark that ends them.
    """
    def harmless(text: Column) -> Column:
        return F.regexp_replace(text, MARK, "< |")

    def message(turn: Column) -> Column:
        role = F.when(turn["speaker"] == SYSTEM, SYSTEM).when(
            turn["speaker"] == perspective, "assistant").otherwise("user")
        name = F.when(role == "user", turn["speaker"])
        label = F.regexp_replace(harmless(name), r"\s+", "_")
        head = F.concat(F.lit("<|im_start|>"), role, F.coalesce(F.concat(F.lit(" name="), label), F.lit("")), F.lit("\n"))
        return F.struct(role.alias("role"), name.alias("name"), turn["content"].alias("content"), head.alias("head"),
                        harmless(turn["content"]).alias("words"))

    def add(done: Column, m: Column) -> Column:
        begin = done["size"] + F.char_length(m["head"])
        end = begin + F.char_length(m["words"]) + F.lit(len("<|im_end|>"))
        return F.struct((end + 1).alias("size"), F.when(m["role"] == "assistant", F.concat(
            done["trained"], F.array(F.struct(begin.alias("begin"), end.alias("end"))))).otherwise(
            done["trained"]).alias("trained"))

    def finish(messages: Column) -> Column:
        none = F.array().cast("array<struct<begin:int,end:int>>")
        return F.struct(
            F.transform(messages, lambda m: F.struct(m["role"], m["name"], m["content"])).alias("messages"),
            F.array_join(F.transform(messages, lambda m: F.concat(
                m["head"], m["words"], F.lit("<|im_end|>\n"))), "").alias("text"),
            F.aggregate(messages, F.struct(F.lit(0).alias("size"), none.alias("trained")), add,
                        lambda done: done["trained"]).alias("trained"))

    return F.transform(F.array(F.transform(turns, message)), finish)[0]


def rotate_perspectives(chats: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text",
                        whole: bool = False) -> DataFrame:
    """One row per dialogue, participant and part: (id, perspective, part, messages, text, trained).

    Turns follow their number; turns with a NULL number come first, and equal
    numbers follow speaker and text.  A turn that is there twice is rendered
    once.  A NULL speaker is a user called ``unknown``, a NULL text is empty.
    Turns with a NULL dialogue id belong to no dialogue and are left out, and
    a dialogue of system turns alone has no perspective.  Other columns are
    ignored.  ``messages`` have the turns as they are; in ``text``, ``<|im_end|>``
    and ``<|im_start|>`` inside a turn begin with ``< |``.  With ``whole``, every
    dialogue is one part.
    """
    turns = chats.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(speaker_col, F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce(text_col, F.lit("")).alias("content")).where(F.col("id").isNotNull()).distinct()
    part = F.lit(0).cast("long") if whole else F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(0))
    parts = turns.groupBy("id", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "content"))).alias("turns"))
    speakers = turns.where(F.col("speaker") != SYSTEM).select("id", F.col("speaker").alias("perspective")).distinct()
    return (parts.join(speakers, "id")
            .select("id", "perspective", "part", render(F.col("turns"), F.col("perspective")).alias("rendered"))
            .select(F.col("id").alias(id_col), "perspective", "part", "rendered.*"))


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations"))
