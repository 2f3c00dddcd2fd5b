"""Chat training examples from every participant's point of view.

For each speaker of a conversation the dialogue is rendered once, with that speaker as the assistant and all
others as named users.  Loss spans mark what the assistant says, so a model learns each part in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _header(speaker: Column, assistant: Column, narrator: str) -> Column:
    return F.concat(F.lit(START), F.when(speaker == assistant, "assistant").when(speaker == narrator, narrator).otherwise(
        F.concat(F.lit("user name="), speaker)), F.lit("\n"))


def rotate_perspectives(turns: DataFrame, speaker: str = "role", narrator: str = "system", part_turns: int = 64) -> DataFrame:
    """conv_id, perspective, part, n_turns, text and loss_spans for every speaker of every conversation.

    ``turns`` has conv_id, turn, text and the column named by ``speaker``.  A conversation is rendered in
    parts, each with the turns numbered up to ``part_turns`` apart, so a long one is never held whole.  The
    turns of the part before come first, as context: they are in the text and in ``n_turns``, but have no loss.
    ``loss_spans`` are the character ranges (start, end) of the assistant's texts with their end marks.
    Turns of the ``narrator`` stay as they are and have no perspective of their own.  Texts are kept letter
    by letter, marks in them included.

    Repeated rows count once, and turns with one number follow each other by text.  Turns without a number
    form part -1, a NULL text is empty, a NULL speaker is called unknown, and white space in names becomes
    an underscore.  Rows without conv_id belong to no conversation and are left out.
    """
    name = F.coalesce(F.regexp_replace(F.col(speaker), r"\s", "_"), F.lit("unknown"))
    said = turns.filter("conv_id is not null").select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1).cast("long")).alias("part"), "turn",
        F.coalesce("text", F.lit("")).alias("text"), name.alias("name")).distinct()
    # Numbered turns also stand in the next part, if there is one.
    both = said.withColumn("own", F.explode(F.when(F.col("part") >= 0, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    parts = both.withColumn("part", F.col("part") + F.when(F.col("own"), 0).otherwise(1)).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "text", "name", "own"))).alias("turns")).filter(F.exists("turns", lambda t: t["own"]))
    speakers = said.filter(F.col("name") != narrator).select("conv_id", F.col("name").alias("perspective")).distinct()
    seen = parts.join(speakers, "conv_id")

    assistant = F.col("perspective")
    pieces = F.transform("turns", lambda t: F.concat(_header(t["name"], assistant, narrator), t["text"], F.lit(f"{END}\n")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(_header(t["name"], assistant, narrator))
        end = start + F.length(t["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(t["own"] & (t["name"] == assistant), F.concat(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    return seen.select("conv_id", "perspective", "part", F.size("turns").alias("n_turns"), F.array_join(pieces, "").alias("text"),
                       F.aggregate("turns", nothing, add, lambda done: done["spans"]).alias("loss_spans"))
