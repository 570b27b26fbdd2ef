"""Chat training data from conversations, once from every participant's perspective.

For each participant the whole dialogue is rendered with that speaker as the assistant and all
others as named users; only the assistant's words are learned.  The result has a row per message
and perspective.  A dialogue's training text is its messages in ``position`` order, so a
conversation of any length never has to fit into one row or one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

#: Instructions to all participants; nobody's perspective.
SYSTEM = "system"
#: Name of speakers that the data does not name.
UNKNOWN = "unknown"
START, END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: str) -> Column:
    """Text in which a marker is only text: ``<|`` before its name becomes ``< |``."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def perspectives(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` -> one row per message and perspective.

    ``perspective`` is the participant rendered as the assistant, ``rendered`` the message with its
    markers, and ``learn_from``/``learn_to`` the character range of ``rendered`` that counts for the
    loss (equal if none does).  Exactly repeated messages count once.  Speakers without a name are
    one participant called "unknown"; null texts are empty.  A conversation in which nobody has a name
    is rendered once, with a null ``perspective`` and nothing to learn, as its speakers can't be told
    apart.  Conversations of system messages only give no rows.  Markers inside texts and names, and
    line breaks inside names, are rewritten, so that no message can pass for another speaker's.
    """
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    turns = StagedTable(turns.distinct(), fresh_dir(messages.sparkSession, "chat")).df
    speakers = turns.where(F.col("speaker") != SYSTEM).select("conv_id", "speaker").distinct()
    named = speakers.groupBy("conv_id").agg(F.bool_or(F.col("speaker") != UNKNOWN).alias("named"))
    participants = speakers.join(named, "conv_id").select("conv_id", F.when(F.col("named"), F.col("speaker")).alias("perspective"))
    participants = StagedTable(participants, fresh_dir(messages.sparkSession, "chat")).df

    text, name = _plain("text"), F.regexp_replace(_plain("speaker"), r"[\r\n]+", " ")
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    header = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
    header = F.concat(F.lit(START), header, F.lit("\n"))
    return turns.join(participants, "conv_id").select(
        "conv_id",
        "perspective",
        F.struct("turn", "speaker", "text").alias("position"),
        "speaker",
        F.concat(header, text, F.lit(END)).alias("rendered"),
        F.length(header).alias("learn_from"),
        # the end marker is learned too, or a model would never stop
        (F.length(header) + F.when(own, F.length(text) + len(END)).otherwise(0)).alias("learn_to"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the whole ``conversations`` table from every participant's perspective."""
    rendered = perspectives(read_table(spark, data_dir, "conversations"))
    return rendered.withColumn("turn", F.col("position.turn")).drop("position")
