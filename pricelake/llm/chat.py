"""Chat transcripts as marked-up text that reads back exactly.

Every turn becomes ``<|im_start|>role``, a newline, its text and ``<|im_end|>``.
A turn is first written as it is and parsed again; only if the parser does not
return the same turn is it written with its control strings escaped. The whole
conversation is then parsed once more and must equal its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _escape(text: Column) -> Column:
    """One more backslash in every ``<|``, so that none is left as it was."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _segments(formatted: Column) -> Column:
    """What follows each start mark."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    role = lambda x: F.substring_index(x, "\n", 1)
    return F.transform(_segments(formatted), lambda x: F.struct(
        _unescape_role(role(x)).alias("role"),
        _unescape(F.substring_index(F.substr(x, F.length(role(x)) + 2), END, 1)).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return (conv_id, formatted, loss) from (conv_id, turn, role, text).

    ``loss`` has, for each turn, where the text to learn starts and ends in the
    turn's segment after its start mark, in characters; other turns than the
    assistant's have an empty range. Turns are ordered by turn, then role and
    text; repeated rows are turns of their own. Null roles and texts are empty.
    A conversation that does not read back exactly is an error.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = parse(_render(_escape_role(F.col("role")), F.col("text")))
    same = (F.size(plain) == 1) & (F.element_at(plain, 1)["text"] == F.col("text"))
    written = source.withColumn("written", F.when(same, F.col("text")).otherwise(_escape(F.col("text"))))
    begins = F.length(_escape_role(F.col("role"))) + 1
    ends = F.when(F.col("role") == "assistant", begins + F.length("written")).otherwise(begins)
    rows = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "role", "text", _render(_escape_role(F.col("role")), F.col("written")).alias("rendered"),
        F.struct(begins.alias("start"), ends.alias("end")).alias("range")))).alias("turns"))
    formatted = rows.select("conv_id", "turns", F.array_join("turns.rendered", "").alias("formatted"))
    wanted = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(parse(F.col("formatted")) == wanted, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source")))
    return formatted.select("conv_id", checked.alias("formatted"), F.col("turns.range").alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Return (conv_id, turns, loss_text) from what ``format_conversations`` wrote."""
    learned = F.zip_with(_segments(F.col("formatted")), "loss", lambda segment, loss: _unescape(
        F.substr(segment, loss["start"] + 1, loss["end"] - loss["start"])))
    return formatted.select("conv_id", parse(F.col("formatted")).alias("turns"),
                            F.array_join(learned, "").alias("loss_text"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
