"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
the reply is trained on.  Turns are marked with control strings; the same strings inside
roles and texts are escaped, so that the formatted text reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "<|im_start|>"
CLOSE = "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up ``<|`` in a text by a backslash; a text that has one already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Escape a role, which also has to stay on one line."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def prefix_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One example per reply: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_chars``, ``complete``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.
    Rows of a conversation lie by turn (null first), then role and text; repeated rows stay.
    Null roles and texts count as empty.  The loss mask covers ``loss_chars`` code points of
    ``text`` from offset ``loss_start``: the reply alone, escaped.  Turns after the last reply
    come as a final example without a loss; the ``complete`` example holds every turn.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def part(r: Column) -> Column:
        head = F.concat(F.lit(OPEN), _escape_role(r["role"]), F.lit("\n"))
        return F.struct((r["role"] == target_role).alias("target"), head.alias("head"), escape(r["text"]).alias("body"))

    chats = chats.select("conv_id", F.transform("rows", part).alias("parts"))
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda k: F.element_at("parts", k)["target"] | (k == F.size("parts")))
    examples = chats.select("conv_id", "parts", F.posexplode(ends).alias("example", "end")).withColumn("last", F.element_at("parts", F.col("end")))
    context = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("end") - 1), lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE + "\n"))), "")
    before = F.concat(context, F.col("last.head"))
    return examples.select(
        "conv_id",
        "example",
        F.concat(before, F.col("last.body"), F.lit(CLOSE + "\n")).alias("text"),
        F.length(before).alias("loss_start"),
        F.when(F.col("last.target"), F.length("last.body")).otherwise(0).alias("loss_chars"),
        (F.col("end") == F.size("parts")).alias("complete"),
    )


def read_turns(text: Column) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``."""
    marked = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        body = F.substring(part, F.instr(part, F.lit("\n")) + 1, F.length(part))
        return F.struct(_unescape_role(F.substring_index(part, "\n", 1)).alias("role"), unescape(body.substr(F.lit(1), F.length(body) - len(CLOSE) - 1)).alias("text"))

    return F.transform(marked, turn)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its examples.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` covers
    all text under the loss mask in order; ``formatted_chars`` is the length of all examples.
    """
    loss = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars")))
    turns = read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = examples.select(
        "conv_id",
        F.struct("example", loss.alias("loss")).alias("loss"),
        F.length("text").cast("long").alias("chars"),
        F.when(F.col("complete"), F.size(turns).cast("long")).alias("n_turns"),
        F.when(F.col("complete"), F.sha2(said, 256)).alias("turns_sha256"),
    )
    losses = F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["loss"]), "")
    found = each.groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), losses.alias("loss"), F.sum("chars").alias("formatted_chars"))
    return found.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
