"""Turn conversations of different layouts into one chat format, with a mask of what a model should learn.

Tables of conversations come as prompts with completions, as instructions with inputs and outputs, as lists of
messages, or with one row per turn.  The layout follows from a fingerprint of a table's nested field paths, and each
fingerprint has a mapping written as plain SQL expressions.

A formatted turn is ``<turn role>text</turn>`` and a line feed.  Where a text itself holds ``<turn`` or ``</turn``, perhaps with backslashes after
the ``<``, one more backslash is put there, and taken away when the text is read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

CLOSE = "</turn>\n"
LEARNED_ROLE = "assistant"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """All nested field paths of a type; ``[]`` stands for the elements of a list."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name.lower()}")]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, ArrayType) else [path.lstrip(".")]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _message(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


#: Field paths of a layout, and its turns as a list of role and text; null where a row is itself a turn.
LAYOUTS = (
    (["conv_id", "turn", "role", "text"], None),
    (["conv_id", "prompt", "completion"], f"array({_message("'user'", 'prompt')}, {_message("'assistant'", 'completion')})"),
    (["conv_id", "prompt", "response"], f"array({_message("'user'", 'prompt')}, {_message("'assistant'", 'response')})"),
    (
        ["conv_id", "instruction", "input", "output"],
        f"array({_message("'user'", "concat_ws('\n\n', instruction, nullif(input, ''))")}, {_message("'assistant'", 'output')})",
    ),
    (["conv_id", "messages[].role", "messages[].content"], f"transform(messages, m -> {_message('m.role', 'm.content')})"),
    (["conv_id", "conversations[].from", "conversations[].value"], (
        "transform(conversations, m -> "
        + _message("case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end", "m.value") + ")"
    )),
)
MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def canonical_turns(table: DataFrame) -> DataFrame:
    """One row per turn (conv_id, turn, role, text) from a table in any known layout.

    Fields that no layout names are ignored if the others are those of exactly one layout.  Raises ValueError for
    an unknown layout.
    """
    paths = field_paths(table.schema)
    key = fingerprint(paths)
    if key not in MAPPINGS:
        known = [own for own, _ in LAYOUTS if set(own) <= set(paths)]
        if len(known) != 1:
            raise ValueError(f"no single mapping for a table with the fields {sorted(paths)}")
        key = fingerprint(known[0])
    if MAPPINGS[key] is None:
        return table.select("conv_id", "turn", "role", "text")
    return table.select("conv_id", F.posexplode(F.expr(MAPPINGS[key])).alias("turn", "_m")).select("conv_id", F.col("turn").cast("long"), "_m.role", "_m.text")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted string per conversation, and the spans of it that a model should learn.

    Turns stand in order of turn, then role and text; a null turn number comes first.  A null role or text counts as
    empty.  Repeated rows are repeated turns.  Rows with a null conv_id are one conversation.  An empty table gives
    no rows, and columns other than conv_id, turn, role and text are ignored.

    Returns conv_id, formatted and learned: the start (from 0) and length in code points of each assistant text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    opening = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"))
    rows = turns.select("conv_id", "turn", role.alias("role"), escape(text).alias("text"), opening.alias("opening"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = F.length("opening") + F.length("text") + len(CLOSE)
    rows = rows.withColumn("place", F.row_number().over(order))
    rows = rows.withColumn("start", F.sum(whole.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("text") - len(CLOSE))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(F.col("start"), F.length("text").cast("long").alias("length")))
    turn = F.struct("place", F.concat("opening", "text", F.lit(CLOSE)).alias("piece"), span.alias("span"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as a list of role and text."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    role = lambda p: F.url_decode(F.substring_index(F.substring(p, 7, 2**31 - 1), ">", 1))
    return F.transform(pieces, lambda p: F.struct(role(p).alias("role"), unescape(F.regexp_replace(p, r"^<turn [^>]*>", "")).alias("text")))


def read_learned(formatted: Column, learned: Column) -> Column:
    """The texts under the mask, one after another."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(table: DataFrame) -> DataFrame:
    """Format conversations of any known layout and read them back: what they and their masks hold, as digests.

    Returns conv_id, n_turns, turns_sha256 (role and text, each with a line feed), loss_chars, loss_sha256 and formatted_chars.
    """
    chats = format_chats(canonical_turns(table))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("learned")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
