"""Conversations as training text, with the parts to learn from marked.

A turn is written ``<turn ROLE>TEXT</turn>``.  Inside roles and texts, ``\\``,
``<`` and ``>`` are written ``\\s``, ``\\l`` and ``\\g``, so that no text can open
or close a turn and every text can be read back unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<turn ", ">", "</turn>"
ESCAPES = [("\\", "\\s"), ("<", "\\l"), (">", "\\g")]
#: Tokens that a model reads for one unit of an attachment: an image tile, a
#: second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as the content parts that :func:`format_chats` reads."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("uri"), none.cast("double").alias("units")))


def format_chats(turns: DataFrame, tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation, from ``conv_id, turn, role, parts``.

    ``parts`` is an array of ``kind, text, uri, units``.  Text parts are joined;
    any other part becomes a placeholder ``<KIND TURN.PART>`` in its place, both
    numbered from 1, and an entry of ``attachments`` with its reference and the
    tokens it expands to: its units (1 if null) times ``tokens_per_unit`` of its
    kind, rounded up; 0 for unlisted kinds.

    Returns ``conv_id, formatted, loss_spans, attachments, attachment_tokens``.
    ``loss_spans`` are the start (from 0) and length, in characters of
    ``formatted``, of the texts by ``learn_from``.

    Null roles, texts, parts and kinds count as empty.  Turns are ordered by
    ``turn``, then role and content; repeated rows stay.  Rows without a
    ``conv_id`` form one conversation.  Other columns are not read.
    """
    kind = lambda p: F.coalesce(p["kind"], F.lit("text"))
    rates = F.create_map(*(F.lit(x) for pair in tokens_per_unit.items() for x in pair)) if tokens_per_unit else F.lit(None).cast("map<string,double>")
    name = lambda p, i: F.concat(F.col("place").cast("string"), F.lit("."), (i + 1).cast("string"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", F.to_json("parts"))
    content = F.array_join(
        F.transform(
            "parts",
            lambda p, i: F.when(kind(p) == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(
                F.concat(F.lit("<"), escaped(kind(p)), F.lit(" "), name(p, i), F.lit(">"))
            ),
        ),
        "",
    )
    seen = F.filter(
        F.transform(
            "parts",
            lambda p, i: F.struct(
                name(p, i).alias("name"),
                kind(p).alias("kind"),
                p["uri"].alias("uri"),
                F.ceil(F.coalesce(p["units"], F.lit(1.0)) * F.coalesce(rates[kind(p)], F.lit(0.0))).alias("tokens"),
            ),
        ),
        lambda a: a["kind"] != "text",
    )
    none = F.array().cast("array<struct<kind:string,text:string,uri:string,units:double>>")
    opening = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(MIDDLE))
    lines = (
        turns.select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce(F.col("parts").cast("array<struct<kind:string,text:string,uri:string,units:double>>"), none).alias("parts"),
        )
        .withColumn("place", F.row_number().over(by_turn))
        .select("conv_id", "place", "role", opening.alias("opening"), content.alias("content"), seen.alias("seen"))
        .withColumn("line", F.concat("opening", "content", F.lit(CLOSE)))
        .withColumn("end", F.sum(F.length("line").cast("long")).over(Window.partitionBy("conv_id").orderBy("place")))
    )
    start = F.col("end") - F.length("content") - len(CLOSE)
    return (
        lines.groupBy("conv_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("place", "line", "role", start.alias("start"), F.length("content").cast("long").alias("length"), "seen"))
            ).alias("t")
        )
        .select(
            "conv_id",
            F.array_join("t.line", "").alias("formatted"),
            F.transform(F.filter("t", lambda x: x["role"] == learn_from), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss_spans"),
            F.flatten("t.seen").alias("attachments"),
        )
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` of every turn of a formatted conversation, in order;
    attachments are read as their placeholders."""
    lines = F.split(formatted, CLOSE)
    body = lambda x: F.substring(x, F.lit(len(OPEN) + 1), F.length(x))
    return F.transform(
        F.slice(lines, 1, F.size(lines) - 1),
        lambda x: F.struct(
            unescaped(F.substring_index(body(x), MIDDLE, 1)).alias("role"),
            unescaped(F.substring(body(x), F.instr(body(x), MIDDLE) + 1, F.length(x))).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between spans."""
    return unescaped(
        F.array_join(F.transform(spans, lambda s: F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))), "")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and describe what
    reads back from the result: number and digest of the turns, length and digest
    of the text to learn from, and the length of the formatted text."""
    chats = format_chats(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    said = read_turns(F.col("formatted"))
    learned = loss_text(F.col("formatted"), F.col("loss_spans"))
    flat = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", "formatted", said.alias("said"), learned.alias("learned")).select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
