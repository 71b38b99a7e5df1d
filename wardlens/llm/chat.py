"""Chat formatting: conversations with typed content parts become training text with a loss mask.

A turn's content is a list of parts: text, or an attachment (image, audio,
document). Texts are written out; an attachment leaves one placeholder, and its
reference and the number of tokens it expands to are recorded. Control strings
inside texts and roles, of this template or of other common ones, get a backslash
after their first character. Existing backslashes at that place are kept, so the
original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
# Tokens per unit of an attachment: image tile, second of audio, document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:bigint>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2$3")


def text_part(text: Column) -> Column:
    """Plain text as the single part of a turn; NULL is an empty text."""
    part = F.struct(F.lit("text"), F.coalesce(text, F.lit("")), F.lit(None).cast("string"), F.lit(0))
    return F.array(part).cast(PARTS_TYPE)


def is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts as one, so that no control string hides in the cut between two of them."""

    def flushed(acc: Column) -> Column:
        text = F.struct(F.lit("text").alias("kind"), acc["text"].alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units"))
        return F.when(acc["text"].isNull(), acc["parts"]).otherwise(F.concat(acc["parts"], F.array(text)))

    def add(acc: Column, part: Column) -> Column:
        longer = F.concat(F.coalesce(acc["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        return F.when(is_text(part), F.struct(acc["parts"].alias("parts"), longer.alias("text"))).otherwise(
            F.struct(F.concat(flushed(acc), F.array(part)).alias("parts"), F.lit(None).cast("string").alias("text"))
        )

    start = F.struct(F.array().cast(PARTS_TYPE).alias("parts"), F.lit(None).cast("string").alias("text"))
    return F.aggregate(F.coalesce(parts, F.array().cast(PARTS_TYPE)), start, add, flushed)


def written_part(part: Column) -> Column:
    """A part as it appears in the output: escaped text or a placeholder."""
    placeholder = F.concat(F.lit("<|"), escape(part["kind"]), F.lit("|>"))
    return F.when(is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def part_tokens(part: Column) -> Column:
    rates = F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))
    return F.coalesce(F.try_element_at(rates, part["kind"]) * part["units"], F.lit(0))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, parts``).

    Returns ``conv_id, formatted, loss_spans, attachments, attachment_tokens``.
    ``loss_spans`` lists start and length, in code points, of every text that the
    ``learn_role`` says between attachments; ``attachments`` lists kind, reference and expanded tokens
    in order of their placeholders.

    Turns follow ``turn`` with NULL first; rows with equal numbers follow role and
    content, and repeated rows are repeated turns. A NULL role is an empty one, NULL
    parts are none, a part without a kind is text, and attachments of unknown kinds
    expand to no tokens. Rows with a NULL ``conv_id`` form one conversation. Other
    columns are ignored; an empty table gives no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    pieces = F.transform(joined_texts(F.col("parts")), lambda p: F.struct(
        written_part(p).alias("s"), is_text(p).alias("is_text"),
        p["kind"].alias("kind"), p["ref"].alias("ref"), part_tokens(p).alias("tokens"),
    ))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(CONTENT))
    # Where each piece starts within the turn: the length of all before it.
    starts = F.transform("_pieces", lambda p, i: F.aggregate(
        F.slice("_pieces", F.lit(1), i), F.length("_head"), lambda n, q: n + F.length(q["s"])
    ))
    written = (
        turns.select("conv_id", "turn", "role", "parts", head.alias("_head"), pieces.alias("_pieces"))
        .withColumn("_body", F.concat("_head", F.array_join(F.transform("_pieces", lambda p: p["s"]), ""), F.lit(END)))
        .withColumn("_starts", starts)
        .withColumn("_at", F.row_number().over(order))
        .withColumn("_from", F.sum(F.length("_body")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("_body"))
    )
    placed = F.arrays_zip(F.col("_starts").alias("start"), F.col("_pieces").alias("piece"))
    learnt = F.when(F.col("role") == learn_role, F.filter(placed, lambda x: x["piece"]["is_text"])).otherwise(
        F.filter(placed, lambda x: F.lit(False))
    )
    spans = F.transform(learnt, lambda x: F.struct(
        (F.col("_from") + x["start"]).alias("start"), F.length(x["piece"]["s"]).cast("long").alias("length")
    ))
    attached = F.transform(F.filter("_pieces", lambda p: ~p["is_text"]), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")
    ))
    whole = (
        written.select("conv_id", F.struct("_at", "_body", spans.alias("spans"), attached.alias("attached")).alias("t"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("t"))
    )
    return whole.select(
        "conv_id",
        F.array_join(F.col("t._body"), "").alias("formatted"),
        F.flatten("t.spans").alias("loss_spans"),
        F.flatten("t.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: structs of role and content, unescaped."""
    ended = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), CONTENT, 1)).alias("role"),
        unescape(F.substring_index(t, CONTENT, -1)).alias("content"),
    ))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and digest what the output holds.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``,
    all read back from the formatted conversations.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
