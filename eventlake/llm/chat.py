"""Conversations with typed content parts, formatted as training text.

A turn's content is a list of parts: text, images, audio, documents. A visitor
turns each part into its place in the text: text is escaped and kept, anything
else becomes a placeholder, and its reference and the number of tokens it will
expand to are recorded. A turn is then

    <|start|>role<|message|>content<|end|>

and the turns of a conversation follow one another. Texts may contain strings
that mean something to this template or to others. Such strings are broken by a
backslash after their first character, and backslashes are doubled, which
``unescape`` reverses exactly.

The loss mask is a list of spans (code points) that cover what the assistant
said and nothing else. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.corpus import whole_text

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
LEARNED_ROLE = "assistant"
PART_TYPE = (
    "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)

# The start of a control string of this or another common template.
_CONTROL = r"(\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


class PartVisitor:
    """One method per kind of part; each returns (content, expanded tokens).

    Subclass it to change token costs or to add a kind to ``kinds``.
    """

    kinds = ("image", "audio", "document")
    patch_pixels = 28
    audio_tokens_per_second = 25
    page_tokens = 1024

    def image(self, part: Column) -> tuple[Column, Column]:
        patches = [F.ceil(F.coalesce(part[x], F.lit(0)) / self.patch_pixels) for x in ("width", "height")]
        return F.lit("<|image|>"), patches[0] * patches[1]

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.audio_tokens_per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.coalesce(part["pages"], F.lit(0)) * self.page_tokens

    def visit(self, part: Column) -> Column:
        """The flattened part. A kind without a method is read as text."""
        content = escape(F.coalesce(part["text"], F.lit("")))
        tokens = F.lit(0).cast("long")
        ref = F.lit(None).cast("string")
        for kind in self.kinds:
            body, n = getattr(self, kind)(part)
            is_kind = F.coalesce(part["kind"] == kind, F.lit(False))
            content = F.when(is_kind, body).otherwise(content)
            tokens = F.when(is_kind, n.cast("long")).otherwise(tokens)
            ref = F.when(is_kind, F.coalesce(part["ref"], F.lit(""))).otherwise(ref)
        return F.struct(
            part["kind"].alias("kind"), content.alias("content"), ref.alias("ref"), tokens.alias("tokens")
        )


def text_parts(text: str = "text") -> Column:
    """A plain text column as a list with one text part."""
    part = F.struct(F.lit("text").alias("kind"), whole_text(text).alias("text"))
    return F.array(
        F.struct(
            part["kind"].alias("kind"),
            part["text"].alias("text"),
            *[F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))],
        )
    )


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """``conv_id, formatted, loss_spans, attachments`` for every conversation.

    ``turns`` has ``conv_id, turn, role, parts``; ``parts`` is an array of
    ``PART_TYPE``. Turns come in order of ``turn``, rows without one first; rows
    that share a number follow by role and content, and repeated rows are all
    kept. A null role, null parts and null texts count as empty. Other columns
    are ignored. ``loss_spans`` holds ``start`` (from 0) and ``length``,
    ``attachments`` the ``kind, ref, tokens`` of each placeholder in order.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    flat = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(parts, visitor.visit).alias("flat"),
    )
    rendered = flat.select(
        "conv_id", "turn", "role",
        F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("head"),
        F.array_join(F.col("flat")["content"], "").alias("body"),
        F.transform(
            F.filter("flat", lambda p: p["ref"].isNotNull()),
            lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")),
        ).alias("attached"),
    )
    before = (
        Window.partitionBy("conv_id")
        .orderBy("turn", "role", "body", F.to_json("attached"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    size = F.char_length("head") + F.char_length("body") + len(END)
    placed = rendered.withColumn("at", F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)))
    ordered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "head", "body", "attached"))).alias("t")
    )
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter("t", lambda t: t["role"] == LEARNED_ROLE),
            lambda t: F.struct(
                (t["at"] + F.char_length(t["head"])).alias("start"),
                F.char_length(t["body"]).cast("long").alias("length"),
            ),
        ).alias("loss_spans"),
        F.flatten(F.col("t")["attached"]).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``role, text``, unescaped; placeholders stay in the text."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring_index(t, MESSAGE, 1), START, -1)).alias("role"),
            unescape(F.substring_index(t, MESSAGE, -1)).alias("text"),
        ),
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, without separators."""
    spans = F.transform(
        loss_spans,
        lambda s: F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")),
    )
    return unescape(F.array_join(spans, ""))


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from text and mask.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. An empty table gives an empty table.
    """
    turns = read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = masked_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def format_text_conversations(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and summarise the result."""
    parts = turns.select("conv_id", "turn", "role", text_parts().alias("parts"))
    return summarise_formatted(format_conversations(parts))
