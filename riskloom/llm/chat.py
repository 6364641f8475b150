"""Chat formatting: typed content parts to one marked-up text with a loss mask.

A turn's content is an ordered list of parts (text, image, audio, document). A visitor renders each
part by its type: text is escaped, an attachment becomes a numbered placeholder, and its reference
and expanded token count are recorded. One turn is one row, so a conversation of any length is
never gathered into one array; its text is the concatenation of its rows in order.

Markup: ``<|role|>`` opens a turn and ``<|end|>`` closes it. Inside texts and roles the characters
``\\``, ``<`` and ``>`` are written ``\\b``, ``\\l`` and ``\\g``, so no text can hold a control string
and the original is recovered exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"

# Size of one part: pixels for images, seconds for audio, pages for documents.
PARTS_TYPE = ("array<struct<type:string,text:string,ref:string,width:int,height:int,"
              "seconds:double,pages:int>>")

PATCH_PIXELS = 28        # an image costs one token for each patch of this side
AUDIO_TOKENS_SECOND = 25
PAGE_TOKENS = 1500


def escape(text: Column) -> Column:
    for plain, coded in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: str) -> str:
    return text.replace("\\g", ">").replace("\\l", "<").replace("\\b", "\\")


def _image_tokens(part: Column) -> Column:
    side = lambda pixels: F.ceil(F.coalesce(pixels, F.lit(0)) / PATCH_PIXELS)
    return F.greatest(F.lit(1), side(part["width"]) * side(part["height"]))


def _audio_tokens(part: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_SECOND))


def _document_tokens(part: Column) -> Column:
    return F.greatest(F.lit(1), F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)


ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": _image_tokens, "audio": _audio_tokens, "document": _document_tokens,
}


def visit(part: Column, position: Column) -> Column:
    """Render one part: its text, attachment reference and expanded tokens.

    Parts of an unknown or NULL type are rendered as text. A NULL text is empty.
    """
    text, tokens = escape(F.coalesce(part["text"], F.lit(""))), F.lit(0).cast("long")
    for kind, count in ATTACHMENTS.items():
        text = F.when(part["type"] == kind, F.format_string(f"<|{kind}:%d|>", position)).otherwise(text)
        tokens = F.when(part["type"] == kind, count(part).cast("long")).otherwise(tokens)
    reference = F.when(part["type"].isin(*ATTACHMENTS), part["ref"])
    return F.struct(text.alias("text"), reference.alias("ref"), tokens.alias("tokens"))


def text_parts(text: Column) -> Column:
    """Plain text as a list of one text part."""
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def format_turns(turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format every turn of ``turns`` (conv_id, turn, role, parts).

    Returns one row per turn: conv_id, turn, role, ``formatted``, the character range
    [``loss_start``, ``loss_end``) of ``formatted`` to learn from (empty for other roles),
    ``attachments`` (references of the placeholders in order) and ``attachment_tokens``.
    Columns besides the four named are not read. A NULL role is empty; NULL or empty parts give an
    empty text; repeated rows are all kept.
    """
    role = F.coalesce("role", F.lit(""))
    seen = F.transform(F.coalesce("parts", F.array().cast(PARTS_TYPE)), visit)
    head = F.concat(F.lit("<|"), escape(role), F.lit("|>"))
    rendered = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), seen.alias("seen"))
    body = F.array_join("seen.text", "")
    start = F.char_length("head")
    return rendered.select(
        "conv_id", "turn", "role", F.concat("head", body, F.lit(END)).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("role").isin(*learn_roles), start + F.char_length(body)).otherwise(start).alias("loss_end"),
        F.filter("seen.ref", lambda ref: ref.isNotNull()).alias("attachments"),
        F.aggregate("seen.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("attachment_tokens"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest each conversation from its formatted turns alone.

    Rows are streamed in order of (conv_id, turn, formatted): a task holds the running hashes of one
    conversation, never its whole text. Returns conv_id, n_turns, turns_sha256 (role, newline,
    text, newline of every turn), loss_chars, loss_sha256 and formatted_chars.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, rows = None, None, []

        def close() -> None:
            turns, n, loss, loss_chars, chars = state
            rows.append((None if current == "null" else int(current), n, turns.hexdigest(), loss_chars,
                         loss.hexdigest(), chars))

        for batch in batches:
            for conv, text, start, end in zip(batch["key"], batch["formatted"], batch["loss_start"],
                                              batch["loss_end"], strict=True):
                if conv != current:
                    if state:
                        close()
                    current, state = conv, [hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, _, body = text[2:-len(END)].partition("|>")
                state[0].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                learned = unescape(text[start:end])
                state[2].update(learned.encode())
                state[1] += 1
                state[3] += len(learned)
                state[4] += len(text)
            if rows:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if state:
            close()
            yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    keyed = formatted.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("null")).alias("key"),
                             "turn", "formatted", "loss_start", "loss_end")
    return (keyed.repartition("key").sortWithinPartitions("key", "turn", "formatted")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (conv_id, turn, role, text) and digest the output."""
    parts = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return read_back(format_turns(parts))
