"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are
context, and only that reply is trainable. The examples of a conversation are prefixes
of one transcript, so they are stored as such: each turn's formatted text once, with its
place in the transcript, and the trainable span on assistant turns. A conversation of n
turns then takes n rows and not n²/2 texts; `example_texts` writes the examples out.

A turn reads `<|role|>`, a line end, the text, `<|end|>`. Control strings of chat templates
inside a text get a backslash after their first character, which reading back removes.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TARGET_ROLE = "assistant"
#: Bytes of a transcript kept in memory, the rest of it in a temporary file, and characters of an example built at a time.
HELD, PIECE = 16 << 20, 1 << 20
END = "<|end|>"
#: Control strings, split behind the first character, with any backslashes that stand there already.
CONTROL = r"(?<=[<\[])(\\*)(?=\|[^|\s]*\|>|/?s>|/?<?/?SYS>>|/?INST\]|\|)"
ESCAPED = re.compile(CONTROL.replace(r"(\\*)", r"\\(\\*)"))
TURN = re.compile(r"<\|([^|]*)\|>\n(.*)<\|end\|>", re.S)


def formatted_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text") -> DataFrame:
    """One row per turn: conversation, turn, `formatted` text, its `start` in the transcript, and `loss_start` and
    `loss_end` (positions in the transcript, null unless the assistant speaks), in order within a conversation.

    The example of an assistant turn is the transcript up to the end of its row. Null texts and roles count as
    empty; turns with the same number are ordered by role and text; an empty table gives no rows. Other columns
    are dropped.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    head = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    body = F.regexp_replace("text", CONTROL, r"\\$1")
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("formatted", F.concat(head, body, F.lit(END)))
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0)))
    spoken = F.col("role") == TARGET_ROLE
    return rows.select(
        "conversation", "turn", "formatted", "start",
        F.when(spoken, F.col("start") + F.length(head)).alias("loss_start"),
        F.when(spoken, F.col("start") + F.length("formatted") - len(END)).alias("loss_end"))


def example_texts(formatted: DataFrame) -> DataFrame:
    """The examples written out: one row per assistant turn with the whole `text` and its trainable span.

    The output grows with the square of a conversation's length, so filter long conversations first.
    """
    upto = Window.partitionBy("conversation").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    texts = formatted.withColumn("text", F.array_join(F.collect_list("formatted").over(upto), ""))
    return texts.where("loss_start is not null").select("conversation", "turn", "text", "loss_start", "loss_end")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    from urllib.parse import unquote_plus

    role, text = TURN.fullmatch(formatted).groups()
    return unquote_plus(role), ESCAPED.sub(r"\1", text)


def example_pieces(transcript: BinaryIO, end: int) -> Iterator[str]:
    """The example that ends at character `end` of a transcript in UTF-32, in pieces that join to its whole text."""
    transcript.seek(0)
    for at in range(0, end, PIECE):
        yield transcript.read(4 * min(PIECE, end - at)).decode("utf-32-le")


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Build every example and read its reply from it, piece by piece, so a conversation of any length fits in memory."""
    with tempfile.SpooledTemporaryFile(HELD) as transcript:
        yield from _summarised(batches, transcript)


def _summarised(batches: Iterator[pd.DataFrame], transcript: BinaryIO) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        done = []
        for conversation, text, start, loss_start, loss_end in batch.itertuples(index=False, name=None):
            if current is None or current[0] != conversation:
                if current:
                    done.append(_closed(current))
                current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                transcript.seek(0)
                transcript.truncate()
            role, plain = read_turn(text)
            current[1] += 1
            current[2].update(f"{role}\n{plain}\n".encode())
            transcript.seek(4 * int(start))
            transcript.write(text.encode("utf-32-le"))
            if loss_start == loss_start:  # not missing
                length, spoken = 0, []
                for piece in example_pieces(transcript, int(start) + len(text)):
                    spoken.append(piece[max(0, int(loss_start) - length) : max(0, int(loss_end) - length)])
                    length += len(piece)
                reply = ESCAPED.sub(r"\1", "".join(spoken))
                current[3] += len(reply)
                current[4].update(reply.encode())
                current[5] += length
        yield pd.DataFrame(done, columns=SUMMARY)
    if current:
        yield pd.DataFrame([_closed(current)], columns=SUMMARY)


SUMMARY = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _closed(state: list) -> tuple:
    return (state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])


def conversation_summaries(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trainable text, and characters over all examples."""
    turns = formatted_turns(conversations).sortWithinPartitions("conversation", "start")
    return turns.select("conversation", "formatted", "start", "loss_start", "loss_end").mapInPandas(
        _summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
