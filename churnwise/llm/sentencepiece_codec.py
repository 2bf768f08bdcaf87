"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

Merging the best-scored pair of neighbours until none is left gives one sequence
of pieces, and that sequence is the only one whose neighbours all stay as they
are when merged again from their characters. So the encoder reads from left to
right, takes the longest piece that an Aho-Corasick automaton found at a
position, keeps it if it is compatible with the piece before, tries shorter ones
if not, and steps back where none fits. A bitfield remembers positions that were
given up, which bounds the work by the length of the text.

Texts are cut into units first, at places that no piece of the vocabulary spans;
units repeat, so each worker remembers a bounded number of them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import evaluated_once, others, read, release_memory, sha256, tokenizer_dir, unused

SPACE = "▁"
#: Units and pairs remembered by a worker before it starts anew.
REMEMBERED = 1 << 18
#: Texts whose ids a worker holds before it sends them on.
TEXTS_AT_ONCE = 256


class PieceCodec:
    """Encoder and decoder for one model file; `ids(text)` and `text(ids)` undo each other."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        special = {i for i in size if model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)}
        self.id_of = {model.id_to_piece(i): i for i in size if i not in special}
        self.score = {piece: model.get_score(i) for piece, i in self.id_of.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.id_of or n == 1), None)
                        for piece in self.id_of}
        alphabet = set("".join(self.id_of))
        marks = "".join(c for c in sorted(alphabet) if re.match(r"[^\W\d_]", c) and not c.isalpha())  # such as raised digits
        spans_letter_end = any(a.isalpha() and not b.isalpha() for p in self.id_of for a, b in zip(p, p[1:]))
        spans_space = any(a != SPACE and b == SPACE for p in self.id_of for a, b in zip(p, p[1:]))
        #: No piece holds a letter before another sign, or a space after anything else, so units end there.
        self.units = re.compile(".+" if spans_letter_end or spans_space else
                                rf"{SPACE}*(?:(?!{SPACE})[\W\d_{marks}])*[^\W\d_{marks}]*", re.S)
        self.known_units: dict[str, bytes] = {}
        self.known_pairs: dict[tuple[str | None, str], bool] = {}

    def forget(self) -> None:
        """Drop what earlier texts have taught, at the end of a task."""
        self.known_units.clear()
        self.known_pairs.clear()
        release_memory()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored pair, the leftmost of equals, again and again."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, before: str | None, piece: str) -> bool:
        """Whether two neighbours stay as they are when merged again from their characters."""
        pair = (before, piece)
        if (known := self.known_pairs.get(pair)) is None:
            if len(self.known_pairs) >= REMEMBERED:
                self.known_pairs.clear()
            known = self.known_pairs[pair] = self.merged((before or "") + piece) == [p for p in pair if p]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a unit, found by backtracking."""
        longest = list(text)
        for end, piece in self.automaton.iter(text):
            start = end + 1 - len(piece)
            if len(piece) > len(longest[start]):
                longest[start] = piece
        longest.append("")
        out: list[str] = []
        given_up = bytearray(len(text) // 8 + 1)
        known = self.known_pairs
        at, before, piece = 0, None, longest[0]
        while at < len(text):
            end = at + len(piece)
            if not given_up[end >> 3] >> (end & 7) & 1 and (
                    fits if (fits := known.get((before, piece))) is not None else self.fits(before, piece)):
                out.append(piece)
                at, before, piece = end, piece, longest[end]
                continue
            piece = self.shorter.get(piece)
            while piece is None:
                given_up[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)
                before = out[-1] if out else None
                piece = self.shorter.get(piece)
        return out

    def unit_ids(self, unit: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(unit) if unit else ():
            i = self.id_of.get(piece)
            ids += [i] if i is not None else [self.byte_ids[b] for b in piece.encode()]
        return np.asarray(ids, "<u4").tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text between those of begin and end; a null counts as empty."""
        known, parts = self.known_units, []
        for unit in self.units.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = known.get(unit)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.unit_ids(unit)
                if len(unit) < 64:
                    known[unit] = ids
            parts.append(ids)
        return np.concatenate([[self.begin], np.frombuffer(b"".join(parts), "<u4"), [self.end]]).astype("<u4")

    def text(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        data = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@cache
def codec(model_file: str) -> PieceCodec:
    """One codec for a worker. It remembers units and pairs until a task tells it to forget them."""
    return PieceCodec(model_file)


def ids_in_parts(own: PieceCodec, texts: pd.Series) -> Iterator[pd.Series]:
    """The ids of `texts`, of `TEXTS_AT_ONCE` texts at a time: those of a whole batch take more memory than its texts."""
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        yield pd.Series([own.ids(t).view(np.int32) for t in texts.iloc[i : i + TEXTS_AT_ONCE]], dtype=object)


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """`docs` with a column `ids`: begin, the pieces of the whole text, end.

    Null and empty texts give begin and end alone. An existing column `ids` is replaced.
    """

    @evaluated_once
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model_file)
        for texts in batches:
            yield from ids_in_parts(own, texts)
        own.forget()

    return docs.withColumn("ids", ids(text))


def decode(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """`encoded` with a column `decoded`: the text of `ids`; null ids give an empty text."""

    @evaluated_once
    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        own = codec(model_file)
        return pd.Series([own.text(np.asarray(r)) if r is not None else "" for r in rows], dtype=object)

    return encoded.withColumn("decoded", decoded(ids))


def token_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """`docs` with `n_tokens` and digests of the ids (little-endian, 32 bits each) and of the text decoded
    from them, without sending the ids themselves back from the workers. Existing columns of these names are replaced."""

    @evaluated_once
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model_file)
        for texts in batches:
            rows = [(len(ids), sha256(ids.tobytes()), sha256(own.text(ids).encode())) for ids in map(own.ids, texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        own.forget()

    name = unused("tokens", docs.columns)
    kept = others(docs.columns, ("n_tokens", "ids_sha256", "decoded_sha256"))
    return docs.select(*kept, digests(text).alias(name)).select(*kept, f"{name}.*")


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    model_file = os.path.join(tokenizer_dir(tokenizers), "piece_bpe_32k.model")
    return token_digests(read(spark, base, "documents", "doc_id", "text"), model_file).drop("text")
