"""Quality rules on tokeniser fertility.

Public vocabularies fit well-formed text of a language in a narrow way: so many
characters per token, hardly any bytes outside the vocabulary, and tokens that
vary. Characters per token are measured with several vocabularies, and most of them
must find a text odd, since one alone may know a subject or a script badly. Markup, symbol noise, wrong encodings and endless repetition leave that band.
The bands are measured per language over the different texts that pass the plain word
rules, as the median and a spread taken from the quartiles. Copies count once: many of
one text would otherwise narrow the band to that text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import PATTERN
from churnwise.llm.tables import evaluated_once, others, read, release_memory, tokenizer_dir, unused, windows, word_codes
from churnwise.operators.quantiles import checkpointed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Byte-level vocabularies measured beside the one with pieces, and their columns of characters per token.
RANK_FILES = {"byte_bpe_50k.tiktoken": "byte_chars_per_token", "byte_bpe_multi_50k.tiktoken": "multilingual_chars_per_token"}
PER_TOKEN = ("chars_per_token", *RANK_FILES.values())
FERTILITY = ("n_tokens", "chars_per_token", "byte_share", "token_entropy", *RANK_FILES.values())
#: Characters that the byte-level vocabularies take at once. A cut costs a token at most, and long runs without a space
#: would take time by the square of their length.
SLICE = 4096
SYMBOLS = "#*$%&|<>"
#: Spreads from the median that a document may lie away, and the least such distance as a share of the median.
SPREADS, LEAST = 4.0, 0.05
#: The bands hold for texts of so many tokens; shorter ones vary more and get wider bands.
TYPICAL_TOKENS = 200


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """`COUNTS` of a whole text; words are runs of anything but ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    codes = windows(word_codes(words), 5)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    starts = np.zeros(len(words) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    starts[repeated] += 1
    starts[repeated + 5] -= 1
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(np.count_nonzero(np.cumsum(starts)[:-1])))


def rank_encoding(rank_file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its file of ranks, without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Fertility:
    """Token measures of texts for a vocabulary of pieces and the byte-level ones in the same folder."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.outside = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(len(self.model))])
        self.outside[self.model.piece_to_id("<0x0A>")] = False  # a line end is no sign of odd text
        self.byte_level = [rank_encoding(os.path.join(os.path.dirname(model_file), name)) for name in RANK_FILES]

    def measures(self, text: str | None) -> tuple[int | float, ...]:
        """`FERTILITY` of a whole text; all 0 without tokens."""
        ids = np.asarray(self.model.encode(text or "", num_threads=1), np.int64)
        if not len(ids):
            return (0, *[0.0] * (len(FERTILITY) - 1))
        counts = np.unique(ids, return_counts=True)[1] / len(ids)
        slices = [text[i : i + SLICE] for i in range(0, len(text), SLICE)]
        per_token = [len(text) / sum(len(v.encode_ordinary(part)) for part in slices) for v in self.byte_level]
        return (len(ids), len(text) / len(ids), float(self.outside[ids].mean()), float(-(counts * np.log2(counts)).sum()), *per_token)


def measured(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """`docs` with the columns `COUNTS`, `FERTILITY`, `text_hash` and `base_failed` (under 10 words, or over 20 % of the
    words inside repeated five-word windows). Null and empty texts have 0 in all counts and measures and fail.

    The files `RANK_FILES` lie beside `model_file`. Existing columns of the new names are replaced.
    """

    @evaluated_once
    @F.pandas_udf(", ".join([f"{c} long" for c in (*COUNTS, "n_tokens")] + [f"{c} double" for c in FERTILITY[1:]]))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Fertility(model_file)
        for texts in batches:
            yield pd.DataFrame([word_counts(t) + own.measures(t) for t in texts], columns=[*COUNTS, *FERTILITY])
        del own
        release_memory()

    kept = others(docs.columns, (*COUNTS, *FERTILITY, "text_hash", "base_failed"))
    name = unused("measures", docs.columns)
    found = docs.select(*kept, F.xxhash64(text).alias("text_hash"), measure(text).alias(name))
    found = found.select(*kept, "text_hash", f"{name}.*")
    return found.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def fertility_bands(found: DataFrame, group: str = "lang") -> DataFrame:
    """One row per language: median and spread of each measure over the different texts that pass the word rules."""
    aggregates = []
    for c in FERTILITY[1:]:
        quartiles = F.percentile_approx(c, [0.25, 0.5, 0.75], 2000)
        aggregates += [quartiles[1].alias(f"{c}_median"), ((quartiles[2] - quartiles[0]) / 1.349).alias(f"{c}_spread")]
    texts = found.where(~F.col("base_failed")).groupBy(F.col(group).alias("_group"), "text_hash").agg(
        *[F.first(c).alias(c) for c in FERTILITY[1:]])
    return texts.groupBy("_group").agg(*aggregates)


def judged(found: DataFrame, group: str = "lang") -> DataFrame:
    """`found` of `measured` with `kept`: false if the word rules fail, or byte share, entropy or the characters per token of
    most vocabularies leave their language's band.

    Documents without a language form a group of their own. `found` is read twice, so pass a materialised table.
    """
    widen = F.sqrt(F.greatest(F.lit(1.0), TYPICAL_TOKENS / F.greatest(F.col("n_tokens"), F.lit(1))))

    def away(c: str):
        return F.greatest(SPREADS * F.col(f"{c}_spread"), LEAST * F.col(f"{c}_median")) * widen

    odd = sum((F.abs(F.col(c) - F.col(f"{c}_median")) > away(c)).cast("int") for c in PER_TOKEN)
    inside = odd <= len(PER_TOKEN) // 2
    inside &= F.col("byte_share") <= F.col("byte_share_median") + F.greatest(away("byte_share"), F.lit(0.1))
    inside &= F.col("token_entropy") >= F.col("token_entropy_median") - away("token_entropy") - F.log2(widen * widen)
    bands = fertility_bands(found, group)
    joined = found.join(bands, found[group].eqNullSafe(bands["_group"]), "left")
    return joined.select(*[found[c] for c in found.columns if c != "kept"],
                         (~found["base_failed"] & F.coalesce(inside, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: word counts, tokeniser fertility and whether the quality rules keep it."""
    model_file = os.path.join(tokenizer_dir(tokenizers), "piece_bpe_32k.model")
    found = checkpointed(measured(read(spark, base, "documents", "doc_id", "text", "lang"), model_file).drop("text"))
    return judged(found).select("doc_id", *COUNTS, "base_failed", "kept", *FERTILITY)
