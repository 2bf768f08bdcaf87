"""Language identification by compression.

For each language, text of known language becomes the raw-content dictionary of a
zstandard compressor. A text belongs to the language whose compressor makes it
smallest, and is rejected when another one comes close. Texts are compressed whole,
in pieces, so that a long text keeps using the dictionary and not only itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import evaluated_once, others, read, remainder, unused

UNKNOWN = "und"
PIECE = 4096
NO_LETTERS = re.compile(r"[\W\d_]+")


def folded(text: str) -> str:
    """Lower-cased words of letters: digits, signs and capitals say little about the language."""
    return NO_LETTERS.sub(" ", text.lower())


def language_samples(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 400,
                     dictionary_bytes: int = 96 << 10) -> dict[str, bytes]:
    """Sample text per known language, to train on.

    About `sample_docs` different texts of each language, or all if there are fewer, chosen by a hash, give equal
    shares of `dictionary_bytes`, so what reaches the driver is bounded whatever the size of the table. Copies of a
    text share its hash and are chosen or left out together, so the share to choose is one of different texts.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.octet_length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return {}
    texts = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, n)]), F.col("lang"))
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * texts < sample_docs * (1 << 20))
    cut = F.substring("text", 1, F.floor(8 * dictionary_bytes / F.least(texts, F.lit(sample_docs))).cast("int"))
    parts: dict[str, set[str]] = {}
    for row in picked.select("lang", cut.alias("text")).distinct().collect():
        parts.setdefault(row["lang"], set()).add(folded(row["text"]))
    samples = {}
    for name, texts in parts.items():
        each = dictionary_bytes // len(texts) + 1
        samples[name] = b"\n".join(t.encode()[:each] for t in sorted(texts))
    return samples


class CompressionClassifier:
    """Chooses the language whose dictionary compresses a text best."""

    def __init__(self, samples: dict[str, bytes], level: int = 6):
        self.compressors = []
        for name, sample in sorted(samples.items()):
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            self.compressors.append((name, zstandard.ZstdCompressor(
                level=level, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the margin: by what share the second-best result is larger, between 0 and 1."""
        if not self.compressors or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = folded(text).encode()
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in self.compressors)
        best, second = sizes[0], sizes[min(1, len(sizes) - 1)]
        return best[1], 1.0 - best[0] / second[0] if len(sizes) > 1 else 1.0


def with_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text", margin: float = 0.01) -> DataFrame:
    """`docs` with `lang_pred`, `score` (the margin) and `lang_accepted` (false when the margin is under `margin`).

    Null texts and texts without a letter are `und` with score 0 and never accepted; so is everything when
    there are no samples. Ties go to the language first in the alphabet, with score 0. Existing columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @evaluated_once
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = CompressionClassifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([own.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = others(docs.columns, ("lang_pred", "score", "lang_accepted"))
    name = unused("found", docs.columns)
    found = docs.select(*kept, predict(text).alias(name))
    accepted: Column = (F.col(f"{name}.lang_pred") != UNKNOWN) & (F.col(f"{name}.score") >= margin)
    return found.select(*kept, f"{name}.lang_pred", f"{name}.score", accepted.alias("lang_accepted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the predicted language, learnt from two thirds of the labelled documents."""
    docs = read(spark, base, "documents", "doc_id", "text", "lang").withColumn("held_out", remainder("doc_id", 3) == 1)
    samples = language_samples(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), samples).select("doc_id", "held_out", "lang_pred", "score", "lang_accepted")
