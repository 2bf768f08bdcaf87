"""Columns of the caller keep their values, whatever they are called."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnwise.llm.language import with_language
from churnwise.llm.quality import judged, measured
from churnwise.llm.sentencepiece_codec import token_digests
from churnwise.llm.sharding import shuffled_into_shards
from churnwise.llm.url_rules import judged_urls

NAMES = ("_key", "_url", "page", "row", "_at", "_order", "_part", "found", "_found", "measures", "tokens", "_length", "filler")


def test_working_columns_never_meet_the_callers(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, None, "a"), (2, None, "a"), (3, "", None)], "id long, text string, lang string")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("id")).alias(name) for name in NAMES], F.lit("old").alias("N_Tokens"),
                       F.lit("old").alias("Host"), F.lit("old").alias("Score"), F.lit("old").alias("SLOT")).cache()
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    results = [with_language(docs, {"en": b"one two", "de": b"eins zwei"}), judged(measured(docs, model).cache()), token_digests(docs, model),
               shuffled_into_shards(docs, 2), judged_urls(docs, rules, "text")]
    own = sorted(docs.select("id", *NAMES).collect())
    for result in results:
        names = [c.lower() for c in result.columns]
        assert len(names) == len(set(names)) and sorted(result.select("id", *NAMES).collect()) == own
    assert results[2].schema["n_tokens"].dataType.simpleString() == "bigint"
    assert sorted(r["slot"] for r in results[3].collect()) == [0, 0, 1, 1]
