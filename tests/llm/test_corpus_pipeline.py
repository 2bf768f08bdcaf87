"""Stages of the corpus build on small rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from churnwise.llm.quality import judged, measured

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_quality_keeps_the_rows_it_should_without_storing_texts(spark, monkeypatch):
    rng = random.Random(7)
    words = "amber birch cedar dune ember fjord grove heath islet jetty knoll ledge marsh north ocean pines".split()
    good = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(30)]
    # Null, short and endlessly repeated texts, made up for the test; some rows repeat, some have no language.
    rows = [(i, t, lang, "made up") for i, t in enumerate([*good, good[0], None, "", "too short", "same " * 300])
            for lang in ("en", None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string")
    stored, checkpointed = [], corpus_pipeline.checkpointed
    monkeypatch.setattr(corpus_pipeline, "checkpointed", lambda df: stored.append(df.columns) or checkpointed(df))
    kept = corpus_pipeline.keep_good_text(spark, docs, "")
    expected = judged(measured(docs, MODEL).cache()).where("kept").select(*docs.columns)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(expected.collect(), key=str)
    assert 0 < kept.count() < docs.count()
    assert stored and not any("text" in columns for columns in stored)
