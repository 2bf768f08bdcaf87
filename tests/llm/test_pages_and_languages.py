"""Main text of tables that give nothing to learn from, and languages of texts without letters."""

from __future__ import annotations

import pytest

from churnwise.llm.extraction import train_tagger, with_main_text
from churnwise.llm.html_blocks import leaf_blocks
from churnwise.llm.language import UNKNOWN, with_language

# Made up for the test: layouts with tables, lists and names that no training page has.
TEXT = ["The ferry leaves at dawn & returns after dark, when the lamps on the pier are lit.",
        "Nobody on the island remembers who built the lighthouse, but everybody has painted it at least once.",
        "In winter the crossing takes twice as long, and the captain tells the same story each time."]
BODY = "".join(f"<p>{t.replace('&', '&amp;')}</p>" for t in TEXT)
LAYOUTS = {
    "journal": "<nav><ul><li><a href=/>Home</a></li><li><a href=/b>Boats</a></li></ul></nav><div class=journal-page>{}</div><footer>© Pier press</footer>",
    "table": "<header><a href=/>Pier press</a></header><table><tr><td>{}</td></tr></table><aside><p>More about boats and piers.</p></aside>",
    "bare": "<ul class=menu><li><a href=/>Home</a></li></ul>{}<form><label>Search</label></form>",
}


@pytest.mark.parametrize("padding", [0, 60_000])
def test_pages_that_do_not_name_their_article(spark, padding):
    pages = [(name, page.format(BODY) + f"<!--{'x' * padding}-->") for name, page in LAYOUTS.items()]
    table = spark.createDataFrame([*pages, ("null", None), ("empty", "")], "name string, html string")
    got = {r["name"]: r["text"] for r in with_main_text(table, train_tagger(table)).collect()}
    assert got == {name: "\n\n".join(TEXT) for name in LAYOUTS} | {"null": "", "empty": ""}


def test_an_empty_table_of_pages(spark):
    table = spark.createDataFrame([], "html string")
    assert with_main_text(table, train_tagger(table)).count() == 0


def test_character_references_end_at_tags():
    assert [b.text for b in leaf_blocks("<p>&<b>amp;</b> &amp;amp; &lt;b&gt; caf&eacute;")] == ["&amp; &amp; <b> café"]


def test_texts_without_letters_have_no_language(spark):
    table = spark.createDataFrame([("½ ²",), ("Ⅷ ①②",), ("12 + 3",), ("_",), (None,), ("",), ("of it and half the ½ of it and half",)], "text string")
    samples = {"en": b"the of it and half " * 50, "de": b"das ist die und halb " * 50}
    got = [r["lang_pred"] for r in with_language(table, samples).collect()]
    assert got == [UNKNOWN] * 6 + ["en"]
