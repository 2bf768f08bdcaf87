"""Main-text extraction with a linear-chain conditional random field over DOM leaf blocks.

A page is a chain of text blocks, each main text or not. Ancestor tags, their class names and
plain text features speak for a block, transitions speak for its neighbours, and Viterbi decoding
finds the best labelling of the whole page. The model is trained on labelled pages: crawled ones
whose markup names the article, and pages laid out anew from their text, in which the same
paragraphs stand under other containers, among side bars, forms, notices and reader comments.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.html_blocks import Block, leaf_blocks
from churnwise.llm.tables import evaluated_once, read

NAME_PART = re.compile(r"[a-z]+")
#: Elements that hold the article, and those that are never part of one.
ARTICLE, ASIDE = {"article", "main"}, {"nav", "aside", "footer", "form", "header", "dialog", "menu"}
NOT_ARTICLE = re.compile(r"\b(ad|ads|advert|comments?|sidebar|menu|cookie|notice|share|related|newsletter|promo|banner)\b")

#: Articles that training lays out at least. Where fewer pages name theirs, made-up text fills up: features don't read words.
LAYOUTS = 150

LabelledPage = tuple[list[list[str]], list[int]]


def features(blocks: list[Block]) -> list[list[str]]:
    """What speaks for or against each block."""
    out = []
    for i, block in enumerate(blocks):
        own = {"any", f"leaf={block.path[-1][0] if block.path else ''}"}
        for tag, names in block.path:
            own.add(f"in={tag}")
            own.update(f"name={part}" for part in NAME_PART.findall(names))
        words = block.text.count(" ") + 1
        own.add(f"words={min(6, words.bit_length())}")
        own.add(f"links={4 * block.linked // len(block.text)}")
        own.add(f"stop={block.text[-1] in '.!?…»”'}")
        if "©" in block.text:
            own.add("copyright")
        if i == 0 or i == len(blocks) - 1:
            own.add("edge")
        out.append(sorted(own))
    return out


class BlockTagger:
    """A two-label conditional random field: a weight for each feature and for each pair of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def _scores(self, page: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in block) for block in page]

    def _marginals(self, scores: list[float]) -> tuple[list[float], list[list[float]]]:
        """Probability of main text for each block, and expected label pairs, by the forward-backward method."""
        moves = [[math.exp(x) for x in row] for row in self.moves]
        own = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in scores]

        def scaled(a: float, b: float) -> tuple[float, float]:
            return a / (a + b), b / (a + b)

        ahead = [scaled(*own[0])]
        for o in own[1:]:
            a = ahead[-1]
            ahead.append(scaled(*[o[k] * (a[0] * moves[0][k] + a[1] * moves[1][k]) for k in (0, 1)]))
        back = [(0.5, 0.5)]
        for o in own[:0:-1]:
            b = back[-1]
            back.append(scaled(*[moves[k][0] * o[0] * b[0] + moves[k][1] * o[1] * b[1] for k in (0, 1)]))
        back.reverse()
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for a, o, b in zip(ahead, own[1:], back[1:]):
            joint = [[a[j] * moves[j][k] * o[k] * b[k] for k in (0, 1)] for j in (0, 1)]
            total = sum(map(sum, joint))
            for j in (0, 1):
                for k in (0, 1):
                    pairs[j][k] += joint[j][k] / total
        return [scaled(a[0] * b[0], a[1] * b[1])[1] for a, b in zip(ahead, back)], pairs

    def train(self, pages: list[LabelledPage], rounds: int = 8, rate: float = 0.3, shrink: float = 1e-4) -> BlockTagger:
        """Climb the likelihood of the labels page by page, with steps that shorten for features seen often."""
        seen: dict[object, float] = defaultdict(lambda: 1e-6)
        order = random.Random(0)
        for _ in range(rounds):
            for page, labels in order.sample(pages, len(pages)):
                if not page:
                    continue
                likely, pairs = self._marginals(self._scores(page))
                slope: dict[str, float] = defaultdict(float)
                for block, label, p in zip(page, labels, likely):
                    for f in block:
                        slope[f] += label - p
                for f, g in slope.items():
                    seen[f] += g * g
                    old = self.weights.get(f, 0.0)
                    self.weights[f] = old + rate * (g - shrink * old) / math.sqrt(seen[f])
                for j, k in zip(labels, labels[1:]):
                    pairs[j][k] -= 1
                for j in (0, 1):
                    for k in (0, 1):
                        seen[j, k] += pairs[j][k] ** 2
                        self.moves[j][k] -= rate * pairs[j][k] / math.sqrt(seen[j, k])
        return self

    def labels(self, page: list[list[str]]) -> list[int]:
        """The most likely labelling of a page, by Viterbi decoding."""
        if not page:
            return []
        best, came = (0.0, 0.0), []
        for i, score in enumerate(self._scores(page)):
            if i:
                steps = [max((best[j] + self.moves[j][k], j) for j in (0, 1)) for k in (0, 1)]
                came.append((steps[0][1], steps[1][1]))
                best = (steps[0][0], steps[1][0])
            best = (best[0], best[1] + score)
        out = [int(best[1] > best[0])]
        for before in reversed(came):
            out.append(before[out[-1]])
        return out[::-1]


def marked_labels(blocks: list[Block]) -> list[int]:
    """Labels of a page whose markup names its article."""
    out = []
    for block in blocks:
        tags = [tag for tag, _ in block.path]
        start = next((i for i, tag in enumerate(tags) if tag in ARTICLE), None)
        inner = block.path[start:] if start is not None else ()
        out.append(int(start is not None and not any(tag in ASIDE or NOT_ARTICLE.search(names) for tag, names in inner)))
    return out


def laid_out(paragraphs: list[str], others: list[str], rng: random.Random) -> tuple[str, list[str]]:
    """A page with `paragraphs` as its article and `others` around it, and the texts that are its article."""
    def some(low: int, high: int) -> list[str]:
        return [html.escape(rng.choice(others)) for _ in range(rng.randint(low, high))]

    def short(text: str) -> str:
        return " ".join(text.split()[: rng.randint(1, 6)])

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/{i}'>{short(t)}</a></li>" for i, t in enumerate(some(2, n))) + "</ul>"

    def box(tag: str, name: str, inner: str) -> str:
        return f'<{tag} class="{name}">{inner}</{tag}>'

    around = [
        lambda: box(rng.choice(["aside", "div"]), rng.choice(["sidebar", "side-bar widget", "related", "teasers"]), "".join(f"<p>{t}</p>" for t in some(1, 4))),
        lambda: box("div", rng.choice(["ad", "ads banner", "advert", "promo sponsored"]), "".join(some(1, 1))),
        lambda: box("div", rng.choice(["cookie-notice", "notice", "consent", "alert"]), f"<p>{some(1, 1)[0]}</p>"),
        lambda: "<form><label>" + short(some(1, 1)[0]) + "</label><p>" + some(1, 1)[0] + "</p></form>",
        lambda: box(rng.choice(["div", "section"]), rng.choice(["comments", "comment-list", "responses discussion"]),
                    "".join(box("div", "comment", f"<p>{t}</p>") for t in some(1, 5))),
        lambda: box("div", rng.choice(["share", "newsletter", "breadcrumbs", "tags"]), links(5)),
    ]
    tag, name = rng.choice([("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "article text"),
                            ("section", "entry-content"), ("div", "story"), ("div", "main"), ("td", "")])
    body = f"<h1>{html.escape(short(paragraphs[0]))}</h1>" if rng.random() < 0.7 else ""
    for paragraph in paragraphs:
        body += f"<p>{html.escape(paragraph)}</p>" + (rng.choice(around)() if rng.random() < 0.1 else "")
    page = (rng.choice([f"<header>{links(3)}<p>{short(some(1, 1)[0])}</p></header>", ""]) + f"<nav>{links(8)}</nav>"
            + "".join(rng.choice(around)() for _ in range(rng.randint(0, 2))) + box(tag, name, body)
            + "".join(rng.choice(around)() for _ in range(rng.randint(0, 3)))
            + f"<footer>&copy; {short(some(1, 1)[0])} {some(1, 1)[0]}</footer>")
    return f"<html><body>{page}", [" ".join(p.split()) for p in paragraphs]


def made_up_text(rng: random.Random, words: int) -> str:
    """A sentence or more of random words."""
    text = " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(words)).capitalize()
    return text + rng.choice("...!?") if words > 6 else text


def labelled_pages(pages: list[str], seed: int = 0) -> list[LabelledPage]:
    """Training pages from crawled ones: those that name their article, and at least `LAYOUTS` articles laid out anew."""
    rng, out, articles, others = random.Random(seed), [], [], []
    for page in pages:
        blocks = leaf_blocks(page)
        labels = marked_labels(blocks)
        if any(labels):
            out.append((features(blocks), labels))
            articles.append([b.text for b, label in zip(blocks, labels) if label])
            others += [b.text for b, label in zip(blocks, labels) if not label]
    while len(articles) < LAYOUTS:
        articles.append([made_up_text(rng, rng.choice([5, 12, 30, 80])) for _ in range(rng.randint(2, 12))])
        others += [made_up_text(rng, rng.choice([1, 2, 4, 10, 25])) for _ in range(4)]
    for article in articles:
        texts = rng.sample(others, min(len(others), 20)) + rng.choice(articles)
        page, main = laid_out(article, texts, rng)
        blocks, main = leaf_blocks(page), set(main)
        inside = [b.text in main or b.path[-1][0] == "h1" for b in blocks]
        labels = [int(ok and not any(tag in ASIDE or NOT_ARTICLE.search(names) or names in ("comment", "teasers", "consent", "alert")
                                     for tag, names in b.path)) for ok, b in zip(inside, blocks)]
        out.append((features(blocks), labels))
    return out


def train_tagger(pages: DataFrame, html_column: str = "html", sample_pages: int = 400, longest: int = 50_000) -> BlockTagger:
    """A tagger trained on the first `longest` characters of about `sample_pages` pages, chosen by a hash of their markup."""
    fit = pages.where(F.length(html_column) > 0).select(F.col(html_column).alias("html"))
    share = min(1.0, sample_pages / max(1, fit.count()))
    rows = fit.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20)).select(F.substring("html", 1, longest).alias("html")).distinct().collect()
    return BlockTagger().train(labelled_pages(sorted(r["html"] for r in rows)))


def main_text(page: str | None, tagger: BlockTagger) -> str:
    blocks = leaf_blocks(page)
    return "\n\n".join(b.text for b, label in zip(blocks, tagger.labels(features(blocks))) if label)


def with_main_text(pages: DataFrame, tagger: BlockTagger, html_column: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of the whole page: blocks in page order with an empty line between them.

    Null and empty pages, and pages without main text, give an empty text. An existing column `text` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast((tagger.weights, tagger.moves))

    @evaluated_once
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = BlockTagger()
        own.weights, own.moves = shared.value
        for markup in batches:
            yield pd.Series([main_text(page, own) for page in markup], dtype=object)

    return pages.withColumn("text", extract(html_column))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: its main text and the number of characters in it."""
    pages = read(spark, base, "pages", "page_id", "url", "html")
    texts = with_main_text(pages, train_tagger(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
