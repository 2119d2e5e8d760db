"""Main text of web pages: a conditional random field over the leaf blocks of the page.

A page is cut into its leaf blocks, the stretches of text between block-level tags. Each block
is described by the tags, classes and ids around it and by its text; the field labels the
blocks of a page in sequence as article or not, and the article's blocks are the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import crf
from tillroll.llm.labelled_pages import labelled_pages

# These end a drawing whose end tag is missing, as they do in browsers.
NOT_DRAWN = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|ruby|s|small|span|strong|strike"
    "|sub|sup|table|tt|u|ul|var"
)
# Comments, whole elements that hold no text, tags with quoted attributes, and text.
PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])[^>]*(?:(?<=/)>"
    rf"|>(?:[^<]+|<!--.*?-->|<foreignobject[\s>].*?</foreignobject\s*>|<(?!/svg\s*>|(?:{NOT_DRAWN})[\s/>]))*+(?:</svg\s*>)?)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|select|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one of the same kind, whose end tag may be left out.
CLOSES = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}


def leaf_blocks(page: str) -> list[tuple[str, list[str]]]:
    """The text blocks of a page in order, each with its features."""
    blocks: list[tuple[str, list[str]]] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            blocks.append((text, block_features(text, linked, open_tags)))
        texts.clear()
        linked = 0

    for part in PART.finditer(page):
        text, tag = part["text"], part["tag"]
        if text is not None:
            text = unescape(text)
            texts.append(text)
            if any(t == "a" for t, _ in open_tags[-3:]):
                linked += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            texts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if part["end"]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
            continue
        if tag in CLOSES or tag not in INLINE and tag not in VOID:
            same = {tag, CLOSES[tag]} if tag in CLOSES else {"p"}
            for i in range(len(open_tags) - 1, max(-1, len(open_tags) - 6), -1):
                if open_tags[i][0] in same:
                    del open_tags[i:]
                    break
                if open_tags[i][0] in ("ul", "ol", "table", "div", "section"):
                    break
        if tag not in VOID and not part["attributes"].endswith("/"):
            names = " ".join("".join(n) for n in NAMES.findall(part["attributes"])) if part["attributes"] else ""
            open_tags.append((tag, tuple(re.findall(r"[a-z]+", names.lower()))))
    flush()
    return blocks


def block_features(text: str, linked: int, open_tags: list[tuple[str, tuple[str, ...]]]) -> list[str]:
    """Ancestor tags and names, and the look of the text."""
    around = {f"in {tag}" for tag, _ in open_tags if tag not in INLINE and tag not in ("html", "body")}
    around |= {f"named {name}" for _, names in open_tags for name in names}
    share = linked / max(1, len(text))
    found = sorted(around)
    found.append("links " + ("all" if share > 0.8 else "some" if share > 0.2 else "few"))
    found.append("length " + ("long" if len(text) > 200 else "medium" if len(text) > 60 else "short"))
    found.append("ends a sentence" if text[-1] in ".!?\"'" else "ends openly")
    if "©" in text or "copyright" in text.lower():
        found.append("copyright")
    return found


@cache
def default_model() -> crf.Crf:
    return train(labelled_pages())


def train(pages: list[tuple[str, list[str]]]) -> crf.Crf:
    """Fit on pages given as their html and the blocks of text that belong to the article."""
    sequences, labels = [], []
    for page, article in pages:
        blocks = leaf_blocks(page)
        sequences.append([features for _, features in blocks])
        labels.append([int(text in article) for text, _ in blocks])
    return crf.train(sequences, labels, 2)


def main_texts(pages: list[str], model: crf.Crf) -> list[str]:
    """The article of each page: its blocks in order, two line breaks apart."""
    blocks = [leaf_blocks(page) for page in pages]
    labels = model.decode([model.scores([features for _, features in own]) for own in blocks])
    return ["\n\n".join(text for (text, _), label in zip(own, chosen) if label) for own, chosen in zip(blocks, labels)]


def extract(pages: DataFrame, model: crf.Crf | None = None) -> DataFrame:
    """All columns of ``pages`` plus ``text``, the main text of ``html``.

    A null or empty page, and one without an article, has an empty text.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(main_texts(batch.tolist(), model), dtype=object)

    return pages.withColumn("text", texts(F.coalesce("html", F.lit(""))))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
