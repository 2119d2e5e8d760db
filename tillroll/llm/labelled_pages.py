"""Labelled web pages that the main-text model learns from.

The pages are made up: common layouts, filled with made-up words. Their blocks are written as
``(markup, is_article)``, so each page comes with the texts that belong to its article.
"""

from __future__ import annotations

import random

# Layouts by where blocks stand. "{}" takes text; the second entry tells article from the rest.
MENU = "<nav><ul><li><a href='/x'>{}</a></li><li><a href='/y'>{}</a></li></ul></nav>"
TOP = "<header class='site-header'><div class='logo'><a href='/'>{}</a></div><p>{}</p></header>"
FOOT = "<footer><p>&copy; {}</p><a href='/terms'>{}</a></footer>"
PLAIN_FOOT = "<div id='footer' class='footer'>{} &middot; {}</div>"
SIDE = "<aside class='sidebar'><h3>{}</h3><ul><li><a href='/r'>{}</a></li></ul></aside>"
RELATED = "<div class='related-posts widget'><h4>{}</h4><p>{}</p></div>"
ADVERT = "<div class='ad'>{}.</div>"
BANNER = "<div class='advert banner promo sponsored'><p>{}.</p></div>"
NOTICE = "<div class='cookie-notice consent popup' role='dialog'><p>{}.</p><button>{}</button></div>"
ALERT = "<div class='newsletter subscribe notice alert'><p>{}.</p></div>"
FORM = "<form action='/s'><label>{}</label><p>{}</p><button>{}</button></form>"
COMMENTS = "<section id='comments' class='comments'><h3>{}</h3><div class='comment'><p>{}.</p></div><div class='comment'><p>{}.</p></div></section>"
REPLY = "<div class='comment-list reply discussion'><p>{}.</p><p>{}.</p></div>"
SHARE = "<div class='share social'><a href='/f'>{}</a></div>"
CRUMBS = "<div class='breadcrumb menu navigation'><a href='/b'>{}</a></div>"

ARTICLES = (
    ("<article>", "</article>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<main>", "</main>"),
    ("<div class='content article-body'>", "</div>"),
    ("<div id='content' class='post entry'>", "</div>"),
    ("<section class='story text'>", "</section>"),
    ("<div>", "</div>"),
)
BODY = ("<h1>{}</h1>", "<h2>{}</h2>", "<p>{}.</p>", "<p>{}.<br>", "<p><b>{}</b></p>", "<ul><li>{}</li><li>{}.</li></ul>", "<blockquote>{}.</blockquote>", "<p>{} <a href='/z'>{}</a> {}.</p>", "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<p>{}")
BEFORE = (MENU, TOP, ADVERT, BANNER, NOTICE, ALERT, CRUMBS, FORM, SIDE)
INSIDE = (ADVERT, BANNER, SHARE, ALERT, RELATED, FORM, SIDE)
AFTER = (SIDE, RELATED, COMMENTS, REPLY, FORM, ADVERT, SHARE, FOOT, PLAIN_FOOT, NOTICE, MENU)


def labelled_pages(count: int = 120) -> list[tuple[str, list[str]]]:
    """``count`` pages: the html and the texts of the article's blocks."""
    rng = random.Random(3)
    return [made_page(rng) for _ in range(count)]


def made_page(rng: random.Random) -> tuple[str, list[str]]:
    from tillroll.llm.html_extraction import leaf_blocks

    def filled(markup: str, words: tuple[int, ...]) -> str:
        while "{}" in markup:
            markup = markup.replace("{}", made_words(rng, rng.choice(words)), 1)
        return markup

    start, end = rng.choice(ARTICLES)
    body, article = [], []
    for markup in ["<h1>{}</h1>", *rng.choices(BODY, k=rng.randint(1, 12))]:
        text = filled(markup, (3, 9, 25, 60, 120))
        body.append(text)
        article += [block for block, _ in leaf_blocks(text)]
        if rng.random() < 0.12:
            body.append(filled(rng.choice(INSIDE), (1, 3, 12)))
    before = [filled(m, (1, 2, 6, 20)) for m in rng.sample(BEFORE, rng.randint(0, 4))]
    after = [filled(m, (1, 3, 12, 40)) for m in rng.sample(AFTER, rng.randint(0, 5))]
    html = f"<!DOCTYPE html><html><head><title>{made_words(rng, 4)}</title></head><body>"
    return html + "".join([*before, start, *body, end, *after]) + "</body></html>", article


def made_words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(count)).capitalize()
