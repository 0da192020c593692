"""Labelled pages to train the page-text model, laid out in many usual ways."""

from __future__ import annotations

import random

from tessera.llm.page_text import LABEL

_SYLLABLES = "an be con da de en er es ge in is la le lo ma me mi na ne no or pa per ra re ri ro sa se si ta te ti to un ve".split()
_MAIN = ("<article>", "<main>", "<article class='post'>", "<div class='content'>", "<div id='article'>", "<section class='story'>",
         "<div class='entry content'>", "<div class='post body'>", "<div role='main'>", "<div class='text'>", "<main><article>", "<div>")
#: Elements that hold something else than the article.
_REST = {
    "menu": ("<nav>", "<ul class='menu'>", "<div class='navigation'>", "<div id='nav'>", "<div class='breadcrumbs'>", "<menu>"),
    "top": ("<header>", "<div class='header'>", "<div id='masthead'>", "<div class='site header'>"),
    "bottom": ("<footer>", "<div class='footer'>", "<div id='footer'>", "<div class='copyright'>", "<div class='legal'>"),
    "side": ("<aside>", "<div class='sidebar'>", "<div class='widget'>", "<div class='related'>", "<div class='share social'>"),
    "notice": ("<div class='cookie notice'>", "<div class='consent banner'>", "<div id='cookies'>", "<div role='alert'>",
               "<div class='notice'>", "<div class='popup modal'>", "<dialog>"),
    "advert": ("<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='advertisement'>",
               "<div class='sponsored'>", "<div class='promo'>", "<div id='banner'>"),
    "form": ("<form>", "<form class='search'>", "<div class='newsletter subscribe'>", "<form id='login'>"),
    "comments": ("<section id='comments'>", "<div class='comments'>", "<div class='comment'>", "<ol class='comment list'>",
                 "<div id='respond'>", "<div class='replies'>", "<div class='discussion'>"),
}


def _sentence(r: random.Random, words: int) -> str:
    text = " ".join("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(words))
    return text.capitalize() + r.choice((".", ".", ".", "!", "?", ""))


def _close(opening: str) -> str:
    return "".join(f"</{part.split()[0].strip('>')}>" for part in reversed(opening.split("<")[1:]))


def _rest(r: random.Random, kind: str) -> str:
    opening = r.choice(_REST[kind])
    links = r.random() < (0.9 if kind == "menu" else 0.3)
    texts = [_sentence(r, r.choice((1, 2, 4, 12, 40))) for _ in range(r.randint(1, 5))]
    item = r.choice(("li", "p", "div", "span", "")) if len(texts) > 1 else ""
    inner = "".join(f"<{item}>{t}</{item}>" if item else t + " " for t in (f"<a href='#'>{t}</a>" if links else t for t in texts))
    return f"{opening[:opening.index('>')]} {LABEL}='0'>{inner}{_close(opening)}"


def _article(r: random.Random) -> str:
    kinds = ("p",) * 8 + ("h2", "li", "blockquote", "pre", "td", "div", "figcaption")
    blocks = [f"<h1>{_sentence(r, r.randint(1, 12))}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.choice((1, 2, 4, 8, 16))):
        text = _sentence(r, r.choice((1, 2, 5, 15, 40, 100)))
        kind = r.choice(kinds)
        text = f"{text} <a href='#'>{_sentence(r, 2)}</a>" if r.random() < 0.2 else text
        blocks.append(f"<{kind}>{text}" + (f"</{kind}>" if r.random() < 0.95 or kind != "p" else ""))
        if r.random() < 0.06:
            blocks.append(_rest(r, r.choice(("advert", "side", "form", "notice"))))
    return "".join(blocks)


def labelled_pages(n: int = 600, seed: int = 0) -> list[str]:
    """``n`` pages whose elements say whether they hold main text; equal for equal seeds."""
    r, pages = random.Random(seed), []
    for _ in range(n):
        opening = r.choice(_MAIN)
        before = [_rest(r, k) for k in ("top", "menu", "notice", "advert", "form", "side") if r.random() < 0.5]
        after = [_rest(r, k) for k in ("comments", "side", "advert", "form", "notice", "bottom") if r.random() < 0.5]
        inside = _rest(r, "comments") if r.random() < 0.2 else ""
        marked = f"{opening[:-1]} {LABEL}='1'>"
        pages.append(f"<html><head><title>{_sentence(r, 4)}</title></head><body>{''.join(before)}{marked}{_article(r)}{inside}"
                     f"{_close(opening)}{''.join(after)}</body></html>")
    return pages
