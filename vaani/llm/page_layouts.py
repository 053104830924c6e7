"""Web pages in many layouts whose main text is known, to learn from.

Layouts are drawn at random from the elements and class names that sites
commonly use, and filled with lines of real pages.
"""

from __future__ import annotations

import html
import random
from typing import Sequence

import numpy as np

from vaani.llm.page_blocks import Block, text_blocks

# An element is written as its tag, then the words of its class or id.
MAIN = ("article", "main", "div content", "div post", "div entry content", "section story", "div article body",
        "div text", "td maintext", "div blog post", "body")
NEUTRAL = ("div container", "div wrapper", "div row", "div page", "div site", "section", "div", "div column", "table tr td")
MAIN_PARTS = ("p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption")
AROUND = {
    "menu": ("nav", "ul menu", "div navbar", "div navigation", "header", "div header", "div breadcrumbs", "ul nav links",
             "div topbar", "div tags", "div pagination", "nav toc"),
    "notice": ("div cookie notice", "div consent", "div alert", "div banner", "div popup", "div notice", "div gdpr",
               "section cookies", "div message", "div disclaimer", "div paywall"),
    "advert": ("div ad", "div advert", "div sponsored", "div promo", "aside advertisement", "div ads", "section sponsor",
               "div adbox", "div banner ad"),
    "sidebar": ("aside", "div sidebar", "div related", "div widget", "section trending", "div recommended", "aside more",
                "div share", "div social", "div author bio", "div popular"),
    "form": ("form", "div newsletter", "form search", "div subscribe", "div signup", "form login", "form contact"),
    "comments": ("section comments", "div comments", "ol commentlist", "div replies", "div discussion", "ul responses",
                 "div comment", "section reader comments", "div disqus thread", "article comment"),
    "footer": ("footer", "div footer", "div copyright", "div legal", "footer site footer", "div bottom"),
}
PHRASES = {
    "menu": ("Home", "About", "Contact", "News", "Next page", "Skip to content"),
    "notice": ("We use cookies", "Accept all cookies", "Privacy notice", "Please enable scripts"),
    "advert": ("Advertisement", "Sponsored", "Buy now", "Special offer"),
    "sidebar": ("Related articles", "Most read", "Share this", "Follow us", "You may also like"),
    "form": ("Subscribe to our newsletter", "Your email", "Search", "Log in", "Send"),
    "comments": ("Comments", "Reply", "Leave a comment", "says:", "Log in to comment"),
    "footer": ("© All rights reserved", "Terms of use", "Imprint", "Privacy policy"),
}
MAIN_LANDMARKS = {"<article>", "<main>"}
LANDMARKS = MAIN_LANDMARKS | {"<nav>", "<aside>", "<footer>", "<form>"}
# Marks main text while a page is parsed; a private-use character.
MARK = ""


def element(rng: random.Random, kinds: Sequence[str], content: str) -> str:
    tag, *words = rng.choice(kinds).split()
    if tag == "table":
        return f"<table><tr><td>{content}</td></tr></table>"
    named = f' {rng.choice(("class", "class", "id"))}="{rng.choice("- _").join(words)}"' if words else ""
    return f"<{tag}{named}>{content}</{tag}>"


def random_page(rng: random.Random, lines: Sequence[str]) -> str:
    """A page whose main text is marked, with other parts before, within and after it."""

    def line(most: int = 10_000) -> str:
        return html.escape(" ".join(rng.choice(lines).split()[:most]))

    def around(role: str) -> str:
        phrases, parts = PHRASES[role], []
        for _ in range(rng.randrange(1, 7 if role in ("menu", "comments", "sidebar") else 3)):
            said = rng.choice(phrases) if rng.random() < 0.4 else line(3 if role == "menu" else 10_000)
            linked = rng.random() < {"menu": 0.95, "sidebar": 0.6, "footer": 0.4}.get(role, 0.1)
            said = f'<a href="#">{said}</a>' if linked else said
            parts.append(element(rng, ("li",) if role == "menu" else ("p", "div", "li", "h3", "label", "div item"), said))
        content = "".join(parts) if rng.random() < 0.6 else " · ".join([rng.choice(phrases), line()][-rng.randrange(1, 3):])
        return element(rng, AROUND[role], content)

    def some(roles: Sequence[str], share: float) -> list[str]:
        return [around(role) for role in roles if rng.random() < share]

    main = [element(rng, ("h1",), MARK + line(12))] if rng.random() < 0.8 else []
    for _ in range(rng.randrange(1, 12)):
        # Articles have short lines too, and some repeat them.
        part = element(rng, MAIN_PARTS, MARK + line(rng.choice((2, 4, 10_000, 10_000, 10_000, 10_000))))
        main += [part] * (rng.randrange(2, 25) if rng.random() < 0.05 else 1)
        main += some(("advert", "sidebar", "form", "notice"), 0.04)
    if rng.random() < 0.3:
        main += some(("comments", "menu", "sidebar", "footer"), 0.5)
    body = [*some(("notice", "menu", "advert", "menu", "form", "sidebar"), 0.5), element(rng, MAIN, "".join(main)),
            *some(("comments", "sidebar", "advert", "form", "menu", "notice"), 0.5), *some(("footer",), 0.8)]
    page = "".join(body)
    while rng.random() < 0.5:
        page = element(rng, NEUTRAL, page)
    return f"<html><head><title>{line(12)}</title></head><body>{page}</body></html>"


def landmark_labels(blocks: Sequence[Block]) -> np.ndarray | None:
    """A 1 for every block whose nearest landmark is an article or main element; None if the page has neither."""
    nearest = []
    for block in blocks:
        path = block.path
        while path and not LANDMARKS.intersection(path[1]):
            path = path[0]
        nearest.append(path is not None and not MAIN_LANDMARKS.isdisjoint(path[1]))
    return np.array(nearest, dtype=np.float32) if any(nearest) else None


def layouts(lines: Sequence[str], pages: int, seed: int = 11) -> list[tuple[list, np.ndarray]]:
    """``pages`` random pages as blocks, each with a 1 for every block of main text."""
    rng = random.Random(seed)
    made = []
    for _ in range(pages):
        blocks = list(text_blocks(random_page(rng, lines)))
        labels = np.array([MARK in block.text for block in blocks], dtype=np.float32)
        made.append(([block._replace(text=block.text.replace(MARK, "")) for block in blocks], labels))
    return made
