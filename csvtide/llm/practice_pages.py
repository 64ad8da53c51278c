"""Practice pages whose main text is known, to train the page reader on.

A page is put together from sections as web sites build them, with random
element names, classes, lengths and invented words, so that neither one layout
nor one language is learned.  Main text starts with ``MAIN``.
"""

from __future__ import annotations

import random

MAIN = "\x02"

LETTERS = "aaabcdeeeefghiiijklmnnooopqrrsssttuuvwxyzäéèñöüçßабвгеиклнорст"
ARTICLE_NAMES = "article content post entry story body main text page-content post-content entry-content article-body".split()
# Per kind of section: its elements, the words of its class or id, and words its text often holds.
SECTIONS = {
    "menu": ("nav nav div ul header", "menu nav navigation navbar topnav breadcrumbs breadcrumb links", "home about contact login start blog news"),
    "header": ("header header div", "header masthead banner-top site-title logo topbar tagline branding", "welcome search login"),
    "footer": ("footer footer footer div", "footer site-footer bottom copyright legal imprint", "© copyright rights reserved privacy terms imprint impressum"),
    "sidebar": ("aside aside div section", "sidebar widget related recommended popular trending tags archive more-stories teaser", "related more popular latest read also"),
    "notice": ("div div section dialog", "cookie cookies consent gdpr notice alert modal popup overlay newsletter subscribe paywall banner", "cookies accept consent settings subscribe newsletter"),
    "advert": ("div div div aside ins section", "ad ads ad advert advertisement adslot sponsor sponsored promo promotion banner", "sponsored advertisement buy offer now anzeige"),
    "form": ("form form div", "form search login signup contact-form register", "name email password send search submit"),
    "comments": ("section div div ol", "comments comment comment-list replies reply discussion disqus respond", "reply says comments comment wrote ago"),
    "sharing": ("div ul", "share social sharing follow buttons", "share tweet email print follow"),
}


def invent_words(rng: random.Random, count: int = 30_000) -> list[str]:
    return ["".join(rng.choices(LETTERS, k=rng.choice([2, 3, 4, 5, 6, 8, 11]))) for _ in range(count)]


def practice_page(rng: random.Random, invented: list[str]) -> str:
    """One page as HTML, of ``invented`` words."""
    def words(n: int, known: str = "") -> str:
        found = rng.choices(invented, k=n)
        return " ".join(rng.choice(known.split()) if known and rng.random() < 0.3 else word for word in found) if known else " ".join(found)

    def sentence(mark: str = "", most: int = 90, known: str = "") -> str:
        text = words(1 + int(most ** rng.random()), known)
        text = mark + text[:1].upper() + text[1:] + rng.choice([".", ".", ".", "!", "", "&amp;"])
        return f"<b>{text}<br>" if rng.random() < 0.1 else text

    def names(known: str | list[str], chance: float = 0.85) -> str:
        if rng.random() > chance:
            return ""
        known = known.split() if isinstance(known, str) else known
        return f' {rng.choice(["class", "class", "id"])}="{" ".join(rng.sample(known, rng.choice([1, 1, 2])))}"'

    def section(kind: str) -> str:
        tags, classes, known = SECTIONS[kind]
        tag = rng.choice(tags.split())
        # An element that says nothing by its own needs its name.
        opened = f"<{tag}{names(classes, 1 if tag in ('div', 'section', 'ul', 'ol') else 0.5)}>"
        if kind in ("menu", "sharing") or (kind in ("sidebar", "footer") and rng.random() < 0.4):
            items = "".join(f'<li><a href="/x">{words(rng.choice([1, 1, 2, 6]), known)}</a></li>' for _ in range(rng.randint(2, 9)))
            inside = items if tag in ("ul", "ol") else f"<ul>{items}</ul>"
        elif rng.random() < 0.4:
            inside = sentence(known=known, most=25)
        else:
            inside = "".join(f"<{t}>{sentence(known=known, most=70 if kind == 'comments' else 25)}</{t}>" for t in rng.choices(["p", "p", "div", "h3", "span", "li"], k=rng.randint(1, 6)))
        return f"{opened}{inside}</{tag}>"

    def some(kinds: str, chance: float) -> list[str]:
        return [section(kind) for kind in kinds.split() if rng.random() < chance]

    longest, repeated = rng.choice([3, 30, 90, 90]), sentence(MAIN, 6) if rng.random() < 0.15 else ""
    paragraphs = [f"<{t}>{repeated if repeated and rng.random() < 0.8 else sentence(MAIN, longest)}" + rng.choice([f"</{t}>", f"</{t}>", f"</{t}>", ""]) for t in rng.choices(
        ["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre"], k=1 + int(rng.choice([8, 30, 120]) ** rng.random()))]
    for extra in some("advert sidebar notice sharing form", 0.07):
        paragraphs.insert(rng.randint(0, len(paragraphs)), extra)
    if rng.random() < 0.8:
        paragraphs.insert(0, f"<h1>{sentence(MAIN, 12)}</h1>")
    tag = rng.choice(["article", "article", "article", "main", "div", "div", "section", "td"])
    article = f"<{tag}{names(ARTICLE_NAMES, 0.95 if tag in ('div', 'section', 'td') else 0.4)}>{''.join(paragraphs)}{''.join(some('comments sharing', 0.08))}</{tag}>"
    before, after = some("notice header menu menu advert form sidebar", 0.4), some("sharing comments sidebar advert notice form footer", 0.4)
    if rng.random() < 0.5:
        rng.shuffle(before)
    if rng.random() < 0.15:
        before, after = [], []
    page = "".join([*before, article, *after])
    if rng.random() < 0.3:
        page = f'<div{names("wrapper container page site layout row", 0.8)}>{page}</div>'
    return f"<html><body>{page}</body></html>"
