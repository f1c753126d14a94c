"""Example web pages for training: made-up text in common page layouts, with the main text marked.

A page is drawn from parts that real sites put around an article. Names of
classes and ids vary and are often missing, so that a model can't rely on one
of them. The texts are invented syllables and a few phrases of the web.
"""

from __future__ import annotations

import random

#: Stands in every block of main text on an example page.
MARK = ""

SYLLABLES = "an ar be bo cha de di el en er es fa ge ha in ka la le lo ma mi na ne no on or pa ra re ri ro sa se st ta te ti to tra un ur ve vo".split()
#: Class names of elements that hold main text.
MAIN = ["content", "main-content", "article", "article-body", "post", "post-content", "entry-content", "story", "text", "body", "page-content", "prose", "blog-post"]
#: Class names that say nothing about what an element holds.
PLAIN = ["container", "row", "col-8", "inner", "wrapper", "block", "section", "box", "clearfix", "grid", "left", "large"]
#: Parts around the main text: possible tags, class names, and what they hold.
PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "main-menu", "navbar", "breadcrumb", "toc", "pagination", "tabs", "navigation"], "links"),
    "header": (["header", "div"], ["header", "site-header", "masthead", "top-bar", "branding", "logo"], "short"),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "legal", "imprint", "colophon"], "short"),
    "sidebar": (["aside", "div"], ["sidebar", "side", "widget", "related", "recommended", "popular", "trending", "more-stories", "author-box"], "any"),
    "notice": (["div", "section", "aside"], ["notice", "cookie-notice", "cookies", "consent", "gdpr", "alert", "banner", "warning", "message", "paywall", "modal", "popup"], "short"),
    "advert": (["div", "aside", "section", "ins"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "sponsor", "commercial"], "any"),
    "form": (["form", "div"], ["form", "search", "newsletter", "subscribe", "login", "signup", "contact-form"], "form"),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "reader-comments", "discussion", "replies", "responses", "disqus", "comment"], "prose"),
    "sharing": (["div", "ul"], ["share", "social", "sharing", "follow", "tags", "post-meta"], "links"),
}
PHRASES = {
    "menu": ["Home", "About us", "Contact", "Next page", "Products", "News", "Inicio", "Startseite", "Accueil"],
    "header": ["Welcome to our site", "Skip to content", "Your daily news"],
    "footer": ["© 2024 All rights reserved", "Privacy policy", "Terms of use", "Impressum", "Mentions légales", "Aviso legal"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Popular posts", "About the author"],
    "notice": ["We use cookies to improve this site.", "Accept all", "Please enable JavaScript", "This site uses cookies.", "Your subscription has ended."],
    "advert": ["Advertisement", "Sponsored", "Buy now", "Special offer", "Anzeige", "Publicité", "Publicidad"],
    "form": ["Search", "Your email", "Subscribe to our newsletter", "Send", "Log in", "Password"],
    "comments": ["Comments", "Reply", "Leave a comment", "3 comments", "says:", "Posted by"],
    "sharing": ["Share", "Tweet", "Follow us", "Print", "Email this"],
}


def _sentence(draw: random.Random, words: int) -> str:
    text = " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))
    return text.capitalize() + draw.choice([".", ".", ".", ".", "", "!", "?", " &amp; more."])


def _prose(draw: random.Random) -> str:
    return " ".join(_sentence(draw, draw.randint(1, 22)) for _ in range(draw.choice([1, 1, 2, 3, 6])))


def _named(draw: random.Random, tag: str, names: list[str], bare: float) -> str:
    """An opening tag with a class or id from ``names``, without any in some cases."""
    if draw.random() < bare:
        return f"<{tag}>"
    name = draw.choice(names)
    if draw.random() < 0.25:
        name += draw.choice([" ", "-", "__"]) + draw.choice(PLAIN)
    return f'<{tag} {draw.choice(["class", "class", "id"])}="{name}">'


def _around(draw: random.Random, kind: str) -> str:
    """A part that is no main text."""
    tags, names, holds = PARTS[kind]
    tag = draw.choice(tags)
    own = tag in ("nav", "header", "footer", "aside", "form")
    phrase = lambda: " &middot; ".join(
        draw.choice(PHRASES[kind]) if draw.random() < 0.5 else _sentence(draw, draw.randint(1, draw.choice([6, 6, 20])))
        for _ in range(draw.choice([1, 1, 1, 2])))
    if holds == "any":
        holds = draw.choice(["links", "short", "prose"])
    if holds == "links":
        items = [f'<a href="/{i}">{phrase()}</a>' for i in range(draw.randint(1, 8))]
        inner = "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if draw.random() < 0.6 and tag != "ul" else \
            "".join(f"<li>{item}</li>" for item in items) if tag == "ul" else " | ".join(items)
    elif holds == "form":
        inner = f"<label>{phrase()}</label><input type=text><button>{phrase()}</button>"
        inner = f"<p>{phrase()}</p>{inner}" if draw.random() < 0.5 else inner
        inner = inner if tag == "form" else f"<form>{inner}</form>"
    elif holds == "short":
        inner = draw.choice(["{}", "<p>{}</p>", "<span>{}</span>", "<h1>{}</h1>" if kind == "header" else "<p>{}</p><button>OK</button>"]).format(phrase())
    else:
        wrap = draw.choice(["<p>{}</p>", "<div><b>{}</b><p>{}</p></div>", "<li><p>{}</p></li>", "<p>{}</p><p>{}</p>"])
        inner = "".join(wrap.replace("{}", _prose(draw), 1).replace("{}", _prose(draw)) for _ in range(draw.randint(1, 5)))
        inner = f"<h3>{phrase()}</h3>{inner}" if draw.random() < 0.6 else inner
    return f"{_named(draw, tag, names, 0.6 if own else 0)}{inner}</{tag}>"


def _article(draw: random.Random) -> str:
    """Blocks of main text, at times with another part between them."""
    text = lambda: MARK + _prose(draw)
    out = [f"<h1>{MARK}{_sentence(draw, draw.randint(1, 12))}</h1>"] if draw.random() < 0.85 else []
    for _ in range(draw.choice([1, 1, 2, 4, 8, 16])):
        out.append(draw.choices([
            lambda: f"<p>{text()}</p>", lambda: f"<p>{MARK}{_sentence(draw, draw.randint(1, 3))}</p>", lambda: f"<p><b>{text()}<br><p>{text()}</p>", lambda: f"<p>{text()} <a href='#'>{_sentence(draw, 2)}</a> {_prose(draw)}</p>",
            lambda: f"<h2>{MARK}{_sentence(draw, draw.randint(1, 6))}</h2><p>{text()}</p>",
            lambda: "<ul>" + "".join(f"<li>{MARK}{_sentence(draw, draw.randint(1, 9))}</li>" for _ in range(draw.randint(1, 5))) + "</ul>",
            lambda: f"<blockquote>{text()}</blockquote>", lambda: f"<div>{text()}</div>", lambda: f"<pre>{text()}</pre>",
            lambda: "<table>" + "".join(f"<tr><td>{MARK}{_sentence(draw, 1)}<td>{_sentence(draw, 2)}</tr>" for _ in range(draw.randint(1, 4))) + "</table>",
            lambda: _around(draw, draw.choice(["advert", "sidebar", "sharing", "form", "notice"])),
        ], [12, 4, 3, 2, 3, 1, 1, 1, 0.3, 0.5, 1.5])[0]())
    if draw.random() < 0.15:
        out.append(_around(draw, "comments"))
    return "".join(out)


def example_page(draw: random.Random) -> str:
    """One page; about one in twenty has no main text."""
    before = [kind for kind, often in (("notice", 0.3), ("header", 0.5), ("menu", 0.7), ("form", 0.15), ("advert", 0.4), ("sidebar", 0.2)) if draw.random() < often]
    after = [kind for kind, often in (("sharing", 0.3), ("comments", 0.4), ("sidebar", 0.4), ("advert", 0.3), ("form", 0.25), ("menu", 0.2), ("footer", 0.8), ("notice", 0.2)) if draw.random() < often]
    if draw.random() < 0.3:
        draw.shuffle(before)
    article = _article(draw) if draw.random() < 0.95 else ""
    tag = draw.choices(["article", "main", "div", "section", None], [5, 2, 4, 1, 1])[0]
    if tag and article:
        article = f"{_named(draw, tag, MAIN, 0.7 if tag in ('article', 'main') else 0.1)}{article}</{tag}>"
    page = "".join([*(_around(draw, kind) for kind in before), article, *(_around(draw, kind) for kind in after)])
    if draw.random() < 0.4:
        page = f"{_named(draw, 'div', PLAIN, 0.2)}{page}</div>"
    return f"<html><head><title>{_sentence(draw, 4)}</title></head><body>{page}</body></html>"


def example_pages(count: int, seed: int = 1) -> list[str]:
    """So many pages, the same for a seed."""
    draw = random.Random(seed)
    return [example_page(draw) for _ in range(count)]
