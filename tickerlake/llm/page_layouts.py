"""Practice pages for the main-text classifier: many layouts, with the article's text marked.

The words are invented. Every page mixes semantic tags, telling class names and plain
``div`` elements, so that the classifier learns to do with whichever hints a page has.
Text of the article starts with ``MARK``.
"""

from __future__ import annotations

import random

MARK = "\x02"

# Names that authors give to the parts of a page, by part.
_NAMES = {
    "nav": ["nav", "menu", "navbar", "main-menu", "navigation", "breadcrumbs", "topnav"],
    "header": ["header", "site-header", "masthead", "top-bar", "branding"],
    "footer": ["footer", "site-footer", "page-footer", "copyright", "bottom"],
    "aside": ["sidebar", "side", "widget", "related", "related-posts", "recommended", "aside"],
    "ad": ["ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo"],
    "notice": ["cookie-notice", "cookies", "consent", "notice", "alert", "popup", "newsletter", "subscribe"],
    "comments": ["comments", "comment-list", "responses", "discussion", "disqus"],
    "share": ["share", "social", "sharing", "follow-us"],
    "article": ["article", "content", "post", "entry-content", "main", "story", "post-body", "article-body", "text"],
}

# Names of elements around whole pages or articles. They tell how a page is laid out, not what the element holds.
_LAYOUTS = [
    "wrapper", "container", "page", "site", "inner", "layout", "row", "col-8", "has-sidebar", "no-sidebar", "sidebar-right", "with-sidebar",
    "page-with-header", "with-header", "sticky-header", "top", "page-top", "with-footer", "above-footer", "menu-open", "with-nav", "has-comments",
    "comments-open", "no-ads", "has-banner", "cookies-accepted", "logged-in", "social-enabled", "widget-area-off",
]


def _words(rng: random.Random, least: int, most: int) -> str:
    parts = ["an", "ber", "co", "de", "el", "fi", "gra", "ho", "in", "lu", "mo", "ne", "or", "pa", "re", "st", "ti", "un", "ve"]
    out = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(round(least * (most / least) ** rng.random()))]
    for i in range(rng.randint(4, 12), len(out), rng.randint(5, 14)):
        out[i - 1] += rng.choice([".", ",", "."])
    return " ".join(out).capitalize() + rng.choice([".", ".", "", "!"])


def _links(rng: random.Random, count: int) -> str:
    link = lambda: f'<a href="/{rng.randint(1, 999)}">{_words(rng, 1, 3)}</a>'
    if rng.random() < 0.7:
        return "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(count)) + "</ul>"
    return rng.choice([" | ", " ", "<br>"]).join(link() for _ in range(count))


def _part(rng: random.Random, kind: str, inner: str) -> str:
    tag = kind if kind in ("nav", "header", "footer", "aside", "article") and rng.random() < 0.5 else rng.choice(["div", "div", "section"])
    name = ""
    # Only what can be told by its tag, links or place may go without a name.
    if rng.random() < (0.4 if tag == kind else 0.8 if kind in ("nav", "share", "article") else 1):
        name = f' {rng.choice(["class", "class", "id"])}="{rng.choice(_NAMES[kind])}"'
    return f"<{tag}{name}>{inner}</{tag}>"


def _boilerplate(rng: random.Random, kind: str) -> str:
    paragraph = lambda low, high: f"<p>{_words(rng, low, high)}</p>" if rng.random() < 0.6 else _words(rng, low, high)
    if kind in ("nav", "share"):
        return _part(rng, kind, _links(rng, rng.randint(2, 12)))
    if kind == "header":
        return _part(rng, kind, rng.choice(["<h1>{}</h1>", "<p>{}</p>", "{}"]).format(_words(rng, 1, 6)) + rng.choice(["", _boilerplate(rng, "nav")]))
    if kind == "footer":
        return _part(rng, kind, "&copy; " + _words(rng, 2, 25) + rng.choice(["", _links(rng, 4)]))
    if kind == "aside":
        return _part(rng, kind, f"<h3>{_words(rng, 1, 4)}</h3>" + rng.choice([_links(rng, 5), paragraph(5, 60)]))
    if kind == "comments":
        one = lambda: f'<div class="comment"><b>{_words(rng, 1, 2)}</b>{paragraph(3, 80)}</div>' if rng.random() < 0.7 else f"<li>{paragraph(3, 80)}</li>"
        form = f"<form><label>{_words(rng, 1, 4)}</label><textarea></textarea><button>{_words(rng, 1, 2)}</button></form>"
        return _part(rng, kind, f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(one() for _ in range(rng.randint(1, 8))) + rng.choice(["", form]))
    if kind == "notice" and rng.random() < 0.3:
        return f"<form><p>{_words(rng, 2, 15)}</p><input type=text><button>{_words(rng, 1, 2)}</button></form>"
    return _part(rng, kind, paragraph(3, 45))


def _framed(rng: random.Random, inner: str, most: int) -> str:
    """``inner`` within up to ``most`` elements named for the layout, at random or not at all, or within a form."""
    for _ in range(rng.randint(0, most)):
        tag = rng.choice(["div", "div", "div", "div", "section", "main", "form"])
        name = rng.choice([rng.choice(_LAYOUTS), rng.choice(_LAYOUTS), " ".join(rng.sample(_LAYOUTS, 2)), f"x{rng.randint(1, 10**6):x}", ""])
        inner = f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'
    return inner


def practice_page(seed: int) -> str:
    """One page; equal seeds give equal pages."""
    rng = random.Random(seed)
    body = [f"<h{rng.choice('112')}>{MARK}{_words(rng, 2, 14)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(round(25 ** rng.random())):
        shape = rng.random()
        if shape < 0.8:
            body.append(f"<p>{rng.choice(['', '', '<b>'])}{MARK}{_words(rng, 1, 250)}</p>")
        elif shape < 0.87:
            body.append(f"<h{rng.choice('234')}>{MARK}{_words(rng, 1, 9)}</h2>")
        elif shape < 0.93:
            body.append("<ul>" + "".join(f"<li>{MARK}{_words(rng, 1, 25)}</li>" for _ in range(rng.randint(2, 7))) + "</ul>")
        elif shape < 0.97:
            body.append(f"<blockquote>{MARK}{_words(rng, 5, 60)}</blockquote>")
        else:
            body.append("<table>" + "".join(f"<tr><td>{MARK}{_words(rng, 1, 4)}<td>{_words(rng, 1, 4)}</tr>" for _ in range(4)) + "</table>")
        if rng.random() < 0.06:
            body.append(_boilerplate(rng, rng.choice(["ad", "share", "aside", "notice"])))
    if rng.random() < 0.15:
        body.append(_boilerplate(rng, rng.choice(["comments", "share"])))
    before = [_boilerplate(rng, k) for k in ("notice", "header", "nav", "ad", "aside") if rng.random() < 0.55]
    after = [_boilerplate(rng, k) for k in ("share", "comments", "aside", "ad", "nav", "notice", "footer") if rng.random() < 0.5]
    article = _part(rng, "article", "".join(body)) if rng.random() < 0.9 else "".join(body)
    article = _framed(rng, article, 2)
    if rng.random() < 0.3:  # a row of columns
        article = _framed(rng, "".join(before[-1:]) + article + "".join(after[:1]), 1)
        before, after = before[:-1], after[1:]
    whole = _framed(rng, "".join(before) + article + "".join(after), 2)
    return f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{_part(rng, 'article', whole) if rng.random() < 0.2 else whole}</body></html>"
