"""Labelled example pages for main-text extraction.

The pages are made up from common page layouts: invented words in regions with
the tags, classes and ids that sites use.  Elements with ``data-main`` hold the
main text.  Pages labelled by people can take their place.
"""

from __future__ import annotations

import random

#: Names that sites give to regions outside the main text.
MENUS = "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc links".split()
HEADERS = "header masthead topbar top logo branding".split()
FOOTERS = "footer bottom copyright legal imprint colophon".split()
SIDES = "sidebar aside side widget widgets related recommended popular trending more tags archive".split()
ADVERTS = "ad ads adv advert advertisement advertising sponsored sponsor promo promotion banner teaser".split()
NOTICES = "cookie cookies consent gdpr notice alert notification popup modal overlay paywall disclaimer warning".split()
FORMS = "form search login signup subscribe subscription newsletter contact register poll".split()
READERS = "comment comments reply replies respond discussion disqus feedback reviews thread".split()
SHARES = "share sharing social follow buttons toolbar tools".split()
#: Names that sites give to the main text and to what wraps a whole page.
MAINS = "article main content post entry story body text page-content article-body post-content entry-content".split()
WRAPPERS = "page wrapper container site layout app root outer".split()


def labelled_page(seed: int) -> str:
    """One page; equal seeds give equal pages."""
    rng = random.Random(seed)
    pick, chance = rng.choice, rng.random

    def words(low: int, high: int) -> str:
        made = ["".join(pick("bdfglmnprstv") + pick("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        text = " ".join(w + pick(["", "", "", "", ",", "."]) for w in made).rstrip(",.")
        return text.capitalize() + pick([".", ".", ".", ""])

    def named(names: list[str]) -> str:
        name = pick(names)
        name = pick([name, name, f"{pick(['site', 'page', 'main', 'left', 'block'])}-{name}", f"{name}-{pick(['box', 'area', 'list', 'inner', '1'])}"])
        return f' {pick(["class", "class", "id"])}="{name}"'

    def links() -> str:
        items = [f'<a href="/{i}">{words(1, 4)}</a>' for i in range(rng.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if chance() < 0.7 else " | ".join(items)

    def prose(high: int = 60) -> str:
        return "".join(f"<p>{words(1, high)}</p>" for _ in range(rng.randint(1, 4))) if chance() < 0.6 else words(2, high)

    def region(tag: str, names: list[str], inside: str) -> str:
        plain = tag in ("nav", "footer", "aside", "form", "header") and chance() < 0.5
        tag = tag if plain or chance() < 0.4 else pick(["div", "div", "section"])
        return f"<{tag}{'' if plain else named(names)}>{inside}</{tag}>"

    def form() -> str:
        return f"{words(1, 12)}<form><label>{words(1, 3)}</label><input name=q><button>{words(1, 2)}</button></form>"

    def readers() -> str:
        each = "".join(f'<{t} class="comment"><b>{words(1, 2)}</b>{prose(50)}</{t}>' for t in [pick(["div", "li", "article"])] * rng.randint(1, 5))
        return region("section", READERS, f"<h3>{words(1, 3)}</h3>{each}")

    inner = [lambda: region("div", ADVERTS, prose(25)), lambda: region("div", SHARES, links()), lambda: region("aside", SIDES, links()),
             lambda: region("form", FORMS, form()), lambda: region("nav", MENUS, links()), readers]
    kinds = ["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div"]

    def main_text() -> str:
        parts = [f"<h1 data-main>{words(2, 12)}</h1>"] if chance() < 0.85 else []
        if parts and chance() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(rng.randint(1, 12)):
            kind, text = pick(kinds), words(1, pick([4, 30, 90]))
            if chance() < 0.15:
                text += f' <a href="/x">{words(1, 5)}</a> {words(1, 9)}'
            part = f"<{kind} data-main>{text}</{kind}>"
            around = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>", "figcaption": "<figure>{}</figure>"}.get(kind, "{}")
            parts.append(around.format(part))
            if chance() < 0.06:
                parts.append(pick(inner)())
        if chance() < 0.2:
            parts.append(pick(inner)())
        return "".join(parts)

    tag = pick(["article", "article", "main", "div", "div", "section"])
    body = f"<{tag}{named(MAINS) if tag == 'div' and chance() < 0.85 or chance() < 0.3 else ''}>{main_text()}</{tag}>"
    for _ in range(rng.randint(0, 2)):
        body = f"<{pick(['div', 'main'])}{named(MAINS + WRAPPERS)}>{body}</div>" if chance() < 0.5 else body
    around = [
        (0.6, 0, lambda: region("header", HEADERS, pick([links, lambda: words(1, 9), lambda: f"<h1>{words(1, 4)}</h1>{links()}"])())),
        (0.8, 0, lambda: region("nav", MENUS, links())), (0.4, 0, lambda: region("div", NOTICES, prose(40))),
        (0.5, 0, lambda: region("div", ADVERTS, prose(30))), (0.3, 0, lambda: region("form", FORMS, form())),
        (0.4, 1, lambda: region("aside", SIDES, pick([links, prose])())), (0.4, 1, readers),
        (0.3, 1, lambda: region("div", ADVERTS, prose(30))), (0.3, 1, lambda: region("div", NOTICES, prose(40))),
        (0.3, 1, lambda: region("form", FORMS, form())), (0.8, 1, lambda: region("footer", FOOTERS, pick([links, prose])())),
    ]
    made = [(after, make()) for share, after, make in around if chance() < share]
    page = "".join(t for after, t in made if not after) + body + "".join(t for after, t in made if after)
    return f"<html><head><title>{words(1, 9)}</title></head><body>{f'<div{named(WRAPPERS)}>{page}</div>' if chance() < 0.4 else page}</body></html>"
