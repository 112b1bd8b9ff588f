"""Main text of web pages by a tree-structured graphical model.

Every block element and every run of text is a node that either holds main text
or does not.  A node's own look (tag, class words, links, length) speaks for one
or the other, and potentials tie it to its parent, so a paragraph in a comment
section is judged by where it stands.  Sum-product messages go from the leaves
to the root and back and give each node's exact probability.  The same messages
give the gradient when the weights are learnt from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame, SparkSession

from tagmesh.llm.labelled_pages import labelled_page
from tagmesh.llm.texts import map_texts
from tagmesh.sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
UNSHOWN = frozenset("script style title textarea select template noscript iframe object svg math button canvas audio video".split())
#: Those of them that run to the page's end if nothing closes them.
RAW = frozenset("script style title textarea template noscript iframe".split())
#: Drawings: they can close themselves, and a block ends them unless it stands in one of ``HOLDERS``.
DRAWN, HOLDERS = frozenset(["svg", "math"]), frozenset(["foreignobject", "desc", "annotation-xml"])
#: An element of the key's kind ends an open one of the value's kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _raw_end(html: str, at: int, tag: str) -> int:
    end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
    return end.end() if end else len(html)


def _unshown_end(html: str, mark: re.Match, blocks: list[str]) -> int:
    """Where the element that starts at ``mark`` ends: behind its end tag, or where one of the ``blocks`` around it does."""
    inside, enclosing, at = [], set(blocks), mark.start()
    while mark := MARKUP.search(html, at):
        at, tag = mark.end(), (mark[2] or "").lower()
        drawn = bool(inside) and inside[-1] in DRAWN
        if mark[1]:
            if tag in inside:
                while inside.pop() != tag:
                    pass
                if not inside:
                    return at
            elif tag in enclosing:
                return mark.start()
        elif (drawn or tag in DRAWN) and mark[3].rstrip().endswith("/"):
            if not inside:
                return at
        elif tag in RAW:
            at = _raw_end(html, at, tag)
        elif tag in BLOCKS and inside:
            ended = blocks and (blocks[-1] == "p" or blocks[-1] in ENDS.get(tag, ()))
            if drawn or ended and len(inside) == 1 and inside[0] not in ("button", "object"):
                return mark.start()
            if tag != "hr":
                inside.append(tag)
        elif tag in UNSHOWN or tag in HOLDERS:
            inside.append(tag)
    return len(html)


class Page:
    """Nodes in page order: parents come before their children."""

    def __init__(self, html: str):
        self.parents, self.looks, self.texts, self.main = [-1], [["root"]], [None], [False]
        open_nodes, held, linked, in_link = [(0, "root", False)], [], 0, False

        def end_run():
            nonlocal linked
            text = " ".join(unescape("".join(held)).split())
            held.clear()
            if text:
                node, tag, main = open_nodes[-1]
                share = linked / len(text)
                self.add(node, ["text", f"in {tag}", "links" if share > 0.5 else "some links" if share > 0.1 else "no links",
                                f"size {min(len(text).bit_length(), 10)}", f"stop {text[-1] in '.!?:'}"], text, main)
            linked = 0

        at = 0
        while at < len(html):
            mark = MARKUP.search(html, at)
            piece = html[at : mark.start() if mark else len(html)]
            held.append(piece)
            linked += len(piece) if in_link else 0
            if not mark:
                break
            at, tag = mark.end(), (mark[2] or "").lower()
            if tag == "a":
                in_link = not mark[1]
            elif tag == "br":
                held.append(" ")
            elif tag in UNSHOWN and not mark[1]:
                at = _raw_end(html, at, tag) if tag in RAW else _unshown_end(html, mark, [t for _, t, _ in open_nodes[1:]])
            elif tag in BLOCKS:
                end_run()
                in_link = False
                if mark[1]:
                    depth = next((k for k in range(len(open_nodes) - 1, 0, -1) if open_nodes[k][1] == tag), None)
                    del open_nodes[depth if depth else len(open_nodes) :]
                    continue
                while open_nodes[-1][1] == "p" or open_nodes[-1][1] in ENDS.get(tag, ()):
                    open_nodes.pop()
                node, above, main = open_nodes[-1]
                names = {w.lower() for value in NAMES.findall(mark[3]) for w in NAME_WORD.findall(value)} if mark[3] else ()
                here = self.add(node, [f"tag {tag}", f"tag {above} {tag}", *(f"name {n}" for n in sorted(names))], None, False)
                if tag != "hr":
                    open_nodes.append((here, tag, "data-main" in mark[3]))
        end_run()

    def add(self, parent: int, look: list[str], text: str | None, main: bool) -> int:
        self.parents.append(parent)
        self.looks.append(look)
        self.texts.append(text)
        self.main.append(main)
        return len(self.parents) - 1


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class MainTextModel:
    """Weights of looks, and of (parent, child) states; state 1 holds main text."""

    def __init__(self):
        self.looks: dict[str, float] = defaultdict(float)
        self.ties = [[0.0, 0.0], [0.0, 0.0]]

    def messages(self, page: Page) -> tuple[list[float], list[tuple[float, float]], list[tuple[float, float]]]:
        """Each node's probability of main text, with what it gathered from below and from above."""
        weight, parents = self.looks.get, page.parents
        (t00, t01), (t10, t11) = self.ties
        below = [[0.0, sum([weight(f, 0.0) for f in look])] for look in page.looks]
        up = [(0.0, 0.0)] * len(parents)
        for i in range(len(parents) - 1, 0, -1):
            no, yes = below[i]
            up[i] = a, b = _log_sum(t00 + no, t01 + yes), _log_sum(t10 + no, t11 + yes)
            above = below[parents[i]]
            above[0] += a
            above[1] += b
        down = [(0.0, 0.0)] * len(parents)
        chance = []
        for i, parent in enumerate(parents):
            if parent >= 0:
                no = below[parent][0] + down[parent][0] - up[i][0]
                yes = below[parent][1] + down[parent][1] - up[i][1]
                a, b = _log_sum(no + t00, yes + t10), _log_sum(no + t01, yes + t11)
                down[i] = (0.0, b - a)
            odds = below[i][1] + down[i][1] - below[i][0] - down[i][0]
            chance.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
        return chance, below, [(down[p][0] + below[p][0] - up[i][0], down[p][1] + below[p][1] - up[i][1]) if p >= 0 else (0.0, 0.0)
                               for i, p in enumerate(parents)]

    def fit(self, pages: list[Page], rounds: int = 12, rate: float = 0.5) -> "MainTextModel":
        """Raise the likelihood of the labels page by page with shrinking steps (AdaGrad)."""
        seen: dict = defaultdict(lambda: 1e-2)
        for _ in range(rounds):
            for page in pages:
                states = [int(m) for m in page.main]
                for i in range(len(states) - 1, 0, -1):
                    states[page.parents[i]] |= states[i]
                chance, below, beside = self.messages(page)
                slope: dict = defaultdict(float)
                for i, look in enumerate(page.looks):
                    for f in look:
                        slope[f] += states[i] - chance[i]
                    if i:
                        joint = [[beside[i][a] + self.ties[a][b] + below[i][b] for b in (0, 1)] for a in (0, 1)]
                        top = max(map(max, joint))
                        joint = [[math.exp(v - top) for v in row] for row in joint]
                        total = sum(map(sum, joint))
                        for a in (0, 1):
                            for b in (0, 1):
                                slope[a, b] += (states[page.parents[i]] == a and states[i] == b) - joint[a][b] / total
                for f, g in slope.items():
                    seen[f] += g * g
                    step = rate * g / math.sqrt(seen[f])
                    if isinstance(f, tuple):
                        self.ties[f[0]][f[1]] += step
                    else:
                        self.looks[f] += step - 1e-4 * self.looks[f]
        self.looks = dict(self.looks)
        return self

    def main_text(self, html: str) -> str:
        """Runs of main text in page order, one a line."""
        page = Page(html)
        return "\n".join(t for t, p in zip(page.texts, self.messages(page)[0]) if t and p >= 0.5)


def train_main_text(labelled: list[str] | None = None) -> MainTextModel:
    """Learn from pages whose main elements have ``data-main``, by default 400 built-in examples."""
    return MainTextModel().fit([Page(html) for html in labelled or map(labelled_page, range(400))])


def extract_main_text(pages: DataFrame, model: MainTextModel, html_col: str = "html", carry=("page_id", "url")) -> DataFrame:
    """``carry`` columns with ``text`` and ``n_chars``, the main text of each whole page.

    Null, empty and text-free pages give an empty text.  Carried columns of
    those names are replaced.
    """
    def extract(pages_html):
        texts = [model.main_text(html.decode("utf-8", "replace")) for html in pages_html]
        return [texts, [len(t) for t in texts]]

    return map_texts(pages, html_col, extract, "text string, n_chars bigint", list(carry))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), train_main_text())
