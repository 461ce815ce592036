"""Main text of web pages from a tree-structured graphical model.

Every block of a page's document tree, and every run of text in it, is content
or not. What a node looks like depends on that, and so does each child on its
parent. Counts from labelled pages give these probabilities. Messages passed
from the leaves to the root and back give every text its exact probability of
being content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

from pyspark.sql import DataFrame, functions as F

from .texts import Work, map_texts

# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("script style noscript template title svg math iframe object textarea select datalist option button".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr img input""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the listed kinds when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
BORDERS = frozenset("ul ol dl table article section div body main aside nav footer header form".split())
# Words in names of parts. A part that only has a sidebar or none isn't one.
OTHER_WORDS = re.compile(
    r"(?i)(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!category-)(?<!tag-)(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|side-?bar|breadcrumbs?|cookies?|consent|"
    r"notices?|alert|popup|modal|comments?|replies|disqus|related|recommend\w*|share|social|subscribe|newsletter|"
    r"footer|masthead|login|search|pagination|widget)(?![a-z])")
HEADER_WORDS = re.compile(r"(?i)(?<![a-z])(site-?|page-?|top-?)?header(?![a-z])")
MAIN_WORDS = re.compile(r"(?i)(?<![a-z])(article|content|entry|post|story|main|body)(?![a-z])")
OTHER_TAGS = frozenset("nav aside footer dialog menu".split())
MAIN_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # their ids repeat their text
OTHER_PARTS = ("other part", "named part")  # by its tag; by its names or as a form
PAGE_TAGS = frozenset(["html", "body"])


@dataclass
class Tree:
    """Nodes in page order, each after its parent: what it looks like, its parent, and its text if it is a run."""

    looks: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)


class Reader(HTMLParser):
    """Turns a page into a ``Tree``. Unclosed and stray tags end where a browser would end them.

    What stands in a part that names itself as something else (a menu, a
    sidebar, comments) looks different from the same elements anywhere else.
    Names and forms around the article itself say how the page is laid out, and
    don't count.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def read(self, html: str | None) -> Tree:
        self.reset()
        self.tree = Tree(["page"], [-1], [None])
        self.signs: list[frozenset[str]] = [frozenset()]  # what each node's tag and names say about it
        self.open: list[tuple[str, int]] = [("", 0)]  # tag and node
        self.run: list[str] = []
        self.hidden, self.linked, self.in_link = "", 0, False
        self.feed(html or "")
        self.close()
        self.flush()
        self.tell_parts()
        return self.tree

    def flush(self) -> None:
        """End the current run of text and make it a leaf."""
        text = " ".join("".join(self.run).split())
        if text:
            link = "linked" if 2 * self.linked > len(text) else "plain"
            size = "short" if len(text) < 40 else "middle" if len(text) < 160 else "long"
            self.add(f"{link} {size}", text, frozenset())
        self.run, self.linked = [], 0

    def add(self, look: str, text: str | None, signs: frozenset[str]) -> int:
        self.tree.looks.append(look)
        self.tree.parents.append(self.open[-1][1])
        self.tree.texts.append(text)
        self.signs.append(signs)
        return len(self.signs) - 1

    def tell_parts(self) -> None:
        """Let the looks of all nodes say which part of the page they stand in."""
        looks, parents, signs = self.tree.looks, self.tree.parents, self.signs
        holds = [{"h1"} & {look} | {"main", "form"} & sign for look, sign in zip(looks, signs)]
        for i in range(len(looks) - 1, 0, -1):
            if "other" not in signs[i]:
                holds[parents[i]] |= holds[i] - {"form"}
        # A part with the page's title and its article is the page, whatever its name.
        layout = {i for i, sign in enumerate(signs) if "named" in sign and holds[i] >= {"h1", "main"}}
        parts = self.parts(layout)
        if not any(part in ("", "main part") and look in ("plain middle", "plain long")
                   for look, (_, part) in zip(looks, parts)):  # nor can names take away all text
            parts = self.parts({i for i, sign in enumerate(signs) if "named" in sign and holds[i] & {"main", "form"}})
        for i in range(1, len(looks)):
            look, inside = parts[i][0] or looks[i], parts[parents[i]][1] in OTHER_PARTS
            looks[i] = f"other {look}" if inside and look not in OTHER_PARTS else look

    def parts(self, layout: set[int]) -> list[tuple[str, str]]:
        """The kind of part that each node begins, if any, and the kind it stands in; names in ``layout`` don't count."""
        parts = [("", "")]
        for i in range(1, len(self.signs)):
            sign, look, part = self.signs[i], "", parts[self.tree.parents[i]][1]
            if "other" in sign or "header" in sign and part != "main part":
                look = part = "other part"
            elif "named" in sign and i not in layout:
                look = part = "named part"
            elif "main" in sign:
                look, part = "main part", part or "main part"
            parts.append((look, part))
        return parts

    def end(self, tags: set[str] | frozenset[str], borders: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these kinds, unless a border stands before it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in borders:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == "option":  # holds only text, and its end tag can be left out
            self.hidden = ""
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "br":
            self.run.append("\n")
        elif tag in INLINE:
            self.in_link |= tag == "a"
        else:
            self.flush()
            self.in_link = False
            self.end({"p"}, BORDERS)
            if tag in ENDS:
                self.end(ENDS[tag], BORDERS - {"body"})
            if tag not in EMPTY:
                named = " ".join(v for k, v in attrs
                                 if k in ("class", "id", "role") and v and tag not in PAGE_TAGS | HEADINGS)
                signs = [sign for sign, said in (
                    ("other", tag in OTHER_TAGS), ("named", tag == "form" or OTHER_WORDS.search(named)), ("form", tag == "form"),
                    ("header", tag == "header" or HEADER_WORDS.search(named)),
                    ("main", tag in MAIN_TAGS or MAIN_WORDS.search(named))) if said]
                self.open.append((tag, self.add(tag, None, frozenset(signs))))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden == "option" != tag:
            self.hidden = ""
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.flush()
            self.end({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.in_link:
                self.linked += len(data)


def marked(tree: Tree) -> list[bool | None] | None:
    """Labels from a page's own markup: what stands in its article and in no other part. None without an article.

    Names don't decide: a named part inside the article has the label None, and so has all in it.
    """
    if "main part" not in tree.looks:
        return None
    labels: list[bool | None] = []
    for look, parent in zip(tree.looks, tree.parents):
        above = labels[parent] if parent >= 0 else False
        labels.append(True if look == "main part" else False if look == "other part"
                      else None if look == "named part" and above else above)
    return labels


@dataclass
class PageModel:
    """Logarithms of how likely a look is and how a child follows its parent, for [other, content]."""

    looks: dict[str, tuple[float, float]]
    follows: list[list[float]]
    unknown: tuple[float, float] = (0.0, 0.0)

    def marginals(self, tree: Tree) -> list[float]:
        """Each node's probability of being content, given the whole page."""
        up = [list(self.looks.get(look, self.unknown)) for look in tree.looks]
        sent: list[tuple[float, float]] = [(0.0, 0.0)] * len(up)
        f = self.follows
        for i in range(len(up) - 1, 0, -1):
            a, b = up[i]
            sent[i] = both(f[0][0] + a, f[0][1] + b), both(f[1][0] + a, f[1][1] + b)
            above = up[tree.parents[i]]
            above[0] += sent[i][0]
            above[1] += sent[i][1]
        chances = []
        for i, parent in enumerate(tree.parents):
            if i:  # what the parent knows without this child, then the child's own evidence
                a, b = up[parent][0] - sent[i][0], up[parent][1] - sent[i][1]
                up[i][0] += both(a + f[0][0], b + f[1][0])
                up[i][1] += both(a + f[0][1], b + f[1][1])
            chances.append(1 / (1 + exp(max(-700.0, min(700.0, up[i][0] - up[i][1])))))
        return chances


def both(a: float, b: float) -> float:
    """Logarithm of the sum of two probabilities given by their logarithms."""
    return max(a, b) + log(1 + exp(-abs(a - b)))


def fit_pages(pages: DataFrame, html: str = "html", label: str | None = None, sample: int = 5000) -> PageModel:
    """Learn from about ``sample`` pages, chosen by a hash of their source.

    With ``label``, a column of the pages' main texts, a text is content if it
    is part of that. Without it, pages that mark their article in the source
    label themselves; others are left out. Parts that name themselves (menus,
    adverts, comments, articles) and short blocks of links count as seen
    before, so the model knows them even if no labelled page has them.
    """
    rows = pages.select(F.col(html).alias("html"), (F.col(label) if label else F.lit(None).cast("string")).alias("main"))
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) <= share * 1_000_003)

    def start() -> Work:
        reader = Reader()

        def work(texts: list[str | None]) -> list[list]:
            seen = []
            for source in texts:
                page, _, main = (source or "").partition("\0")
                tree = reader.read(page)
                labels = [t is not None and t in main for t in tree.texts] if label else marked(tree)
                for i, parent in enumerate(tree.parents if label and main else []):
                    for up in [parent] * (labels[i] and parent > 0):  # a part with content is content
                        labels[up] = True
                seen.append([f"{int(labels[p])}{int(c)}{look}" for look, p, c in
                             zip(tree.looks[1:], tree.parents[1:], labels[1:])
                             if labels[p] is not None and c is not None] if labels else [])
            return [seen]

        return work

    source = chosen.select(F.concat("html", F.lit("\0"), F.coalesce("main", F.lit(""))).alias("source"))
    counts = map_texts(source, "source", "seen array<string>", start) \
        .select(F.explode("seen").alias("seen")).groupBy("seen").count().collect()
    looks = {"other part": [1000.0, 0.01], "named part": [20.0, 0.0002], "main part": [0.01, 1000.0], "linked short": [20.0, 0.5]}
    follows = [[20.0, 1.0], [1.0, 20.0]]
    for r in counts:
        parent, child, look = int(r["seen"][0]), int(r["seen"][1]), r["seen"][2:]
        looks.setdefault(look, [0.5, 0.5])[child] += r["count"]
        if look not in (*OTHER_PARTS, "main part"):
            follows[parent][child] += r["count"]
    totals = [sum(v[c] for v in looks.values()) for c in (0, 1)]
    return PageModel({k: (log(a / totals[0]), log(b / totals[1])) for k, (a, b) in looks.items()},
                     [[log(x / sum(row)) for x in row] for row in follows])


def extract_text(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` added: the blocks that are content, in page order, joined by one space.

    White space inside a block becomes one space. A page without content, an
    empty page and a null page get the empty text. A column ``text`` that the
    table already has is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def start() -> Work:
        reader, known = Reader(), sent.value

        def main(source: str | None) -> str:
            tree = reader.read(source)
            return " ".join(t for t, c in zip(tree.texts, known.marginals(tree)) if t and c > 0.5)

        return lambda texts: [[main(t) for t in texts]]

    return map_texts(pages, html, "text string", start)
