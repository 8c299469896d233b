"""Main text of web pages: a minimum cut separates content blocks from boilerplate."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is never text of the page.
_HIDDEN = set("script style noscript template head title svg annotation annotation-xml iframe object canvas textarea select option datalist button".split())
# Elements that can stand in a head; any other one, and text, ends a head left open.
_IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
# Elements that end a block of text.
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = set("nav footer aside form menu dialog search fieldset".split())
_CONTENT = set("article main".split())
# Some servers wrap the whole page in one of these.
_WRAPPER = {"form", "fieldset"}
# Words in class, id and role that tell what an element is for, or only how its parts are laid out.
_BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|newsletter|subscribe|signup|login|"
    r"nav\w*|menus?|breadcrumbs?|toolbar|pagination|pager|side-?bar|widgets?|footer|masthead|site-?header|header|contentinfo|"
    r"complementary|comments?|comment-?list|disqus|respond|repl(?:y|ies)|discussion|share|sharing|"
    r"recommend\w*|popup|modal|overlay|skip)(?=$|[\s_-]|\d)|"
    # words that can also name a topic, as in `social-impact`, unless only words of layout follow
    r"(?:social|related|popular|trending|tags|copyright|legal|disclaimer|alert|search)"
    r"(?:[_-]?(?:\d+|area|articles?|bar|block|box|buttons?|container|content|feed|follow|footer|form|header|icons?|info|inner|items?|"
    r"links?|list|media|menu|module|nav|news|notice|panel|posts?|results?|row|section|share|stories|terms|text|topics|widget|wrap(?:per)?))*"
    r"(?=$|\s))",
    re.I,
)
# Names that hold such a word but tell of something else: `has-sidebar`, `entry-header`.
_OTHER_NAME = re.compile(r"(?:^|(?<=\s))(?:(?:has|with|no|without)[_-]\S+|(?:article|content|entry|post|story)[_-]+header)(?=$|\s)", re.I)
_COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|repl(?:y|ies)|discussion)(?=$|[\s_-]|\d)", re.I)
_CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body|text)(?=$|[\s_-])", re.I)
_SPACE = re.compile(r"\s+")
# Tags that a new block of the same kind closes when the page leaves them open.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = set("ul ol dl table div section article aside nav main footer header form body".split())


@dataclass
class Block:
    """One block of text with what the classifier looks at."""

    text: str
    parent: int  # number of the enclosing element
    tag: str
    linked: int  # characters inside links
    boilerplate: int = 0  # enclosing elements that are meant for boilerplate
    named: int = 0  # those that only their names call boilerplate
    content: int = 0  # and those meant for content
    element: int = 0  # number of its own element


@dataclass
class Element:
    """What an element's tag and names say, and how much text it holds."""

    parent: int
    core: bool = False  # an article or main
    boilerplate: bool = False
    named: bool = False
    comments: bool = False
    content: bool = False
    wrapper: bool = False  # a form or fieldset, which may hold the whole page
    plain: int = 0  # characters outside links and boilerplate elements


class _Reader(HTMLParser):
    """Cuts a page into blocks; copes with tags left open and closed twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, number, hidden
        self.open_blocks: list[int] = []  # places in it of elements that end a block
        self.tags: Counter[str] = Counter()  # how many of each tag are open
        self.elements = [Element(0)]
        self.text: list[str] = []
        self.linked = self.links = 0

    def finish_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            # a paragraph's own element is no neighbourhood; the one around it is
            inner = self.open[self.open_blocks[-1]] if self.open_blocks else ("body", 0, False)
            outer = self.open[self.open_blocks[-2]] if len(self.open_blocks) > 1 else inner
            self.blocks.append(Block(text, outer[1], inner[0], min(self.linked, len(text)), element=inner[1]))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.leave_head(tag == "body")
        if tag == "br":
            self.text.append(" ")
        if tag in _BLOCK:
            self.finish_block()
            if tag in _BLOCK - {"li", "dt", "dd", "tr", "td", "th"}:
                self.close_left_open({"p"})
            self.close_left_open(_CLOSES.get(tag, set()))
        if tag in _VOID:
            return
        _, parent, hidden = self.open[-1] if self.open else ("", 0, False)
        values = {k: v or "" for k, v in attrs}
        element = Element(parent, tag in _CONTENT)
        if tag not in ("body", "html"):
            names = _OTHER_NAME.sub("", " ".join(values.get(k, "") for k in ("class", "id", "role")))
            heading = tag == "header" and any(self.tags[t] for t in _CONTENT)  # of an article, not of the site
            element.boilerplate = tag in _BOILERPLATE or tag == "header" and not heading
            element.wrapper = tag in _WRAPPER
            element.named = not element.boilerplate and not heading and bool(_BOILERPLATE_NAME.search(names))
            element.comments = element.named and bool(_COMMENT_NAME.search(names))
            element.content = element.core or bool(_CONTENT_NAME.search(names))
        hidden = hidden or tag in _HIDDEN or "hidden" in values or "display:none" in values.get("style", "").replace(" ", "").lower()
        if tag in _BLOCK:
            self.open_blocks.append(len(self.open))
        self.tags[tag] += 1
        self.open.append((tag, len(self.elements), hidden))
        self.elements.append(element)
        self.links += tag == "a"

    def leave_head(self, anywhere: bool = False) -> None:
        """Close a head left open; `anywhere`: also with elements left open in it."""
        at = next((i for i, e in enumerate(self.open) if e[0] == "head"), None) if self.tags["head"] else None
        if at is not None and (anywhere or at == len(self.open) - 1):
            self.close_from(at)

    def close_left_open(self, tags: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                self.close_from(at)
                return
            if self.open[at][0] in _SCOPE:
                return

    def close_from(self, at: int) -> None:
        self.links -= sum(e[0] == "a" for e in self.open[at:])
        self.tags.subtract(e[0] for e in self.open[at:])
        del self.open[at:]
        while self.open_blocks and self.open_blocks[-1] >= at:
            self.open_blocks.pop()

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None) if self.tags[tag] else None
        if tag in _BLOCK:
            self.finish_block()
        if at is not None and (tag in _BLOCK or not any(e[0] in _SCOPE for e in self.open[at + 1 :])):
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.leave_head()
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def _free_wrappers(blocks: list[Block], elements: list[Element]) -> None:
    """Take forms that hold the page's article, or most of its running text, for mere wrappers.

    Running text stands in blocks of ten words or more; a form to fill in has few.
    """
    if not any(e.wrapper for e in elements):
        return
    inside = [False] * len(elements)  # in boilerplate other than such a wrapper
    for i, e in enumerate(elements):
        inside[i] = e.boilerplate and not e.wrapper or inside[e.parent]
    running, paragraphs, core = ([0] * len(elements) for _ in range(3))
    for block in blocks:
        if not inside[block.element] and block.text.count(" ") >= 9 and 2 * block.linked < len(block.text):
            running[block.element] += len(block.text)
            paragraphs[block.element] += 1
    whole = sum(running)
    for i in range(len(elements) - 1, 0, -1):  # elements are numbered from the outside in
        e = elements[i]
        core[i] += e.core and running[i]
        if e.wrapper and (core[i] or paragraphs[i] > 1 and 2 * running[i] > whole):
            e.boilerplate = False
        for total in (running, paragraphs, core):
            total[e.parent] += total[i]


def _judge_elements(blocks: list[Block], elements: list[Element]) -> None:
    """Count for each block what its enclosing elements are meant for.

    Names do not count against an element around the page's main article or
    most of its plain text: there they describe the layout.  Comments can be
    longer than the article, so they take no part in that, unless the page has
    nothing else.
    """
    _free_wrappers(blocks, elements)
    outside, talk = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements):
        outside[i] = e.boilerplate or outside[e.parent]
        talk[i] = e.comments and not e.content or talk[e.parent]
    for block in blocks:
        if not outside[block.element]:
            elements[block.element].plain += len(block.text) - block.linked
    for e in reversed(elements[1:]):
        elements[e.parent].plain += e.plain
    cores = [i for i, e in enumerate(elements) if e.core and not outside[i] and e.plain]
    at = max(cores, key=lambda i: (not talk[i], elements[i].plain), default=0)
    article = at > 0 and not talk[at]
    while at:
        elements[at].named = False
        at = elements[at].parent
    story = elements[0].plain - sum(e.plain for i, e in enumerate(elements) if talk[i] and not talk[e.parent])
    counts = [(0, 0, 0)] * len(elements)
    for i, e in enumerate(elements):
        # beside an article, a long notice is no article of its own unless it is called one
        most = 2 * e.plain > story and (e.content or not article) and not (talk[i] and story)
        boilerplate, named, content = counts[e.parent]
        counts[i] = boilerplate + e.boilerplate, named + (e.named and not most), content + e.content
    for block in blocks:
        block.boilerplate, block.named, block.content = counts[block.element]


def page_blocks(html: str) -> list[Block]:
    """The visible blocks of text of a page, in page order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish_block()
    _judge_elements(reader.blocks, reader.elements)
    return reader.blocks


def block_costs(block: Block) -> tuple[int, int]:
    """Costs of calling a block boilerplate and of calling it content.

    What its elements are meant for weighs most, then their names, links and
    length; a long plain paragraph outside any such element reads as content,
    and one inside content elements does so against a single name.
    """
    words = block.text.count(" ") + 1
    density = block.linked / len(block.text)
    content = 20 + 40 * min(block.content, 2) + min(words, 40) + 30 * (block.tag in ("h1", "p", "pre", "blockquote"))
    boilerplate = 400 * min(block.boilerplate, 2) + 160 * min(block.named, 2) + round(120 * density) + 20 * (words < 4 and block.tag not in ("p", "h1", "h2", "h3"))
    return content, boilerplate


def minimum_cut(content: list[int], boilerplate: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Label nodes (True: content) at least total cost, by maximum flow (Dinic's algorithm).

    `content[i]` is paid if node i is cut off from content, `boilerplate[i]` if
    it stays, and an edge (i, j, weight) if its ends get different labels.
    """
    n = len(content)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, forth: int, back: int) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i in range(n):
        # what both sides would pay cancels out
        both = min(content[i], boilerplate[i])
        if content[i] > both:
            link(source, i, content[i] - both, 0)
        if boilerplate[i] > both:
            link(i, sink, boilerplate[i] - both, 0)
    for a, b, weight in edges:
        link(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        at = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if not room[e])
                node = to[path[full] ^ 1]
                del path[full:]
                continue
            while at[node] < len(out[node]):
                e = out[node][at[node]]
                if room[e] and level[to[e]] == level[node] + 1:
                    break
                at[node] += 1
            if at[node] < len(out[node]):
                path.append(e)
                node = to[e]
            elif path:
                node = to[path.pop() ^ 1]
                at[node] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The page's content blocks, joined by an empty line; empty for a null page.

    Neighbouring blocks, and blocks under the same element, would rather share
    a label, so a short line inside an article stays with it.
    """
    blocks = page_blocks(html or "")
    edges: list[tuple[int, int, int]] = []
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i and (block.boilerplate, block.named) == (blocks[i - 1].boilerplate, blocks[i - 1].named):
            edges.append((i - 1, i, 10))
        if block.parent in last:
            edges.append((last[block.parent], i, 30))
        last[block.parent] = i
    costs = [block_costs(b) for b in blocks]
    kept = minimum_cut([c for c, _ in costs], [b for _, b in costs], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text to `pages` (html and any other columns, less html), one row per input row.

    A null or empty page, and one without content, has an empty text; an empty
    table gives no rows; a column `text` in the input is replaced.
    """
    kept = pages.drop("text", "html").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in kept} | {"text": texts})

    schema = pages.select(*(f"`{c}`" for c in kept), pages["html"].alias("text")).schema
    return pages.select("html", *(f"`{c}`" for c in kept)).mapInArrow(run, schema)
