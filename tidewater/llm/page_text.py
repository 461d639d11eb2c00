"""Main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to the elements around
it: all to its parent, half of them to the one above, and so on. An element's points shrink by
the share of its text that is links. The element with most points holds the article; what stands
beside it is kept as well, unless it is mostly links. Menus, forms, adverts and the like are known by
their tags and names and take no part, except where one turns out to hold the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.sources.lake import read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
_DROPPED = frozenset("head title script style noscript template select textarea iframe object svg canvas audio video".split())
#: The only elements of a head; anything else begins the body, whose tag may be left out.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that are not the article, unless a careless page wraps it in them.
_ASIDES = frozenset("nav footer aside form dialog menu".split())
#: Elements that end a block of text where they begin and end.
_BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead "
    "tbody tfoot tr td th figure figcaption hr address details summary header footer nav aside form fieldset".split()
)
#: Elements that are paragraphs themselves, so that their points go to what is around them.
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption".split())
#: A start tag that ends an open element of the same kind, up to the element that holds the list or table.
_ENDS_OPEN = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names of what is not the article, even in the midst of it.
_ASIDE_NAME = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo|promos|promotions?|comments?|disqus|replies|sidebar|nav|navbar|navigation|menu|"
    r"breadcrumbs?|footer|cookies?|consent|popup|modal|newsletter|subscribe|share|sharing|related|recommended|"
    r"contentinfo|complementary"
)
#: Names of what is not the article beside it; within it they are boxes or sections of its own.
_FURNITURE_NAME = re.compile(r"banner|masthead|notices?|widget|social|login|search|dialog|alert")
#: Words that go with such a name without changing what it means.
_PLAIN_WORD = re.compile(
    r"\d*|area|articles?|bar|block|body|bottom|box|buttons?|container|form|global|group|header|holder|icons?|inner|"
    r"items?|js|left|links?|list|main|media|outer|page|panel|posts?|primary|right|secondary|section|signup|site|slot|"
    r"stories|thread|title|top|unit|wrap|wrapper"
)
_READERS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])")
_BESIDE, _ANYWHERE = 1, 2


def _named(names: str) -> int:
    """Where a class, id or role says that an element is not the article: nowhere (0), beside it or anywhere.

    A name counts as a whole: "related-posts" is an aside, "related-work" and "has-sidebar" are not.
    """
    mark = 0
    for name in names.lower().split():
        words = [w for w in re.split("[_-]+", name) if not _PLAIN_WORD.fullmatch(w)]
        if words and all(_ASIDE_NAME.fullmatch(w) or _FURNITURE_NAME.fullmatch(w) for w in words):
            mark = max(mark, _ANYWHERE if any(map(_ASIDE_NAME.fullmatch, words)) else _BESIDE)
    return mark


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    dropped: bool = False
    #: Where the element's own tag or names rule it out, and where those around it do as well.
    mark: int = 0
    out: int = 0
    readers: bool = False
    #: Characters outside links.
    prose: int = 0
    #: How many articles hold the element, itself included.
    articles: int = 0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def around(self) -> Iterator[Element]:
        """The element and all that hold it."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent

    def worth(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


@dataclass
class Block:
    parts: list[tuple[str, Element, bool]]
    home: Element
    text: str = ""
    link_chars: int = 0

    def read(self) -> str:
        """Set and return the text that is not ruled out everywhere."""
        kept = [(data, linked) for data, element, linked in self.parts if element.out < _ANYWHERE and element.tag != "button"]
        self.text = " ".join("".join([data for data, _ in kept]).split())
        self.link_chars = sum(len(data.strip()) for data, linked in kept if linked)
        return self.text


class PageReader(HTMLParser):
    """Turns a page into blocks of text, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None)]
        self.elements = self.open[:]
        self.blocks: list[Block] = []
        self.now: list[tuple[str, Element, bool]] = []
        #: How many elements of each tag are open, so that the open ones are only searched for what is there.
        self.count: Counter[str] = Counter()

    def end_block(self) -> None:
        if self.now:
            home = next(e for e in reversed(self.open) if e.tag in _BLOCKS or e.parent is None)
            self.blocks.append(Block(self.now, home))
            self.now = []

    def close_to(self, index: int) -> None:
        """Close the open elements from ``index`` on."""
        if any(e.tag in _BLOCKS for e in self.open[index:]):
            self.end_block()
        for element in self.open[index:]:
            self.count[element.tag] -= 1
            if element.tag == "button":
                element.mark = 0  # never closed, so more than the button's label is in it
        del self.open[index:]

    def close_open(self, tags: set[str], within: set[str]) -> None:
        if not any(self.count[tag] for tag in tags):
            return None
        for index in range(len(self.open) - 1, 0, -1):
            if self.open[index].tag in tags:
                return self.close_to(index)
            if self.open[index].tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.close_open({"head"}, set())
        if tag in _VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.now.append((" ", self.open[-1], False))
            return
        if tag in _BLOCKS:
            self.close_open({"p"}, {"table", "td", "th", "button"})
            self.end_block()
        if tag in _ENDS_OPEN:
            self.close_open(*_ENDS_OPEN[tag])
        element = Element(tag, self.open[-1], self.open[-1].dropped or tag in _DROPPED)
        if not element.dropped:
            self.mark(element, dict(attrs))
            self.elements.append(element)
        self.open.append(element)
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside void elements the slash means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def mark(self, element: Element, attrs: dict[str, str | None]) -> None:
        tag = element.tag
        if tag in _ASIDES or tag == "button" or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            element.mark = _ANYWHERE
        elif tag == "header" and not any(self.count[t] for t in _ARTICLE):
            element.mark = _ANYWHERE  # a page's header; an article's own holds its title
        if not attrs or tag in ("html", "body", "main"):
            return
        # A heading's id is made from its words, and an article's from its title.
        told = ("class",) if tag == "article" or tag in _HEADINGS else ("class", "id", "role")
        names = " ".join([attrs.get(name) or "" for name in told])
        if found := _named(names):
            # Within a line of text only a clear name counts.
            element.mark = max(element.mark, found if tag in _BLOCKS or found == _ANYWHERE else 0)
            element.readers = bool(_READERS_NAME.search(names.lower()))

    def handle_endtag(self, tag: str) -> None:
        if tag == "button" and self.count[tag]:
            button = next(e for e in reversed(self.open) if e.tag == tag)
            self.close_open({tag}, set())
            button.mark = _ANYWHERE
        else:
            self.close_open({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_open({"head"}, set())
        if not self.open[-1].dropped:
            linked = self.count["a"] > 0
            self.now.append((data, self.open[-1], linked))
            if not linked:
                self.open[-1].prose += len(data.strip())


def _spread_marks(elements: list[Element]) -> None:
    for element in elements:
        element.out = max(element.mark, element.parent.out if element.parent else 0)


def _holders(element: Element, seen: set[int]) -> Iterator[Element]:
    """The element and all that hold it, up to the first that was seen before."""
    for holder in element.around():
        if id(holder) in seen:
            return
        seen.add(id(holder))
        yield holder


def _clear_marks(elements: list[Element]) -> None:
    """Take the marks off what holds the article after all.

    That is what holds an article element with more text than all that is unmarked, or most of the
    page's text while no article element stands elsewhere. Readers' comments often outgrow what they
    are about, so their size counts only where nothing else has text.
    """
    _spread_marks(elements)
    if not any(e.mark for e in elements):
        return
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
    total = elements[0].prose
    free = total - sum(e.prose for e in elements[1:] if e.out and not e.parent.out)
    articles = 0
    for element in elements:
        is_article = element.tag in _ARTICLE and not element.out
        articles += is_article
        element.articles = is_article + (element.parent.articles if element.parent else 0)
    seen: set[int] = set()
    for element in elements:
        if element.tag in _ARTICLE and element.out and not element.mark and element.prose > free:
            for holder in _holders(element, seen):
                holder.mark = 0
        elif element.mark and element.prose * 2 > total and not (element.readers and element.prose < total):
            if element.articles == articles:
                element.mark = 0
    _spread_marks(elements)


def _pass_points(blocks: list[Block], elements: list[Element]) -> None:
    for block in blocks:
        first = block.home.parent if block.home.tag in _PARAGRAPHS and block.home.parent else block.home
        first.points += 1 + block.text.count(",") + len(block.text) / 100
        block.home.chars += len(block.text)
        block.home.link_chars += min(block.link_chars, len(block.text))
    for element in reversed(elements[1:]):  # what an element holds comes after it
        element.parent.points += element.points / 2
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _belongs(part: Element | Block, chars: int) -> bool:
    """Whether something beside the article's main element is part of it: most of its text is not links."""
    return part.link_chars * 2 < chars


def main_text(html: str | None) -> str:
    """The article's blocks, white space collapsed, joined by blank lines; empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    _clear_marks(reader.elements)
    blocks = [block for block in reader.blocks if block.home.out < _ANYWHERE and block.read()]
    scored = [block for block in blocks if not block.home.out]
    if not scored:
        return ""
    _pass_points(scored, reader.elements)
    best = max((e for e in reader.elements if e.chars and e.tag not in _PARAGRAPHS), key=Element.worth)
    # An element that says it is the article is taken whole.
    best = next((e for e in best.around() if e.tag in _ARTICLE), best)
    # Parts of the article stand next to it, or anywhere in an article or main element that holds it.
    outer = next((e for e in reversed([*best.around()]) if e.tag in _ARTICLE and e is not best), best.parent)
    beside = set()
    for element in best.around():
        beside.add(id(element))
        if element is outer:
            break
    # Each element's part is what holds it and stands directly in one of these.
    parts: dict[int, Element] = {}
    for element in reader.elements:
        if id(element) not in beside and element.parent:
            part = element if id(element.parent) in beside else parts.get(id(element.parent))
            if part:
                parts[id(element)] = part
    kept = []
    for block in blocks:
        part = parts.get(id(block.home))
        if part is None and id(block.home) not in beside:
            continue
        holder, below, chars = (part.parent, part, part.chars) if part else (block.home, block, len(block.text))
        if holder is best or (not block.home.out and _belongs(below, chars)):
            kept.append(block.text)
    return "\n\n".join(kept)


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Return the id, ``url`` and main ``text`` of every page; null and empty pages have empty text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], [id_col, "url", "text"])

    schema = StructType([pages.schema[id_col], pages.schema["url"], StructField("text", StringType())])
    return pages.select(id_col, "url", html_col).mapInArrow(scan, schema)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return page_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
