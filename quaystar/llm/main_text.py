"""The main text of web pages, by scoring the page's tree."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.llm.encoding import slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^"'<>]|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S)
# Elements whose content is no page text, up to their end tag. Without one, the first kind hides the rest of the page.
RAW = {"script", "style", "title", "textarea", "iframe"}
HIDDEN = RAW | {"noscript", "template", "svg", "object", "select", "button"}
# Elements that hold other blocks, and those that only begin and end a block of text.
CONTAINERS = {"html", "body", "article", "main", "section", "div", "nav", "aside", "header", "footer", "form", "table", "tr", "td",
              "th", "tbody", "thead", "tfoot", "ul", "ol", "dl", "blockquote", "figure", "fieldset", "details", "dialog", "menu", "center"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "address", "hr", "figcaption", "summary", "caption", "head"}
FURNITURE = {"nav", "aside", "header", "footer", "form", "menu", "dialog", "head"}
# Elements and names that never hold the page's text, however much they contain.
NEVER = {"nav", "aside", "footer", "menu", "dialog", "head", "comment", "comments", "disqus", "sidebar", "navigation", "related", "cookie", "cookies", "consent"}
# A container's own header holds its title.
HEADERS = {"header", "banner", "masthead"}
# Words in class, id and role that mark page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "search", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Whole names that mark the container of the page's content.
CONTENT_NAMES = {"main", "content", "article", "post", "entry", "story", "main-content", "article-body", "article-content", "post-body",
                 "post-content", "entry-content", "story-body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TABLE_PARTS = {"tbody", "thead", "tfoot", "tr"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def suspicion(tag: str, attributes: str, in_content: bool = False) -> int:
    """How much an element looks like page furniture by its tag and the words in its class, role or id.

    0: not at all. 1: a word of a longer name, as in ``with-sidebar``, which wrappers of the whole page have too. 2: a
    tag or whole name. 3: one that never holds the page's text. Ids of headings and, within the content, of
    sections are made from their titles, so they tell nothing; other ids within the content count as whole names only.
    Headings and the headers of articles hold titles.
    """
    titled = in_content or tag in HEADINGS
    if tag in FURNITURE and not (titled and tag in HEADERS):
        return 3 if tag in NEVER else 2
    if not attributes or tag in ("html", "body", "article", "main"):
        return 0
    most = 0
    for found in NAMES.finditer(attributes):
        is_id = found[1].lower() == "id"
        if is_id and (tag in HEADINGS or (in_content and tag == "section")):
            continue
        for name in (found[2] or found[3] or found[4] or "").lower().split():
            if name in FURNITURE_NAMES and not (titled and name in HEADERS):
                most = max(most, 3 if name in NEVER else 2)
        if not most and not (is_id and in_content):
            words = {part.lower() for part in NAME_PARTS.findall(found[2] or found[3] or found[4] or "")} & FURNITURE_NAMES
            most = int(bool(words - HEADERS if titled else words))
    return most


def has_furniture_id(attributes: str) -> bool:
    """Whether a word of the id names furniture, which within the content needs links as support."""
    return any(part.lower() in FURNITURE_NAMES for found in NAMES.finditer(attributes) if found[1].lower() == "id"
               for part in NAME_PARTS.findall(found[2] or found[3] or found[4] or ""))


def content_rank(tag: str, attributes: str) -> int:
    """3 for an article, 2 for the page's main element, 1 for a container named as content, else 0."""
    if tag in ("article", "main"):
        return 3 if tag == "article" else 2
    if not attributes or tag in ("html", "body"):
        return 0
    return int(any(name.lower() in CONTENT_NAMES for found in NAMES.findall(attributes) for name in "".join(found[1:]).split()))


def mostly_links(blocks: list[tuple[int, str, int]], parents: list[int]) -> set[int]:
    """The containers with over half of their text in links."""
    excess = [0] * len(parents)
    for node, text, links in blocks:
        excess[node] += 2 * links - len(text)
    for node in range(len(parents) - 1, 0, -1):
        excess[parents[node]] += excess[node]
    return {node for node, more in enumerate(excess) if more > 0}


def furniture(suspicions: list[int], parents: list[int], texts: list[int]) -> set[int]:
    """The containers that are page furniture, judged by how much of the page's text would go with them.

    ``texts`` has the text directly in each container. Text in no suspicious container is the page's own. The least
    suspicious containers are judged first, of equals those with the most text: one that has more text than what is
    known as the page's own holds the page itself, and what is in it is then judged in turn. A tag or whole name is
    only overruled when next to nothing is left without it.
    """
    own = texts[:]
    inside = defaultdict(list)
    around = [-1] * len(parents)
    for node in range(1, len(parents)):
        parent = parents[node]
        around[node] = parent if suspicions[parent] else around[parent]
        if suspicions[node]:
            inside[around[node]].append(node)
    for node in range(len(parents) - 1, 0, -1):
        if not suspicions[node]:
            own[parents[node]] += own[node]
    # What a container would add, with the containers in it that would be judged next.
    whole = own[:]
    for node in range(len(parents) - 1, 0, -1):
        if suspicions[node] in (1, 2) and around[node] >= 0:
            whole[around[node]] += whole[node]
    known, found = own[0], set()
    waiting = [(suspicions[node], -whole[node], node) for node in inside[-1]]
    heapify(waiting)
    while waiting:
        level, text, node = heappop(waiting)
        if (level == 1 and -text > known) or (level == 2 and -text > max(10 * known, 200)):
            known += own[node]
            for inner in inside[node]:
                heappush(waiting, (suspicions[inner], -whole[inner], inner))
        else:
            found.add(node)
    return found


def main_text(page: str) -> str:
    """The page's article as one line per block of text.

    Every block of text gives points for its length and its commas to its container, half of them
    to the next one and so on, less the share of its text that is links. From the container with
    the most points the article, main element or content container around it is taken, if there
    is one. It is kept whole, with the text that stands directly beside it and those of its
    sibling containers that have at least a fifth of its points; menus, headers, footers, sidebars, forms, notices,
    adverts and comments are left out everywhere. A wrapper that only sounds like one of these but holds the page's text
    is kept. Unclosed and stray tags are tolerated.
    """
    # Containers by number: tag, parent, how suspicious they are, and the points and text in them.
    tags, parents, suspicions, ranks, texts = ["html"], [-1], [0], [0], [0]
    # Whether a container is in the content, and those there whose id has a word for furniture.
    in_content, doubtful = [False], set()
    at, blocks, parts = 0, [], []
    linked, in_link, block_out = 0, False, False
    open_tags, unclosed = Counter(), set()

    def end_block() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and not block_out:
                blocks.append((at, text, min(linked, len(text))))
                texts[at] += max(0, len(text) - linked)
            parts = []
        linked = 0

    position, size = 0, len(page)
    while position < size:
        found = TAG.search(page, position)
        text = page[position:found.start() if found else size]
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)
        if not found:
            break
        position = found.end()
        tag = (found[2] or "").lower()
        if tag in HIDDEN:
            if not found[1] and not found[3].endswith("/") and tag not in unclosed:
                # A button or a list of choices ends where the next one begins.
                closing = re.compile(rf"<(/?){tag}\b[^>]*>" if tag in ("button", "select") else rf"<(/){tag}\b[^>]*>", re.I).search(page, position)
                if closing and closing[1]:
                    position = closing.end()
                elif tag in RAW:
                    position = size
                elif not closing:
                    unclosed.add(tag)
        elif tag == "a":
            in_link = not found[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            block_out = not found[1] and suspicion(tag, found[3], in_content[at]) > 0
        elif tag in CONTAINERS:
            end_block()
            block_out = False
            if not found[1]:
                tags.append(tag)
                parents.append(at)
                suspicions.append(suspicion(tag, found[3], in_content[at]))
                texts.append(0)
                ranks.append(content_rank(tag, found[3]))
                if in_content[at] and found[3] and has_furniture_id(found[3]):
                    doubtful.add(len(tags) - 1)
                in_content.append(in_content[at] or ranks[-1] > 0)
                at = len(tags) - 1
                open_tags[tag] += 1
            elif open_tags[tag]:
                while tags[at] != tag:
                    open_tags[tags[at]] -= 1
                    at = parents[at]
                open_tags[tag] -= 1
                at = parents[at]
    end_block()

    out = furniture(suspicions, parents, texts)
    left_out = [False] * len(tags)
    for n in range(1, len(tags)):
        left_out[n] = left_out[parents[n]] or n in out
    blocks = [block for block in blocks if not left_out[block[0]]]
    if not blocks:
        return ""
    points = [0.0] * len(tags)
    for node, text, links in blocks:
        worth = (1 + text.count(",") + min(len(text) / 100, 10)) * (1 - links / len(text))
        while node >= 0 and worth > 0.01:
            points[node] += worth
            node, worth = parents[node], worth / 2
    best = max(range(len(tags)), key=points.__getitem__)
    while tags[best] in TABLE_PARTS:
        best = parents[best]
    node = top = best
    while node >= 0:
        if ranks[node] and ranks[node] >= ranks[top]:
            top = node
        node = parents[node]
    beside = parents[top]
    kept = [n == top or (parents[n] == beside and n > 0 and points[n] >= 0.2 * points[top]) for n in range(len(tags))]
    dropped = mostly_links(blocks, parents) & doubtful if doubtful else doubtful
    for n in range(1, len(tags)):
        kept[n] = (kept[n] or kept[parents[n]]) and n not in dropped
    return "\n".join(text for node, text, links in blocks if kept[node] or (node == beside and 2 * links <= len(text)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    ``pages`` needs page_id, url and html. Null html is empty, a page without main text gives the
    empty text, repeated rows get one result each, an empty table gives an empty result, and other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("html")):
                texts = [main_text(page.as_py() or "") for page in part]
                yield pa.RecordBatch.from_arrays([
                    batch.column("page_id").slice(first, len(part)), batch.column("url").slice(first, len(part)),
                    pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
