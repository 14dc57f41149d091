"""Main text of web pages by two passes of block rules.

The first pass reads each block of text by itself: its length, its share of stop words and its share of link text make
it good, bad, or undecided. The second pass gives undecided short blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of the languages that pages are expected in.
STOP_WORDS = frozenset((
    "the of and to in a is that for it was on with as by at from are be this an or which have not were his her they you he she we but had has "
    "der die das und in zu den von mit ist des im für auf nicht ein eine als auch es an werden aus er hat dass sie nach bei um am sind noch wie "
    "le la les de des et un une du en est que qui dans pour sur pas au par avec il elle ce se plus ne sont aux ou son sa "
    "el los las y una por con no para es al lo como más su del o se fue ha sus le ya entre").split())
#: Characters of scripts other than Latin.
_OTHER_SCRIPT = re.compile("[\u0370-\u1cff\u1f00-\u1fff\u2e80-\ua4ff\ua800-\uaaff\uabc0-\ud7ff\uf900-\ufaff\ufb1d-\uffdc\U00010000-\U0001cfff\U00020000-\U0003ffff]+")
#: Elements that never hold main text, those that do not end a block, and those without content.
DROPPED = frozenset("head script style noscript template nav footer aside select button textarea iframe svg object canvas dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of a page's head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: By start tag, the open elements whose end it implies, each kind with the elements that such an end does not leave.
IMPLIED_ENDS: dict[str, list[tuple[tuple[str, ...], frozenset[str]]]] = {}
for _names, _ended, _within in (
        ("address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu "
         "nav ol p pre search section summary table ul", "p", "button caption object table td template th"),
        ("li", "li", "menu ol table template ul"),
        ("dd dt", "dd dt", "dl table template"),
        ("option optgroup", "option", "datalist select"),
        ("optgroup", "optgroup", "select"),
        ("td th tr tbody thead tfoot", "td th caption", "table template"),
        ("tr tbody thead tfoot", "tr", "table template"),
        ("tbody thead tfoot", "tbody thead tfoot", "table template")):
    for _name in _names.split():
        IMPLIED_ENDS.setdefault(_name, []).append((tuple(_ended.split()), frozenset(_within.split())))
#: Words in class, id or role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|legal|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|side|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Names that tell what a page has or shows, not what the element is.
_STATE = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|opened|closed|collapsed|expanded))(?!\S)", re.I)
_COMMENT = re.compile(r"(?:^|[\s_-])(?:comment|reply)(?:$|[\s_-])", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea|title|noscript)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S | re.I)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _steps(page: str) -> tuple[list[tuple[int, int, str, list[int], int | None]], list[list]]:
    """Tags of a page and the elements that they open and close, also where an end tag is left out.

    A step is a tag's begin and end in the page, its name, the elements it closes and the one it opens. An element is its
    name, its attributes, and whether it holds the main part of the page: a ``main``, an ``h1``, or an article that is
    neither a comment nor part of another one.
    """
    steps: list[tuple[int, int, str, list[int], int | None]] = []
    elements: list[list] = []
    stack: list[int] = []
    count: defaultdict[str, int] = defaultdict(int)

    def close(place: int) -> list[int]:
        closed = stack[place:]
        del stack[place:]
        for i in closed:
            count[elements[i][0]] -= 1
        return closed

    def last(names: tuple[str, ...], within: frozenset[str] = frozenset()) -> int | None:
        """Place of the innermost open element with one of the names, unless an element of ``within`` is further in."""
        if sum(map(count.__getitem__, names)):
            for place in range(len(stack) - 1, -1, -1):
                if elements[stack[place]][0] in names:
                    return place
                if elements[stack[place]][0] in within:
                    break
        return None

    at = 0
    for token in _TOKEN.finditer(page):
        if stack and elements[stack[-1]][0] == "head" and page[at : token.start()].strip():
            steps.append((at, at, "head", close(len(stack) - 1), None))
        at = token.end()
        tag, closed, opened = (token[3] or "").lower(), [], None
        if token[2]:
            if (place := last((tag,))) is not None:
                closed = close(place)
        elif tag:
            if count["head"] and (tag == "body" or tag not in IN_HEAD and elements[stack[-1]][0] == "head"):
                closed += close(last(("head",)))
            for ended, within in IMPLIED_ENDS.get(tag, ()):
                while (place := last(ended, within)) is not None:
                    closed += close(place)
            if tag in ("main", "h1") or tag == "article" and not count["article"] and not any(_COMMENT.search(" ".join(x)) for x in _NAMED.findall(token[4])):
                if not any(count[name] for name in DROPPED):
                    for i in reversed(stack):
                        if elements[i][2]:
                            break
                        elements[i][2] = True
            if tag not in VOID and not token[4].endswith("/"):
                opened = len(elements)
                elements.append([tag, token[4], False])
                stack.append(opened)
                count[tag] += 1
        steps.append((token.start(), at, tag, closed, opened))
    if stack and elements[stack[-1]][0] == "head" and page[at:].strip():
        steps.append((at, at, "head", close(len(stack) - 1), None))
    return steps, elements


def _is_furniture(tag: str, attributes: str) -> bool:
    """Whether an element's class, id or role names page furniture."""
    return tag not in ("html", "body", "article", "main") and any(
        FURNITURE.search(_STATE.sub(" ", " ".join(filter(None, x)))) for x in _NAMED.findall(attributes))


def blocks(page: str) -> Iterator[tuple[str, int, bool, bool]]:
    """Text of each block outside page furniture, how many of its characters are links, and whether it is a heading or in an article."""
    steps, elements = _steps(page)
    drops = [False] * len(elements)
    text, linked, dropped, links, heading, articles, at = [], 0, 0, 0, False, 0, 0

    def block() -> tuple[str, int, bool, bool]:
        return " ".join(html.unescape("".join(text)).split()), linked, heading, articles > 0

    for start, end, tag, closed, opened in steps:
        if start > at and not dropped:
            text.append(page[at:start])
            linked += (start - at) * bool(links)
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            if text and (found := block())[0]:
                yield found
            text, linked, heading = [], 0, False
        for i in closed:
            name = elements[i][0]
            dropped -= drops[i]
            links -= name == "a"
            articles -= name in ("article", "main")
        if opened is not None:
            _, attributes, holds_main = elements[opened]
            drops[opened] = tag in DROPPED or tag == "header" and not articles or not holds_main and (tag == "form" or _is_furniture(tag, attributes))
            dropped += drops[opened]
            links += tag == "a"
            articles += tag in ("article", "main")
            heading = heading or re.fullmatch("h[1-6]", tag) is not None
    if at < len(page) and not dropped:
        text.append(page[at:])
    if text and (found := block())[0]:
        yield found


def main_text(page: str | None, short: int = 70, long: int = 200, few: float = 0.05, links: float = 0.3) -> str:
    """The article of a page: good blocks in page order, joined by one space; empty for null.

    Blocks inside an ``article`` or ``main`` are good. Elsewhere, a block with more than ``links`` of link text is bad, and one of
    up to ``short`` characters is undecided. A longer one is good if it has ``few`` stop words or more. Without them it is good
    too, as stop words are listed for some languages only, unless it has ``long`` characters or more with hardly a space and in
    Latin script, such as encoded data. Undecided blocks follow their nearest decided neighbours, and are good where these
    differ or where no block is decided.
    """
    found = list(blocks(page or ""))
    labels: list[bool | None] = []
    for text, linked, heading, inside in found:
        words = [w.strip(".,;:!?()\"'").lower() for w in text.split()]
        stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
        if inside or linked > links * len(text):
            labels.append(inside)
        elif heading or len(text) <= short:
            labels.append(None)
        else:
            other = 0 if text.isascii() else sum(map(len, _OTHER_SCRIPT.findall(text))) / len(text)
            data = len(text) >= long and stops == 0 and len(words) < len(text) / 40 and other < 0.1
            labels.append(stops >= few or not data)
    before, after, last = [], [], None
    for label in labels:
        last = label if label is not None else last
        before.append(last)
    last = None
    for label in reversed(labels):
        last = label if label is not None else last
        after.append(last)
    good = (label if label is not None else x is not False or y is not False
            for label, x, y in zip(labels, before, reversed(after), strict=True))
    return " ".join(text for (text, *_), keep in zip(found, good, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points. Null and empty pages, and pages
    without a good block, have an empty text. Every row gives one row; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [main_text(page.as_py()) for page in part["html"]]
                yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
