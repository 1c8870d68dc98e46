"""Tokenize an HTML page into a flat sequence of tags and text nodes, each labelled with its page zone."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

TEXTS = WORDS, LINKED_WORDS, HEADLINE_WORDS = "#words", "#linked", "#headline"
PLAIN, MAIN, ARTICLE, FRAME, ASIDE = range(5)

# Element names, by their role in the HTML standard.
UNRENDERED_ELEMENTS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
CONTAINER_ELEMENTS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
# Element names, roles and class/id keywords. An article can start inside an unclosed FRAME, but never inside an ASIDE.
BOILERPLATE_ELEMENTS = frozenset(
    "button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs consent "
    "contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
ASIDE_ELEMENTS = frozenset(["aside", "template"])
ASIDE_KEYWORDS = frozenset(
    "comment comments complementary discussion disqus recommended related replies reply".split()
)

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A class such as "has-sidebar" marks a wrapper, not the sidebar itself.
WRAPPER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
UNRENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I)
    for name in UNRENDERED_ELEMENTS
}


class Token(NamedTuple):
    """A tag or a text node with its decoded `text`.

    `name` is the element name for a tag, or one of TEXTS for a text node. `container` is the start offset of the
    innermost container element.
    """

    name: str
    zone: int
    container: int
    start: int
    text: str = ""


def _classify_zone(
    name: str, attributes: str, parent_zone: int, article_seen: bool
) -> int:
    """Return the zone for the contents of an element opened in `parent_zone`."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        if name not in ("html", "body")
        else ""
    )
    keywords = {
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", WRAPPER_CLASS_PATTERN.sub("", hints)
        )
    }
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    if (
        parent_zone == ASIDE
        or is_hidden
        or name in ASIDE_ELEMENTS
        or keywords & ASIDE_KEYWORDS
    ):
        return ASIDE
    if parent_zone == FRAME and article_seen:
        return FRAME
    if name == "article" or attrs.get("itemprop") == "articleBody":
        return ARTICLE
    if name == "main" or attrs.get("role") == "main":
        return ARTICLE if parent_zone == ARTICLE else MAIN
    # A header inside an article contains the headline, so it is not boilerplate.
    exempt = {"header"} if parent_zone == ARTICLE else set()
    return (
        FRAME
        if name in BOILERPLATE_ELEMENTS - exempt
        or keywords & BOILERPLATE_KEYWORDS - exempt
        else parent_zone
    )


def tokenize(page: str) -> Iterator[Token]:
    """Yield the tokens of a page, tolerating malformed markup and skipping comments, scripts and styles."""
    stack = [("", PLAIN, -1)]
    open_count = Counter()
    position = 0
    article_seen = False

    def close_element(name: str) -> tuple[int, int]:
        while True:
            closed_name, zone, container = stack.pop()
            open_count[closed_name] -= 1
            if closed_name == name:
                return zone, container

    while position < len(page):
        tag = MARKUP_PATTERN.search(page, position)
        start = tag.start() if tag else len(page)
        if start > position:
            text_type = (
                HEADLINE_WORDS
                if open_count["h1"]
                else LINKED_WORDS if open_count["a"] else WORDS
            )
            yield Token(
                text_type,
                *stack[-1][1:],
                position,
                decode_references(page[position:start]),
            )
        position = tag.end() if tag else start
        if not tag or not tag[2]:
            continue
        name, is_self_closing = tag[2].lower(), tag[3].endswith("/")
        if tag[1]:
            yield Token(
                name,
                *(close_element(name) if open_count[name] else stack[-1][1:]),
                start,
            )
        elif name in UNRENDERED_ELEMENTS and not is_self_closing:
            position = UNRENDERED_END_PATTERNS[name].search(page, position).end()
        else:
            innermost = stack[-1][0]
            if (
                innermost == "p"
                and name in BLOCK_ELEMENTS
                or innermost == name
                and name in CLOSED_BY_SIBLING
            ):
                close_element(innermost)
            has_hints = (
                tag[3]
                or name in BOILERPLATE_ELEMENTS
                or name in ASIDE_ELEMENTS
                or name in ("article", "main")
            )
            zone = (
                _classify_zone(name, tag[3], stack[-1][1], article_seen)
                if has_hints
                else stack[-1][1]
            )
            article_seen |= zone == ARTICLE
            if name not in VOID_ELEMENTS and not is_self_closing:
                stack.append(
                    (name, zone, start if name in CONTAINER_ELEMENTS else stack[-1][2])
                )
                open_count[name] += 1
            yield Token(name, zone, stack[-1][2], start)


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range numeric references become the replacement character."""
    if "&#" in text:
        text = re.sub(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9])", r"&#0\1", text)
    return html.unescape(text)
