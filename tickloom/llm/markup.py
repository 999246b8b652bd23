"""Parse HTML, including malformed markup, into flat lists of elements and text nodes."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator

# Groups of tag names from the HTML standard.
CONTAINER_TAGS = frozenset("body main article section div center td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body base link meta".split())
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_AUTO_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ("table",)),
}

# The pattern cannot fail or backtrack once a tag starts, so malformed HTML parses in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
# Truncate to stay under Python's int parsing limit; eight digits already exceed any code point.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Page:
    """A parsed page's elements and text nodes in document order, with the body as element 0.

    Each text node is an ``(element, block, text)`` tuple. The block index increases whenever a
    block element opens or closes. Comments, scripts, styles and the title are skipped.
    """

    def __init__(self, markup: str) -> None:
        self.tags, self.parents = ["body"], [-1]
        self.attributes: list[dict[str, str]] = [{}]
        self.texts: list[tuple[int, int, str]] = []
        self._path, self._block = [0], 0
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        for text, is_end_tag, tag, attributes in _tokenize(markup):
            if text:
                text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                self.texts.append((self._path[-1], self._block, text))
            if tag and tag not in _IMPLIED_TAGS:
                self._block += tag in BLOCK_TAGS
                if is_end_tag:
                    self._end((tag,))
                else:
                    self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end(("p",))
        if tag in _AUTO_CLOSE_RULES:
            self._end(*_AUTO_CLOSE_RULES[tag])
        if tag == "br":
            self.texts.append((self._path[-1], self._block, " "))
        self.tags.append(tag)
        self.parents.append(self._path[-1])
        pairs = _ATTRIBUTE_PATTERN.findall(attributes)
        self.attributes.append({name.lower(): "".join(value) for name, *value in pairs})
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._path))
            self._path.append(len(self.tags) - 1)

    def _end(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ("body",)
    ) -> None:
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth > max(self._depths[tag][-1] for tag in scope_tags):
            while len(self._path) > depth:
                closed_tag = self.tags[self._path.pop()]
                self._depths[closed_tag].pop()
                self._block += closed_tag in BLOCK_TAGS


def _tokenize(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup token."""
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        is_non_rendered = not slash and tag in _END_TAG_PATTERNS
        yield markup[position : match.start()], bool(slash), (
            "" if is_non_rendered else tag
        ), attributes
        position = match.end()
        if is_non_rendered and not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(markup, position).start()
    yield markup[position:], False, "", ""
