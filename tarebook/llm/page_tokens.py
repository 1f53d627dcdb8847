"""Tokenize an HTML page into tags and text runs, each labeled with the page zone it belongs to."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones for tokens that are not in a content container (see :class:`Mark`). The first two occur only on
# pages that have such containers. FURNITURE is the boilerplate zone.
OUTSIDE = "outside"
BETWEEN = "between"
UNMARKED = "unmarked"
FURNITURE = "furniture"

# HTML elements, grouped by their role in text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_BY |= {"tr": ("tr", "td", "th"), "body": ("head",)}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# A name with one of these words describes a layout or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#(\d{9,})")


class Mark(NamedTuple):
    """Features of a content container: an element whose tag or role marks it as the main content.

    ``claim`` is the container type, ``article`` or ``main``. ``title`` is the location of an ``<h1>``: in the
    container itself (``own``), in a sibling article or a shorter enclosing ``<main>`` (``near``), in another
    container (``elsewhere``), or in none (``nowhere``). ``length`` is ``long`` if the container has at least half
    as many words as the page's longest one, otherwise ``short``. ``zone`` is the zone label of its tokens.
    """

    claim: str
    title: str
    length: str

    @property
    def zone(self) -> str:
        return " ".join(self)

    @classmethod
    def of(cls, zone: str) -> "Mark | None":
        return cls(*zone.split()) if " " in zone else None


class Token(NamedTuple):
    """A tag or a text run. ``name`` is the element's name for a tag, and the enclosing element's for a text run."""

    zone: str
    is_tag: bool
    name: str
    text: str
    weight: int


def tokenize_page(html: str) -> list[Token]:
    """Return the page's visible tags and text runs. ``weight`` is the word count for a text run and 1 for a tag."""
    parser = _PageParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
        )
    )
    parser.close()
    _assign_zones(parser.elements)
    tokens = []
    for element, text, n_words in parser.events:
        if text is not None:
            tokens.append(Token(element.zone, False, element.holder, text, n_words))
        elif element.parent.zone != FURNITURE:
            # Count only the outer tags of a boilerplate element, so that an ad doesn't split an article.
            zone = element.tag_zone or element.parent.zone
            tokens.append(
                Token(
                    zone,
                    True,
                    element.name,
                    "" if element.tag in INLINE_TAGS else " ",
                    1,
                )
            )
    return tokens


class _Element:
    __slots__ = "tag name parent holder unseen named_furniture rank words has_heading has_main zone tag_zone".split()

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "_Element | None"
    ) -> None:
        self.tag, self.parent = tag, parent
        self.name = tag if tag in INLINE_TAGS or tag in PROSE_TAGS else "div"
        inherits_holder = parent and (
            parent.holder == "a" or tag in INLINE_TAGS and tag != "a"
        )
        self.holder = parent.holder if inherits_holder else self.name
        self.unseen = bool(parent and parent.unseen) or tag in _INVISIBLE_TAGS
        self.named_furniture = tag == "form"
        self.rank = {"article": 2, "main": 1}.get(tag, 0)
        if attributes:
            self._read(attributes)
        self.words, self.has_heading, self.has_main, self.zone = (
            0,
            tag == "h1",
            self.rank == 1,
            UNMARKED,
        )
        self.tag_zone = None

    def _read(self, attributes: dict[str, str | None]) -> None:
        self.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        self.rank = self.rank or {"article": 2, "main": 1}.get(
            attributes.get("role"), 0
        )
        for attribute in (
            () if self.tag in ("html", "body", "main") else ("class", "id", "role")
        ):
            for name in (attributes.get(attribute) or "").split():
                parts = {part.lower() for part in _NAME_PARTS.findall(name)}
                self.named_furniture |= (
                    bool(parts & _BOILERPLATE_WORDS) and not parts & _MODIFIER_WORDS
                )


class _PageParser(HTMLParser):
    """Collects elements and tag and text events in document order. Tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", {}, None)]
        self.events: list[tuple[_Element, str | None, int]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open_tags["p"] and not (
            tag in INLINE_TAGS or tag in _VOID_TAGS or tag in _INVISIBLE_TAGS
        ):
            if not self._open[-1].unseen or self._open[-1].tag == "p":
                self.handle_endtag("p")
        while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)
        element = _Element(tag, dict(attrs), self._open[-1])
        self.elements.append(element)
        if not element.unseen:
            self.events.append((element, None, 0))
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if not element.unseen:
                self.events.append((element, None, 0))
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            n_words = len(data.split())
            element.words += n_words
            self.events.append((element, data, n_words))

    def close(self) -> None:
        """Drop a truncated trailing tag or comment, as browsers do. The base class would emit it as text."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def _assign_zones(elements: list[_Element]) -> None:
    """Assign zones to boilerplate elements, then to content containers that have non-boilerplate text."""
    root, *descendants = elements
    direct_word_counts = {element: element.words for element in elements}
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.has_heading |= element.has_heading
        element.parent.has_main |= element.has_main

    in_container = {root: False}
    for element in descendants:
        in_container[element] = in_container[element.parent] or element.rank > 0
        wraps_page = (
            element.has_main or element.has_heading and 2 * element.words > root.words
        )
        if (
            element.parent.zone == FURNITURE
            or element.tag in _BOILERPLATE_TAGS
            or (element.tag == "header" and not in_container[element])
            or (element.named_furniture and not wraps_page)
        ):
            element.zone, direct_word_counts[element] = FURNITURE, 0
    if marks := _describe_marks(elements, direct_word_counts):
        _assign_marked_zones(elements, marks)


def _describe_marks(
    elements: list[_Element], direct_word_counts: dict[_Element, int]
) -> dict[_Element, Mark]:
    """Compute the features of each non-empty content container.

    An article includes all of its descendants, while a ``<main>`` excludes nested containers.
    """
    root, *descendants = elements
    containers = {root: root}
    word_counts = Counter()
    with_title = set()
    for element in descendants:
        container = containers[element.parent]
        containers[element] = container = (
            element if element.rank and container.rank < 2 else container
        )
        if container is not root and element.zone != FURNITURE:
            word_counts[container] += direct_word_counts[element]
            if element.tag == "h1" and element.words:
                with_title.add(container)

    max_words = max(word_counts.values(), default=0)
    titled_parents = {
        container.parent for container in with_title if container.rank == 2
    }

    def build_mark(container: _Element) -> Mark:
        enclosing = containers[container.parent]
        inherits_title = (
            enclosing in with_title and word_counts[enclosing] < word_counts[container]
        )
        has_nearby_title = (
            inherits_title or container.rank == 2 and container.parent in titled_parents
        )
        title = (
            "own"
            if container in with_title
            else (
                "near" if has_nearby_title else "elsewhere" if with_title else "nowhere"
            )
        )
        return Mark(
            "article" if container.rank == 2 else "main",
            title,
            "long" if 2 * word_counts[container] >= max_words else "short",
        )

    return {
        container: build_mark(container)
        for container in word_counts
        if word_counts[container]
    }


def _assign_marked_zones(elements: list[_Element], marks: dict[_Element, Mark]) -> None:
    """Assign zones on a page that has content containers.

    A container's own tags are OUTSIDE. The tags of sibling articles, and the elements separating them, are BETWEEN.
    """
    root, *descendants = elements
    root.zone = OUTSIDE
    article_counts = Counter(element.parent for element in marks if element.rank == 2)
    articles_seen = Counter()
    for element in descendants:
        parent = element.parent
        if element in marks:
            element.zone = marks[element].zone
            element.tag_zone = (
                BETWEEN if element.rank == 2 and article_counts[parent] > 1 else OUTSIDE
            )
            articles_seen[parent] += element.rank == 2
        elif element.zone != FURNITURE:
            element.zone = parent.zone
            if 0 < articles_seen[parent] < article_counts[parent]:
                element.zone = element.tag_zone = BETWEEN
