"""HTML parsing into text blocks, each identified by the tag-and-class path of its enclosing containers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_CONTAINER_TAGS = frozenset("article div main section table td ul ol".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote body br caption center dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav p pre summary tbody tfoot th thead tr".split()
)
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "a": ("a",)}

# Tags, roles and class name tokens that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond "
    "responses share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Class names, roles and ids that identify an article on an exact match.
_ARTICLE_NAMES = frozenset("article entry hentry post story".split())
# Classes such as "has-sidebar" and "tag-cookies" describe an element's contents or topic, not its role.
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMBER = re.compile(r"\d+")

# Fraction of a container's score that propagates to its parent.
_DECAY = 0.5
_WHOLE_ARTICLE_BONUS = 2
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


class _Element(NamedTuple):
    """A parsed start tag: its normalised path segment (`step`), plus boilerplate (`furniture`) and article flags."""

    step: str
    furniture: bool
    article: bool


@dataclass(eq=False)
class Container:
    """All elements of a page that share a path. Counts include nested containers, excluding boilerplate."""

    step: str
    parent: Container | None = None
    furniture: bool = False
    in_article: bool = False
    children: dict[str, Container] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    headline_chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    score: float = 0.0

    @property
    def path(self) -> list[str]:
        """The path segments from the page root to this container."""
        segments, container = [], self
        while container.parent:
            segments.append(container.step)
            container = container.parent
        return segments[::-1]

    def absorb(self, child: Container, weight: float) -> None:
        """Add a child container's counts to this one, along with its score multiplied by `weight`."""
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.links += child.links
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main
        self.score += weight * child.score


class Page:
    """A page's text blocks and scored containers. Parsing recovers from malformed markup and runs in linear time."""

    def __init__(self, html: str) -> None:
        self._top = self._container = Container("")
        self._containers = [self._top]
        self._blocks: list[tuple[Container, str]] = []
        self._open: list[tuple[str, Container]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._hidden_from: int | None = None
        self._read(html)
        self._score()

    def ranking(self) -> list[Container]:
        """Return the containers outside boilerplate that have direct or nested text, highest score first."""
        return sorted(
            (node for node in self._content_of(self._top) if node.score > 0),
            key=lambda node: -node.score,
        )

    def find(self, path: Sequence[str]) -> Container | None:
        """Return the container at `path`, or None if it is missing or has no text outside links."""
        container = self._top
        for segment in path:
            container = container and container.children.get(segment)
        return container if container and container.score > 0 else None

    def text_of(self, container: Container) -> str:
        """Return a container's text blocks, one per line, excluding boilerplate."""
        content_nodes = self._content_of(container)
        return "\n".join(text for node, text in self._blocks if node in content_nodes)

    def _content_of(self, container: Container) -> dict[Container, None]:
        content_nodes = {container: None}
        for node in self._containers:
            if node.parent in content_nodes and not node.furniture:
                content_nodes[node] = None
        return content_nodes

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos, (closing, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_ENDS[tag].search(html, pos).end()
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if self._hidden_from is None:
            self._pieces.append(unescape(raw_text))
            if self._open_tags["a"]:
                self._container.link_chars += len(" ".join(self._pieces[-1].split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append((self._container, text))
            self._container.chars += len(text)
            if self._open_tags["h1"]:
                self._container.headline_chars += len(text)
        self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        while self._open and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][0])
        if tag in _NON_NESTING_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = self._describe(tag, attributes)
        self._open.append((tag, self._container))
        self._open_tags[tag] += 1
        if self._hidden_from is not None:
            return
        if element.furniture and tag not in _BLOCK_TAGS:
            # Skip inline boilerplate without splitting the current line.
            self._hidden_from = len(self._open) - 1
        elif element.furniture or tag in _CONTAINER_TAGS:
            self._enter(*element)
        self._container.links += tag == "a"
        self._container.has_headline |= tag == "h1"
        self._container.has_main |= tag == "main"

    def _enter(self, segment: str, is_boilerplate: bool, is_article: bool) -> None:
        parent = self._container
        if segment not in parent.children:
            parent.children[segment] = Container(
                segment, parent, is_boilerplate, is_article or parent.in_article
            )
            self._containers.append(parent.children[segment])
        self._container = parent.children[segment]

    def _end(self, tag: str) -> None:
        if self._pieces and tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, parent = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if parent is not self._container:
                self._end_block()
                self._container = parent
            if self._hidden_from == len(self._open):
                self._hidden_from = None

    def _describe(self, tag: str, attributes: str) -> _Element:
        """Classify a start tag and build its path segment from the tag and classes (or id), with numbers masked."""
        classes, names, is_hidden = [], [], False
        if attributes:
            attrs = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            # Ignore section ids, which tend to repeat the heading and so vary between pages.
            label = attrs.get("class") or (
                "" if tag == "section" else attrs.get("id", "")
            )
            classes = sorted(set(_NUMBER.sub("#", label).split()))
            is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            is_hidden = is_hidden or bool(_HIDING_STYLE.search(attrs.get("style", "")))
            # Ignore heading ids, which repeat the heading text, and syntax highlighting classes in code.
            if not self._open_tags["pre"] and not self._open_tags["code"]:
                name_attrs = (
                    ("class", "role") if tag[1:].isdigit() else ("class", "role", "id")
                )
                names = [
                    name
                    for attribute in name_attrs
                    for name in attrs.get(attribute, "").split()
                ]
                names = [
                    name for name in names if not name.startswith(_QUALIFIER_PREFIXES)
                ]
        words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
        in_content = (
            self._container.in_article
            or self._open_tags["main"]
            or words & _ARTICLE_NAMES
        )
        is_page_header = (tag == "header" or "header" in words) and not in_content
        is_boilerplate = (
            is_hidden
            or is_page_header
            or tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_article = tag == "article" or not _ARTICLE_NAMES.isdisjoint(names)
        return _Element(
            ".".join([tag, *classes]) + "!" * is_boilerplate, is_boilerplate, is_article
        )

    def _wholes(self) -> set[Container]:
        """Return the article containers and those that hold a headline with its accompanying content.

        If no article is marked up and the only headline is alone in its container, include the nearest ancestor
        with more content. Linked headlines are skipped in that search, as they are more likely to be the site name.
        """
        article_nodes = {
            node for node in self._containers if node.in_article or node.has_headline
        }
        content_nodes = self._content_of(self._top)
        headline_nodes = [
            node for node in content_nodes if node.has_headline and not node.link_chars
        ]
        if len(headline_nodes) == 1 and not any(
            node.in_article for node in content_nodes
        ):
            (ancestor,), expected_children = headline_nodes, 0
            while (
                ancestor.parent
                and ancestor.chars == ancestor.headline_chars
                and len(ancestor.children) == expected_children
            ):
                ancestor, expected_children = ancestor.parent, 1
            article_nodes.add(ancestor)
        return article_nodes - {self._top}

    def _score(self) -> None:
        """Score each container by the length of its non-link text, and finalise the boilerplate flags."""
        page_chars = sum(node.chars for node in self._containers)
        # Article containers receive their children's scores without decay, and get a bonus.
        article_nodes = self._wholes()
        for node in self._containers:
            node.score = max(node.chars - node.link_chars, 0)
        for node in reversed(self._containers[1:]):
            if node.has_main or (node.has_headline and 3 * node.chars > page_chars):
                # A page-wide form or a class such as "sidebar-left" must not mark the main content as boilerplate.
                node.furniture &= node.step.startswith(
                    ("aside", "footer", "header", "nav")
                )
            elif (
                node.links >= _MENU_LINKS
                and node.link_chars >= _MENU_LINK_SHARE * node.chars
            ):
                node.furniture = True
            if not node.furniture:
                is_main_section = node.step.startswith(
                    "section"
                ) and node.parent.step.startswith("main")
                is_body_text = (
                    is_main_section
                    or node.parent in article_nodes
                    or node.step.startswith(("ol", "table", "ul"))
                )
                node.parent.absorb(node, 1.0 if is_body_text else _DECAY)
        for node in article_nodes:
            node.score *= _WHOLE_ARTICLE_BONUS
