"""Parse an HTML page into text blocks and scored containers for main content extraction."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section table td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hr li menu nav "
    "ol p pre summary th tr ul".split(),
)
# Maps a start tag to the unclosed elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar sidenav signup social sponsor "
    "sponsored submenu subnav subscribe toolbar topbar topnav widget".split()
)
# In names such as "has-sidebar", these words describe an element's context rather than its role.
_MODIFIER_WORDS = frozenset(
    "category enabled free has no open tag with without".split()
)

_SCORE_PROPAGATION_FACTOR = 0.7
_ARTICLE_BONUS = 1.5
_BOILERPLATE_WEIGHT = 0.02
_MENU_LINK_DENSITY = 0.8
_MAX_PATH_DEPTH = 10
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Container:
    """A candidate element for the main content. ``steps`` holds the normalised tags and classes of its DOM path."""

    steps: tuple[str, ...] = ("body",)
    parent: "Container | None" = None
    marks: int = 0
    is_article: bool = False
    has_headline: bool = False
    worth: float = 0.0
    first_block: int = 0
    end_block: int | None = None

    @property
    def path(self) -> str:
        """The normalised DOM path, which identifies this element across pages of the same site."""
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        """The content score: non-link text length plus a fraction of the children's, boosted by article signals.

        Both signals together cancel one boilerplate penalty, such as that of a "content-sidebar" wrapper.
        """
        signals = self.is_article + self.has_headline
        return (
            self.worth
            * _ARTICLE_BONUS**signals
            * _BOILERPLATE_WEIGHT ** max(self.marks - (signals == 2), 0)
        )


@dataclass(slots=True)
class _Element:
    """An open element. ``marks`` counts the likely boilerplate elements among it and its ancestors.

    The count resets at the page's main element, since that element's ancestors are only layout wrappers.
    """

    tag: str
    container: Container
    block_tag: str = "body"
    marks: int = 0
    hidden: bool = False
    in_link: bool = False


@dataclass
class Page:
    """A parsed page: its containers (body first) and its text blocks, each with its boilerplate depth (``marks``)."""

    containers: list[Container] = field(default_factory=lambda: [Container()])
    blocks: list[tuple[str, int]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> "Page":
        """Parse an HTML string, tolerating malformed markup."""
        parser = _PageParser(cls())
        parser.feed(html)
        parser.close()
        return parser.page

    def best(self, paths: Collection[str] = ()) -> Container:
        """Return the highest-scoring container, restricted to ``paths`` if any match. Ties go to the first."""
        preferred = (
            [container for container in self.containers if container.path in paths]
            if paths
            else []
        )
        return max(preferred or self.containers, key=lambda container: container.score)

    def text_of(self, container: Container) -> str:
        """Return the text of a container and its siblings of the same class, excluding nested boilerplate."""
        has_name = "." in container.steps[-1]
        key = container.parent, container.steps
        siblings = (
            [other for other in self.containers if (other.parent, other.steps) == key]
            if has_name
            else [container]
        )
        blocks = (
            block
            for sibling in siblings
            for block in self.blocks[sibling.first_block : sibling.end_block]
        )
        return "\n\n".join(
            text
            for text, boilerplate_depth in blocks
            if boilerplate_depth == container.marks
        )


class _PageParser(HTMLParser):
    """HTML parser that builds a `Page`, handling unclosed elements much as a browser does."""

    def __init__(self, page: Page):
        super().__init__()
        self.page = page
        self._stack = [_Element("body", page.containers[0])]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for unclosed_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1].block_tag == unclosed_tag:
                    self.handle_endtag(unclosed_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._stack.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        elif self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            if self._stack[-1].in_link:
                self._link_chars += sum(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._stack) > 1:
            self._pop()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._stack[-1]
        in_article = self._open["article"] > 0
        element_id = _non_heading_id(tag, attributes.get("id") or "")
        selector_suffix, is_boilerplate = _parse_class_and_id(
            attributes.get("class") or "", element_id, in_article
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = not is_main and (
            is_boilerplate or tag == "form" or attributes.get("itemprop") == "comment"
        )
        is_non_content = tag in _NON_CONTENT_TAGS and not (
            tag == "header" and in_article
        )
        is_inline_boilerplate = (
            is_boilerplate
            and tag not in _BLOCK_TAGS
            and not (self._open["pre"] or self._open["code"])
        )
        hidden = (
            parent.hidden
            or is_non_content
            or is_inline_boilerplate
            or _is_hidden_or_boilerplate(attributes)
        )
        container = parent.container
        boilerplate_depth = 0 if is_main else parent.marks + is_boilerplate
        if (
            tag in _CONTAINER_TAGS
            and not hidden
            and (tag == "article" or not is_boilerplate)
        ):
            path_segments = (*container.steps, tag + selector_suffix)[-_MAX_PATH_DEPTH:]
            is_article = is_main or tag == "article"
            container = Container(
                path_segments,
                container,
                boilerplate_depth,
                is_article,
                first_block=len(self.page.blocks),
            )
            self.page.containers.append(container)
        in_link = "href" in attributes if tag == "a" else parent.in_link
        return _Element(
            tag,
            container,
            tag if tag in _BLOCK_TAGS else parent.block_tag,
            boilerplate_depth,
            hidden,
            in_link,
        )

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        child = element.container
        parent = self._stack[-1].container
        if child is not parent:
            child.end_block = len(self.page.blocks)
            parent.worth += (
                _SCORE_PROPAGATION_FACTOR * child.worth * (child.marks == parent.marks)
            )
        return element.tag

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        link_chars = self._link_chars
        self._pieces, self._link_chars = [], 0
        element = self._stack[-1]
        is_prose = element.block_tag == "p" or element.block_tag in _HEADING_TAGS
        if (
            not text
            or link_chars
            and not is_prose
            and link_chars >= _MENU_LINK_DENSITY * sum(map(str.isalnum, text))
        ):
            return
        self.page.blocks.append((text, element.marks))
        if element.marks == element.container.marks:
            element.container.worth += len(text) - link_chars
            element.container.has_headline |= element.block_tag == "h1"


@lru_cache(maxsize=4096)
def _parse_class_and_id(
    classes: str, element_id: str, in_article: bool
) -> tuple[str, bool]:
    """Return an element's selector suffix and whether its class names or id indicate boilerplate.

    The suffix lists the sorted class names, or the id if there are none, skipping names that contain a digit.
    A header inside an article holds the article's headline, so it is not treated as boilerplate.
    """
    boilerplate_words = (
        _BOILERPLATE_WORDS - {"header"} if in_article else _BOILERPLATE_WORDS
    )
    names = [*classes.split(), element_id]
    stable_names = sorted(
        {
            name.lower()
            for name in classes.split() or names
            if name and not any(map(str.isdigit, name))
        }
    )
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    is_boilerplate = any(
        words & boilerplate_words and not words & _MODIFIER_WORDS for words in word_sets
    )
    return "".join(f".{name}" for name in stable_names), is_boilerplate


def _non_heading_id(tag: str, element_id: str) -> str:
    """Return the id, or an empty string for a heading whose id is not itself a boilerplate word.

    A heading's id is usually a slug of its text, such as "social-impact", and does not indicate its role.
    """
    return (
        ""
        if tag in _HEADING_TAGS and element_id.lower() not in _BOILERPLATE_WORDS
        else element_id
    )


def _is_hidden_or_boilerplate(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
