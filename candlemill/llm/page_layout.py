"""Parse HTML into text blocks and containers, and score each container as a main content candidate."""

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>?"
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside div footer form header main nav section td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set(
    "address blockquote br details figcaption figure hr p pre summary".split()
)
_LIST_AND_TABLE_TAGS = set("caption dd dl dt li ol table th tr ul".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS | _LIST_AND_TABLE_TAGS
_NON_ARTICLE_TAGS = set(
    "aside button dialog footer menu nav object select svg template".split()
)
_PAGE_LEVEL_TAGS = {"html", "head", "body"}

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_WORDS = set("""
    ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus foot footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_ARTICLE_WORDS = set("article content entry main post story".split())

# A container's score propagates to its parent scaled by _DECAY. The bonuses apply only to the container's own
# ranking, for an article-like name and for a top-level heading.
_DECAY = 0.5
_NAME_BONUS = 1.5
_TITLE_BONUS = 3

# A form or a class such as "sidebar-layout" may wrap a whole page, so an article inside one keeps a small weight.
_WRAPPED_WEIGHT = 0.05

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 512


@dataclass(slots=True, eq=False)
class _Container:
    """A candidate element for the page's main content.

    A container with ``is_part`` set, such as a section, is never selected without its parent. ``muted`` is the number
    of enclosing elements, including this one, that are marked as boilerplate.
    """

    parent: "_Container | None"
    step: str
    first_block: int
    end_block: int = 0
    is_named: bool = False
    is_part: bool = False
    in_article: bool = False
    has_title: bool = False
    holds_article: bool = False
    muted: int = 0
    score: float = 0.0
    prose: int = 0
    children: dict[str, list["_Container"]] = field(default_factory=dict)
    names: dict[str, dict] = field(default_factory=dict)

    def merit(self) -> float:
        """Return the weighted score used to rank main content candidates."""
        if self.muted:
            return self.score * _WRAPPED_WEIGHT * self.is_named
        bonus = (_NAME_BONUS if self.is_named else 1) * (
            _TITLE_BONUS if self.has_title else 1
        )
        return self.score * (_WRAPPED_WEIGHT if self.holds_article else bonus)

    def yields_to_parent(self) -> bool:
        """Return whether this is part of its parent, or an article body whose title is in the parent."""
        parent = self.parent
        if not parent or parent.holds_article:
            return False
        return self.is_part or (parent.is_named and parent.prose == self.prose)

    def add_child(self, tag: str, name: str, first_block: int) -> "_Container":
        """Add a child. Digits in names vary by page, so they are wildcarded and colliding siblings are indexed."""
        selector = re.sub("[0-9]+", "*", tag + name)
        siblings = self.names.setdefault(selector, {})
        index = siblings.setdefault(
            name or (len(siblings) if tag in ("div", "td") else tag), len(siblings)
        )
        child = _Container(
            self, f"{selector}[{index}]" if index else selector, first_block
        )
        self.children.setdefault(child.step, []).append(child)
        return child


@dataclass(slots=True)
class _Element:
    tag: str
    container: _Container
    hidden: bool = False
    muted: int = 0
    in_link: bool = False
    in_header: bool = False
    in_prose: bool = False


def _describes_layout(words: list[str]) -> bool:
    """Return whether a label describes layout rather than a role, e.g. has-sidebar or content-sidebar-wrap."""
    is_wrapper = (
        not {"wrap", "wrapper", "layout"}.isdisjoint(words) and "sidebar" in words[1:]
    )
    return is_wrapper or words[0] in ("has", "no", "with")


def _parse_attributes(text: str) -> tuple[str, bool, bool, bool]:
    """Return an element's class or id selector, followed by its hidden, article and boilerplate flags."""
    attrs = {key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(text.lower())}
    classes = sorted(attrs.get("class", "").split())
    ids = attrs.get("id", "").split()
    labels = [
        re.findall("[a-z]+", label) for label in (*classes, *ids, attrs.get("role", ""))
    ]
    labels = [words for words in labels if words and not _describes_layout(words)]
    is_article = any(
        _BOILERPLATE_WORDS.isdisjoint(words) and not _ARTICLE_WORDS.isdisjoint(words)
        for words in labels
    )
    is_boilerplate = any(
        not _BOILERPLATE_WORDS.isdisjoint(words[:1] if is_article else words)
        for words in labels
    )
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    name = "".join(f".{label}" for label in classes) or "".join(
        f"#{label}" for label in ids
    )
    return name, hidden, is_article and not is_boilerplate, is_boilerplate


class PageLayout:
    """Single-pass parser that tolerates malformed HTML. Containers are addressed by a path of tags and classes."""

    def __init__(self, html: str):
        self._root = _Container(None, "body", 0)
        self._containers: list[_Container] = []
        self._blocks: list[tuple[str, int]] = []
        self._open = [_Element("body", self._root)]
        self._parts: list[str] = []
        self._linked = 0
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._read_text(html[offset : markup.start()])
            offset = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in _PAGE_LEVEL_TAGS:
                self._close(tag) if closing_slash else self._begin(tag, attributes)
        self._read_text(html[offset:])
        self._end_block()
        self._close_from(1)
        self._root.end_block = len(self._blocks)

    def best_path(self) -> str | None:
        """Return the path of the best main content candidate, or None if the page has no prose."""
        best = max([*self._containers, self._root], key=_Container.merit)
        if best.merit() <= 0:
            return None
        while best.yields_to_parent():
            best = best.parent
        steps = []
        while best:
            steps.append(best.step)
            best = best.parent
        return " ".join(reversed(steps))

    def text_at(self, path: str) -> str | None:
        """Return the non-boilerplate text of the containers at ``path``, or None if no container matches."""
        matches = [self._root]
        for step in path.split(" ")[1:]:
            matches = [
                child
                for container in matches
                for child in container.children.get(step, ())
            ]
        node_blocks = (
            (node, self._blocks[node.first_block : node.end_block]) for node in matches
        )
        texts = [
            text
            for node, blocks in node_blocks
            for text, muted in blocks
            if muted == node.muted
        ]
        return "\n".join(texts) if matches else None

    def _read_text(self, text: str) -> None:
        element = self._open[-1]
        if not (element.hidden or element.in_header):
            self._parts.append(text := unescape(text))
            if element.in_link:
                self._linked += len("".join(text.split()))

    def _end_block(self) -> None:
        if not self._parts:
            return
        element = self._open[-1]
        words = "".join(self._parts).split()
        non_link_chars = sum(map(len, words)) - self._linked
        is_menu = non_link_chars < self._linked / 4 and not (
            element.in_prose or element.container.in_article
        )
        if words and not is_menu:
            self._blocks.append((" ".join(words), element.muted))
            if element.muted == element.container.muted:
                element.container.score += non_link_chars
                element.container.prose += (
                    0 if element.tag in _HEADING_TAGS else non_link_chars
                )
                element.container.has_title |= element.tag == "h1"
        self._parts, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._close_unended(tag)
        if (
            tag in _VOID_TAGS
            or len(self._open) > _MAX_DEPTH
            or (tag in _NON_ARTICLE_TAGS and attributes.endswith("/"))
        ):
            return
        name, hidden, is_article, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False, False, False)
        )
        outer = self._open[-1]
        # Inside a header, keep only the headings that belong to an article.
        is_title = tag in _HEADING_TAGS and (
            outer.container.in_article or outer.container.is_named
        )
        element = _Element(
            tag,
            outer.container,
            hidden=outer.hidden
            or hidden
            or tag in _NON_ARTICLE_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS),
            muted=outer.muted
            + (tag in _BLOCK_TAGS and (is_boilerplate or tag == "form")),
            in_link=tag == "a" or (outer.in_link and tag != "p"),
            in_header=tag == "header" or (outer.in_header and not is_title),
            in_prose=outer.in_prose or tag == "p" or tag in _HEADING_TAGS,
        )
        if tag in _CONTAINER_TAGS and tag != "header" and not element.hidden:
            parent = outer.container
            child = element.container = parent.add_child(tag, name, len(self._blocks))
            child.muted, child.is_named = element.muted, is_article or (
                tag in ("article", "main") and not is_boilerplate
            )
            child.in_article = parent.in_article or tag == "article"
            is_generic = tag == "section" or (
                not name and (parent.is_named or parent.is_part) and tag != "article"
            )
            child.is_part = child.muted == parent.muted and (
                parent.in_article or (is_generic and not is_article)
            )
            child.is_part &= parent is not self._root
        self._open.append(element)

    def _close_unended(self, tag: str) -> None:
        """Apply implied end tags: a block closes an open paragraph, and a list item or cell closes the previous one."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (open_tag := self._open[depth].tag) in _BLOCK_TAGS:
                if open_tag == "p" or (
                    open_tag == tag and tag in ("li", "dd", "dt", "td", "th")
                ):
                    self._close_from(depth)
                return

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._close_from(depth)
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            if element.container is not self._open[-1].container:
                self._end_container(element.container, element.tag)

    def _end_container(self, container: _Container, tag: str) -> None:
        container.end_block, parent = len(self._blocks), container.parent
        self._containers.append(container)
        if container.muted != parent.muted:
            return
        # Some pages use <div> elements as paragraphs.
        if (
            tag == "div"
            and container.end_block == container.first_block + 1
            and parent is not self._root
        ):
            container.is_part |= parent.has_title or not re.search(
                "[.#]", container.step
            )
        parent.score += container.score * (1 if container.is_part else _DECAY)
        parent.prose += container.prose
        is_article = tag == "article" and container.has_title and not parent.in_article
        parent.holds_article |= container.holds_article or is_article
