"""A lenient, single-pass HTML parser that extracts a page's text blocks and their containers."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML elements grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset(
    "b big body code em font head html i s small strong sub sup tt u".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disclaimer "
    "discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | !(?=--) .*? (?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as "has-sidebar" and "tag-social" describe an element's state or topic, not its role.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:has|is|no|with|without|tag|category|author)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Long numbers and numbers after these prefixes are page-specific ids, unlike the 8 in "col-8".
_SERIAL = re.compile(r"((?:article|entry|id|item|node|page|post|story)[-_]?)\d+|\d{3,}")
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_MAX_PATH_STEPS = 8


@dataclass(eq=False)
class Container:
    """A candidate main-text element, spanning the blocks from ``first`` to ``stop`` (exclusive).

    ``furniture`` is the boilerplate nesting depth, including the element itself. ``path`` lists the
    tags and classes of the innermost containers down to this one, with numeric ids masked.
    """

    parent: "Container | None"
    path: tuple[str, ...]
    furniture: int
    is_article: bool
    first: int
    stop: int | None = None


@dataclass
class TextBlock:
    """Text between block-level tags; ``link_chars`` counts its characters inside links."""

    text: str
    link_chars: int
    tag: str
    container: Container
    furniture: int


@dataclass
class _OpenElement:
    """An open element; ``block`` is the nearest block-level tag among itself and its ancestors."""

    tag: str
    block: str
    container: Container
    furniture: int


@dataclass
class Outline:
    """A page's containers and text blocks in document order. The first container is the root."""

    containers: list[Container] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse a page, tolerating malformed HTML. Scripts, styles and comments are skipped."""
    parser, position = _OutlineParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    if position < len(html):
        parser.text(html[position:])
    parser.end_block()
    return parser.outline


def _path_step(tag: str, classes: str, element_id: str | None) -> str:
    """Build a selector from a tag and its sorted classes (or id), masking numeric ids as ``*``."""
    names = [f".{name}" for name in classes.split()] or [f"#{element_id}"] * bool(
        element_id
    )
    return tag + "".join(sorted({_SERIAL.sub(r"\1*", name.lower()) for name in names}))


class _OutlineParser:
    def __init__(self):
        root = Container(None, ("body",), 0, False, 0)
        self.outline = Outline([root])
        self._stack = [_OpenElement("", "", root, 0)]
        self._open = Counter()
        self._pieces: list[tuple[str, int, bool]] = []

    def text(self, raw: str) -> None:
        text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._pieces.append((text, self._stack[-1].furniture, self._open["a"] > 0))

    def end_block(self) -> None:
        """Flush the current text block, dropping any inline boilerplate."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        min_depth = min(depth for _, depth, _ in fragments)
        content = [
            (text, in_link) for text, depth, in_link in fragments if depth == min_depth
        ]
        if text := " ".join("".join(text for text, _ in content).split()):
            link_chars = min(
                sum(len(text.strip()) for text, in_link in content if in_link),
                len(text),
            )
            top = self._stack[-1]
            self.outline.blocks.append(
                TextBlock(text, link_chars, top.block, top.container, min_depth)
            )

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.close(self._stack[-1].block)
        if (
            tag in VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        classes = (
            _STATE_CLASS.sub("", attributes["class"]) if "class" in attributes else ""
        )
        is_boilerplate = self._is_furniture(tag, classes, attributes)
        if tag in FORMATTING_TAGS and not is_boilerplate:
            return
        top = self._stack[-1]
        block = tag if tag in BLOCK_TAGS else top.block
        # Ancestors of the main element are only layout wrappers, so reset the boilerplate depth.
        is_main = "main" in (tag, attributes.get("role"))
        element = _OpenElement(
            tag, block, top.container, 0 if is_main else top.furniture + is_boilerplate
        )
        if tag in CONTAINER_TAGS:
            step = _path_step(tag, classes, attributes.get("id"))
            element.container = Container(
                top.container,
                (*top.container.path, step)[-_MAX_PATH_STEPS:],
                element.furniture,
                not is_boilerplate
                and (tag == "article" or "articleBody" in attributes.values()),
                len(self.outline.blocks),
            )
            self.outline.containers.append(element.container)
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag in CONTAINER_TAGS:
                element.container.stop = len(self.outline.blocks)

    def _is_furniture(self, tag: str, classes: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "head", "body", "main"):
            return False
        markers = {tag} & BOILERPLATE_TAGS
        if attributes:
            if "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style", "")
            ):
                return True
            names = " ".join(
                [classes, attributes.get("id", ""), attributes.get("role", "")]
            )
            words = (
                word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(names)
            )
            markers |= BOILERPLATE_WORDS.intersection(words)
        # A header inside an article contains the headline, so it isn't boilerplate.
        return bool(markers - {"header"} if self._open["article"] else markers)
