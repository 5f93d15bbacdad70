"""HTML tokenisation into the sequence of tags and text runs that `main_text` scores."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Token zones: inside the marked article, outside it, on a page with no article markup, or in boilerplate (menus, ads).
ARTICLE = "article"
BESIDE = "beside"
UNMARKED = "unmarked"
FURNITURE = "furniture"
# Extra zone for pages without an article element: content outside the container with the most prose.
OUTLYING = "outlying"
WORD, LINK_WORD = "#word", "#link"

# HTML elements grouped by role. Block elements end a line of text; all others are inline.
PROSE_BLOCK_TAGS = frozenset(
    "blockquote br dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split()
)
BLOCK_TAGS = PROSE_BLOCK_TAGS | frozenset(
    """address article aside body caption center details dialog div dl fieldset figure footer form header hgroup hr
    html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)

# Keywords in a class, id or role that indicate boilerplate, and those that indicate main text.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies search share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Boilerplate tags and keywords that some sites use for a whole-page wrapper, e.g. a "content-sidebar" layout.
_WRAPPER_NAMES = frozenset({"form", "sidebar"})

# Word count multiplier for containers with a headline, applied when selecting the main container.
_HEADLINE_BONUS = 3

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_STATE_OR_NAME_PATTERN = re.compile(r"\b(?:category|has|is|no|tag|with)-\S+|([a-z]+)")


class Token(NamedTuple):
    """A tag (``kind`` is its name) or a text run. ``block`` is the index of its line of text on the page."""

    zone: str
    kind: str
    size: int
    block: int
    text: str


class _Container(NamedTuple):
    """An element that contains paragraphs. Containers with the same chain of tags and classes share a ``path``."""

    block: int = 0
    path: int = 0


class _ParseContext(NamedTuple):
    """Parser state derived from the open elements. ``mark`` is 2 in an article element, 1 under a weaker hint."""

    name: str = ""
    block_name: str = ""
    box: _Container = _Container()
    mark: int = 0
    is_furniture: bool = False
    is_headline_box: bool = False


class _RawToken(NamedTuple):
    """A `Token` with no zone assigned yet, since the zone depends on the whole page."""

    at: _ParseContext
    kind: str
    size: int
    block: int
    text: str


def tokenise_html(html: str, use_article_hints: bool = True) -> list[Token]:
    """Scripts, styles, comments and the furniture inside an article are left out. Broken markup never raises."""
    raw_tokens = _parse_html(html, use_article_hints)
    if not _filter_content_tokens(raw_tokens):
        unwrapped_tokens = _parse_html(html, use_article_hints, ignored=_WRAPPER_NAMES)
        if {"h1", "p"} <= {
            token.at.block_name for token in _filter_content_tokens(unwrapped_tokens)
        }:
            raw_tokens = unwrapped_tokens

    content_tokens = _filter_content_tokens(raw_tokens)
    max_mark = max((token.at.mark for token in content_tokens), default=0)
    zone_by_mark = (
        [UNMARKED] * 3
        if max_mark == 0
        else [ARTICLE if mark >= max_mark else BESIDE for mark in range(3)]
    )
    outlying_containers = (
        _find_outlying_containers(
            raw_tokens, [token for token in content_tokens if token.at.mark == max_mark]
        )
        if max_mark < 2
        else ()
    )

    def resolve_zone(context: _ParseContext) -> str:
        if context.is_furniture:
            return FURNITURE
        return (
            OUTLYING
            if context.mark >= max_mark and context.box in outlying_containers
            else zone_by_mark[context.mark]
        )

    return [
        Token(resolve_zone(context), *rest)
        for context, *rest in raw_tokens
        if not (context.is_furniture and zone_by_mark[context.mark] == ARTICLE)
    ]


def get_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Map each block to its non-boilerplate text with whitespace collapsed, omitting empty blocks."""
    content_tokens = (
        token for token in tokens if token.text and token.zone != FURNITURE
    )
    blocks = groupby(content_tokens, key=lambda token: token.block)
    lines = {
        block: " ".join("".join(token.text for token in block_tokens).split())
        for block, block_tokens in blocks
    }
    return {block: line for block, line in lines.items() if line}


def _filter_content_tokens(raw_tokens: list[_RawToken]) -> list[_RawToken]:
    return [
        token
        for token in raw_tokens
        if token.text and token.size and not token.at.is_furniture
    ]


def _find_outlying_containers(
    raw_tokens: list[_RawToken], content_tokens: list[_RawToken]
) -> set[_Container]:
    """Return the containers outside the one with the most prose, except those with the same path or a headline."""
    headline_containers = {
        token.at.box for token in content_tokens if token.at.block_name == "h1"
    }
    prose_scores = Counter()
    for token in content_tokens:
        if token.kind == WORD and token.at.block_name != "h1":
            prose_scores[token.at.box] += token.size * (
                _HEADLINE_BONUS if token.at.box in headline_containers else 1
            )
    if not prose_scores:
        return set()
    main_container = max(prose_scores, key=prose_scores.get)
    containers = [raw_token.at.box for raw_token in raw_tokens]
    nested_containers = containers[
        containers.index(main_container) : len(containers)
        - containers[::-1].index(main_container)
    ]
    return {
        container for container in containers if container.path != main_container.path
    }.difference(nested_containers, headline_containers)


def _parse_html(
    html: str, use_article_hints: bool, ignored: frozenset[str] = frozenset()
) -> list[_RawToken]:
    """Parse a page into tags and text runs. Tags and keywords in ``ignored`` are not treated as boilerplate."""
    stack = [_ParseContext()]
    n_open = Counter()
    raw_tokens = []
    block = 0

    def close_element(tag: str) -> None:
        while n_open[tag]:
            closed_tag = stack.pop().name
            n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    parts = _MARKUP_PATTERN.split(html) + [None] * 4
    for text, _, closing_slash, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            text = unescape(text)
            raw_tokens.append(
                _RawToken(
                    stack[-1],
                    LINK_WORD if n_open["a"] else WORD,
                    len(text.split()),
                    block,
                    text,
                )
            )
        if not tag:
            continue
        tag = tag.lower()
        block += tag in BLOCK_TAGS
        if closing_slash:
            context = stack[-1]
            close_element(tag)
        else:
            if tag in BLOCK_TAGS and tag != "br":
                close_element("p")
            if (
                tag == "a"
                or tag in _IMPLICITLY_CLOSED_TAGS
                and tag == stack[-1].block_name
            ):
                close_element(tag)
            context = _build_child_context(
                stack[-1], tag, attributes, block, use_article_hints, ignored
            )
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                stack.append(context)
                n_open[tag] += 1
        raw_tokens.append(
            _RawToken(
                context,
                tag if tag in BLOCK_TAGS or tag == "a" else "inline",
                1,
                block,
                "",
            )
        )
    return raw_tokens


def _build_child_context(
    parent: _ParseContext,
    tag: str,
    attributes: str,
    block: int,
    use_article_hints: bool,
    ignored: frozenset,
) -> _ParseContext:
    attr_pairs = (
        _ATTRIBUTE_PATTERN.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    )
    attr_values = {key.lower(): value for key, value in attr_pairs}
    labels = [
        _CAMEL_CASE_BOUNDARY.sub("-", attr_values[key]).lower()
        for key in ("class", "id", "role")
        if key in attr_values
    ]
    keywords = {
        word for label in labels for word in _STATE_OR_NAME_PATTERN.findall(label)
    } - ignored
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).lower().replace(" ", "")
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        and tag not in ignored
        or bool(keywords & _BOILERPLATE_NAMES)
    )
    block_name = tag if tag in BLOCK_TAGS else parent.block_name
    container = (
        _Container(block, hash((parent.box.path, tag, attr_values.get("class"))))
        if tag in _CONTAINER_TAGS
        else parent.box
    )

    # An article's header is boilerplate except for its headline. A visible main element is never boilerplate.
    if (
        tag == "main"
        and not is_hidden
        or tag in ("h1", "h2")
        and parent.is_headline_box
    ):
        return _ParseContext(
            tag, block_name, container, max(parent.mark, use_article_hints)
        )
    if parent.is_furniture or is_boilerplate:
        opens_header = (
            parent.mark > 0 and not parent.is_furniture and "header" in (tag, *keywords)
        )
        return _ParseContext(
            tag,
            block_name,
            container,
            parent.mark,
            True,
            parent.is_headline_box or opens_header,
        )
    mark = 2 if tag == "article" else not keywords.isdisjoint(_ARTICLE_NAMES)
    return _ParseContext(
        tag, block_name, container, max(parent.mark, mark * use_article_hints)
    )
