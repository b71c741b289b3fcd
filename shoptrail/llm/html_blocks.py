"""Parse HTML, including malformed markup, into a flat list of text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple


def _word_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by how they are parsed and rendered.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas datalist object select svg template video"
)
_BLOCK_TAGS = _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul"""
)
# Open elements that a start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = _word_set("aside dialog footer menu nav")
_BOILERPLATE_WORDS = _word_set(
    "comment commentlist comments complementary contentinfo disqus related replies reply"
)
# Weaker boilerplate keywords, which also appear on full-page wrappers.
_WEAK_BOILERPLATE_WORDS = _word_set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs consent
    cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget"""
)
# Boilerplate keywords that can also appear in an ordinary heading or topic name.
_AMBIGUOUS_WORDS = _word_set(
    """alert complementary cookies copyright foot menu modal navigation notice related reply share
    sharing side social"""
)
_CONTENT_WORDS = _word_set("article content entry main post story")
# Keywords that only describe position or layout. Any other word may change a label's meaning.
_LAYOUT_WORDS = _word_set(
    """area articles bar block body bottom box buttons col column container form header inline inner
    item left links list outer page panel posts primary reader right secondary section site slot
    stories text thread top unit user wrap wrapper"""
)
_ALL_BOILERPLATE_WORDS = _BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
_KNOWN_WORDS = _ALL_BOILERPLATE_WORDS | _CONTENT_WORDS | _LAYOUT_WORDS

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_LONG_CHAR_REFERENCE = re.compile(r"&#(\d{9,})")
# Thai, Lao, Myanmar, Khmer, kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPT = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
)
_LETTERS_PER_UNSPACED_WORD = 2
_MAX_OUTER_SIGNALS = 7

UNMARKED, CONTENT, ARTICLE = range(3)
# Boilerplate signal strengths: none, an ambiguous keyword in a longer label, a label that a page
# wrapper could also have, and an unambiguous marker.
UNCLAIMED, HINTED, NAMED, DECLARED = range(4)


class MarkupSignal(NamedTuple):
    """A content or boilerplate signal: its ``strength`` and the index of its source ``element``."""

    strength: int = 0
    element: int = -1


class MarkupContext(NamedTuple):
    """Context derived from the markup enclosing a text run. ``tag`` is the nearest block element.

    ``container`` is the strongest content signal, and ``innermost`` is the index of the innermost
    element with a content signal. ``claims`` holds the boilerplate signals.
    """

    tag: str = "body"
    container: MarkupSignal = MarkupSignal()
    innermost: int = -1
    claims: tuple[MarkupSignal, ...] = ()
    article_header: bool = False
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with the fraction of its characters inside links."""

    text: str
    words: int
    link_density: float
    setting: MarkupContext


def text_blocks(html: str) -> list[Block]:
    """Extract visible blocks in document order, decoding entities and collapsing whitespace."""
    blocks, runs = [], []
    stack = [("", MarkupContext())]
    open_counts = Counter()

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag, _ = stack.pop()
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    for element_index, (text, tag, attributes) in enumerate(_tokenize_html(html)):
        context = stack[-1][1]
        if text and not context.unseen:
            runs.append((_decode_entities(text), context))
        if tag in _BLOCK_TAGS and runs:
            blocks += _build_block(runs)
            runs = []
        if tag == "br":
            runs.append((" ", context))
        elif attributes is None:
            close_element(tag)
        else:
            tags_to_close = (
                ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
                if tag in _BLOCK_TAGS
                else []
            )
            while stack[-1][1].tag in tags_to_close:
                close_element(stack[-1][1].tag)
            if tag == "a":
                close_element(tag)
            if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
                stack.append(
                    (tag, _enter_element(stack[-1][1], tag, attributes, element_index))
                )
                open_counts[tag] += 1
    return blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag name, attributes) per tag. Attributes are None for end tags."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        tag = (match["name"] or "").lower()
        if tag in _RAW_TEXT_TAGS and not match["closing"]:
            if not match["attributes"].endswith("/"):
                end_match = _RAW_TEXT_END[tag].search(html, position)
                position = end_match.start() if end_match else len(html)
            tag = ""
        yield text, tag, match["attributes"] if tag and not match["closing"] else None
    yield html[position:], "html", None


def _decode_entities(text: str) -> str:
    # Truncate long numeric references: Python rejects integer strings with thousands of digits,
    # and anything over eight digits is outside the Unicode range anyway.
    if "&#" in text:
        text = _LONG_CHAR_REFERENCE.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], text
        )
    return unescape(text)


def _enter_element(
    parent: MarkupContext, tag: str, attribute_text: str, element_index: int
) -> MarkupContext:
    """Derive an element's context from its parent context, tag and attributes."""
    labels, is_hidden = [], parent.unseen or tag in _IGNORED_TAGS
    if attribute_text and tag not in ("html", "body"):
        attributes = {
            key.lower(): value for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        is_hidden |= "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        # Skip headings: their id usually repeats their text rather than describing their role.
        if not tag[1:].isdigit():
            label_text = " ".join(
                attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            labels = list(
                map(_split_label, _MODIFIER_CLASS.sub("", label_text).split())
            )
    strength = max(map(_boilerplate_strength, labels), default=UNCLAIMED)
    if tag not in _BLOCK_TAGS:
        in_link = parent.link or tag == "a" and "href" in attribute_text.lower()
        signals = (
            parent.claims
            if parent.tag == "p"
            else _add_boilerplate_signal(parent, strength, element_index)
        )
        return parent._replace(link=in_link, unseen=is_hidden, claims=signals)

    container = parent.container
    innermost = parent.innermost
    in_content = parent.innermost >= 0
    is_header = tag == "header" or any("header" in words for words in labels)
    if tag in _BOILERPLATE_TAGS:
        strength = DECLARED
    elif tag == "form" or is_header and not in_content:
        strength = max(strength, NAMED)
    elif tag in ("article", "main") and strength == NAMED:
        strength = HINTED
    is_content = any(
        words & _CONTENT_WORDS and not _boilerplate_strength(words) for words in labels
    )
    if is_content or tag in ("article", "main"):
        innermost = element_index
        content_strength = ARTICLE if tag == "article" else CONTENT
        container = (
            MarkupSignal(content_strength, element_index)
            if content_strength > container.strength
            else container
        )
    signals = _add_boilerplate_signal(parent, strength, element_index)
    in_article_header = parent.article_header or is_header and in_content
    return MarkupContext(
        tag, container, innermost, signals, in_article_header, parent.link, is_hidden
    )


def _split_label(label: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(label)))


def _boilerplate_strength(words: frozenset[str]) -> int:
    """How surely one class or id names furniture: ``related-posts`` does, ``related-work`` may."""
    if not words & _ALL_BOILERPLATE_WORDS:
        return UNCLAIMED
    if not words <= _KNOWN_WORDS:
        return HINTED if words & _ALL_BOILERPLATE_WORDS <= _AMBIGUOUS_WORDS else NAMED
    return DECLARED if words & _BOILERPLATE_WORDS else NAMED


def _add_boilerplate_signal(
    parent: MarkupContext, strength: int, element_index: int
) -> tuple[MarkupSignal, ...]:
    """Return the parent's boilerplate signals plus this element's, if it has one.

    Beyond the size limit, only the outermost signals and the newest one are needed.
    """
    return (
        (*parent.claims[:_MAX_OUTER_SIGNALS], MarkupSignal(strength, element_index))
        if strength
        else parent.claims
    )


def _build_block(runs: list[tuple[str, MarkupContext]]) -> list[Block]:
    """Merge text runs into one block with the longest run's context, or return [] if blank."""
    words = "".join(text for text, _ in runs).split()
    if not words:
        return []
    lengths = [len(text.strip()) for text, _ in runs]
    n_link_chars = sum(
        length for length, (_, context) in zip(lengths, runs) if context.link
    )
    _, context = runs[lengths.index(max(lengths))]
    block_text = " ".join(words)
    n_unspaced_words = (
        0
        if block_text.isascii()
        else len(_UNSPACED_SCRIPT.findall(block_text)) // _LETTERS_PER_UNSPACED_WORD
    )
    return [
        Block(
            block_text,
            len(words) + n_unspaced_words,
            n_link_chars / sum(lengths),
            context,
        )
    ]
