"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden(?=[\s=/]|$)""",
    re.IGNORECASE,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end a text block. All others are treated as inline and merged into the surrounding text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Controls and embedded objects, whose content is excluded from the extracted text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}
# Deeper elements only split text into blocks, which are assigned to their ancestor at this depth.
_MAX_DEPTH = 48


class Block(NamedTuple):
    """Unescaped, whitespace-normalised text between two block tags, and the number of its characters inside links."""

    text: str
    linked: int


def tokens(page: str) -> Iterator[str | Block | None]:
    """Yield a key such as ``div.main.story`` when a block element opens, ``None`` when it closes, and the text blocks.

    A key is the tag name plus the words in its class, id and role. Digits are dropped, as they tend to vary by page.
    The output is always balanced, and unmatched end tags, comments, scripts, styles and controls are skipped.
    """
    open_tags: list[str] = []
    for event in _iter_parse_events(page):
        if isinstance(event, Block):
            yield event
            continue
        is_end_tag, tag, attributes = event
        if is_end_tag:
            ancestors = open_tags[-_MAX_DEPTH:][::-1]
            depth = len(open_tags) - (
                ancestors.index(tag) + 1 if tag in ancestors else 0
            )
        else:
            depth = len(open_tags)
            while depth and (
                open_tags[depth - 1] == "p"
                or open_tags[depth - 1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                depth -= 1
        yield from [None] * (min(len(open_tags), _MAX_DEPTH) - depth)
        del open_tags[depth:]
        if not is_end_tag:
            open_tags.append(tag)
            if len(open_tags) <= _MAX_DEPTH:
                yield _build_element_key(tag, attributes) if attributes else tag
    yield from [None] * min(len(open_tags), _MAX_DEPTH)


def _iter_parse_events(page: str) -> Iterator[Block | tuple[str, str, str]]:
    """Yield text blocks, and the block tags between them as ``(slash, tag, attributes)`` tuples."""
    pieces = _MARKUP.split(page) + [None, "", "br", ""]
    tags = [tag and tag.lower() for tag in pieces[3::5]]
    last_end = {
        tag: index
        for index, (slash, tag) in enumerate(zip(pieces[2::5], tags))
        if slash
    }
    text_parts: list[str] = []
    link_chars, in_link, ignored_tag = 0, False, None
    for index, (text, slash, tag, attributes) in enumerate(
        zip(pieces[0::5], pieces[2::5], tags, pieces[4::5])
    ):
        if ignored_tag:
            ignored_tag = None if slash and tag == ignored_tag else ignored_tag
            continue
        if text:
            text_parts.append(html.unescape(text))
            link_chars += in_link and len(text_parts[-1].strip())
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if text_parts and (block_text := " ".join("".join(text_parts).split())):
                yield Block(block_text, min(link_chars, len(block_text)))
            text_parts = []
            link_chars = 0
            in_link = in_link and not slash
            if tag in _BLOCK_TAGS:
                yield slash, tag, attributes
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif (
            tag in _IGNORED_TAGS
            and not slash
            and not attributes.endswith("/")
            and last_end.get(tag, 0) > index
        ):
            ignored_tag = tag


def _build_element_key(tag: str, attributes: str) -> str:
    attribute_values = " ".join(
        "".join(groups) for groups in _NAMING_ATTRIBUTE_PATTERN.findall(attributes)
    )
    words = {
        word.lower()
        for word in re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", attribute_values)
    } - {"hidden"}
    hidden_suffix = (
        ["hidden"]
        if _HIDDEN_PATTERN.search(_NAMING_ATTRIBUTE_PATTERN.sub("", attributes))
        else []
    )
    return ".".join([tag, *sorted(words), *hidden_suffix])
