"""Wrapper induction: infer union-free regular expressions over page tokens by alignment (Crescenzi et al., 2001).

Each page is parsed into such an expression. Aligning two expressions resolves each mismatch in one of three ways: a
term found on only one side becomes optional, consecutive repeats become a repeated group, and text that differs becomes
a slot. Constant text is part of the template. The resulting wrapper matches every input page.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import accumulate, groupby
from typing import Any, NamedTuple

from xxhash import xxh32_intdigest, xxh64_intdigest

from stayscore.llm.markup import HEADINGS, Block, tokens

TEXT = "#"
PAGE = "page"
# Article body elements. Adjacent siblings with the same key count as repeats regardless of their content.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Minimum number of non-duplicate pages on which text must appear unchanged to count as template text.
WITNESSES = 3

# Elements whose order is set by the author rather than the template, and the group key for a run of them.
_FLOW_TAGS = PROSE_TAGS - {"h1", "dd", "dt", "figcaption", "li"}
_FLOW_KEY = "(flow)"
_MAX_GROUP_LENGTH = 4


class Evidence(NamedTuple):
    """Text statistics for one slot, aggregated over a host's pages.

    ``common`` holds the hashes of the blocks shared by all of those pages. ``witnesses`` holds a few page fingerprints,
    each computed from the page's longest blocks.
    """

    pages: int
    blocks: int
    chars: int
    linked: int
    common: list[int]
    witnesses: list[int]

    def __add__(self, other: Evidence) -> Evidence:
        return Evidence(
            *(left + right for left, right in zip(self[:4], other)),
            sorted(set(self.common).intersection(other.common)),
            sorted({*self.witnesses, *other.witnesses})[:WITNESSES],
        )

    @property
    def constants(self) -> set[int]:
        """The hashes of the blocks that belong to the template."""
        return set(self.common) if len(self.witnesses) >= WITNESSES else set()

    @property
    def weight(self) -> float:
        """The mean number of non-link characters per page in this slot, or 0 if its text is constant."""
        varies = self.blocks > self.pages * len(self.constants)
        return (self.chars - self.linked) / self.pages if varies else 0.0


@dataclass(eq=False)
class Term:
    """An expression node: an element with children, a sibling group (parenthesised key), or a slot (key ``TEXT``).

    The slots of a single page store block indices in ``blocks``; the slots of a wrapper store only ``evidence``.
    """

    key: str
    children: list[Term]
    optional: bool = False
    repeated: bool = False
    evidence: Evidence | None = None
    blocks: list[int] | None = None

    @property
    def tag(self) -> str:
        """The element's tag name; empty for a group."""
        return "" if self.key[0] == "(" else self.key.partition(".")[0]

    def walk(self) -> list[Term]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def slots(self, path_hash: int = 0) -> Iterator[tuple[int, Term]]:
        """Yield ``(address, slot)`` pairs. An address hashes the ancestor elements and is stable across alignments."""
        for child in self.children:
            if child.key == TEXT:
                yield path_hash, child
            else:
                yield from child.slots(
                    xxh64_intdigest(child.key, path_hash) >> 1
                    if child.tag
                    else path_hash
                )

    def pattern(self) -> str:
        """Render the expression as a string, such as ``<ul><li>#</li>+</ul>?``."""
        inner = "".join(child.pattern() for child in self.children)
        body = (
            TEXT
            if self.key == TEXT
            else f"<{self.key}>{inner}</{self.tag}>" if self.tag else f"({inner})"
        )
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]

    def absorb(self, other: Term) -> None:
        """Generalise this term in place to match everything ``other`` matches. ``other`` must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.key != TEXT:
            self.children = [
                _resolve_pair(left, right)
                for left, right in align(self.children, other.children)
            ]
        elif self.evidence:
            self.evidence += other.evidence
        else:
            self.blocks += other.blocks

    def to_json(self) -> str:
        """Serialise a wrapper to compact JSON."""
        return json.dumps(self, default=_fields, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Term:
        """Deserialise a wrapper from the output of ``to_json``."""
        return _term_from_fields(json.loads(text))


def parse_page(page: str) -> tuple[Term, list[Block]]:
    """Return a page's most specific expression, with repeats collapsed, and its text blocks."""
    stack, blocks = [Term(PAGE, [])], []
    for token in tokens(page):
        if token is None:
            _collapse_repeats(stack.pop())
        elif isinstance(token, str):
            stack.append(Term(token, []))
            stack[-2].children.append(stack[-1])
        else:
            stack[-1].children.append(Term(TEXT, [], blocks=[len(blocks)]))
            blocks.append(token)
    _collapse_repeats(stack[0])
    fingerprints = [_page_fingerprint(blocks)]
    for slot in stack[0].walk():
        if slot.blocks:
            texts, link_chars = zip(*(blocks[index] for index in slot.blocks))
            hashes = sorted(set(map(text_hash, texts)))
            slot.evidence = Evidence(
                1,
                len(texts),
                sum(map(len, texts)),
                sum(link_chars),
                hashes,
                fingerprints,
            )
    return stack[0], blocks


def text_hash(text: str) -> int:
    """Hash a block of text."""
    return xxh32_intdigest(text.encode())


def align(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing unmatched terms with ``None``."""
    if [term.key for term in left] == [term.key for term in right]:
        return zip(left, right)
    return _match_terms(
        _regroup(left, right),
        _regroup(right, left),
        [_structure_signature, lambda term: term.key],
    )


def _match_terms(
    left: list[Term], right: list[Term], key_funcs: Sequence[Callable[[Term], Hashable]]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Match terms on the strictest key function first, falling back to looser ones for unmatched ranges."""
    if not (left and right and key_funcs):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    key_func, *fallback_funcs = key_funcs
    matcher = SequenceMatcher(
        None, list(map(key_func, left)), list(map(key_func, right))
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*segments)
            if opcode == "equal"
            else _match_terms(*segments, fallback_funcs)
        )


def _resolve_pair(left: Term | None, right: Term | None) -> Term:
    if left and right:
        left.absorb(right)
    else:
        (left or right).optional = True
    return left or right


def _regroup(terms: list[Term], other: list[Term]) -> list[Term]:
    """Group consecutive terms that match a repeated group in ``other``, even if they occur only once."""
    widths = {
        term.key: len(term.key.split())
        for term in other
        if not term.tag and term.key != _FLOW_KEY
    }
    grouped, start = [], 0
    while widths and start < len(terms):
        width = next(
            (
                n
                for key, n in widths.items()
                if _make_group(terms[start : start + n]).key == key
            ),
            1,
        )
        grouped.append(_make_group(terms[start : start + width]))
        start += width
    return grouped or terms


def _make_group(terms: list[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(f"({' '.join(term.key for term in terms)})", terms)
    )


def _collapse_repeats(parent: Term) -> None:
    """Collapse each run of prose elements, similar children, then similar child sequences into one repeated term."""
    runs = groupby(parent.children, lambda child: child.tag in _FLOW_TAGS)
    parent.children = [
        term
        for is_flow, run in runs
        for term in ([_make_flow_term(run)] if is_flow else run)
    ]
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        terms, collapsed, start = parent.children, [], 0
        if len(terms) < 2 * width:
            return
        while start < len(terms):
            unit = terms[start : start + width]
            end = start + width
            while end + width <= len(terms) and all(
                map(_is_similar, unit, terms[end : end + width])
            ):
                end += width
            if end == start + width:
                unit, end = unit[:1], start + 1
            collapsed.append(_make_group(unit))
            for repeat_start in range(start + width, end, width):
                collapsed[-1].absorb(
                    _make_group(terms[repeat_start : repeat_start + width])
                )
                collapsed[-1].repeated = True
            start = end
        parent.children = collapsed


def _make_flow_term(run: Iterator[Term]) -> Term:
    """Build a union-free term of the form ``(a?b?c?)+`` that matches the elements in any order."""
    terms_by_key: dict[str, Term] = {}
    for term in run:
        term.optional = True
        if terms_by_key.setdefault(term.key, term) is not term:
            terms_by_key[term.key].absorb(term)
    return Term(
        _FLOW_KEY, [terms_by_key[key] for key in sorted(terms_by_key)], repeated=True
    )


def _is_similar(one: Term, other: Term) -> bool:
    """Check whether two terms share a key and, for layout elements such as page columns, have a similar structure."""
    if one.key != other.key:
        return False
    if one.key in (TEXT, _FLOW_KEY) or one.tag in PROSE_TAGS:
        return True
    left_edges = _structure_signature(one)[1]
    right_edges = _structure_signature(other)[1]
    return bool(one.tag) and 3 * len(left_edges & right_edges) >= 2 * len(
        left_edges | right_edges
    )


def _structure_signature(term: Term) -> tuple[str, frozenset[tuple[str, str]]]:
    """Return a term's key and the set of parent-child key pairs in its subtree."""
    edges = (
        (parent, child)
        for parent in term.walk()
        if parent.tag
        for child in parent.children
    )
    return term.key, frozenset(
        (parent.key, member.key)
        for parent, child in edges
        for member in ([child] if child.tag else child.children)
    )


def _page_fingerprint(blocks: list[Block]) -> int:
    """Hash the longest blocks covering half of a page's text, so duplicates match even if their adverts differ."""
    sorted_texts = sorted((block.text for block in blocks), key=len, reverse=True)
    cumulative_lengths = list(accumulate(map(len, sorted_texts), initial=0))
    return text_hash(
        "".join(sorted_texts[: bisect(cumulative_lengths, cumulative_lengths[-1] / 2)])
    )


def _fields(term: Term) -> list[Any]:
    return [
        term.key,
        term.children,
        int(term.optional),
        int(term.repeated),
        term.evidence,
    ]


def _term_from_fields(fields: list[Any]) -> Term:
    key, children, optional, repeated, evidence = fields
    terms = [_term_from_fields(child) for child in children]
    return Term(
        key, terms, bool(optional), bool(repeated), evidence and Evidence(*evidence)
    )
