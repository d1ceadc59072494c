"""Article extraction: select the wrapper slots that contain a page's main content."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterator
from typing import NamedTuple

from stayscore.llm.markup import HEADINGS
from stayscore.llm.wrappers import PROSE_TAGS, TEXT, Term, align, parse_page, text_hash

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr header hidden login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_MAX_LINK_DENSITY = 0.6
# Score multiplier applied for each signal that a container holds the article.
_SCORE_BOOST = 4


class _Slot(NamedTuple):
    """A text slot with its weight and ancestor path, starting at the page root."""

    term: Term
    path: tuple[Term, ...]
    weight: float


def extract_article_text(
    html: str, wrapper: Term | None, template_blocks: Container[tuple[int, int]] = ()
) -> str:
    """Align a page with its host's wrapper and return the article's text blocks, joined by newlines.

    Subtrees with no match in the wrapper are scored from this page alone. ``template_blocks`` lists additional blocks
    to exclude, as (slot address, text hash) pairs.
    """
    root, blocks = parse_page(html)
    if wrapper:
        _copy_wrapper_evidence(root, wrapper)
    template_indices = set()
    for address, slot in root.slots():
        if (constants := slot.evidence.constants) or template_blocks:
            hashes = ((index, text_hash(blocks[index].text)) for index in slot.blocks)
            template_indices.update(
                index
                for index, digest in hashes
                if digest in constants or (address, digest) in template_blocks
            )
    article_indices = []
    for slot in _find_article_slots(root, template_indices):
        article_indices += (
            index
            for index in slot.term.blocks
            if index not in template_indices or slot.path[-1].tag == "h1"
        )
    return "\n".join(blocks[index].text for index in sorted(article_indices))


def _copy_wrapper_evidence(page_term: Term, wrapper_term: Term) -> None:
    page_term.evidence = wrapper_term.evidence
    for child, match in align(page_term.children, wrapper_term.children):
        if child and match:
            _copy_wrapper_evidence(child, match)


def _iter_slots(
    term: Term, template_indices: set[int], path: tuple[Term, ...] = ()
) -> Iterator[_Slot]:
    path += (term,)
    for child in term.children:
        if child.key == TEXT:
            # A slot with only template text gets zero weight, unless other pages have more blocks in it.
            evidence = child.evidence
            is_template_only = template_indices.issuperset(
                child.blocks
            ) and evidence.blocks <= evidence.pages * len(child.blocks)
            yield _Slot(child, path, 0.0 if is_template_only else evidence.weight)
        else:
            yield from _iter_slots(child, template_indices, path)


def _find_article_slots(root: Term, template_indices: set[int]) -> list[_Slot]:
    """Find the container whose text varies most across the host's pages and return its body and title slots."""
    slots = _remove_boilerplate(list(_iter_slots(root, template_indices)))
    slots_by_container = defaultdict(list)
    for slot in slots:
        slots_by_container[_get_container_path(slot)].append(slot)
    title_indices = [
        index
        for index, slot in enumerate(slots)
        if slot.path[-1].tag == "h1" and slot.weight
    ]
    paths_after_title = {
        _get_container_path(slots[index + 1])
        for index in title_indices
        if index + 1 < len(slots)
    }

    def score_container(path: tuple[Term, ...]) -> float:
        has_article_keyword = any(
            _ARTICLE_WORDS.intersection(term.key.split(".")) for term in path
        )
        text_weight = sum(
            slot.weight
            / (_SCORE_BOOST if _is_in_repeated_record(slot, len(path)) else 1)
            for slot in slots_by_container[path]
        )
        has_paragraph = any(
            slot.path[-1].tag == "p" for slot in slots_by_container[path]
        )
        return text_weight * _SCORE_BOOST ** (
            has_article_keyword + has_paragraph + (path in paths_after_title)
        )

    best_path = max(slots_by_container, key=score_container, default=None)
    if best_path is None:
        return []
    article_depths = [
        depth for depth, term in enumerate(best_path, 1) if term.tag == "article"
    ]
    region = best_path[: article_depths[-1]] if article_depths else best_path
    body = [slot for slot in slots if _is_in_region(slot, region)]
    if any(
        slot.path[-1].tag == "p" and not _is_in_repeated_record(slot, len(best_path))
        for slot in slots_by_container[best_path]
    ):
        # Treat repeated records next to paragraphs as comments or teasers, and nested divs too unless in an <article>.
        body = [slot for slot in body if not _is_in_repeated_record(slot, len(region))]
        if not article_depths:
            body = [
                slot
                for slot in body
                if all(term.tag != "div" for term in slot.path[len(region) :])
            ]
    if body and not any(slot.path[-1].tag == "h1" for slot in body):
        body += [
            slots[index] for index in title_indices if index < slots.index(body[0])
        ][-1:]
    return body


def _remove_boilerplate(slots: list[_Slot]) -> list[_Slot]:
    """Drop link lists and slots inside elements marked as boilerplate.

    A class such as ``has-sidebar`` or a form wrapping the whole page would be a false positive, so an element is exempt
    if it contains an ``h1`` or ``main`` element and most of the text. An ``h1`` is kept even inside a header.
    """
    subtree_weights = defaultdict(float)
    content_ancestors = set()
    for slot in slots:
        for depth, term in enumerate(slot.path):
            subtree_weights[term] += slot.weight
            if term.tag in ("h1", "main"):
                content_ancestors.update(slot.path[:depth])
    half_weight = sum(slot.weight for slot in slots) / 2
    markers = {
        term: (
            set()
            if term in content_ancestors and subtree_weights[term] > half_weight
            else _get_boilerplate_markers(term)
        )
        for term in subtree_weights
    }

    def is_content(slot: _Slot) -> bool:
        tag = slot.path[-1].tag
        evidence = slot.term.evidence
        if (
            tag != "p"
            and tag not in HEADINGS
            and evidence.linked > _MAX_LINK_DENSITY * evidence.chars
        ):
            return False
        return all(
            markers[term] <= ({"header"} if tag == "h1" else set())
            for term in slot.path
        )

    return list(filter(is_content, slots))


def _get_boilerplate_markers(term: Term) -> set[str]:
    tag, *words = term.key.split(".") if term.tag else [""]
    return {tag} & _BOILERPLATE_TAGS | _BOILERPLATE_WORDS.intersection(words)


def _get_container_path(slot: _Slot) -> tuple[Term, ...]:
    """Return the slot's ancestor path, truncated before the first repeated or prose element."""
    depth = next(
        (
            index
            for index, term in enumerate(slot.path)
            if term.repeated or term.tag in PROSE_TAGS
        ),
        len(slot.path),
    )
    return slot.path[:depth]


def _is_in_repeated_record(slot: _Slot, depth: int) -> bool:
    """Return whether the slot is inside a repeated multi-field element, such as a comment, below ``depth``."""
    records = (
        term
        for term in slot.path[depth:]
        if term.repeated and term.tag in ("div", "article")
    )
    return any(
        sum(term.key == TEXT for term in record.walk()) > 1 for record in records
    )


def _is_in_region(slot: _Slot, region: tuple[Term, ...]) -> bool:
    """Return whether the slot is in ``region`` or a same-class sibling, since ads often split an article that way."""
    if len(slot.path) < len(region) or slot.path[: len(region) - 1] != region[:-1]:
        return False
    term = slot.path[len(region) - 1]
    return (
        term is region[-1]
        or term.key == region[-1].key
        and ("." in term.key or term.tag == "section")
    )
