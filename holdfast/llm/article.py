"""Extract a page's article text using the text slot statistics in its site's wrapper."""

import re
from dataclasses import dataclass, replace

from holdfast.llm.markup import BOILERPLATE_TAGS, HEADINGS
from holdfast.llm.wrappers import (
    GROUP,
    HEADLINE_MARK,
    TEXT,
    WITNESSES,
    Term,
    headline_paths,
    match,
)

_LANDMARKS = frozenset({"article", "main"})
_CONTAINER_TAGS = _LANDMARKS | {"center", "div", "form", "section", "table", "td", "tr"}
_PARAGRAPH_TAGS = frozenset({TEXT, "p", "pre", "blockquote"})
_MENU_LINK_DENSITY = 0.6
_TEMPLATE_PAGE_SHARE = 0.1
_OWN_PROSE_SHARE = 0.2
_HEADLINE_BONUS = 3
_MAX_BYLINE_LENGTH = 40
_MIN_BODY_LENGTH = 300
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header")


@dataclass(slots=True)
class _Region:
    """A candidate article subtree, with its average text length and the tag names it contains."""

    term: Term
    parts: list["_Region"]
    weight: float
    names: set[str]
    repeats: bool = False

    @property
    def is_prose(self) -> bool:
        if self.term.name == GROUP:
            return any(part.is_prose for part in self.parts)
        is_section = self.term.label.rstrip(
            HEADLINE_MARK
        ) == "section" and self.names.isdisjoint(_LANDMARKS)
        return (
            self.term.name in _PARAGRAPH_TAGS
            or is_section
            or (self.repeats and self.names == {"div", TEXT})
        )

    @property
    def is_titled_body(self) -> bool:
        """Whether the region has a headline and enough paragraph text to be an article body rather than an intro."""
        paragraph_weights = [
            paragraph.weight
            for paragraph in self.find(frozenset({"p"}))
            if paragraph.repeats
        ]
        return "h1" in self.names and sum(paragraph_weights) >= _MIN_BODY_LENGTH

    @property
    def is_thread(self) -> bool:
        """Whether the region has only comment-like entries: `article` elements or repeated divs with a byline."""
        if "h1" in self.names:
            return False
        if self.term.name == "article" or (
            self.term.name == "div" and self.repeats and _has_byline(self.term)
        ):
            return True
        entries = [part for part in self.parts if part.term.name not in HEADINGS]
        return bool(entries) and all(part.is_thread for part in entries)

    def texts(self) -> list[tuple[int, str]]:
        return self.term.texts + [text for part in self.parts for text in part.texts()]

    def find(self, tags: frozenset[str]) -> list["_Region"]:
        return (
            [self]
            if self.term.name in tags
            else [region for part in self.parts for region in part.find(tags)]
        )


def _has_byline(container: Term) -> bool:
    """Return whether short, non-heading text precedes the container's other content."""
    leading_terms = list(container.children[0].walk())
    is_short = (
        sum(term.chars for term in leading_terms)
        <= _MAX_BYLINE_LENGTH * container.occurrences
    )
    return (
        len(container.children) > 1
        and is_short
        and HEADINGS.isdisjoint(term.name for term in leading_terms)
    )


class _RegionExtractor:
    def __init__(self, page: Term, wrapper: Term):
        self.known = dict(match(wrapper, page))
        self.layout_pages = (
            wrapper.pages
            if self._is_near_copy(page)
            else self._count_layout_pages(page)
        )
        self.total = sum(map(self._usual_chars, page.content()))
        self.landmarks = sum(term.name in _LANDMARKS for term in page.walk())

    def _is_near_copy(self, page: Term) -> bool:
        """Return whether all headings are constant across pages. Duplicates of an article are not a distinct layout."""
        texts = [
            text
            for term in page.content()
            if term.name in HEADINGS
            for text in term.walk()
            if text.witnesses
        ]
        return bool(texts) and all(
            len(self.known.get(text, text).witnesses) >= WITNESSES for text in texts
        )

    def _varying_chars(self, term: Term) -> int:
        return sum(
            text.chars
            for text in term.content()
            if self.known.get(text, text).constant is None
        )

    def _count_layout_pages(self, page: Term) -> int:
        """Count the pages that share the elements enclosing the headline and most of the variable text."""
        nodes, total = [page], self._varying_chars(page)
        for node in nodes:
            nodes += [
                term
                for term in node.children
                if term.name in _CONTAINER_TAGS
                and 2 * self._varying_chars(term) > total
            ]
        nodes += [term for path in headline_paths(page) for term in path[:-1]]
        page_counts = [self.known.get(node, node).pages for node in nodes]
        return min(
            (count for count in page_counts if count >= WITNESSES),
            default=page_counts[0],
        )

    def _is_template(self, slot: Term) -> bool:
        return (
            len(slot.witnesses) >= WITNESSES
            and slot.pages >= _TEMPLATE_PAGE_SHARE * self.layout_pages
        )

    def _usual_chars(self, term: Term) -> float:
        slot = self.known.get(term, term)
        return (
            0
            if self._is_template(slot)
            else (slot.chars - slot.link_chars) / max(slot.pages, 1)
        )

    def _is_furniture(self, term: Term) -> bool:
        """Detect boilerplate, ignoring labels like `with-sidebar` on an element with the headline and most text."""
        if not term.looks_like_furniture or term.name in BOILERPLATE_TAGS:
            return term.name in BOILERPLATE_TAGS
        tags = [node.name for node in term.walk()]
        has_landmarks = (
            sum(tag in _LANDMARKS for tag in tags) == self.landmarks
            or term.name in _LANDMARKS
        )
        has_most_text = 2 * sum(map(self._usual_chars, term.content())) > self.total
        return not (
            "main" in tags or ("h1" in tags and has_landmarks and has_most_text)
        )

    def region(
        self, term: Term, parent: str = "", in_article: bool = False
    ) -> _Region | None:
        """Build a term's region without boilerplate, menus and template text. Return None if nothing remains."""
        matched_term = self.known.get(term, term)
        if term.name == TEXT:
            is_menu = (
                matched_term.link_chars > _MENU_LINK_DENSITY * matched_term.chars
                and parent != "h1"
            )
            # On a site with only a few near-duplicate pages, constant paragraphs are still article content.
            if (is_menu or self._is_template(matched_term)) and not (
                in_article and parent in ("h1", "p")
            ):
                return None
            return _Region(term, [], self._usual_chars(term), {TEXT})

        is_boilerplate = self._is_furniture(term)
        if is_boilerplate:
            belongs_to_article = (
                in_article
                or parent.startswith("main")
                or _ARTICLE_HEADER.search(term.label)
            )
            if not (belongs_to_article and "header" in term.label):
                return None
        child_in_article = in_article or term.name == "article"
        label = parent if term.name == GROUP else term.label
        parts = [
            part
            for child in term.children
            if (part := self.region(child, label, child_in_article))
        ]
        if is_boilerplate:
            parts = [heading for part in parts for heading in part.find(HEADINGS)]
        if not parts:
            return None
        tags = {term.name}.union(*[part.names for part in parts])
        region = _Region(
            term, parts, sum(part.weight for part in parts), tags, matched_term.repeated
        )
        if region.repeats and not region.is_prose:
            # Normalize a list of records, such as comments or teasers, to the weight of a single record.
            region.weight *= max(matched_term.pages, 1) / matched_term.occurrences
        return region


def _find_article_subregion(region: _Region) -> _Region | None:
    """Return the child region that contains the entire article, or None if there is none."""
    if region.term.name == "article":
        return None
    prose_weight = sum(part.weight for part in region.parts if part.is_prose)
    if any(part.is_prose for part in region.parts) and any(
        part.term.name == "h1" for part in region.parts
    ):
        if not any(
            "h1" in part.names and part.names & _LANDMARKS for part in region.parts
        ):
            return None
    containers = [
        part
        for part in region.parts
        if not part.is_prose and part.term.name not in HEADINGS
    ]
    landmark_parts = [
        part
        for part in containers
        if any(not landmark.repeats for landmark in part.find(_LANDMARKS))
    ]
    candidates = (
        landmark_parts
        or [part for part in containers if part.is_titled_body]
        or containers
    )
    best = max(
        candidates,
        key=lambda part: part.weight * _HEADLINE_BONUS ** ("h1" in part.names),
        default=None,
    )
    if landmark_parts or (
        best and not best.repeats and prose_weight <= _OWN_PROSE_SHARE * region.weight
    ):
        return best
    return None


def _drop_comments_and_teasers(region: _Region) -> _Region:
    """Drop trailing comments and teasers, unless little more than the headline would remain."""
    parts = list(region.parts)
    while parts and parts[-1].is_thread:
        parts.pop()
    body_weight = sum(part.weight for part in parts) - sum(
        heading.weight for heading in region.find(frozenset({"h1"}))
    )
    return (
        replace(region, parts=parts)
        if body_weight > _OWN_PROSE_SHARE * region.weight
        else region
    )


def main_text(page: Term, wrapper: Term) -> str:
    """Extract text from the innermost element containing the article, adding the nearest headline if it has none."""
    region, headlines = _RegionExtractor(page, wrapper).region(page), []
    if region is None:
        return ""
    while subregion := _find_article_subregion(region):
        if "h1" in region.names and "h1" not in subregion.names:
            headlines = region.find(frozenset({"h1"}))[-1].texts()
        region = subregion
    return "\n\n".join(
        text
        for _, text in sorted(headlines + _drop_comments_and_teasers(region).texts())
    )
