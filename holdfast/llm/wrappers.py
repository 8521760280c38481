"""Wrapper induction: infer union-free regular expressions over a site's tags (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a sequence of terms. A term is an element containing such a sequence, a group or a text node, and may be
optional or repeated; there is no alternation. The first page is the initial wrapper, and each further page is aligned
with it. A text mismatch turns a constant into a variable field. A tag mismatch becomes a repetition if it repeats the
adjacent term, and is optional otherwise. Wrappers align the same way as pages, so partial wrappers can be merged.

A headline's ancestor elements are marked in their labels so that they align with each other and are never treated as
repetitions of adjacent teasers, table rows or anonymous containers.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import xxhash

from holdfast.llm import markup

TEXT, GROUP, PAGE = "#text", "#group", "#page"
HEADLINE_MARK = "^"
WITNESSES = 3

# Tags for which adjacent siblings with the same label are repetitions rather than distinct parts of the layout.
_REPEATABLE_TAGS = (
    markup.HEADINGS
    | frozenset("article blockquote dd dl dt figure li ol p pre tr ul".split())
    | {TEXT, GROUP}
)
_MAX_GROUP_LENGTH = 4


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node and its accumulated statistics. `witnesses` holds hashes of up to three pages with its constant."""

    name: str
    label: str
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    witnesses: tuple[int, ...] = ()
    children: list["Term"] = field(default_factory=list)
    # Only set for single-page terms: the (token index, text) pairs and the tag's boilerplate hint.
    texts: list[tuple[int, str]] = field(default_factory=list)
    looks_like_furniture: bool = False

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    @property
    def is_discarded(self) -> bool:
        """Whether the tag alone marks this subtree as boilerplate. Headers are exempt as they may hold the headline."""
        return self.name in markup.BOILERPLATE_TAGS and "header" not in self.label

    def content(self) -> Iterator["Term"]:
        """Traverse like `walk`, but skip the descendants of discarded elements."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            if not term.is_discarded:
                stack += term.children

    def expression(self, constants: bool = True) -> str:
        """Render the term as a regular expression, with `#text` for variable text and `#fixed` for constant text."""
        pattern = "".join(child.expression(constants) for child in self.children)
        if self.name == TEXT:
            pattern = "#fixed" if constants and self.constant is not None else TEXT
        elif self.name not in (GROUP, PAGE):
            pattern = f"<{self.label}>{pattern}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern

    def _as_list(self) -> list:
        stats = (
            self.pages,
            self.occurrences,
            self.chars,
            self.link_chars,
            self.constant,
            self.witnesses,
        )
        return [
            self.name,
            self.label,
            self.optional,
            self.repeated,
            *stats,
            [child._as_list() for child in self.children],
        ]

    def to_json(self) -> str:
        return json.dumps(self._as_list(), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        def build_term(values: list) -> "Term":
            return cls(*values[:-1], [build_term(child) for child in values[-1]])

        return build_term(json.loads(text))


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _group(terms: list[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(GROUP, f"({' '.join(_labels(terms))})", children=terms)
    )


def _group_known_runs(terms: list[Term], reference_terms: list[Term]) -> list[Term]:
    """Group consecutive terms that match an existing group in `reference_terms`."""
    group_labels = {term.label for term in reference_terms if term.name == GROUP}
    if not group_labels:
        return terms
    result: list[Term] = []
    for term in terms:
        result.append(term)
        for width in range(2, min(_MAX_GROUP_LENGTH, len(result)) + 1):
            if (group := _group(result[-width:])).label in group_labels:
                result[-width:] = [group]
                break
    return result


def _align(
    ours: list[Term], theirs: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned term pairs in order, with None for a missing side. A term in `ours` recurs for each repetition."""
    if _labels(ours) == _labels(theirs):
        yield from zip(ours, theirs)
        return
    matcher = SequenceMatcher(None, _labels(ours), _labels(theirs), autojunk=False)
    for opcode, start, end, other_start, other_end in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(ours[start:end], theirs[other_start:other_end])
            continue
        while (
            start
            and other_start < other_end
            and theirs[other_start].label == ours[start - 1].label
        ):
            yield ours[start - 1], theirs[other_start]
            other_start += 1
        unmatched_end = other_end
        while (
            end < len(ours)
            and other_start < unmatched_end
            and theirs[unmatched_end - 1].label == ours[end].label
        ):
            unmatched_end -= 1
        yield from ((term, None) for term in ours[start:end])
        yield from ((None, term) for term in theirs[other_start:unmatched_end])
        yield from ((ours[end], term) for term in theirs[unmatched_end:other_end])


def generalise(ours: Term, theirs: Term) -> Term:
    """Generalise `ours` in place to also match `theirs`, which is consumed and must not be reused."""
    ours.optional |= theirs.optional
    ours.repeated |= theirs.repeated
    ours.pages += theirs.pages
    ours.occurrences += theirs.occurrences
    if ours.name == TEXT:
        ours.chars += theirs.chars
        ours.link_chars += theirs.link_chars
        ours.texts += theirs.texts
        if ours.constant is None or ours.constant != theirs.constant:
            ours.constant, ours.witnesses = None, ()
        else:
            ours.witnesses = tuple(
                sorted({*ours.witnesses, *theirs.witnesses})[:WITNESSES]
            )
        return ours

    merged: list[Term] = []
    for our_child, their_child in _align(
        _group_known_runs(ours.children, theirs.children),
        _group_known_runs(theirs.children, ours.children),
    ):
        if not our_child or not their_child:
            merged.append(our_child or their_child)
            merged[-1].optional = True
        elif merged and merged[-1] is our_child:
            for term in their_child.walk():
                term.pages = 0
            generalise(our_child, their_child).repeated = True
        else:
            merged.append(generalise(our_child, their_child))
    ours.children = merged
    return ours


def _is_repetition(one: Term, other: Term) -> bool:
    is_record = one.label.rstrip(HEADLINE_MARK) != one.name and _labels(
        one.children
    ) == _labels(other.children)
    return one.label == other.label and (one.name in _REPEATABLE_TAGS or is_record)


def _collapse_tandem_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repetitions of a term, or of a short sequence of terms, into one repeated term."""
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * width:
            break
        collapsed, start = [], 0
        while start < len(terms):
            unit = terms[start : start + width]
            end = start + width
            while end + width <= len(terms) and all(
                map(_is_repetition, unit, terms[end : end + width])
            ):
                end += width
            if end == start + width:
                collapsed.append(terms[start])
                start += 1
                continue
            collapsed.append(_group(unit))
            for repeat_start in range(start + width, end, width):
                generalise(
                    collapsed[-1], _group(terms[repeat_start : repeat_start + width])
                ).repeated = True
            start = end
        terms = collapsed
    return terms


def page_wrapper(html: bytes, keep_texts: bool = False) -> Term:
    """Build the wrapper for a single HTML page."""
    stack = [Term(PAGE, PAGE)]
    for token_index, token in enumerate(
        markup.tokenize_html(html.decode("utf-8-sig", errors="replace"))
    ):
        if token is markup.END:
            element = stack.pop()
            if any(
                child.name == "h1" or child.label.endswith(HEADLINE_MARK)
                for child in element.children
            ):
                element.label += HEADLINE_MARK
            if element.children:
                element.children = _collapse_tandem_repeats(element.children)
                stack[-1].children.append(element)
        elif isinstance(token, markup.Tag):
            stack.append(
                Term(
                    token.name,
                    token.label,
                    looks_like_furniture=token.looks_like_furniture,
                )
            )
        else:
            text_term = Term(
                TEXT, TEXT, chars=len(token.content), link_chars=token.link_chars
            )
            text_term.constant = xxhash.xxh32_intdigest(token.content.encode())
            text_term.texts = [(token_index, token.content)] * keep_texts
            stack[-1].children.append(text_term)
    root = stack[0]
    page_hashes = (xxhash.xxh32_intdigest(html),)
    root.children = _collapse_tandem_repeats(root.children)
    for term in root.walk():
        term.pages, term.witnesses = 1, page_hashes * (term.constant is not None)
    return root


def match(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield (page term, wrapper term) for each page term that aligns with the wrapper."""
    yield page, wrapper
    for wrapper_term, page_term in _align(
        wrapper.children, _group_known_runs(page.children, wrapper.children)
    ):
        if wrapper_term and page_term:
            yield from match(wrapper_term, page_term)


def prune_discarded(wrapper: Term) -> Term:
    """Clear discarded elements, since their contents need not be learned. They remain as alignment anchors."""
    for term in wrapper.content():
        if term.is_discarded:
            term.children = []
    return wrapper


def headline_paths(page: Term) -> list[tuple[Term, ...]]:
    """Return the element path from the root to each `h1`, falling back to the first highest-level heading."""
    paths, stack = [], [(page, ())]
    while stack:
        term, ancestors = stack.pop()
        path = ancestors if term.name == GROUP else (*ancestors, term)
        if term.name in markup.HEADINGS:
            paths.append(path)
        elif not term.is_discarded:
            stack += [
                (child, path) for child in reversed(term.children) if child.children
            ]
    return [path for path in paths if path[-1].name == "h1"] or sorted(
        paths, key=lambda path: path[-1].name
    )[:1]


def layout_hash(page: Term) -> int:
    """Hash the headlines' ancestor paths into a layout fingerprint unaffected by optional blocks or paragraph types."""
    ancestor_paths = sorted(
        {" ".join(term.label for term in path[:-1]) for path in headline_paths(page)}
    )
    return xxhash.xxh3_64_intdigest("\n".join(ancestor_paths).encode()) >> 1


def iter_path_hashes(term: Term, path_hash: int = 0) -> Iterator[tuple[int, Term]]:
    """Yield (path hash, term) for each term. The hash is the same in every layout that shares the term's path."""
    yield path_hash, term
    label_counts: Counter[str] = Counter()
    for child in term.children:
        label_counts[child.label] += 1
        yield from iter_path_hashes(
            child,
            xxhash.xxh3_64_intdigest(
                f"{label_counts[child.label]} {child.label}".encode(), path_hash
            )
            >> 1,
        )


def adopt(term: Term, pooled_term: Term) -> None:
    """Copy the cross-layout statistics for a term's path, unless that would clear a constant confirmed in its layout."""
    if len(term.witnesses) >= WITNESSES and pooled_term.constant is None:
        return
    for name in (
        "repeated",
        "pages",
        "occurrences",
        "chars",
        "link_chars",
        "constant",
        "witnesses",
    ):
        setattr(term, name, getattr(pooled_term, name))
