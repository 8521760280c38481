"""Tokenize HTML into a balanced stream of block tags and text runs, with browser-like recovery from bad markup."""

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

# Elements that start a new block of text. All others are inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup li main menu nav noscript ol p pre section summary table td template th tr ul".split()
)
# Tags that end a text run but add no structure, since pages often omit them.
_BREAK_TAGS = frozenset("body head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)
# For each heading level, the implicit element that wraps a heading such as "Comments" and the section below it.
_APPENDICES = {heading: f"under {heading}" for heading in HEADINGS - {"h1"}}
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS = {
    name: closed_tags.union(_APPENDICES.values())
    for name, closed_tags in (_IMPLIED_END_TAGS | {"tr": {"td", "th", "tr"}}).items()
}
_IMPLIED_END_TAGS |= {
    name: HEADINGS | {_APPENDICES[level] for level in _APPENDICES if level >= name}
    for name in HEADINGS
}

# Elements, and words in a class, id or role, that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav noscript object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as `has-sidebar` or `tag-social` describe an element's contents or topic rather than its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
# Headings of comment and related-article sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"""[\W\d]*+
    (?: (?:(?:readers?|user)\ )? (?:comments?|replies) | leave\ a\ (?:comment|reply)
      | kommentare? | commentaires? | comentarios?
      | related (?:\ (?:articles|links|posts|stories))? | you\ (?:may|might)\ also\ like
    ) [\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)

_MAX_DEPTH = 100
_MAX_LABEL_LENGTH = 80
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


class Tag(NamedTuple):
    """A start tag. `label` is the tag name plus its first class, id or role, with page-specific digits stripped."""

    name: str
    label: str
    looks_like_furniture: bool


class Text(NamedTuple):
    content: str
    link_chars: int


END = None

_APPENDIX = Tag("div", "appendix!", True)


@lru_cache(4096)
def _parse_tag(name: str, attributes: str) -> Tag:
    attrs = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE.findall(
            _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
        )
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    words = re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", identifiers))
    is_boilerplate = (
        name == "form" or bool(is_hidden) or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    label = (
        ".".join([name, *re.sub(r"\d", "", identifiers).split()[:1]])[
            :_MAX_LABEL_LENGTH
        ]
        + "!" * is_boilerplate
    )
    return Tag("main" if attrs.get("role") == "main" else name, label, is_boilerplate)


def _tokenize_flat(page: str) -> Iterator[Text | tuple[bool, str, str]]:
    """Yield text runs and block tags in source order, without balancing. Tags are `(is_end, name, attributes)`."""
    fragments = []
    link_chars = 0
    in_link = False
    skip_stack = []
    position = 0
    for match in [*_MARKUP.finditer(page), None]:
        if (
            fragment := page[position : match.start() if match else None]
        ) and not skip_stack:
            fragments.append(
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", fragment))
                if "&" in fragment
                else fragment
            )
            link_chars += in_link * len(fragments[-1].strip())
        _, is_end, name, attributes = (
            match.groups("") if match else ("", "/", "html", "")
        )
        position = match and match.end()
        name = name.lower()
        if name in _BLOCK_TAGS or name in _BREAK_TAGS:
            if content := " ".join("".join(fragments).split()):
                yield Text(content, min(link_chars, len(content)))
            fragments = []
            link_chars = 0
            skip_stack = []
            in_link = in_link and not is_end
            if name in _BLOCK_TAGS:
                yield bool(is_end), name, attributes
        elif name in _VOID_TAGS or not name or attributes.endswith(('"/', "'/", " /")):
            fragments += " " * (name == "br")
        elif skip_stack:
            skip_stack = (
                skip_stack
                if name != skip_stack[0]
                else skip_stack[1:] if is_end else [name, *skip_stack]
            )
        elif name == "a":
            in_link = not is_end
        elif not is_end and (
            name in BOILERPLATE_TAGS
            or attributes
            and _parse_tag(name, attributes).looks_like_furniture
        ):
            skip_stack = [name]


def tokenize_html(page: str) -> Iterator[Tag | Text | None]:
    """Yield start tags, text runs and a matching `END` for every start tag.

    Scripts, styles, comments and inline markup are stripped, character references are decoded, and whitespace is
    collapsed. Elements nested deeper than 100 levels still end a text run but are not emitted. A heading such as
    "3 comments" opens an implicit element, which closes with its parent or at the next heading of equal or higher rank.
    """
    open_tags: list[str] = []
    for token, next_token in pairwise(chain(_tokenize_flat(page), [None])):
        if isinstance(token, Text):
            yield token
            continue
        is_end, name, attributes = token
        if is_end:
            while name in open_tags:
                yield END
                if open_tags.pop() == name:
                    break
            continue
        while open_tags and (
            open_tags[-1] == "p" or open_tags[-1] in _IMPLIED_END_TAGS.get(name, ())
        ):
            open_tags.pop()
            yield END
        if len(open_tags) < _MAX_DEPTH:
            if (
                name in _APPENDICES
                and isinstance(next_token, Text)
                and _APPENDIX_HEADING.fullmatch(next_token.content)
            ):
                open_tags.append(_APPENDICES[name])
                yield _APPENDIX
            open_tags.append(name)
            yield _parse_tag(name, attributes)
    yield from [END] * len(open_tags)
