"""Parse HTML into text blocks with their tag paths. Accepts any input and runs in linear time."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape


def _token_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Elements that contain or structure prose, and those that divide a page into regions.
HEADING_TAGS = _token_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _token_set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th "
    "thead tr ul"
)
REGION_TAGS = _token_set(
    "article aside center dialog div fieldset footer form header main menu nav section"
)

# Tags that are boilerplate regardless of content, and class, id or role keywords that mark other elements as such.
_BOILERPLATE_TAGS = _token_set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video"
)
_BOILERPLATE_KEYWORDS = _token_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aria-hidden banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
# Headings that mark the rest of their parent element as boilerplate. A plain "Comments" may be part of an article.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+|no|reader) (?:comments?|repl(?:y|ies))|comments ?\(\d+\)|leave a (?:comment|reply)"
    r"|(?:more|related) (?:articles|posts|stories)|you (?:may|might) also like)[.:]?",
    re.IGNORECASE,
)
# Keywords that identify a header as part of the article, as in "entry-header".
_ARTICLE_KEYWORDS = _token_set("article entry post story")
# Keywords indicating that a class describes the surrounding layout, as in "has-sidebar".
_LAYOUT_KEYWORDS = _token_set("category has no tag with without")

# These tags, and elements marked as the site header, are never treated as article wrappers.
_NON_WRAPPER_TAGS = _BOILERPLATE_TAGS - {"form"}
_SITE_HEADER_KEYWORDS = _token_set("banner header masthead")

_BLOCK_TAGS = PROSE_TAGS | REGION_TAGS
_NON_NESTING_TAGS = _token_set(
    "area base body br col embed head hr html img input link meta param source track wbr"
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _token_set(
        "iframe noembed noframes noscript script style textarea title"
    )
}
# Open elements that a start tag implicitly closes while one of them is the innermost block.
_IMPLIED_END_TAGS = {
    "li": _token_set("p li"),
    "dd": _token_set("p dd dt"),
    "dt": _token_set("p dd dt"),
    "td": _token_set("p td th"),
    "th": _token_set("p td th"),
    "tr": _token_set("p td th tr"),
}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(eq=False)
class TagPath:
    """The path from the root to an element, with each step identified by its tag and classes."""

    parent: "TagPath | None"
    tag: str
    # Tags and keywords that mark the last element as boilerplate.
    signs: frozenset[str] = frozenset()
    hidden: bool = False
    in_article: bool = False
    heads_article: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


@dataclass(frozen=True)
class TextBlock:
    path: TagPath
    text: str
    link_chars: int


class Page:
    """A parsed page. ``paths`` lists parents before children; ``blocks`` holds non-boilerplate text in page order."""

    def __init__(self, html: str):
        root = TagPath(None, "body")
        self.paths, self.blocks = [root], []
        # Stack of open elements, each with the stack index of its innermost block (itself or an ancestor).
        self._open = [(root, 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._has_prose = False

        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position, (closing, name, attributes) = match.end(), match.groups("")
            tag = name.lower()
            if tag in ("br", "hr"):
                self._add_text(" ")
            elif closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif (
                tag
                and tag not in _NON_NESTING_TAGS
                and (tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"))
            ):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        boilerplate = self._furniture()
        self.blocks = [block for block in self.blocks if block.path not in boilerplate]

    def _furniture(self) -> set[TagPath]:
        """Return the paths marked as boilerplate and their descendants.

        Some sites wrap the whole page in a form or in a class such as "sidebar-left". ``<main>`` elements are
        therefore exempt, as are wrappers that contain the headline and most of the non-link text.
        """
        char_counts = Counter()
        headline_counts = Counter()
        for block in self.blocks:
            char_counts[block.path] += len(block.text) - block.link_chars
            headline_counts[block.path] += block.path.tag == "h1"
        for path in reversed(self.paths[1:]):
            char_counts[path.parent] += char_counts[path]
            headline_counts[path.parent] += (
                0 if path.signs & _SITE_HEADER_KEYWORDS else headline_counts[path]
            )

        root, boilerplate = self.paths[0], set()
        for path in self.paths:
            may_wrap = (
                path.tag not in _NON_WRAPPER_TAGS
                and not path.signs & _SITE_HEADER_KEYWORDS
            )
            is_wrapper = (
                may_wrap
                and headline_counts[path] == headline_counts[root] > 0
                and 2 * char_counts[path] > char_counts[root]
            )
            if path.tag != "main" and (
                path.parent in boilerplate or path.signs and not is_wrapper
            ):
                boilerplate.add(path)
        return boilerplate

    def _add_text(self, text: str) -> None:
        if not self._open[-1][0].hidden:
            # Truncate numeric references: Python rejects thousands of digits, and eight already exceed any code point.
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def _innermost_block(self) -> TagPath:
        return self._open[self._open[-1][1]][0]

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(
                        self._innermost_block(), text, min(self._link_chars, len(text))
                    )
                )
                self._has_prose |= self.blocks[-1].path.tag == "p"
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._innermost_block().tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._innermost_block().tag)
        parent, block_index = self._open[-1]
        step = (
            (tag, *_parse_attributes(attributes))
            if attributes
            else (tag, frozenset(), False)
        )
        self._open.append(
            (
                self._child(parent, step),
                len(self._open) if tag in _BLOCK_TAGS else block_index,
            )
        )
        self._open_tags[tag] += 1

    def _child(
        self, parent: TagPath, step: tuple[str, frozenset[str], bool]
    ) -> TagPath:
        """Get or create the child path for ``step``. Each ``<article>`` gets its own, to evaluate teasers separately."""
        if step not in parent.children or step[0] == "article":
            parent.children[step] = _extend_path(parent, *step)
            self.paths.append(parent.children[step])
        return parent.children[step]

    def _set_rest_aside(self) -> None:
        """Drop the heading that just ended and hide the rest of the innermost open element."""
        self.blocks.pop()
        path, block_index = self._open[-1]
        self._open[-1] = (self._child(path, (path.tag, frozenset(), True)), block_index)

    def _end(self, tag: str) -> None:
        num_blocks_before = len(self.blocks)
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An unmatched end tag closes nothing, and an inline end tag never closes a block.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._open[-1][0].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        is_subheading = (
            tag in HEADING_TAGS and tag != "h1" and len(self.blocks) > num_blocks_before
        )
        # A comment section can only appear after some prose.
        if (
            is_subheading
            and self._has_prose
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(self.blocks[-1].text)
        ):
            self._set_rest_aside()


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    keywords, hidden = set(), False
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            for label in value.split():
                parts = {
                    part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)
                }
                keywords |= set() if parts & _LAYOUT_KEYWORDS else parts
        elif name == "aria-hidden" and value == "true":
            keywords.add(name)
        hidden |= (
            name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return frozenset(keywords), hidden


def _extend_path(
    parent: TagPath, tag: str, keywords: frozenset[str], hidden: bool
) -> TagPath:
    boilerplate_markers = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    is_article_header = "header" in boilerplate_markers and (
        parent.in_article or parent.tag == "main" or bool(keywords & _ARTICLE_KEYWORDS)
    )
    if is_article_header:
        # An article header contains the headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    # Inline boilerplate has no block of its own to filter later, so hide it immediately.
    hidden = (
        hidden
        or tag != "main"
        and (parent.hidden or bool(boilerplate_markers) and tag not in _BLOCK_TAGS)
    )
    return TagPath(
        parent,
        tag,
        boilerplate_markers,
        hidden,
        parent.in_article or tag == "article",
        is_article_header,
    )
