"""Parse HTML into lines, one per text block, with metadata about the surrounding markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in text extraction, based on the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_NEVER_BOILERPLATE_TAGS = set("a b body code em html i strong".split())
_CONTAINER_TAGS = (
    set("article body div form header main section".split()) | _BOILERPLATE_TAGS
)
_BLOCK_TAGS = (
    set(
        "address blockquote br caption center dd details dl dt fieldset figcaption figure".split()
    )
    | set("hr li ol p pre summary table td th tr ul".split())
    | HEADING_TAGS
    | _CONTAINER_TAGS
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Names such as has-sidebar or tag-social describe the content and do not indicate boilerplate.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
# Words that identify an article container, whose header holds the article title.
_POST_WORDS = {"article", "entry", "post", "story"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Headings that start a comment section. Excludes a bare "Comments", which may be part of the article.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+|no|readers?'?) (comments?|repl(y|ies))|comments \(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")

# Sentinel id for definite boilerplate, which cannot be a wrapper around the article.
_CERTAIN = -1


class Context(NamedTuple):
    """Properties that text inherits from its enclosing elements."""

    tag: str = ""
    region: int = 0
    # Id of the outermost element marked as the article or main content, or 0 if none.
    article: int = 0
    post: bool = False
    # Id of the innermost element that looks like boilerplate, or 0 if none.
    furniture: int = 0
    form: bool = False
    # Heading level, or 0 outside a heading.
    heading: int = 0
    link: bool = False
    unseen: bool = False


class Line(NamedTuple):
    text: str
    tags: int
    link_chars: int
    context: Context

    @property
    def prose(self) -> int:
        """Number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    return set().union(
        *(words for words in word_sets if words.isdisjoint(_MODIFIER_WORDS))
    )


class _LineParser(HTMLParser):
    """Convert parser events into lines, tracking open elements without building a DOM tree."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack, self._open = [Context()], Counter()
        self._pieces, self._context = [], None
        self._tags = self._link_chars = self._regions = self._furniture = (
            self._articles
        ) = 0
        self._regions_with_text = set()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._in_unseen_element():
            self.end_line()
            if tag != "br":
                self._close("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(self._enter(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        self._close(tag)
        if tag in _BLOCK_TAGS and not self._in_unseen_element():
            self.end_line()

    def handle_data(self, data):
        context = self._stack[-1]
        if not context.unseen:
            self._pieces.append(data)
            if context.link:
                self._link_chars += len(" ".join(data.split()))
            if not self._context and data.strip():
                self._context = context

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...>`` as a comment, like a browser; the base class fails on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if self._context:
            text = " ".join("".join(self._pieces).split())
            if self._context.heading > 1 and _COMMENTS_HEADING_PATTERN.fullmatch(text):
                self._start_comments()
            self.lines.append(Line(text, self._tags, self._link_chars, self._context))
            self._regions_with_text.add(self._context.region)
            self._tags = 0
        self._pieces, self._context, self._link_chars = [], None, 0

    def _in_unseen_element(self) -> bool:
        return self._stack[-1].unseen and any(self._open[tag] for tag in _IGNORED_TAGS)

    def _start_comments(self) -> None:
        """Mark the current line and the rest of its container as boilerplate."""
        self._context = self._context._replace(furniture=_CERTAIN)
        for depth in reversed(range(len(self._stack))):
            context = self._stack[depth]
            self._stack[depth] = context._replace(furniture=_CERTAIN)
            if context.tag in _CONTAINER_TAGS or context.furniture == _CERTAIN:
                break

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        open_count = self._open.get(tag)
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop().tag] -= 1

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> Context:
        parent = self._stack[-1]
        in_code = self._open["code"] or self._open["pre"]
        words = (
            set()
            if tag in _NEVER_BOILERPLATE_TAGS or in_code
            else _extract_attribute_words(attributes)
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_post = not words.isdisjoint(_POST_WORDS)
        in_article = parent.article or parent.post or is_post
        is_page_header = not in_article and (tag == "header" or "header" in words)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_form = tag == "form" or attributes.get("role") == "search"
        # Per the HTML standard, a nested article is a comment on the enclosing one.
        is_comment = tag == "article" and self._open["article"]
        style = attributes.get("style") or ""
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(style))
        )

        boilerplate_id = parent.furniture
        if is_main:
            boilerplate_id = 0
        elif tag in ("aside", "dialog", "footer") or (
            is_page_header and tag == "header"
        ):
            boilerplate_id = _CERTAIN
        elif (is_boilerplate or is_form or is_comment) and boilerplate_id != _CERTAIN:
            boilerplate_id = self._furniture = self._furniture + 1

        region_id = parent.region
        # A table that precedes any text is a layout table; a later one stays in that text's region.
        is_layout_cell = tag == "td" and region_id not in self._regions_with_text
        if (tag in _CONTAINER_TAGS or is_layout_cell) and not self._open["article"]:
            region_id = self._regions = self._regions + 1

        article_id = parent.article
        if not article_id and (is_main or tag == "article"):
            article_id = self._articles = self._articles + 1
        return Context(
            tag,
            region_id,
            article_id,
            is_post,
            boilerplate_id,
            parent.form or is_form,
            int(tag[1]) if tag in HEADING_TAGS else parent.heading,
            (parent.link and tag not in _CONTAINER_TAGS)
            or (tag == "a" and "href" in attributes),
            parent.unseen or is_hidden or (is_boilerplate and tag not in _BLOCK_TAGS),
        )


def _unwrap_article(lines: list[Line]) -> list[Line]:
    """Reclassify an article wrapper mistaken for boilerplate, such as ``sidebar-layout``.

    A wrapper contains the article title and more non-link text than all non-boilerplate lines.
    """
    prose_chars, titles = Counter(), []
    all_in_form = all(line.context.form for line in lines)
    for line in lines:
        context = line.context
        if not context.heading:
            prose_chars[context.furniture] += line.prose
        elif context.heading == 1 or context.article or all_in_form:
            titles.append((context.heading, context.furniture))
    wrappers = [
        (level, n) for level, n in titles if n > 0 and prose_chars[n] > prose_chars[0]
    ]
    non_boilerplate = (line.context for line in lines if not line.context.furniture)
    if not wrappers or (
        prose_chars[0] and any(x.article or x.heading == 1 for x in non_boilerplate)
    ):
        return lines
    _, wrapper_id = min(wrappers)
    return [
        (
            line._replace(context=line.context._replace(furniture=0))
            if line.context.furniture == wrapper_id
            else line
        )
        for line in lines
    ]


def parse_lines(html: str) -> list[Line]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    # Python rejects integers with thousands of digits. Such references are invalid characters anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "�", html))
    # Drop an unterminated tag or comment, as browsers do. Parsing it would take quadratic time.
    if not _INCOMPLETE_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_line()
    return _unwrap_article(parser.lines)
