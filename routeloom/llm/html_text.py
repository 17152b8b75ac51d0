"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path, which has far more text and punctuation than the paths of menus and
notices. Each path's text length and punctuation count, both total and per block, are combined into one score.
Scores are smoothed over the path tree, so that a headline or a short list benefits from adjacent prose. Blocks
whose paths score close to the maximum are selected as content.

Semantic markup is not required, but is used to weight the scores when present: the ratios alone cannot distinguish
an article from a longer comment thread.
"""

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.documents import decoded, apply_text_udf
from routeloom.llm.markup import END, START, tokenize_html


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by role. Any other element is inline and belongs to its enclosing block.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set("p pre blockquote")
_LIST_TAGS = _name_set(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption hgroup details summary"
)
_LANDMARK_TAGS = _name_set("article main")
_CONTAINER_TAGS = _name_set("div section center address fieldset")
_BOILERPLATE_TAGS = _name_set("nav menu header footer aside dialog form")
_BLOCK_TAGS = (
    _PROSE_TAGS | _LIST_TAGS | _LANDMARK_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
)
_SKIPPED_TAGS = _name_set(
    "title script style noscript template svg canvas iframe object audio video button select textarea"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Attributes that identify an element, and the keywords in them that indicate adverts, menus and other boilerplate.
_NAMING_ATTRIBUTES = "class", "id", "role", "itemprop"
_ADVERT_WORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored"
)
_MENU_WORDS = _name_set("menu nav navbar navigation")
_OTHER_BOILERPLATE_WORDS = _name_set(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer header masthead modal newsletter notice pagination popup related replies reply share
    sidebar signup social subscribe"""
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _MENU_WORDS | _OTHER_BOILERPLATE_WORDS
# Weights for text outside a page's content landmarks. Teasers also use <article>, but have no headline.
_OUTSIDE_SURE_MARK = 0.01
_OUTSIDE_DOUBTFUL_MARK = 0.3

# False positives for the boilerplate keywords: names of post headers, topics and layouts.
_POST_HEADER = re.compile(r"\b(?:article|entry|post|story)[-_]{1,2}header")
_MISLEADING_NAME = re.compile(
    rf"{_POST_HEADER.pattern}|\b(?:tag|category|has|with|no)[-_]\S+|\b(?:content-sidebar|sidebar-content)-wrap"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Common comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""(?: (?: \d+ \s | (?: reader|user ) s?'? \s )? (?: comments?|kommentare?|commentaires?|comentarios? )
          | \d+ \s (?: responses?|reply|replies ) | leave \s a \s (?: comment|reply ) ) [\s:(\d)]*""",
    re.VERBOSE | re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


class _Path:
    """A root-to-leaf sequence of block elements and their classes, with aggregate statistics for its text blocks."""

    def __init__(
        self,
        parent: "_Path | None" = None,
        tag: str = "",
        boilerplate_hints: frozenset[str] = frozenset(),
    ):
        self.parent = parent
        self.tag = tag
        self.furniture = boilerplate_hints
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.in_landmark = tag in _LANDMARK_TAGS or bool(parent and parent.in_landmark)
        self.holds_headline = tag in ("h1", "main")
        self.holds_page_part = tag == "article" or bool(boilerplate_hints & _MENU_WORDS)
        self.is_muted = self.in_main_article = self.is_post_header = False
        self.blocks = self.length = self.link_length = self.punctuation = 0
        self.score = self.best_within = 0.0

    def fused(self) -> float:
        """Return the geometric mean of non-link text length and punctuation count, both total and per block."""
        length = self.length - self.link_length
        blocks = max(self.blocks, 1)
        return (
            length
            * (length / blocks)
            * (1 + self.punctuation)
            * (1 + self.punctuation / blocks)
        ) ** 0.25

    def is_furniture(self) -> bool:
        """Return whether the element is boilerplate. One containing the headline may wrap the article despite its name."""
        if (
            self.tag in ("nav", "aside", "footer")
            or self.furniture & {"header", "masthead"}
            and not self.in_landmark
        ):
            return True
        if self.holds_headline or self.furniture == {"form"} and self.holds_page_part:
            return False
        # By HTML convention, articles nested in the main article are its comments.
        return (
            bool(self.furniture)
            or self.tag == "article"
            and self.parent.in_main_article
        )

    def couplings(self) -> tuple[float, float]:
        """Return the weights for propagating scores to and from the parent."""
        if self.parent.in_article:
            return 1.0, 1.0
        if self.tag in _PROSE_TAGS or self.tag in _LIST_TAGS:
            return 0.3 if self.tag == "td" else 1.0, 1.0
        return (
            0.6 if self.parent.parent and self.tag not in _LANDMARK_TAGS else 0.3
        ), 0.4


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    if not attributes:
        return set()
    names = _MISLEADING_NAME.sub(
        "", " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    return set(
        map(str.lower, [*_NAME_PART.findall(names), attributes.get("aria-label", "")])
    )


def _hides_content(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


class _ParsedPage:
    """A page parsed into (path, text) ``blocks`` in document order. ``paths`` lists parents before children."""

    def __init__(self, html: str):
        self.blocks: list[tuple[_Path, str]] = []
        self.paths: dict[tuple, _Path] = {(): _Path()}
        self._open = [("", self.paths[()], False)]
        self._open_tags: Counter[str] = Counter()
        self._cells_in_row: Counter[_Path] = Counter()
        self._parts: list[str] = []
        self._link_length = 0
        for kind, content, attributes in tokenize_html(html):
            if kind == START:
                self._open_element(content, attributes)
            elif kind == END:
                self._close_element(content)
            else:
                self._add_text(content)
        self._end_block()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "a"
            and "href" not in attributes
        ):
            return
        while tag in _BLOCK_TAGS and (
            (inner := self._open[-1][1].tag) == "p"
            or inner in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_element(inner)
        _, path, is_hidden = self._open[-1]
        is_hidden = is_hidden or _hides_content(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._open.append((tag, self._extended(path, tag, attributes), is_hidden))
        else:
            self._open.append(
                (
                    tag,
                    path,
                    is_hidden
                    or bool(_extract_attribute_words(attributes) & _ADVERT_WORDS),
                )
            )
        self._open_tags[tag] += 1

    def _close_element(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag must not close a block element.
        while (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._open_tags["a"] else 0

    def _extended(self, parent: _Path, tag: str, attributes: dict[str, str]) -> _Path:
        boilerplate_hints = _BOILERPLATE_WORDS & _extract_attribute_words(
            attributes
        ) | _BOILERPLATE_TAGS & {tag}
        # Columns in a layout table often differ only by position.
        self._cells_in_row[parent] += tag == "td"
        column = self._cells_in_row[parent] if tag == "td" else 0
        key = (
            parent,
            tag,
            boilerplate_hints,
            column,
            *_NAME_PART.findall(attributes.get("class", "")),
        )
        if key not in self.paths:
            self.paths[key] = _Path(parent, tag, boilerplate_hints)
            self.paths[key].is_post_header = bool(
                _POST_HEADER.search(attributes.get("class", ""))
            )
        self._cells_in_row[self.paths[key]] = 0
        return self.paths[key]

    def _begin_thread(self, heading: _Path) -> _Path:
        """Assign a heading and the rest of its container to a path marked as comments."""
        container = heading.parent
        if "comments" in container.furniture:
            return heading
        thread = self._extended(
            container,
            container.tag if container.tag in _IMPLIED_END_TAGS else "div",
            {"class": "comments"},
        )
        for depth in reversed(range(len(self._open))):
            tag, path, is_hidden = self._open[depth]
            if path not in (heading, container):
                break
            self._open[depth] = tag, thread, is_hidden
        return thread

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._open[-1][1]
            if (
                path.tag in _HEADING_TAGS
                and path.tag != "h1"
                and _COMMENTS_HEADING.fullmatch(text)
            ):
                path = self._begin_thread(path)
            path.blocks += 1
            path.length += len(text)
            path.link_length += min(self._link_length, len(text))
            path.punctuation += len(_PUNCTUATION.findall(text))
            self.blocks.append((path, text))
        self._parts, self._link_length = [], 0


def _weight_outside(landmarks: list[_Path]) -> float:
    return min(
        (
            _OUTSIDE_SURE_MARK if path.holds_headline else _OUTSIDE_DOUBTFUL_MARK
            for path in landmarks
        ),
        default=1,
    )


def _suppress_boilerplate(descendants: list[_Path]) -> None:
    for path in reversed(descendants):
        path.parent.holds_headline |= path.holds_headline
        path.parent.holds_page_part |= path.holds_page_part
    for path in descendants:
        path.in_main_article = (
            path.parent.in_main_article or path.tag == "article" and path.holds_headline
        )
        path.is_muted = path.parent.is_muted or path.is_furniture()
    # If <h1> is missing or used for the site name, treat an <h2> in the article header as the headline.
    if all(path.is_muted for path in descendants if path.tag == "h1"):
        for path in descendants:
            if (
                path.tag == "h2"
                and path.in_article
                and path.parent.furniture == {"header"}
            ):
                path.is_muted = path.parent.parent.is_muted


def _smooth_scores(descendants: list[_Path]) -> None:
    """Propagate scores up, then down the tree. A sole headline inherits the best score at any depth in its container."""
    for path in reversed(descendants):
        path.parent.best_within = max(
            path.parent.best_within, path.best_within, path.score
        )
        path.parent.score = max(path.parent.score, path.score * path.couplings()[0])
    for path in descendants:
        path.score = max(path.score, path.parent.score * path.couplings()[1])
    article_markers = [
        path
        for path in descendants
        if path.tag in ("h1", "article") and not path.is_muted
    ]
    if len(article_markers) == 1 and (headline := article_markers[0]).tag == "h1":
        post = (
            headline.parent.parent
            if headline.parent.is_post_header
            else headline.parent
        )
        headline.score = max(headline.score, post.best_within if post.parent else 0)


def _select_content_paths(paths: list[_Path], threshold: float) -> set[_Path]:
    """Select a page's content paths by computing, smoothing and thresholding their scores."""
    descendants = paths[1:]
    _suppress_boilerplate(descendants)
    candidates = [path for path in paths if path.length and not path.is_muted]
    landmarks = [
        path for path in descendants if path.tag in _LANDMARK_TAGS and not path.is_muted
    ]
    articles = [landmark for landmark in landmarks if landmark.tag == "article"]
    non_article_weight = _weight_outside(articles)
    non_landmark_weight = _weight_outside(landmarks)
    for path in candidates:
        path.score = path.fused() * (
            1
            if path.in_article
            else non_article_weight if path.in_landmark else non_landmark_weight
        )
    _smooth_scores(descendants)

    def link_adjusted_score(path: _Path) -> float:
        return (
            path.score
            if path.tag in _PROSE_TAGS
            else path.score * (1 - path.link_length / path.length)
        )

    cutoff = threshold * max(map(link_adjusted_score, candidates), default=0)
    return {path for path in candidates if link_adjusted_score(path) >= cutoff > 0}


def html_to_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the content blocks of a page, joined by newlines."""
    page = _ParsedPage(html)
    content_paths = _select_content_paths(list(page.paths.values()), threshold)
    return "\n".join(text for path, text in page.blocks if path in content_paths)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    keep_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return ``keep_cols``, the main ``text`` and its length ``n_chars`` for each page.

    A path is content if its smoothed score is at least ``threshold`` times the page maximum; ties are treated equally.
    Character references are decoded, whitespace within a block is collapsed, and ``br`` ends a block.

    Null or empty HTML, or a page without an article, yields empty text. Malformed markup is parsed on a best-effort
    basis. Each page is parsed independently and in full, so null and duplicate ids pass through. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html, threshold) for html in decoded(batch)], pa.string()
        )

    extracted = pages.select(
        *keep_cols, apply_text_udf(extract, html_col, "string").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
