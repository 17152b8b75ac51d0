"""Tokenize HTML into tags and text in linear time.

The standard library's parser takes quadratic time on unterminated tags and comments, so one malformed page could
stall a task. Here, as in a browser, an unterminated construct extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_MARKUP = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --> | \Z ) )
    | < (?P<slash> /? ) (?P<tag> [A-Za-z] [^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | < [!?/] [^>]*+ >?
    """,
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# Inside raw text elements, only the matching end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in ("script", "style", "title", "textarea")
}
# Very long numeric references can exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


def tokenize_html(html: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield (kind, tag name or decoded text, attributes) for each token, skipping comments and raw text."""
    position = 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            yield TEXT, unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)), {}
        if not markup:
            return
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag and not markup["slash"]:
            attributes = _ATTRIBUTE.findall(markup["attributes"])
            yield START, tag, {
                name.lower(): "".join(value) for name, *value in attributes
            }
        if tag and (markup["slash"] or _SELF_CLOSING.search(markup["attributes"])):
            yield END, tag, {}
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
