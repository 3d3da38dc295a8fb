"""Parse HTML into an element tree, inferring omitted tags as browsers do."""

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field

# Element categories from the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEAD_CONTENT_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
# Scope boundaries: a tag inside one of these elements does not close elements outside it.
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Start tag -> (open elements it implicitly closes, scope boundaries that limit the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, SCOPE_TAGS | {"select"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, {"table", "template"})
    ),
}
# Implicitly closed formatting elements reopen at the next text, up to MOST_ALIKE with the same tag and styling.
RESUMED = FORMATTING_TAGS - {"span"}
MOST_ALIKE = 3
STYLING_ATTRIBUTES = ("class", "hidden", "id", "style")

# Matches a comment, a tag (capturing its slash, name and attributes) or a declaration. Unterminated markup consumes
# the rest of the page, so no text is scanned twice.
_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_REGEXES = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def looks_like(self, other: "Element") -> bool:
        same_styling = (
            self.attributes.get(name) == other.attributes.get(name)
            for name in STYLING_ATTRIBUTES
        )
        return self.tag == other.tag and all(same_styling)


def _unescape_html(text: str) -> str:
    # Replace very long numeric references: they can exceed Python's int parsing limit and are out of range anyway.
    return (
        html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
        if "&" in text
        else text
    )


class Page:
    """A parsed HTML page with its `root`, `body`, first `title`, and `style_sheets` as (media, CSS) pairs."""

    def __init__(self, source: str):
        self.body = Element("body")
        self.root = Element("html", children=[self.body])
        self.title: str | None = None
        self.style_sheets: list[tuple[str, str]] = []
        # Stack of open elements (None marks one closed out of order), and an index of stack depths by tag.
        self._open: list[Element | None] = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._cut_short: list[list[Element]] = [[]]
        self._read(
            source.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .removeprefix("\ufeff")
        )

    def _read(self, source: str) -> None:
        position = 0
        while markup := _MARKUP_RE.search(source, position):
            self._text(_unescape_html(source[position : markup.start()]))
            (slash, name, attributes), position = markup.groups(""), markup.end()
            if slash:
                self._end_tag(name.lower())
            elif tag := name.lower():
                attribute_matches = reversed(_ATTRIBUTE_RE.findall(attributes))
                self._start_tag(
                    tag,
                    {key.lower(): "".join(value) for key, *value in attribute_matches},
                )
                if (
                    attributes.endswith("/")
                    and tag not in VOID_TAGS
                    and self._outermost({"math", "svg"}, SCOPE_TAGS)
                ):
                    self._end_tag(tag)
                elif tag in RAW_TEXT_TAGS:
                    raw_text = source[
                        position : _RAW_TEXT_END_REGEXES[tag]
                        .search(source, position)
                        .start()
                    ]
                    self._text(
                        _unescape_html(raw_text)
                        if tag in ("textarea", "title")
                        else raw_text
                    )
                    position += len(raw_text)
        self._text(_unescape_html(source[position:]))

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _outermost(
        self, tags: Collection[str], boundary_tags: Collection[str] = ()
    ) -> int | None:
        """Return the depth of the outermost open element matching `tags` inside the nearest scope boundary, or None."""
        if not (depth_lists := list(filter(None, map(self._depths.get, tags)))):
            return None
        boundary = self._innermost([tag for tag in boundary_tags if tag not in tags])
        return min(
            (
                depths[bisect_right(depths, boundary)]
                for depths in depth_lists
                if depths[-1] > boundary
            ),
            default=None,
        )

    def _end(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._outermost(tags, boundary_tags):
            self._close(depth)

    def _close(self, depth: int = -1) -> None:
        """Close the element at `depth` (the innermost by default) and all its open descendants."""
        depth %= len(self._open)
        while len(self._open) > depth or self._open[-1] is None:
            if element := self._open.pop():
                self._depths[element.tag].pop()
                if element.tag in SCOPE_TAGS:
                    self._cut_short.pop()
                elif element.tag in RESUMED and len(self._open) > depth:
                    if sum(map(element.looks_like, self._cut_short[-1])) < MOST_ALIKE:
                        self._cut_short[-1].append(element)

    def _add(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        self._open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            if tag in SCOPE_TAGS:
                self._cut_short.append([])

    def _resume_formatting(self) -> None:
        while self._cut_short[-1]:
            element = self._cut_short[-1].pop()
            self._add(element.tag, element.attributes)

    def _abandon(self, tag: str) -> bool:
        """Discard the innermost `tag` formatting element waiting to be reopened. Return whether one was found."""
        for index, element in enumerate(self._cut_short[-1]):
            if element.tag == tag:
                del self._cut_short[-1][index]
                return True
        return False

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if self._open[-1].tag == "head" and tag not in HEAD_CONTENT_TAGS:
            self._close()
        if tag in ("html", "body"):
            implied_element = self.root if tag == "html" else self.body
            for name, value in attributes.items():
                implied_element.attributes.setdefault(name, value)
            return
        if (
            tag == "colgroup"
            or tag in TABLE_PART_TAGS
            and not self._outermost({"table"}, {"template"})
        ):
            return
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end({"p"}, SCOPE_TAGS)
        while tag in TABLE_PART_TAGS and self._open[-1].tag not in TABLE_STRUCTURE_TAGS:
            self._close()
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start_tag("tr", {})
        if tag == "a":
            self._abandon(tag)
        if (
            tag not in BLOCK_TAGS
            and tag not in TABLE_PART_TAGS
            and tag not in HEAD_CONTENT_TAGS
        ):
            self._resume_formatting()
        self._add(tag, attributes)

    def _end_tag(self, tag: str) -> None:
        if self._abandon(tag):
            return
        if self._open[-1].tag == tag != "body":
            self._close()
            return
        if tag == "br" or tag == "p" and not self._outermost({"p"}, SCOPE_TAGS):
            self._start_tag(tag, {})
        boundary_tags = (
            ()
            if tag == "template"
            else ("table",) if tag in TABLE_PART_TAGS or tag == "table" else SCOPE_TAGS
        )
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if not depth or depth < self._innermost(boundary_tags):
            return
        # Closing a misnested inline element leaves its block descendants open.
        if tag in FORMATTING_TAGS and depth < self._innermost(BLOCK_TAGS):
            self._open[self._depths[tag].pop()] = None
        else:
            self._close(depth)

    def _text(self, data: str) -> None:
        if not data:
            return
        if self._open[-1].tag == "head" and not data.isspace():
            self._close()
        if (
            self._cut_short[-1]
            and self._open[-1].tag not in RAW_TEXT_TAGS
            and not data.isspace()
        ):
            self._resume_formatting()
        parent = self._open[-1]
        if parent.tag == "style" and not self._outermost({"template"}):
            self.style_sheets.append((parent.attributes.get("media", ""), data))
        elif (
            parent.tag == "title"
            and self.title is None
            and not self._outermost({"svg"})
        ):
            self.title = " ".join(data.split())
        parent.children.append(data)
