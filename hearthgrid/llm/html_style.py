"""Resolve the CSS cascade of a page's embedded style sheets for properties that control visibility and spacing.

Supports type, class and ID selectors with descendant and child combinators. Unsupported selectors never match.
Matching is top-down, so an element is tested only against selectors whose prefix its ancestors have matched.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from hearthgrid.llm.html_tree import Element

SCREEN_WIDTH_PX = 1280

_PROPERTIES_PATTERN = "display|visibility|opacity|font-size|white-space|text-align"
_DECLARATION_RE = re.compile(
    rf"(?:^|;)\s*+({_PROPERTIES_PATTERN})\s*+:\s*+([\w.-]++)(%?\s*+!\s*+important)?"
)
_SIMPLE_SELECTOR_RE = re.compile(r"[.#]?[\w-]++")
_COMPOUND_SELECTOR_PATTERN = r"(?:\*|[.#]?[\w-]++)++"
_SELECTOR_RE = re.compile(
    rf"{_COMPOUND_SELECTOR_PATTERN}(?:\s*+>?\s*+{_COMPOUND_SELECTOR_PATTERN})*+"
)
_SELECTOR_STEP_RE = re.compile(rf"\s*+(>?)\s*+({_COMPOUND_SELECTOR_PATTERN})")
_MEDIA_WIDTH_RE = re.compile(
    r"\(\s*+(min|max)-width\s*+:\s*+([0-9]++(?:\.[0-9]++)?)(px|r?em)\s*+\)"
)
_MEDIA_QUERY_RE = re.compile(
    rf"\s*+(?:(?P<mode>only|not)\s++)?(?P<kind>[a-z]*+)(?:\s*+(?:and)?\s*+{_MEDIA_WIDTH_RE.pattern})*\s*+"
)


class Declaration(NamedTuple):
    """A CSS declaration, ordered by ascending precedence. `specificity` is (inline, IDs, classes, tags)."""

    is_important: bool
    specificity: tuple[int, int, int, int]
    place: tuple[int, int]
    name: str
    value: str


# Candidate next steps, indexed by one of their required simple selectors and then by the full set.
SelectorSteps = dict[str, dict[frozenset[str], "Step"]]


@dataclass(eq=False, slots=True)
class Step:
    """A selector trie node, holding the declarations of selectors that end here and the next steps of longer ones."""

    declarations: dict[tuple[str, bool], Declaration] = field(default_factory=dict)
    children: SelectorSteps = field(default_factory=dict)
    descendants: SelectorSteps = field(default_factory=dict)


def _iter_declarations(
    raw_declarations: list[tuple[str, ...]],
    specificity: tuple[int, ...],
    rule_index: int = 0,
) -> Iterator[Declaration]:
    for index, (name, value, important) in enumerate(raw_declarations):
        yield Declaration(
            bool(important), specificity, (rule_index, index), name, value
        )


def _matches_screen_media(media: str) -> bool:
    """Return whether a media query list matches a desktop screen. Queries on features other than width never match."""
    for query in filter(None, map(_MEDIA_QUERY_RE.fullmatch, media.lower().split(","))):
        limits = [
            (bound, float(size) * (1 if unit == "px" else 16))
            for bound, size, unit in _MEDIA_WIDTH_RE.findall(query[0])
        ]
        width_matches = all(
            SCREEN_WIDTH_PX >= pixels if bound == "min" else SCREEN_WIDTH_PX <= pixels
            for bound, pixels in limits
        )
        if (width_matches and query["kind"] in ("", "all", "screen")) != (
            query["mode"] == "not"
        ):
            return True
    return False


def _iter_css_rules(
    sheets: Iterable[tuple[str, str]],
) -> Iterator[tuple[str, list[tuple[str, ...]]]]:
    """Yield each selector with its supported declarations. Nested rules apply only inside matching @media blocks."""
    for sheet in (text for media, text in sheets if _matches_screen_media(media)):
        # Stack of open blocks: (whether nested rules apply, the block's selectors if its own rule applies).
        blocks = [(True, "")]
        for text, brace in re.findall(
            r"([^{}]*+)([{}]|$)", re.sub(r"(?s)/\*.*?(?:\*/|$)|<!--|-->", "", sheet)
        ):
            if brace == "{":
                prelude = text.rpartition(";")[2].strip() if blocks[-1][0] else ""
                is_media = prelude.lower().startswith("@media")
                blocks.append(
                    (_matches_screen_media(prelude[len("@media") :]), "")
                    if is_media
                    else (False, prelude)
                )
            elif len(blocks) > 1:
                _, selectors = blocks.pop()
                if raw_declarations := _DECLARATION_RE.findall(text.lower()):
                    supported_selectors = filter(
                        _SELECTOR_RE.fullmatch, map(str.strip, selectors.split(","))
                    )
                    yield from (
                        (selector, raw_declarations) for selector in supported_selectors
                    )


class Cascade(NamedTuple):
    """The selector steps matched by an element's ancestors and by its direct parent."""

    by_ancestors: frozenset[Step] = frozenset()
    by_parent: frozenset[Step] = frozenset()

    @classmethod
    def of(cls, sheets: Iterable[tuple[str, str]]) -> Self:
        root = Step()
        for rule_index, (selector, raw_declarations) in enumerate(
            _iter_css_rules(sheets)
        ):
            step, tag_count = root, 0
            for is_child, compound in _SELECTOR_STEP_RE.findall(selector):
                names = frozenset(
                    name if name[0] in ".#" else name.lower()
                    for name in _SIMPLE_SELECTOR_RE.findall(compound)
                )
                next_steps = (
                    step.children if is_child else step.descendants
                ).setdefault(min(names, default="*"), {})
                step, tag_count = next_steps.setdefault(names, Step()), tag_count + (
                    compound[0] not in "*.#"
                )
            declarations = _iter_declarations(
                raw_declarations,
                (0, selector.count("#"), selector.count("."), tag_count),
                rule_index,
            )
            step.declarations |= {
                (decl.name, decl.is_important): decl for decl in declarations
            }
        return cls(frozenset([root] if root.descendants else []))

    def _matches(self, element: Element) -> Iterator[Step]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        for steps in (
            *(step.descendants for step in self.by_ancestors),
            *(step.children for step in self.by_parent),
        ):
            for name in names:
                if name in steps:
                    yield from (
                        step
                        for required_names, step in steps[name].items()
                        if required_names <= names
                    )

    def enter(self, element: Element) -> tuple[dict[str, str], "Cascade"]:
        """Return the element's cascaded property values and the cascade state for its children."""
        matched = frozenset(self._matches(element) if self.by_ancestors else ())
        declarations = [decl for step in matched for decl in step.declarations.values()]
        if inline_style := element.attributes.get("style"):
            declarations += _iter_declarations(
                _DECLARATION_RE.findall(inline_style.lower()), (1, 0, 0, 0)
            )
        partial_matches = {step for step in matched if step.descendants}
        child_cascade = Cascade(
            (
                self.by_ancestors | partial_matches
                if partial_matches
                else self.by_ancestors
            ),
            matched,
        )
        return {decl.name: decl.value for decl in sorted(declarations)}, child_cascade
