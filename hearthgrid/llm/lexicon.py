"""Match a weighted lexicon with an Aho-Corasick automaton against text normalized to remove obfuscation."""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

# Map Cyrillic and Greek homoglyphs, and leetspeak digits and symbols, to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁԛԝ", "ABEKMHOPCTYXSIJabekmhopctyxsijdqw")
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχ", "ABEZHIKMNOPTYXabenikvoptux")),
    **dict(zip("0345789@$", "oeastbgas")),
}
# Digits and symbols that are not leetspeak: standalone numbers, the @ of a mention, and decorative symbol runs.
NON_LEETSPEAK_RE = re.compile(
    r"[0-9@$](?:(?<=\b[0-9])[0-9]*\b|(?<=[@$])[@$]{2,}|(?<=\B@))"
)
# Combining marks that remain after Unicode composition, such as strikethroughs and other decoration.
COMBINING_MARKS = range(0x300, 0x370)
# Allowlist of harmless phrases containing words that are insults on their own.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)


class _NormalizationTable(dict):
    """A str.translate table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = HOMOGLYPHS.get(chr(code_point), chr(code_point))
        category = unicodedata.category(character)
        if category == "Cf" or code_point in COMBINING_MARKS:
            self[code_point] = ""
        else:
            self[code_point] = character.casefold() if category[0] in "LMN" else " "
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_text(text: str) -> str:
    """Return lowercase, single-spaced words, normalizing styled letters, homoglyphs and leetspeak.

    Invisible characters are removed. Accented letters are preserved because they distinguish words in many languages.
    A 1 within a word is also preserved because it can represent either i or l.
    """
    return " ".join(
        NON_LEETSPEAK_RE.sub(" ", unicodedata.normalize("NFKC", text))
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


@dataclass(frozen=True)
class Lexicon:
    """A weighted list of words and phrases. An entry ending in `*` matches as a prefix.

    Matches contained in one of the `exceptions` are ignored. `bias` is the logit of a text with no matches.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: tuple[str, ...] = HARMLESS_PHRASES


def _collapse_ambiguous_chars(normalized: str) -> str:
    """Replace l and 1 with i so that the automaton treats all three as the same character."""
    return normalized.replace("l", "i").replace("1", "i")


def _is_spelling_match(candidate: str, pattern: str) -> bool:
    """Check that two spellings with the same collapsed form differ only where one of them has a 1."""
    return candidate == pattern or all(
        a == b or "1" in (a, b) for a, b in zip(candidate, pattern)
    )


class LexiconMatcher:
    """Matches any number of entries and exception phrases in a single pass over a text."""

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str]):
        patterns_by_key = defaultdict(list)
        for entry_idx, entry in [
            *enumerate(entries),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := normalize_text(entry):
                pattern = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                patterns_by_key[_collapse_ambiguous_chars(pattern)].append(
                    (entry_idx, pattern)
                )
        self._automaton = ahocorasick.Automaton()
        for key, patterns in patterns_by_key.items():
            self._automaton.add_word(key, patterns)
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> Counter[int]:
        """Count matches by entry index in a normalized text, excluding those inside exception phrases."""
        if not len(self._automaton):
            return Counter()
        text = f" {normalized} "
        matches = [
            (end - len(pattern), end, entry_idx)
            for end, patterns in self._automaton.iter(_collapse_ambiguous_chars(text))
            for entry_idx, pattern in patterns
            if _is_spelling_match(text[end + 1 - len(pattern) : end + 1], pattern)
        ]
        exception_spans = sorted(
            (start, end) for start, end, entry_idx in matches if entry_idx is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return Counter(
            entry_idx
            for start, end, entry_idx in matches
            if end > max_ends[bisect_right(starts, start)]
        )
