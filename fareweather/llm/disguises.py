"""Transducers that normalise obfuscated PII while tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Cyrillic letters, Greek letters and punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеіјкорсѕухԁһАВЕІЈКМНОРСЅТХ", "aeijkopcsyxdhABEIJKMHOPCSTX")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("·。", "."),
}
# Letters that are typed in place of digits.
DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Words that repeat the next digit, and spelled-out forms of the symbols in addresses.
MULTIPLES = {"double": 2, "triple": 3}
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|punto"

_DIGIT_BY_NAME = {"oh": "0"} | {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "|".join(sorted(_DIGIT_BY_NAME))
_SPELLED_DIGIT_PATTERN = (
    rf"\b(?:(?:{'|'.join(MULTIPLES)})[ -])?(?:{_DIGIT_NAME_PATTERN})\b"
)
_NUMBER_PATTERN = rf"(?:{_SPELLED_DIGIT_PATTERN}|\b[0-9]++\b)"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"

# Matches every text that contains an identifier before or after normalisation. Uses RE2 syntax.
PII_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[^\x00-\x7F\xC0-\xFF]|{_OPEN} ?(?:{AT_NAMES}) ?{_CLOSE}|_at_|-at-"
    rf"|[^a-z](?:{DOT_NAMES})[^a-z]|{_OPEN} ?\. ?{_CLOSE}|(?:{_DIGIT_NAME_PATTERN})[ ,.()-]+(?:{_DIGIT_NAME_PATTERN})"
    rf"|(?:{'|'.join(MULTIPLES)})[ -](?:{_DIGIT_NAME_PATTERN})|(?-i: AT )"
)


def fold_characters(text: str) -> Iterator[Edit]:
    """Fold full-width forms, Unicode digits and homoglyphs to ASCII; drop invisible characters."""
    for match in re.finditer(r"[^\x00-\x7F\xC0-\xFF]", text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield match.start(), match.end(), replacement


def read_marked_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``_at_``, a space-padded @ and similar with the plain symbol."""
    symbol_names = rf"{AT_NAMES}|{DOT_NAMES}"
    pattern = rf" ?(?:{_OPEN} ?(?:{symbol_names}|[@.]) ?{_CLOSE}|_(?:{symbol_names})_|-(?:{symbol_names})-) ?| @ "
    for match in re.finditer(pattern, text, re.IGNORECASE):
        is_dot = re.search(rf"\.|{DOT_NAMES}", match[0], re.IGNORECASE)
        yield match.start(), match.end(), "." if is_dot else "@"


def read_bare_at(text: str) -> Iterator[Edit]:
    """Replace ``at`` with @ only if uppercase or followed by a domain with an obfuscated dot."""
    dot_pattern = rf"(?i: (?:{DOT_NAMES}) | ?(?:{_OPEN} ?(?:{DOT_NAMES}|\.) ?{_CLOSE}))"
    domain_pattern = (
        rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*+{dot_pattern}"
    )
    for match in re.finditer(rf" (?:AT |(?i:{AT_NAMES}) (?={domain_pattern}))", text):
        yield match.start(), match.end(), "@"


def read_bare_dot(text: str) -> Iterator[Edit]:
    """Replace a space-padded ``dot`` or full stop between two words with a plain full stop."""
    for match in re.finditer(
        rf" (?<=\w )(?:{DOT_NAMES}|\.) (?=\w)", text, re.IGNORECASE
    ):
        yield match.start(), match.end(), "."


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals in sequences of three or more numbers.

    Spaces, commas and hyphens between spelled-out digits are removed. If the only spelled-out digit
    is at the end of the sequence, it is treated as prose and left unchanged.
    """
    sequence_pattern = (
        rf"(\bplus )?{_NUMBER_PATTERN}(?:[ ,.()-]{{1,3}}{_NUMBER_PATTERN}){{2,}}+"
    )
    digit_regex = re.compile(
        rf"({_SPELLED_DIGIT_PATTERN})(?:[ ,-]{{1,3}}(?={_SPELLED_DIGIT_PATTERN}))?",
        re.IGNORECASE,
    )
    for sequence in re.finditer(sequence_pattern, text, re.IGNORECASE):
        if sequence[1]:
            yield sequence.start(1), sequence.end(1), "+"
        digit_matches = list(
            digit_regex.finditer(text, sequence.start(), sequence.end())
        )
        if len(digit_matches) == 1 and digit_matches[0].end() == sequence.end():
            continue
        for match in digit_matches:
            *multiplier, name = re.split("[ -]", match[1].lower())
            if name in _DIGIT_BY_NAME:
                repeat_count = MULTIPLES.get(multiplier[0], 1) if multiplier else 1
                yield match.start(), match.end(), _DIGIT_BY_NAME[name] * repeat_count


def read_lettered_digits(text: str) -> Iterator[Edit]:
    """Replace O, o, I and l with digits in tokens that are otherwise numeric."""
    for match in re.finditer(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b", text):
        for offset, character in enumerate(match[0], match.start()):
            if character in DIGIT_HOMOGLYPHS:
                yield offset, offset + 1, DIGIT_HOMOGLYPHS[character]


TRANSDUCERS = (
    fold_characters,
    read_bare_at,
    read_marked_signs,
    read_bare_dot,
    read_spelled_digits,
    read_lettered_digits,
)


class NormalisedText:
    """Text normalised by a chain of transducers, each yielding its edits from left to right."""

    def __init__(
        self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS
    ) -> None:
        self.text = source
        self._layers: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            parts = []
            layer = [(0, 0, 0, 0)]
            cursor = 0
            shift = 0
            for start, end, replacement in transducer(self.text):
                parts += self.text[cursor:start], replacement
                layer.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
            self.text = "".join([*parts, self.text[cursor:]])
            self._layers.insert(0, layer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised ``text`` back to its span in the source."""
        for layer in self._layers:
            start = _get_source_span(layer, start)[0]
            end = _get_source_span(layer, end - 1)[1]
        return start, end


def _get_source_span(
    layer: list[tuple[int, int, int, int]], offset: int
) -> tuple[int, int]:
    """Map a character offset back to its span before one layer of edits was applied."""
    _, new_end, old_start, old_end = layer[
        bisect_right(layer, offset, key=lambda e: e[0]) - 1
    ]
    if offset < new_end:
        return old_start, old_end
    return old_end + offset - new_end, old_end + offset - new_end + 1
