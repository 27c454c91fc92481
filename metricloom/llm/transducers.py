"""Deobfuscate text while tracking each character's offset in the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence

import regex

# (start, end, replacement) for a half-open character span.
Edit = tuple[int, int, str]

# Takes a text and yields ordered, non-overlapping edits.
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic letters, Greek letters and punctuation, each paired with their ASCII look-alikes.
_HOMOGLYPHS = (
    ("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdhqwABEKMHOPCTYXIJS"),
    ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    ("‐‒–−·", "----."),
)

# Between Latin letters, these periods indicate obfuscation just as the word "dot" does.
_WIDE_PERIODS = "。．｡"

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# The words for "@" and "." in the same languages.
_AT_PATTERN = "at|arobase|arroba"
_DOT_PATTERN = "dot|punkt|point|punto"

# Determiners and similar words. After "at" they indicate ordinary prose rather than the start of a domain.
_DETERMINERS = frozenset(
    "a an the this that these those some any each every no one which what my your his her its our their".split()
)

# TLDs common enough to indicate an address even after an ambiguous separator such as "point" or " . ".
_COMMON_TLDS = frozenset(
    "com org net edu gov info biz io co ai app dev eu uk ca au de ch fr es mx nl ru jp cn br example".split()
)

_HOMOGLYPH_TO_ASCII = {
    ord(glyph): ascii_char
    for glyphs, ascii_chars in _HOMOGLYPHS
    for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
}
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Any character except ASCII and accented Latin letters, which are not treated as obfuscation.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7F\xC0-\N{LATIN SMALL LETTER LONG S}]")

_DIGIT_WORD = "|".join(_DIGIT_BY_NAME)
_NUMERAL = rf"(?:{_DIGIT_WORD}|[0-9]++)\b"
_BRACKETED = r"[\[({{<] ?(?:{}) ?[\])}}>]"
_BRACKETED_DOT = _BRACKETED.format(rf"{_DOT_PATTERN}|\.")
_BRACKETED_AT = _BRACKETED.format(f"{_AT_PATTERN}|@")
_OBFUSCATED_NUMBER = re.compile(
    rf"\b(?:plus )?{_NUMERAL}(?:(?: (?:{_DOT_PATTERN}) |[ ().-]{{1,3}}){_NUMERAL}){{2,}}",
    re.IGNORECASE,
)
_NUMBER_WORD = re.compile(
    rf"(plus )|( (?:{_DOT_PATTERN}) )|\b({_DIGIT_WORD})\b(?:[ -](?=(?:{_DIGIT_WORD})\b))?",
    re.IGNORECASE,
)
_BRACKETED_SYMBOL = re.compile(
    rf"(?=[\[({{<])(?:({_BRACKETED_AT})|{_BRACKETED_DOT}) {{0,2}}", re.IGNORECASE
)
_OPENING_BRACKET = re.compile(r"[\[({<]")
_ANY_DOT = rf"(?:\.|\s++(?:{_DOT_PATTERN}|\.)\s++)"
_SPELLED_OUT_DOT = re.compile(rf"\s++(?:{_DOT_PATTERN}|\.)\s++", re.IGNORECASE)
_AT_AND_DOMAIN = re.compile(
    rf"(?:\s({_AT_PATTERN}|@)\s++|@)([a-z0-9-]++)(?={_ANY_DOT})", re.IGNORECASE
)
_NEXT_DOMAIN_LABEL = re.compile(rf"({_ANY_DOT})([a-z0-9-]++)(?!\w)", re.IGNORECASE)
# Matched in reverse, from the "at" back to the start of the local part.
_EMAIL_LOCAL_PART = regex.compile(
    rf"(?r)((?:[a-z0-9_%+-]++{_ANY_DOT})*[a-z0-9_%+-]++)\s*+", regex.IGNORECASE
)
_NON_WORD_CHAR = re.compile(r"[^A-Za-z-]")


class RewrittenText:
    """Text with edits applied, plus a mapping from its spans back to source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts: list[int] = []
        self._replaced: list[tuple[int, int, int]] = []
        parts, source_pos, output_pos = [], 0, 0
        for start, end, replacement in edits:
            parts += source[source_pos:start], replacement
            self._starts.append(output_pos + start - source_pos)
            source_pos = end
            output_pos = self._starts[-1] + len(replacement)
            self._replaced.append((output_pos, start, end))
        self.text = "".join([*parts, source[source_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced a non-empty span of the rewritten text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, position) - 1
        if edit_index >= 0:
            output_end, start, end = self._replaced[edit_index]
            if position < output_end:
                return start, end
            position += end - output_end
        return position, position + 1


class NormalisedText:
    """Text produced by a chain of transducers, each applied to the output of the previous one."""

    def __init__(self, source: str, transducers: Sequence[Transducer]):
        self.text = source
        self._steps: list[RewrittenText] = []
        for transducer in transducers:
            self._steps.append(RewrittenText(self.text, transducer(self.text)))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span back through all steps to its offsets in the source."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Drop invisible characters and convert full-width forms, styled forms, non-ASCII digits and homoglyphs to ASCII."""
    for match in _UNUSUAL_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character in _WIDE_PERIODS:
            replacement = " dot "
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = unicodedata.normalize("NFKC", character).translate(
                _HOMOGLYPH_TO_ASCII
            )
        if replacement.isascii():
            yield match.start(), match.end(), replacement


def unbracket_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``{.}`` and similar forms, including surrounding spaces, with ``@`` or ``dot``.

    The dot stays spelled out because later transducers treat that as evidence of obfuscation.
    """
    cursor = 0
    for bracket in _OPENING_BRACKET.finditer(text):
        if match := _BRACKETED_SYMBOL.match(text, bracket.start()):
            prefix = text[max(cursor, match.start() - 2) : match.start()]
            yield match.start() - len(prefix) + len(prefix.rstrip(" ")), match.end(), (
                "@" if match[1] else " dot "
            )
            cursor = match.end()


def write_digits(text: str) -> Iterator[Edit]:
    """Convert the words in a sequence of three or more numerals to digits, dots and a leading plus sign.

    A single number word at either end of a digit sequence, as in ``555 0143 one day``, is treated as prose.
    """
    for number in _OBFUSCATED_NUMBER.finditer(text):
        words = list(_NUMBER_WORD.finditer(text, *number.span()))
        if len(words) == 1 and words[0][3] and {*words[0].span()} & {*number.span()}:
            continue
        for word in words:
            plus, dot, digit_name = word.groups()
            yield word.start(), word.end(), (
                "+"
                if plus
                else "." if dot else _DIGIT_BY_NAME.get(digit_name.lower(), digit_name)
            )


def write_spoken_addresses(text: str) -> Iterator[Edit]:
    """Convert ``ann at example dot com`` to an email address, but leave ``look at example.com`` unchanged.

    Separators may be surrounded by any whitespace. The longest domain that forms a plausible address is used.
    """
    cursor = 0
    for at_match in _AT_AND_DOMAIN.finditer(text):
        if at_match.start() < cursor or not (
            local_part := _EMAIL_LOCAL_PART.match(text, cursor, at_match.start())
        ):
            continue
        cursor = at_match.start(2)
        end = None
        label = at_match
        has_non_word_char = bool(_NON_WORD_CHAR.search(local_part[1]))
        while label := _NEXT_DOMAIN_LABEL.match(text, label.end()):
            if _is_plausible_email(
                has_non_word_char or bool(end),
                (at_match[1] or "@").lower(),
                at_match[2].lower(),
                *label.groups(),
            ):
                cursor = end = label.end()
        if end and (at_match[1] or local_part.end(1) == at_match.start()):
            yield from _spelled_out_dot_edits(text, *local_part.span(1))
            yield local_part.end(1), at_match.start(2), "@"
            yield from _spelled_out_dot_edits(text, at_match.end(), end)


def _is_plausible_email(
    has_email_evidence: bool, at: str, first_label: str, dot: str, tld: str
) -> bool:
    """Check whether ``dot`` and ``tld`` plausibly end an address. Separators common in prose need more evidence."""
    if not (tld.isalpha() and len(tld) > 1) or (
        at == "at" and first_label in _DETERMINERS
    ):
        return False
    is_common_tld = tld.lower() in _COMMON_TLDS
    if dot == ".":
        return at != "at" or (has_email_evidence and (is_common_tld or len(tld) <= 3))
    dot_token = dot.strip().lower()
    return (
        is_common_tld
        or dot_token == "dot"
        or (dot_token != "." and at not in ("at", "@"))
    )


def _spelled_out_dot_edits(text: str, start: int, end: int) -> Iterator[Edit]:
    return (
        (*match.span(), ".") for match in _SPELLED_OUT_DOT.finditer(text, start, end)
    )


DEOBFUSCATION_TRANSDUCERS = (
    fold_homoglyphs,
    unbracket_signs,
    write_digits,
    write_spoken_addresses,
)
