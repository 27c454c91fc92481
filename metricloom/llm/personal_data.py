"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run twice: on the raw text and on its deobfuscated form, whose spans are then mapped
back to the original offsets. Masking therefore changes only the identifiers.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.shipping import distribute_package
from metricloom.llm.transducers import (
    DEOBFUSCATION_TRANSDUCERS,
    NormalisedText,
    Transducer,
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)


class Span(NamedTuple):
    """An identifier at code points ``[start, end)``; ``disguised`` means it was detected only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# Maps each kind to (required character, pattern, validator). (*SKIP) does not affect the matches;
# it stops the regex engine from retrying a long run of characters at every position.
_DETECTORS = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (
        ".",
        regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
        _is_ip_address,
    ),
    "card": ("", regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}

KINDS = tuple(_DETECTORS)


def personal_data_spans(
    text: str | Column = "text",
    transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS,
) -> Column:
    """Return an array column of ``Span`` structs, sorted by start and then ``KINDS`` order; empty for null text."""

    def spans(texts: pa.Array) -> pa.Array:
        fields = zip(
            Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True
        )
        return pa.array(
            [find_spans(text.as_py() or "", transducers) for text in texts],
            pa.list_(pa.struct(fields)),
        )

    distribute_package(SparkSession.active())
    return F.arrow_udf(spans, _SPANS_SCHEMA)(F.make_valid_utf8(text))


def mask_personal_data(
    documents_df: DataFrame,
    transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS,
) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping identifiers are merged and masked with the first one's kind. Null texts and texts without
    identifiers are unchanged. Rows are processed independently, without a shuffle, using memory of a few
    times the text size. An empty input returns an empty result.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_text(text.as_py(), transducers) for text in texts),
            texts.type,
            size=len(texts),
        )

    distribute_package(documents_df.sparkSession)
    return documents_df.withColumn(
        "text", F.arrow_udf(mask_batch, "string")(F.make_valid_utf8("text"))
    )


def find_spans(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS
) -> list[Span]:
    """Return the identifier spans in the raw text, plus those detected only after deobfuscation."""
    spans = set(_detect_spans(text))
    normalized = NormalisedText(text, transducers)
    if normalized.text != text:
        deobfuscated_spans = {
            Span(span.kind, *normalized.source_span(span.start, span.end))
            for span in _detect_spans(normalized.text)
        }
        spans |= {span._replace(disguised=True) for span in deobfuscated_spans - spans}
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _detect_spans(text: str) -> Iterator[Span]:
    for kind, (required_char, pattern, is_valid) in _DETECTORS.items():
        if required_char in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _mask_text(text: str | None, transducers: Sequence[Transducer]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in find_spans(text, transducers):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
