"""Test PII detection and masking. All addresses and numbers here are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from metricloom.llm.personal_data import (
    KINDS,
    find_spans,
    mask_personal_data,
    personal_data_spans,
)
from metricloom.llm.transducers import RewrittenText
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def reference_plain_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def test_plain_spans_match_reference_regardless_of_deobfuscation():
    rng = random.Random(0)
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1",
        "256",
        "0007",
        "1.2",
        "+4",
        " ",
        "-",
        "(",
        "4111 1111 1111 1111",
        "🙂",
        "３",
    ]
    parts += [
        " at ",
        " dot ",
        "[at]",
        "(.)",
        "com",
        " one",
        " two",
        "plus ",
        "\N{ZERO WIDTH SPACE}",
        "İ",
        "ſix ",
    ]
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        spans = find_spans(text)
        assert [
            span[:3] for span in spans if not span.disguised
        ] == reference_plain_pii_spans(text)
        assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann(AT)mail{.}example.test"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann.lee42 at example.com"),
        ("email", "ann @ example . com"),
        ("email", "mario at esempio dot it"),
        ("email", "jo  at  ny\ndot us"),
        ("email", "ann at mail dot example.pl"),
        ("email", "luc arobase exemple point be"),
        ("email", "ann" + " dot lee" * 60 + " at studio dot design"),
        ("email", "ann＠ехаmple。com"),
        ("email", "ann@exa\N{ZERO WIDTH SPACE}mple.com"),
        ("ip", "192 dot 0 dot two dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "four" + " one" * 15),
        ("card", "𝟒𝟏𝟏𝟏 １１１１ ١١١١ 1111"),
        ("phone", "plus one Two zero two five-five-five zero one four three"),
        ("phone", "+1 (two zero two) 555-zero one four three"),
        ("phone", "+vier neun drei null fünf fünf fünf null eins"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguise):
    text = f"ﬁrst 🙂 İ \N{ZERO WIDTH SPACE}(dot) write to {disguise}, thanks"
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for one or two ideas.",
        "We met at noon. Then, at one point or another, one two three went by.",
        "Version 1.2.3 and 999.1.1.1 cost 4111 1111 1111 1112 in 2024.",
        "We met at the dot com party, and at this point in time we stayed at home . It rained.",
        "Water at boiling point is hot, so follow @ann.lee now.",
        "Привет, это обычный текст.",
    ],
)
def test_ordinary_sentences_have_no_false_positives(text):
    assert find_spans(text) == []


def generate_obfuscated_email(rng: random.Random) -> str:
    def pad_random_word(*words: str) -> str:
        return (
            rng.choice([" ", " ", "  ", "\n"])
            + rng.choice(words)
            + rng.choice([" ", " ", "\t"])
        )

    def generate_name() -> str:
        return generate_text(rng.random(), 2).replace(" ", "")

    at = rng.choice(
        [pad_random_word("at", "AT", "@", "arroba"), "[at]", " (at) ", "＠"]
    )
    dot = rng.choice([pad_random_word("dot", "DOT"), "[dot]", " (.) ", "。"])
    tld = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([2, 2, 3, 6])))
    return (
        dot.join([generate_name() for _ in range(rng.randint(1, 3))])
        + at
        + dot.join([generate_name(), tld])
    )


def test_detects_injected_obfuscated_emails_with_few_false_positives(sample_dir):
    rng = random.Random(0)
    true_positives = 0
    false_positives = 0
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    for text in texts:
        head, _, tail = text.partition(". ")
        address, start = generate_obfuscated_email(rng), len(head) + 2
        spans = {
            span[1:3]
            for span in find_spans(f"{head}; {address}, {tail}")
            if span.disguised
        }
        true_positives += (start, start + len(address)) in spans
        false_positives += len(spans - {(start, start + len(address))})
    assert true_positives >= 0.99 * len(texts) and false_positives <= 0.005 * len(texts)


def test_phone_span_excludes_trailing_number_word():
    assert find_spans("+1 202 555 0143 one day") == [("phone", 0, 15, False)]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a.",
        "+1",
        "one ",
        "(",
        " at a",
        "a dot ",
        "a@",
        " ",
        "a.b at ",
        "a.a@",
    ],
)
def test_long_repetitive_input_takes_linear_time(unit):
    text = unit * 100_000 + ", ann@example.com"
    assert find_spans(text)[-1] == ("email", len(text) - 15, len(text), False)


def test_offsets_map_to_source_after_length_changing_edits():
    rewrite = RewrittenText("a_bXc dot d", [(1, 2, ""), (3, 4, "xyz"), (5, 10, ".")])
    assert rewrite.text == "abxyzc.d"
    assert [
        rewrite.source_span(*span) for span in [(0, 1), (1, 2), (3, 4), (5, 7), (7, 8)]
    ] == [
        (0, 1),
        (2, 3),
        (3, 4),
        (4, 10),
        (10, 11),
    ]


def test_masking_changes_only_identifiers(spark):
    clean_rows = with_edge_case_rows(
        [(1, generate_text(1, 50)), (2, generate_text(2, 30_000))]
    )
    pii_text = (
        "🙂 ann [at] example [dot] com, 192.0.2.17 or +1 202 555 0143@example.com!"
    )
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, [*clean_rows, (3, pii_text)])
    )
    masked_rows = mask_personal_data(documents_df).collect()
    assert Counter(row[:2] for row in masked_rows) == Counter(
        [*clean_rows, (3, "🙂 [EMAIL], [IP] or [PHONE]!")]
    )
    assert all(row[name] == name for row in masked_rows for name in CONFLICTING_COLUMNS)
    for text, spans in documents_df.select("text", personal_data_spans()).collect():
        assert spans == find_spans(text or "")
