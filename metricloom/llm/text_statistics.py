"""Text quality counts and ratios, computed with built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.llm.frames import let, text_or_empty

REPEAT_WINDOW = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Regex character class for each character count.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
}


def text_statistics(text: str | Column = "text") -> Column:
    """Return a struct of counts for the whole text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that occurs more than once in the text, and ``n_doubled_words``
    counts words that equal the previous word.
    """
    text = text_or_empty(text)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_counts(words: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _CHARACTER_CLASSES.items()
            },
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    return let(
        F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), ""), build_counts
    )


def quality_features(statistics: Column) -> dict[str, Column]:
    """Derive the features available to quality rules, keyed by name, from a ``text_statistics`` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "n_words": statistics["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "duplicate_lines_per_word": ratio("n_dup_lines", "n_words"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.when(F.size(words) >= REPEAT_WINDOW, hashes)


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows, sorting by hash so that duplicates are adjacent."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))
    )
    return F.when(
        _count_duplicates(hashes) > 0,
        let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
