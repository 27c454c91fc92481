"""Collocation mining: find frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import top_n_per_group
from metricloom.llm.frequent_phrases import FrequentPhrases, count_frequent_phrases
from metricloom.operators.joins import spread_join
from metricloom.runtime import get_parallelism


def mine_collocations(
    documents: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000
) -> DataFrame:
    """Return the ``top`` collocations per language, with their ``rank``.

    See ``count_frequent_phrases`` for candidates and tokenisation, and ``score_phrases`` for the columns. Ranks are by
    descending score, then descending count, then phrase byte order. Languages with no frequent phrase have no rows.
    """
    scored = score_phrases(count_frequent_phrases(documents, min_count, max_words))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Take the top N per salt bucket first, so that a single task never holds all of a language's phrases.
    salted = scored.withColumn(
        "heat", F.pmod(F.xxhash64("phrase"), get_parallelism(documents.sparkSession))
    )
    ranked = top_n_per_group(
        top_n_per_group(salted, ["lang", "heat"], order, top), ["lang"], order, top
    )
    return ranked.select("lang", F.col("rank").cast("long"), *scored.columns[1:])


def score_phrases(frequent_phrases: FrequentPhrases) -> DataFrame:
    """Score multi-word phrases, returning ``lang, phrase, a, l, r, n, score``.

    ``n`` is the language's word count, ``a`` the phrase count, and ``l`` and ``r`` the counts of the left and right
    parts of a split. The score is the minimum over all splits of ``floor(1000 * a * n / (l * r))``, computed exactly;
    ties go to the first split. Phrases that occur only inside one longer frequent phrase are excluded.
    """
    counts = frequent_phrases.phrases
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    ).filter("size(words) > 1")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # Checking one-word extensions is enough: if any longer phrase has the same count, so does one of those.
    subphrases = F.explode(
        F.array(*(slice_phrase(start, F.size("words") - 1) for start in (1, 2)))
    ).alias("phrase")
    closed_phrases = phrases.join(
        phrases.select("lang", subphrases, "a").distinct(),
        ["lang", "phrase", "a"],
        "left_anti",
    )

    splits = closed_phrases.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    sides = {
        "l": slice_phrase(1, F.col("k")),
        "r": slice_phrase(F.col("k") + 1, F.size("words")),
    }
    parts = splits.withColumns(sides).unpivot(
        ["lang", "phrase", "a", "k"], list(sides), "side", "part"
    )
    parts = spread_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    splits = (
        parts.groupBy("lang", "phrase", "a", "k")
        .pivot("side", list(sides))
        .max("count")
    )
    score = F.expr(
        "1000 * CAST(a AS decimal(19, 0)) * n DIV (CAST(l AS decimal(19, 0)) * r) AS score"
    )
    min_splits = splits.join(frequent_phrases.totals, "lang").groupBy(
        "lang", "phrase", "a", "n"
    )
    min_splits = min_splits.agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
