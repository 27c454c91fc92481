"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import zero_if_null
from metricloom.llm.frames import materialize
from metricloom.llm.positional_index import PositionalIndex, tokenize
from metricloom.operators.joins import spread_join


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_spans``, ``n_hit`` and ``items`` for each indexed document.

    ``benchmark`` needs ``item_id`` and ``text`` columns; others are ignored. An n-gram is ``ngram_size`` consecutive
    words of an item, or all words of a shorter item. Every document word inside an n-gram match is a hit, and a
    match may contain up to ``slop`` extra words. ``hit_spans`` holds the maximal runs of hits as ``start`` and
    exclusive ``end``, ``n_hit`` counts the hits, and ``items`` holds the sorted, distinct IDs of the matched items.

    Null and empty texts have no words, so they produce no hits or n-grams. Items with a null ID produce hits but are
    not listed. Duplicate items count once, while duplicate documents each get a row. An empty benchmark yields no
    hits, and an empty index yields no rows. A task holds the words of one text at a time, regardless of its length.
    """
    if ngram_size < 1:
        raise ValueError("a window must have at least one word")
    items = benchmark.select("item_id", tokenize().alias("words"))
    ngram_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    terms = F.explode(
        F.transform(ngram_starts, lambda start: F.slice("words", start, ngram_size))
    ).alias("terms")
    ngrams = materialize(items.select("item_id", terms).distinct(), "windows")
    phrases = ngrams.select("terms").distinct()
    phrases = materialize(
        phrases.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
    )
    matches = index.find(phrases, slop)

    phrase_items = materialize(
        spread_join(ngrams, phrases, ["terms"]).drop("terms"), "window-items"
    )
    matched_items = spread_join(
        matches.select("document", "phrase"), phrase_items, ["phrase"]
    ).groupBy("document")
    matched_items = matched_items.agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    report = index.documents.join(
        _merge_hit_spans(matches).join(matched_items, "document"), "document", "left"
    )
    array_cols = {
        name: F.coalesce(name, F.array()).alias(name) for name in ("hit_spans", "items")
    }
    return report.select(
        "doc_id",
        "n_words",
        array_cols["hit_spans"],
        zero_if_null("n_hit").alias("n_hit"),
        array_cols["items"],
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    is_new_span = F.col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = matches.withColumn("opens", is_new_span).withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy("document", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )
