"""A positional inverted index with phrase and proximity search that runs no Python on the executors.

The index is partitioned by document, so building it needs no shuffle and frequent words cause no skew.
Within each file, postings are clustered by term, which lets a query for a few terms skip most pages.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.frames import (
    Materializer,
    scratch_tables,
    materialize,
    text_or_empty,
    write_and_reload,
)
from metricloom.operators.joins import IdSet, spread_join
from metricloom.runtime import new_workspace_path

# Matches runs of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Sentinel term appended after each document's last word. Words are never empty, so it cannot collide.
_END_TOKEN = ""
_POSTING_COLUMNS = ["document", "position", "term"]


def tokenize(text: str | Column = "text") -> Column:
    """Lowercase ASCII letters and extract all ``WORD_PATTERN`` matches; null text yields an empty array."""
    return F.regexp_extract_all(
        F.translate(text_or_empty(text), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index of persisted ``postings``, each with a ``term``, a ``document`` and a zero-based word ``position``.

    ``document`` is a surrogate key for the indexed rows, so rows with a null or duplicate ``doc_id`` stay distinct.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, documents_df: DataFrame, folder: str | None = None
    ) -> "PositionalIndex":
        """Index every word of every ``text`` into a new ``folder``. Of the other columns, only ``doc_id`` is kept."""
        keyed_df = documents_df.select(
            F.monotonically_increasing_id().alias("document"), "doc_id", "text"
        )
        terms = F.posexplode(F.concat(tokenize(), F.array(F.lit(_END_TOKEN)))).alias(
            "position", "term"
        )
        postings_df = keyed_df.select("document", "doc_id", terms).withColumns(
            {
                "doc_id": F.when(F.col("term") == _END_TOKEN, F.col("doc_id")),
                "list": F.hash("term"),
            }
        )
        # Sorting by the integer hash is much faster than by the term, and clusters a term's postings just as well.
        folder = folder or new_workspace_path(
            documents_df.sparkSession, "positional-index"
        )
        return cls(write_and_reload(postings_df.sortWithinPartitions("list"), folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load the index that ``build`` saved to ``folder``."""
        return cls(spark.read.parquet(folder))

    @property
    def documents(self) -> DataFrame:
        """The ``document``, ``doc_id`` and ``n_words`` of each indexed row."""
        sentinels_df = self.postings.filter(
            (F.col("list") == F.hash(F.lit(_END_TOKEN))) & (F.col("term") == _END_TOKEN)
        )
        return sentinels_df.select(
            "document", "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def find(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches for ``phrases_df``, whose rows have a unique integer ``phrase`` and an array of ``terms``.

        The terms must appear in order, with at most ``slop`` other words between the first and the last, so 0
        requires an exact match. Each match has a ``phrase``, ``document``, ``start`` and the earliest ``end``
        (exclusive). A phrase without terms has no matches.

        Candidate starts are the positions of a phrase's rarest term minus that term's offset. They are intersected
        with the postings of the second rarest term, and the few that remain are checked against all terms. Posting
        lists of frequent terms are therefore needed only for documents that are very likely to match.
        """
        if slop < 0:
            raise ValueError("the slop must not be negative")
        with scratch_tables(phrases_df.sparkSession) as materializer:
            terms_df = materializer(
                phrases_df.select(
                    "phrase", F.posexplode("terms").alias("offset", "term")
                )
            )
            starts_df = materializer(
                self._likely_starts(
                    self._rarest_terms(terms_df, materializer), slop, materializer
                )
            )
            candidates_df = materializer(
                _candidate_term_positions(
                    spread_join(starts_df, terms_df, ["phrase"]), slop
                )
            )
            postings_df = self._lists_of(
                materializer(candidates_df.select("term").distinct()),
                IdSet(starts_df, "document"),
            )
            term_hits = candidates_df.join(postings_df, _POSTING_COLUMNS).groupBy(
                "phrase", "document", "start", "size"
            )
            term_hits = term_hits.agg(
                F.sort_array(F.collect_list(F.struct("offset", "shift"))).alias("terms")
            )

            # Greedily matching each term at its earliest valid position gives the earliest end, if a match exists.
            greedy_match_sql = """aggregate(terms, (-1 AS offset, 0 AS shift), (last, term) ->
                if(term.offset = last.offset + 1 AND term.shift >= last.shift, term, last))"""
            complete_df = term_hits.withColumn("last", F.expr(greedy_match_sql)).filter(
                "last.offset = size - 1"
            )
            matches_df = complete_df.selectExpr(
                "phrase", "document", "start", "start + size + last.shift AS `end`"
            )
            return materialize(matches_df, "phrase-matches")

    def _lists_of(
        self, terms_df: DataFrame, document_ids: IdSet | None = None
    ) -> DataFrame:
        postings_df = self.postings.select(*_POSTING_COLUMNS)
        return spread_join(
            document_ids.pick(postings_df) if document_ids else postings_df,
            terms_df,
            ["term"],
            "left_semi",
        )

    def _rarest_terms(
        self, terms_df: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Return the ``size`` and two rarest terms of each phrase whose terms are all in the index."""
        frequencies_df = materializer(
            self._lists_of(materializer(terms_df.select("term").distinct()))
            .groupBy("term")
            .count()
        )
        grouped_terms = spread_join(terms_df, frequencies_df, ["term"], "left").groupBy(
            "phrase"
        )
        sorted_terms_df = grouped_terms.agg(
            F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                "terms"
            )
        )
        rarest_exprs = (
            "size(terms) AS size",
            "terms[0] AS first",
            "coalesce(get(terms, 1), terms[0]) AS second",
        )
        return materializer(
            sorted_terms_df.selectExpr("phrase", *rarest_exprs).filter(
                "first.count > 0"
            )
        )

    def _likely_starts(
        self, rarest_df: DataFrame, slop: int, materializer: Materializer
    ) -> DataFrame:
        rarest_postings_df = spread_join(
            self.postings.select(*_POSTING_COLUMNS),
            rarest_df.select("*", "first.term"),
            ["term"],
        )
        start = F.col("position") - F.col("first.offset") - F.col("shift")
        starts_df = _explode_shifts(rarest_postings_df, slop).select(
            "phrase", "size", "document", start.alias("start"), "second.*"
        )
        second_postings_df = self._lists_of(
            materializer(rarest_df.select("second.term").distinct())
        )
        matched_df = _candidate_term_positions(
            starts_df.filter("start >= 0"), slop
        ).join(second_postings_df, _POSTING_COLUMNS, "left_semi")
        return matched_df.select("phrase", "size", "document", "start").distinct()


def _explode_shifts(df: DataFrame, slop: int) -> DataFrame:
    """Explode each row by ``shift`` (0 to ``slop``), the number of extra words preceding a term within a match."""
    return df.withColumn("shift", F.explode(F.lit(list(range(slop + 1)))))


def _candidate_term_positions(term_starts_df: DataFrame, slop: int) -> DataFrame:
    shifted_df = _explode_shifts(term_starts_df, slop).filter("offset > 0 OR shift = 0")
    return shifted_df.withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
