"""Enrichment of fact tables with user profiles, and user segmentation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metricloom.functions.numbers import age_band
from metricloom.functions.text import unknown_if_null
from metricloom.operators.joins import spread_join


def select_profiles(users: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Select ``user_id`` and ``attributes``, deriving ``age_band`` from ``age`` if it is requested but missing."""
    if "age_band" in attributes and "age_band" not in users.columns:
        users = users.withColumn("age_band", age_band("age"))
    return users.select("user_id", *attributes)


def enrich_users(
    facts: DataFrame, users: DataFrame, attributes: Sequence[str], skewed: bool = True
) -> DataFrame:
    """Left join profile ``attributes`` to facts, preserving the row count. ``users`` must be unique by ``user_id``.

    ``attributes`` may include the derived ``age_band``. String attributes default to ``'unknown'`` for a null
    value, a null user or a missing profile; numeric ones stay null. Pass ``skewed=False`` to skip hot key
    detection when the facts are already aggregated to a few rows per user.
    """
    profiles = select_profiles(users, attributes)
    join = partial(spread_join, bounded=True) if skewed else DataFrame.join
    string_cols = [
        name
        for name in attributes
        if isinstance(profiles.schema[name].dataType, StringType)
    ]
    return join(facts, profiles, ["user_id"], "left").withColumns(
        {name: unknown_if_null(name) for name in string_cols}
    )


def select_segment(
    users: DataFrame,
    where: Column | None = None,
    did: Sequence[DataFrame] = (),
    did_not: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the users who match ``where`` and appear in every DataFrame in ``did`` and none in ``did_not``."""
    segment = users if where is None else users.filter(where)
    for tables, how in ((did, "left_semi"), (did_not, "left_anti")):
        for actions in tables:
            segment = segment.join(actions.select("user_id").distinct(), "user_id", how)
    return segment


def join_facts_since_anchor(
    facts: DataFrame, anchors: DataFrame, anchor_ts: str
) -> DataFrame:
    """Join facts to their user's anchor events (e.g. assignments, installs), keeping facts at or after the anchor."""
    user_facts = facts.filter(F.col("user_id").isNotNull())
    return spread_join(user_facts, anchors, ["user_id"], bounded=True).filter(
        F.col("ts") >= F.col(anchor_ts)
    )
