"""Load strategies: upserts, insert-only appends, anti-joins and schema evolution.

``upsert_changed``, ``upsert_all`` and ``evolve_schema`` return the table's new state;
``append_new_keys`` returns only the rows to add. They are pure functions of two
DataFrames; :func:`basketlake.sources.tables.create_or_load` stores the result.
Source rows with a null key are dropped first: a null key never matches, so such a
row would otherwise be inserted again by every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.columns import differs
from basketlake.operators.dedup import one_per_key
from basketlake.operators.joins import broadcast_if_small


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def anti_join(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose composite key is absent from the target."""
    return source.join(target.select(*keys), on=keys, how="left_anti")


def upsert_changed(target: DataFrame, source: DataFrame, keys: list[str],
                   cols: list[str], null_safe: bool = False) -> DataFrame:
    """Insert new keys; update ``cols`` only where the value differs; never delete.

    Both sides carry a presence marker through the full outer join, so "no source
    row" is never confused with "the source value is null". The change test is
    ``!=`` unless ``null_safe``, in which case null against a value is a change too.
    Needs one source row per key.
    """
    source = drop_null_keys(source, keys)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, on=keys, how="full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    out = []
    for c in cols:
        tc, sc = F.col(f"_t_{c}"), F.col(f"_s_{c}")
        out.append(F.when(~in_t, sc)
                    .when(in_s & differs(tc, sc, null_safe), sc)
                    .otherwise(tc).alias(c))
    return j.select(*keys, *out)


def upsert_all(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys; replace every column of matched rows; keep all other rows."""
    source = drop_null_keys(source, keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def append_new_keys(target: DataFrame | None, source: DataFrame, keys: list[str],
                    order_by: list[str]) -> DataFrame:
    """Rows to append in an insert-only load.

    The source is reduced to one row per key (first under ``order_by``, nulls last),
    then keys already stored are dropped. Stored rows never change, and appending
    the result twice is prevented by running the anti-join again: the second run
    finds every key stored and returns nothing.
    """
    keyed = drop_null_keys(source, keys)
    batch = one_per_key(keyed, keys, order_by)
    if target is None:
        return batch
    # Only stored rows sharing the batch's first key can match. That key set (taken from the raw
    # batch, so the dedup is not run twice) is broadcast unless it is measured as large, so the
    # stored side is filtered in place before the anti-join and not shuffled by every load.
    lead = broadcast_if_small(keyed.select(keys[0]).distinct())
    candidates = target.select(*keys).join(lead, keys[0], "left_semi")
    return anti_join(batch, candidates, keys)


def evolve_schema(target: DataFrame, source: DataFrame) -> DataFrame:
    """Union that accepts columns added by the source; older rows read them as null."""
    return target.unionByName(source, allowMissingColumns=True)
