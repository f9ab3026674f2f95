"""Type 1 to type 2 conversion of a dimension table.

Versions of a key are its raw rows ordered by load time, ties broken by the
attribute columns ascending with NULLs first; exact repeated rows are
separate versions. All steps are per-key windows (one exchange on the keys)
and equi-joins, for any composite key and any attribute list.

Two modes:
  compat   - the rows the original warehouse procedure produces, oddities kept
  standard - one row per distinct version, contiguous validity, one current
             row per key, rerunnable
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUS_DONE = "Dynamic SCD Type 2 Load Completed"
SCD_COLUMNS = ("start_date", "end_date", "is_current")


def _attributes(raw: DataFrame, keys: Sequence[str], ts: str) -> list[str]:
    return [c for c in raw.columns if c not in set(keys) | {ts}]


def _newest_first(keys: Sequence[str], ts: str, attrs: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(ts).desc(), *[F.col(a).desc_nulls_last() for a in attrs])


def _oldest_first(keys: Sequence[str], ts: str, attrs: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(ts).asc(), *[F.col(a).asc_nulls_first() for a in attrs])


def _ranked(raw: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    attrs = _attributes(raw, keys, ts)
    return raw.withColumn("_rn", F.row_number().over(_newest_first(keys, ts, attrs)))


def superseded_versions(raw: DataFrame, keys: Sequence[str] = ("customer_id",),
                        ts: str = "load_timestamp") -> DataFrame:
    """Every raw version except the newest of its key."""
    return _ranked(raw, keys, ts).where(F.col("_rn") > 1).drop("_rn")


def stamp_current(silver: DataFrame, raw: DataFrame, keys: Sequence[str] = ("customer_id",),
                  ts: str = "load_timestamp") -> DataFrame:
    """Silver rows of keys with two or more versions become current and open,
    starting at the date of the second-newest version; others are unchanged."""
    keys = list(keys)
    second = (_ranked(raw, keys, ts).where(F.col("_rn") == 2)
              .select(*keys, F.to_date(F.col(ts)).alias("_second")))
    joined = silver.join(second, keys, "left")
    has = F.col("_second").isNotNull()
    return joined.select(*[c for c in silver.columns if c not in SCD_COLUMNS],
                         F.when(has, F.col("_second")).otherwise(F.col("start_date")).alias("start_date"),
                         F.when(has, F.lit(None).cast("date")).otherwise(F.col("end_date")).alias("end_date"),
                         F.when(has, F.lit(True)).otherwise(F.col("is_current")).alias("is_current"))


def history_versions(raw: DataFrame, keys: Sequence[str] = ("customer_id",),
                     ts: str = "load_timestamp") -> DataFrame:
    """Superseded versions as closed, non-current rows: each ends the day before
    the next superseded version starts; the last superseded one stays open."""
    # From newest to oldest, the row before is the version that came next; before the second newest is the current one.
    newest_first = _newest_first(keys, ts, _attributes(raw, keys, ts))
    start = F.to_date(F.col(ts))
    ranked = raw.withColumns({"_rn": F.row_number().over(newest_first), "_next": F.lag(start).over(newest_first)})
    return ranked.where(F.col("_rn") > 1).select(
        *raw.columns, start.alias("start_date"), F.when(F.col("_rn") > 2, F.date_sub("_next", 1)).alias("end_date"),
        F.lit(False).alias("is_current"))


def single_versions(raw: DataFrame, keys: Sequence[str] = ("customer_id",),
                    ts: str = "load_timestamp") -> DataFrame:
    """Keys loaded exactly once, as current open rows."""
    keys = list(keys)
    # A grouped count combines map-side, so a key with very many versions is
    # never buffered whole in one window partition.
    once = raw.groupBy(*keys).count().where(F.col("count") == 1).select(*keys)
    return (raw.join(once, keys, "left_semi")
            .select(*raw.columns, F.to_date(F.col(ts)).alias("start_date"),
                    F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_current")))


def scd2_compat(raw: DataFrame, silver: DataFrame, keys: Sequence[str] = ("customer_id",),
                ts: str = "load_timestamp") -> tuple[DataFrame, str]:
    """Re-stamped silver rows, then history rows, then single-version rows, with
    no de-duplication, as the original procedure emits them; plus its status text."""
    cols = list(silver.columns)
    out = (stamp_current(silver, raw, keys, ts).select(*cols)
           .unionByName(history_versions(raw, keys, ts).select(*cols))
           .unionByName(single_versions(raw, keys, ts).select(*cols)))
    return out, STATUS_DONE


def scd2_standard(raw: DataFrame, silver: DataFrame, keys: Sequence[str] = ("customer_id",),
                  ts: str = "load_timestamp") -> DataFrame:
    """A clean type 2 dimension: one row per distinct version, validity from its
    load date to the day before the next version (never before its own
    start), only the newest current. Keys of ``silver`` absent from the loads
    keep their rows, so running it on its own output gives the same rows."""
    keys = list(keys)
    attrs = _attributes(raw, keys, ts)
    versions = raw.distinct()
    w = _oldest_first(keys, ts, attrs)
    start = F.to_date(F.col(ts))
    nxt = F.lead(start).over(w)
    built = versions.select(*raw.columns, start.alias("start_date"),
                            F.when(nxt.isNotNull(), F.greatest(F.date_sub(nxt, 1), start)).alias("end_date"),
                            nxt.isNull().alias("is_current"))
    untouched = silver.join(raw.select(*keys).distinct(), keys, "left_anti").select(*built.columns)
    return built.unionByName(untouched)
