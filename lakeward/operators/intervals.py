"""Interval and ordering operators that Spark has no single primitive for, built from joins,
aggregates and windows so that a hot key never has to be held by one task.

* ``range_join`` / ``range_anti_join`` -- points against intervals on the same key.  Intervals
  are cut into fixed-width day buckets and joined on ``(key, bucket)``, so a key with many
  intervals over the years only meets the intervals near each point instead of all of them.
* ``overlapping_pairs`` -- pairs of intervals on the same key that share a day.  The first such day
  starts one of the two, so each start meets the other intervals in its own bucket, once.
* ``as_of_latest`` -- for each event, the latest lookup row on the same key at or before the
  event's date.  Both sides are first reduced to one row per (key, day); the ordered scan then
  runs over days, whose number per key is bounded by the calendar, not by the data volume.
* ``ordered_chain`` -- position within a key's order and the previous row's columns, computed
  per (key, day, tiebreak range) and stitched together with per-group offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Width in days of the buckets intervals are cut into for range joins.  About a quarter: a one-
# year term spans five buckets, and a point meets only intervals active within its quarter.
DEFAULT_BUCKET_DAYS = 91

# Width for pairs of intervals.  Only their starts are looked up, so a bucket can be as wide as the usual term of a
# year, which then lies in two buckets instead of five.
PAIR_BUCKET_DAYS = 366


def day_bucket(d: Column, width: int = DEFAULT_BUCKET_DAYS) -> Column:
    """Index of the ``width``-day bucket holding date ``d`` (days since 1970-01-01, divided)."""
    return F.floor(F.unix_date(d) / F.lit(width)).cast("bigint")


# Intervals spanning more buckets than this are not exploded; they take an exact join on the key
# alone.  Such terms (decades, or a mistyped year) are rare, so that path stays small, and the set of
# long intervals is broadcast when a count proves it at most LONG_BROADCAST_ROWS rows.
DEFAULT_MAX_BUCKETS = 64
LONG_BROADCAST_ROWS = 1_000_000


def _valid(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    return intervals.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                           & (F.col(end) >= F.col(start)))


def _span(start: str, end: str, width: int) -> Column:
    return day_bucket(F.col(end), width) - day_bucket(F.col(start), width) + 1


def _split(intervals: DataFrame, key: str, start: str, end: str, width: int, max_buckets: int, dedupe: bool = False,
           points: DataFrame | None = None):
    """Valid intervals (distinct ones with ``dedupe``) cut into buckets (short ones) and the long ones
    left whole.

    Repeated intervals are removed before cutting, on one row per interval rather than one per
    bucket.  With ``points``, intervals on keys without any point are dropped before cutting too, so
    that their many pieces are never shuffled.  The long ones are returned as None when there are none (the usual case, found with
    one filtered count), broadcast when the count proves them few, and as a plain frame otherwise.
    """
    valid = _valid(intervals, key, start, end)
    if dedupe:
        valid = valid.distinct()
    short = valid.where(_span(start, end, width) <= max_buckets)
    if points is not None:
        short = short.join(points.select(key).distinct(), key, "left_semi")
    short = short.withColumn("_bucket", F.explode(F.sequence(day_bucket(F.col(start), width), day_bucket(F.col(end), width))))
    long_ = valid.where(_span(start, end, width) > max_buckets)
    n = long_.limit(LONG_BROADCAST_ROWS + 1).count()
    if n == 0:
        return short, None
    return short, (F.broadcast(long_) if n <= LONG_BROADCAST_ROWS else long_)


def _distinct_points(df: DataFrame, dedupe: bool) -> DataFrame:
    """Optionally removes repeated points.  They are dealt by whole rows for it, and by key and bucket for the join after
    it, with nothing in between: only so can adaptive execution split a key that holds many points."""
    return df.distinct() if dedupe else df


def range_join(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str,
               width: int = DEFAULT_BUCKET_DAYS, max_buckets: int = DEFAULT_MAX_BUCKETS, dedupe: bool = False) -> DataFrame:
    """Each point with every interval on the same key whose closed term ``[start, end]`` holds ``at``.

    Points with a NULL key or date match nothing; intervals whose end precedes their start cover
    nothing.  Column names of the two sides must not clash apart from ``key``.  With ``dedupe``
    both sides are first reduced to distinct rows.
    """
    p = _distinct_points(points.where(F.col(key).isNotNull() & F.col(at).isNotNull())
                         .withColumn("_bucket", day_bucket(F.col(at), width)), dedupe)
    short, long_ = _split(intervals, key, start, end, width, max_buckets, dedupe, points)
    cover = (F.col(start) <= F.col(at)) & (F.col(at) <= F.col(end))
    near = p.join(short, [key, "_bucket"]).where(cover).drop("_bucket")
    if long_ is None:
        return near
    return near.unionByName(p.drop("_bucket").join(long_, key).where(cover))


def range_anti_join(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str,
                    width: int = DEFAULT_BUCKET_DAYS, max_buckets: int = DEFAULT_MAX_BUCKETS,
                    dedupe: bool = False) -> DataFrame:
    """Points with a non-NULL key and date that no interval on the same key covers (distinct points
    with ``dedupe``)."""
    p = _distinct_points(points.where(F.col(key).isNotNull() & F.col(at).isNotNull())
                         .withColumn("_bucket", day_bucket(F.col(at), width)), dedupe)
    short, long_ = _split(intervals, key, start, end, width, max_buckets, dedupe, points)
    s = short.select(F.col(key).alias("_ik"), F.col("_bucket").alias("_ib"), F.col(start).alias("_is"), F.col(end).alias("_ie"))
    p = p.join(s, (p[key] == s["_ik"]) & (p["_bucket"] == s["_ib"]) & (s["_is"] <= p[at]) & (p[at] <= s["_ie"]), "left_anti")
    if long_ is not None:
        lg = long_.select(F.col(key).alias("_lk"), F.col(start).alias("_ls"), F.col(end).alias("_le"))
        p = p.join(lg, (p[key] == lg["_lk"]) & (lg["_ls"] <= p[at]) & (p[at] <= lg["_le"]), "left_anti")
    return p.drop("_bucket")


def overlapping_pairs(intervals: DataFrame, key: str, ident: str, start: str, end: str,
                      width: int = PAIR_BUCKET_DAYS, max_buckets: int = DEFAULT_MAX_BUCKETS,
                      dedupe: bool = False) -> DataFrame:
    """Pairs of intervals with different ids on the same key whose closed terms share a day.

    Returns ``key, <ident>_a`` (smaller id), ``<ident>_b`` (larger id) and ``overlap_days``
    counting both ends.  Of two short intervals the later one (by start, then id) moves only to the bucket
    of its start, where it meets the earlier one's piece, so each pair is found once; pairs involving a
    long interval are found by a join on the key and kept once by a fixed rule.
    """
    with_id = intervals.where(F.col(ident).isNotNull())
    short, long_ = _split(with_id, key, start, end, width, max_buckets, dedupe)

    def side(df, tag, bucketed):
        cols = [F.col(key), F.col(ident).alias(f"_id{tag}"), F.col(start).alias(f"_s{tag}"), F.col(end).alias(f"_e{tag}")]
        return df.select(*cols, "_bucket") if bucketed else df.select(*cols)

    overlap = (F.col("_sa") <= F.col("_eb")) & (F.col("_sb") <= F.col("_ea"))
    first_shared = F.greatest("_sa", "_sb")
    starts = short.where(day_bucket(F.col(start), width) == F.col("_bucket"))
    a_is_earlier = (F.col("_sa") < F.col("_sb")) | ((F.col("_sa") == F.col("_sb")) & (F.col("_ida") < F.col("_idb")))
    near = (side(short, "a", True).join(side(starts, "b", True), [key, "_bucket"])
            .where((F.col("_ida") != F.col("_idb")) & a_is_earlier & overlap)
            .drop("_bucket"))
    pairs = near
    if long_ is not None:
        valid = _valid(with_id, key, start, end)
        everyone = side(valid.distinct() if dedupe else valid, "b", False).withColumn(
            "_long_b", _span("_sb", "_eb", width) > max_buckets)
        far = (side(long_, "a", False).join(everyone, key)
               .where((F.col("_ida") != F.col("_idb")) & overlap & (~F.col("_long_b") | (F.col("_ida") < F.col("_idb"))))
               .drop("_long_b"))
        pairs = near.unionByName(far)
    return pairs.select(key, F.least("_ida", "_idb").alias(f"{ident}_a"), F.greatest("_ida", "_idb").alias(f"{ident}_b"),
                        (F.datediff(F.least("_ea", "_eb"), first_shared) + 1).cast("int").alias("overlap_days"))


def as_of_latest(events: DataFrame, lookups: DataFrame, key: str, at: str, lookup_at: str,
                 lookup_tiebreak: str, payload: list[str], dedupe: bool = False) -> DataFrame:
    """Each event with the latest lookup row on the same key dated on or before ``at``.

    Among lookups on the same day the largest ``lookup_tiebreak`` wins.  Adds ``lookup_at``,
    ``lookup_tiebreak`` and ``payload`` columns (NULL when there is none).  Events with a NULL
    key or date get NULLs; lookups with a NULL key or date are ignored.  With ``dedupe`` events
    are reduced to distinct rows on the (key, day) partitioning that the final join uses, so one
    shuffle of the events serves both.
    """
    if dedupe:
        events = events.repartition(key, at).distinct()
    fields = [lookup_tiebreak] + [c for c in payload if c != lookup_tiebreak]
    per_day = (lookups.where(F.col(key).isNotNull() & F.col(lookup_at).isNotNull())
               .groupBy(F.col(key).alias("_k"), F.col(lookup_at).alias("_d"))
               .agg(F.max(F.struct(*fields)).alias("_best"))
               .select("_k", "_d", F.lit(0).alias("_kind"), F.struct(F.col("_d").alias(lookup_at), "_best").alias("_hit")))
    days = (events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
            .select(F.col(key).alias("_k"), F.col(at).alias("_d")).distinct()
            .select("_k", "_d", F.lit(1).alias("_kind"), F.lit(None).cast(per_day.schema["_hit"].dataType).alias("_hit")))
    w = Window.partitionBy("_k").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = (per_day.unionByName(days).withColumn("_found", F.last("_hit", ignorenulls=True).over(w))
                .where(F.col("_kind") == 1).select("_k", "_d", "_found"))
    j = events.join(resolved, (events[key] == resolved["_k"]) & (events[at] == resolved["_d"]), "left")
    return j.select(*[events[c] for c in events.columns],
                    F.col(f"_found.{lookup_at}").alias(lookup_at),
                    *[F.col(f"_found._best.{c}").alias(c) for c in fields]).drop("_k", "_d")


def ordered_chain(df: DataFrame, key: str, at: str, tiebreak: str, carry: list[str],
                  tie_bucket: int = 1 << 16) -> DataFrame:
    """Numbers rows within each ``key`` by ``(at, tiebreak)`` and attaches the previous row.

    ``at`` sorts ascending with NULLs last; ``tiebreak`` must be an integer column.  Adds ``seq``
    (1-based) and ``prev_<c>`` for each column in ``carry`` (NULL for the first row of a key).

    Rows are numbered inside groups of (key, day, range of ``tie_bucket`` tiebreak values), so no
    window ever holds more than one such range of one key's day.  Each group's row count and last
    row then give it an offset and a predecessor through a window over the groups of its key,
    whose number is bounded by days times tiebreak ranges, not by rows.
    """
    tb = F.floor(F.col(tiebreak) / F.lit(tie_bucket)).cast("bigint")
    rows = df.withColumn("_tb", tb)
    in_group = Window.partitionBy(key, at, "_tb").orderBy(tiebreak)
    lvl1 = rows.withColumn("_rn", F.row_number().over(in_group))
    for c in carry:
        lvl1 = lvl1.withColumn(f"_pd_{c}", F.lag(c).over(in_group))
    groups = (rows.groupBy(F.col(key).alias("_k"), F.col(at).alias("_d"), F.col("_tb").alias("_b"))
              .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(tiebreak, *[c for c in carry if c != tiebreak])).alias("_last")))
    over_groups = Window.partitionBy("_k").orderBy(F.col("_d").asc_nulls_last(), F.col("_b").asc_nulls_last())
    groups = (groups.withColumn("_offset", F.coalesce(F.sum("_n").over(over_groups.rowsBetween(Window.unboundedPreceding, -1)),
                                                      F.lit(0)))
              .withColumn("_prev_last", F.lag("_last").over(over_groups)).drop("_n", "_last"))
    j = lvl1.join(groups, (lvl1[key] == groups["_k"]) & lvl1[at].eqNullSafe(groups["_d"]) & lvl1["_tb"].eqNullSafe(groups["_b"]))
    out = j.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("int"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_pd_{c}")))
    return out.drop("_rn", "_k", "_d", "_b", "_tb", "_offset", "_prev_last", *[f"_pd_{c}" for c in carry])
