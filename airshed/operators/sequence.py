"""Row-position computations over each station's series that stay balanced under skew.

Gap finding, interpolation, look-ahead targets and cadence checks all need a
station's rows in time order: the row's position, the nearest non-null value
before and after it, the value k rows ahead or behind, and run numbers of a
flag.  A window partitioned by station sends each station to one task, which
is fine while every station is of modest size but not when one station holds
a large share of all rows.

``series_positions`` first sizes every station from a cheap aggregate of
(station, time).  If no station exceeds ``rows_per_chunk`` rows it uses plain
station windows.  Otherwise the large stations are cut into time chunks by row counts:
rows are counted per day, and within days that hold too many rows per minute,
second and so on, and neighbouring counts are added up to ``rows_per_chunk``.
So no chunk holds more than twice that, unless one point in time does, however
unevenly the rows lie in time.  Windows run per (station, chunk), and a
small per-chunk table (one row per chunk: row count, first and last non-null
anchors, the first and last k values, run-flag ends) is scanned with windows
partitioned by station and joined back to stitch chunk borders.  Only the rows of
large stations are read for that table, which has about ``rows / rows_per_chunk`` rows,
so the stitching never sees the rows themselves.  The rows are dealt to tasks by their
number, not by their compressed size, and one window computes all that needs no running
sum, so a task holds them once for the sort and once for the window.

Output columns added to the input:

* ``_pos``, ``_len``: 1-based position in the station's series and its length;
* per anchor column ``c``: ``_prev_pos__c``, ``_prev_val__c`` (nearest
  non-null at or before the row) and ``_next_pos__c``, ``_next_val__c``
  (at or after); null when there is none;
* per lead ``(c, k)``: ``_lead{k}__c``; per lag ``(c, k)``: ``_lag{k}__c``;
* per run ``(name, flag)``: ``_run__name``, 1 at the first row and increased
  by one at every row whose flag differs from the previous row's.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.frames import join_small
from airshed.functions.timecols import epoch_micros
from airshed.session import work_dir

# Rows of one station handled by one window task; a session can override it
# with the setting below.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
ROWS_PER_CHUNK_CONF = "airshed.sequence.rowsPerChunk"

# Widths of the time buckets in which rows are counted: a day, a minute, a second, a millisecond, a microsecond.
BUCKETS_US = [86_400_000_000, 60_000_000, 1_000_000, 1_000, 1]

# Largest per-chunk table that is broadcast for the border join.
CHUNK_TABLE_BROADCAST_LIMIT = 200_000

# Tasks for every ``rows_per_chunk`` rows of a table with cut stations.
TASKS_PER_CHUNK = 2

UNB = Window.unboundedPreceding
CUR = Window.currentRow
END = Window.unboundedFollowing


def output_columns(anchors=(), leads=(), lags=(), runs=()) -> list[str]:
    cols = ["_pos", "_len"]
    for c in anchors:
        cols += [f"_prev_pos__{c}", f"_prev_val__{c}", f"_next_pos__{c}", f"_next_val__{c}"]
    cols += [f"_lead{k}__{c}" for c, k in leads]
    cols += [f"_lag{k}__{c}" for c, k in lags]
    cols += [f"_run__{name}" for name, _ in runs]
    return cols


def series_positions(df: DataFrame, key: str, ts: str, *,
                     tie_order: Sequence[str] = (),
                     anchors: Sequence[str] = (),
                     leads: Sequence[tuple[str, int]] = (),
                     lags: Sequence[tuple[str, int]] = (),
                     runs: Sequence[tuple[str, Column]] = (),
                     rows_per_chunk: int | None = None,
                     sizing: DataFrame | None = None) -> DataFrame:
    """Add position, anchor, lead, lag and run columns per ``key`` ordered by ``ts``.

    An explicit ``rows_per_chunk`` wins over the session setting
    ``airshed.sequence.rowsPerChunk``, and that over the default.

    ``tie_order`` columns break ties of ``ts`` ascending with nulls first.
    ``sizing`` is a frame that holds at least the ``key`` and ``ts`` pairs of
    ``df`` and is cheaper to read (for instance the raw readings before
    de-duplication); it only decides the chunking and defaults to ``df``.
    """
    rows_per_chunk = _chunk_rows(df, rows_per_chunk)
    order = [F.col(ts).asc()] + [F.col(c).asc_nulls_first() for c in tie_order]
    spec = dict(anchors=list(anchors), leads=list(leads), lags=list(lags), runs=list(runs))
    cuts = _cut_series(sizing if sizing is not None else df, key, ts, rows_per_chunk)
    if cuts is None:
        out = _single_pass(df, key, order, **spec)
    else:
        out = _chunked_pass(cuts.label(df, ts), key, order, cuts, **spec).drop("_chunk")
    return out.select(*df.columns, *output_columns(**spec))


def _chunk_rows(df: DataFrame, rows_per_chunk: int | None) -> int:
    if rows_per_chunk is not None:
        return rows_per_chunk
    configured = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    return int(configured) if configured else DEFAULT_ROWS_PER_CHUNK


@dataclass
class _Cuts:
    """Where the series of large stations are cut.

    ``hot`` lists these stations and ``dense`` the (station, bucket) pairs that needed finer
    buckets, with their widths; both have at most ``rows / rows_per_chunk`` rows, a bound that
    makes them safe to broadcast.  ``chunks`` maps (station, bucket) to the chunk.
    """

    key: str
    hot: DataFrame
    dense: list[tuple[DataFrame, int]]
    chunks: DataFrame
    n_chunks: int
    n_tasks: int

    def label(self, df: DataFrame, ts: str) -> DataFrame:
        """Add ``_chunk``, which rises with time; it is null for stations of modest size, which are not cut."""
        us = epoch_micros(F.col(ts))
        rows = _bucketed(df, self.key, us, self.dense).join(F.broadcast(self.hot.withColumn("_hot", F.lit(True))), self.key, "left")
        rows = join_small(rows, self.chunks, [self.key, "_bucket"], "left")
        lost = F.raise_error(F.lit("sizing lacks times of the series")).cast("long")
        chunk = F.when(F.col("_hot"), F.when(us.isNotNull(), F.coalesce("_chunk", lost)).otherwise(F.lit(0).cast("long")))
        return rows.select(*df.columns, chunk.alias("_chunk"))


def _bucketed(df: DataFrame, key: str, us: Column, dense: list[tuple[DataFrame, int]]) -> DataFrame:
    """Add ``_bucket``, the start of the row's day or of the finer bucket that a dense one is cut into."""
    start = lambda width: (F.floor(us / F.lit(width)) * width).cast("long")
    df = df.withColumn("_bucket", start(BUCKETS_US[0]))
    for pairs, width in dense:
        df = df.join(F.broadcast(pairs.withColumn("_dense", F.lit(True))), [key, "_bucket"], "left") \
            .withColumn("_bucket", F.when(F.col("_dense"), start(width)).otherwise(F.col("_bucket"))).drop("_dense")
    return df


def _cut_series(src: DataFrame, key: str, ts: str, rows_per_chunk: int) -> _Cuts | None:
    """Cut stations with more than ``rows_per_chunk`` rows; None if there are none.

    A frame with no more rows than one chunk needs no per-station look (its
    count is often answered from file metadata).
    """
    if src.count() <= rows_per_chunk:
        return None
    times = src.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, epoch_micros(F.col(ts)).alias("_us"))
    sizes = times.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = F.col("_n") > rows_per_chunk
    summary = sizes.agg(F.count_if(large).alias("hot"), F.sum(F.when(large, F.col("_n"))).alias("rows"),
                        F.sum("_n").alias("all")).first()
    if not summary["hot"]:
        return None
    work_dir(src.sparkSession)
    hot = sizes.where(large).select(key).checkpoint()
    times = times.join(F.broadcast(hot), key, "left_semi")
    dense: list[tuple[DataFrame, int]] = []
    for width in [*BUCKETS_US[1:], None]:
        counts = _bucketed(times, key, F.col("_us"), dense).groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
        crowded = counts.where(large).select(key, "_bucket")
        if width is None or crowded.isEmpty():
            break
        dense.append((crowded, width))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(UNB, -1)
    chunk = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / rows_per_chunk).cast("long")
    return _Cuts(key, hot, dense, counts.select(key, "_bucket", chunk.alias("_chunk")),
                 summary["rows"] // rows_per_chunk + summary["hot"],
                 math.ceil(summary["all"] / rows_per_chunk) * TASKS_PER_CHUNK)


def _anchor(c: str, pos: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))


def _nearest(anchors, pos: str, window) -> dict[str, Column]:
    """Position and value of the nearest non-null at or before, and at or after, each row of ``window``.

    Looking ahead with ``IGNORE NULLS`` needs no second sort in descending order, so a
    window task sorts and holds its rows once.
    """
    running = window.rowsBetween(UNB, CUR)
    out = {}
    for c in anchors:
        name = f"`{c}`"
        at = f"CASE WHEN {name} IS NOT NULL THEN `{pos}` END"
        out[f"_prev_pos__{c}"] = F.last(F.expr(at), ignorenulls=True).over(running)
        out[f"_prev_val__{c}"] = F.last(c, ignorenulls=True).over(running)
        out[f"_next_pos__{c}"] = F.coalesce(F.expr(at), F.expr(f"lead({at}) IGNORE NULLS").over(window))
        out[f"_next_val__{c}"] = F.coalesce(F.col(c), F.expr(f"lead({name}) IGNORE NULLS").over(window))
    return out


def _flag(expr: Column) -> Column:
    return F.coalesce(expr.cast("boolean"), F.lit(False))


def _single_pass(df, key, order, anchors, leads, lags, runs) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    running = w.rowsBetween(UNB, CUR)
    step1 = {"_pos": F.row_number().over(w),
             "_len": F.count(F.lit(1)).over(Window.partitionBy(key))}
    for c, k in leads:
        step1[f"_lead{k}__{c}"] = F.lead(c, k).over(w)
    for c, k in lags:
        step1[f"_lag{k}__{c}"] = F.lag(c, k).over(w)
    for name, expr in runs:
        step1[f"_flag__{name}"] = _flag(expr)
    out = df.withColumns(step1)
    step2 = _nearest(anchors, "_pos", w)
    for name, _ in runs:
        f = F.col(f"_flag__{name}")
        step2[f"_start__{name}"] = F.when(
            (F.col("_pos") == 1) | (f != F.lag(f, 1).over(w)), 1).otherwise(0)
    if step2:
        out = out.withColumns(step2)
    if runs:
        out = out.withColumns({f"_run__{name}": F.sum(f"_start__{name}").over(running).cast("bigint")
                               for name, _ in runs})
    places = ["_pos", "_len", *[f"_{side}_pos__{c}" for c in anchors for side in ("prev", "next")]]
    return out.withColumns({c: F.col(c).cast("bigint") for c in places})


def _max_k(pairs) -> dict[str, int]:
    out: dict[str, int] = {}
    for c, k in pairs:
        out[c] = max(out.get(c, 0), k)
    return out


def _chunked_pass(rows, key, order, cuts, anchors, leads, lags, runs) -> DataFrame:
    part = [key, "_chunk"]
    wb = Window.partitionBy(*part).orderBy(*order)
    running = wb.rowsBetween(UNB, CUR)
    lead_k, lag_k = _max_k(leads), _max_k(lags)

    s1 = {"_rn": F.row_number().over(wb), "_cnt": F.count(F.lit(1)).over(wb.rowsBetween(UNB, END))}
    for c, k in leads:
        s1[f"_llead{k}__{c}"] = F.lead(c, k).over(wb)
    for c, k in lags:
        s1[f"_llag{k}__{c}"] = F.lag(c, k).over(wb)
    for name, expr in runs:
        s1[f"_flag__{name}"] = _flag(expr)
        s1[f"_lchg__{name}"] = F.when(_flag(expr) != F.lag(_flag(expr), 1).over(wb), 1).otherwise(0)

    # Each row's place in its sorted task stands in for its position, which the same window finds.
    local = rows.repartition(cuts.n_tasks, *part).sortWithinPartitions(*part, *order) \
        .withColumn("_at", F.monotonically_increasing_id())
    local = local.withColumns(s1 | _nearest(anchors, "_at", wb))
    local = local.withColumns({c: F.col(c) - F.col("_at") + F.col("_rn")
                               for a in anchors for c in (f"_prev_pos__{a}", f"_next_pos__{a}")})

    # Per-chunk summary, one row per chunk of a large station.
    aggs = [F.count(F.lit(1)).alias("_ccount")]
    for c in anchors:
        aggs.append(F.max(_anchor(c, "_rn")).alias(f"_la__{c}"))
        aggs.append(F.min(_anchor(c, "_rn")).alias(f"_fa__{c}"))
    for c, k in lead_k.items():
        firsts = F.collect_list(F.when(F.col("_rn") <= k, F.struct(F.col("_rn").alias("r"), F.col(c).alias("v"))))
        aggs.append(F.transform(F.sort_array(firsts), lambda x: x["v"]).alias(f"_first__{c}"))
    for c, k in lag_k.items():
        lasts = F.collect_list(F.when(F.col("_rn") > F.col("_cnt") - k,
                                      F.struct(F.col("_rn").alias("r"), F.col(c).alias("v"))))
        aggs.append(F.transform(F.sort_array(lasts), lambda x: x["v"]).alias(f"_last__{c}"))
    for name, _ in runs:
        f = F.col(f"_flag__{name}")
        aggs.append(F.min(F.struct(F.col("_rn").alias("r"), f.alias("f")))["f"].alias(f"_ff__{name}"))
        aggs.append(F.max(F.struct(F.col("_rn").alias("r"), f.alias("f")))["f"].alias(f"_lf__{name}"))
        aggs.append(F.sum(f"_lchg__{name}").alias(f"_chg__{name}"))
    chunks = rows.where(F.col("_chunk").isNotNull()).withColumns(s1).groupBy(*part).agg(*aggs)

    wc = Window.partitionBy(key).orderBy("_chunk")
    before = wc.rowsBetween(UNB, -1)
    after_rev = Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(UNB, -1)
    chunks = chunks.withColumns({
        "_off": F.coalesce(F.sum("_ccount").over(before), F.lit(0)),
        "_len": F.sum("_ccount").over(Window.partitionBy(key)),
    })
    glob = {}
    for c in anchors:
        for tag in ("la", "fa"):
            a = F.col(f"_{tag}__{c}")
            glob[f"_g{tag}__{c}"] = F.when(a.isNotNull(), F.struct(
                (F.col("_off") + a["p"]).alias("p"), a["v"].alias("v")))
    if glob:
        chunks = chunks.withColumns(glob)
    carry = {}
    for c in anchors:
        carry[f"_cp__{c}"] = F.last(f"_gla__{c}", ignorenulls=True).over(before)
        carry[f"_cn__{c}"] = F.last(f"_gfa__{c}", ignorenulls=True).over(after_rev)
    for c, k in lead_k.items():
        nxt = F.collect_list(F.struct(F.col("_chunk").alias("b"), F.col(f"_first__{c}").alias("a"))) \
            .over(wc.rowsBetween(1, k))
        carry[f"_follow__{c}"] = F.flatten(F.transform(F.sort_array(nxt), lambda x: x["a"]))
    for c, k in lag_k.items():
        prv = F.collect_list(F.struct(F.col("_chunk").alias("b"), F.col(f"_last__{c}").alias("a"))) \
            .over(wc.rowsBetween(-k, -1))
        carry[f"_precede__{c}"] = F.flatten(F.transform(F.sort_array(prv), lambda x: x["a"]))
    for name, _ in runs:
        prev_last = F.lag(f"_lf__{name}", 1).over(wc)
        carry[f"_fis__{name}"] = F.when(prev_last.isNull() | (prev_last != F.col(f"_ff__{name}")), 1) \
            .otherwise(0)
    if carry:
        chunks = chunks.withColumns(carry)
    keep = [*part, "_off", "_len"]
    keep += [f"_cp__{c}" for c in anchors] + [f"_cn__{c}" for c in anchors]
    keep += [f"_follow__{c}" for c in lead_k] + [f"_precede__{c}" for c in lag_k]
    if runs:
        chunks = chunks.withColumns({
            f"_sb__{name}": F.coalesce(
                F.sum(F.col(f"_chg__{name}") + F.col(f"_fis__{name}")).over(before), F.lit(0))
            for name, _ in runs})
    keep += [f"_fis__{name}" for name, _ in runs] + [f"_sb__{name}" for name, _ in runs]
    chunks = chunks.select(*keep)

    if runs:
        local = local.withColumns({f"_lcum__{name}": F.sum(f"_lchg__{name}").over(running)
                                   for name, _ in runs})

    side = F.broadcast(chunks) if cuts.n_chunks <= CHUNK_TABLE_BROADCAST_LIMIT else chunks
    out = local.join(side, part, "left")  # a station that was not cut has no borders to stitch
    off = F.coalesce("_off", F.lit(0))
    final = {"_pos": (off + F.col("_rn")).cast("bigint"), "_len": F.coalesce("_len", "_cnt").cast("bigint")}
    for c in anchors:
        for side, carried in (("prev", F.col(f"_cp__{c}")), ("next", F.col(f"_cn__{c}"))):
            here = F.col(f"_{side}_pos__{c}")
            final[f"_{side}_pos__{c}"] = F.coalesce(off + here, carried["p"]).cast("bigint")
            final[f"_{side}_val__{c}"] = F.when(here.isNotNull(), F.col(f"_{side}_val__{c}")).otherwise(carried["v"])
    for c, k in leads:
        final[f"_lead{k}__{c}"] = F.when(
            F.col("_rn") + k <= F.col("_cnt"), F.col(f"_llead{k}__{c}")
        ).otherwise(F.try_element_at(F.col(f"_follow__{c}"), (F.col("_rn") + k - F.col("_cnt")).cast("int")))
    for c, k in lags:
        final[f"_lag{k}__{c}"] = F.when(
            F.col("_rn") > k, F.col(f"_llag{k}__{c}")
        ).otherwise(F.try_element_at(F.col(f"_precede__{c}"), (F.col("_rn") - k - 1).cast("int")))
    for name, _ in runs:
        final[f"_run__{name}"] = (F.coalesce(f"_sb__{name}", F.lit(0)) + F.coalesce(f"_fis__{name}", F.lit(1))
                                  + F.col(f"_lcum__{name}")).cast("bigint")
    return out.withColumns(final)
