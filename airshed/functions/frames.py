"""Small DataFrame-level helpers: size-checked broadcast joins and one-row reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.session import run_dir

# Largest row count of a side that is broadcast after its size was checked.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Join a side that is usually small, broadcasting it only after counting it.

    ``bound`` is an optional frame at least as large as ``small`` that is
    cheaper to count (for instance the table before a filter).  Beyond the
    limit the join is left to the planner (sort-merge, with AQE's skew
    handling splitting hot keys of the large side).
    """
    if (bound if bound is not None else small).count() <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def one_row(base: DataFrame, *parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row without a cross join.

    Each of ``parts`` becomes one struct-valued scalar subquery of the first
    frame's projection, which Spark evaluates once before the outer query.
    """
    cols: list[Column] = [F.col(c) for c in base.columns]
    for i, part in enumerate(parts):
        packed = part.select(F.struct(*part.columns).alias("_p")).scalar()
        cols.append(packed.alias(f"_part{i}"))
    row = base.select(*cols)
    return row.select(*base.columns, *[F.col(f"_part{i}.{name}").alias(name)
                                       for i, part in enumerate(parts) for name in part.columns])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by the cluster and read it back.

    This cuts the lineage: a lost executor costs at most the tasks that ran on it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_all(writes, max_workers: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure.

    ``writes`` are callables that each run one action.  Spark schedules jobs
    submitted from separate threads side by side, so small report jobs share
    the cluster instead of queueing behind each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
