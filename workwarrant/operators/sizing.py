"""Broadcast only what is proven small.

``F.broadcast`` overrides the planner's own size threshold, so a hint on a table
that grows with the data can take down every executor.  ``broadcast_if_small``
counts at most ``max_rows + 1`` rows of the frame and hints only when the count
stays under the bound; above it the frame is returned unhinted and the planner
picks a shuffled join (adaptive execution may still broadcast it at run time if
its real size falls under ``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for a hinted broadcast: dimension tables of a few thousand rows
# (credentials, sites, work-center requirements) stay far below it.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    ``bound`` is an optional frame with at least as many rows as ``df`` (the raw
    table a cleaned one is built from); counting it instead is answered from
    file metadata and avoids running the cleaning job just to size it.
    """
    probe = df if bound is None else bound
    n = probe.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Shifts or holdings of one task: a few hundred bytes each while they are sorted and joined.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many tasks ``rows`` need so that none grows with the table; None if there are few rows.

    Rows that compress well make small shuffle files, which adaptive execution would
    merge into tasks of many million rows.  A number given to ``repartition`` stands.
    """
    n = rows.count()
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-n // rows_per_task)) if n > 2 * rows_per_task else None
