"""Where chains of links end, however long they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.session import saved


def follow_links(links: DataFrame) -> DataFrame:
    """``id``, ``end`` and ``steps`` (links followed) for every ``id`` whose chain comes to an end.

    ``links`` has ``id`` and ``next``; a null ``next`` is an end.  Each round doubles the
    length of all jumps, so a chain of n links takes about log2(n) rounds.  Ids in or before
    a circle, and those whose chain leads to an unknown id, are left out.  Of
    several rows with one id the smallest ``next`` counts.
    """
    each = links.groupBy("id").agg(F.min("next").alias("next"))
    ended = saved(each.where("next is null").select("id", F.col("id").alias("end"), F.lit(0).alias("steps")))
    going = saved(each.where("next is not null").select("id", "next", F.lit(1).alias("steps")))
    total = (F.col("steps") + F.col("more")).alias("steps")
    while True:
        last = ended.select(F.col("id").alias("next"), "end", F.col("steps").alias("more"))
        arrived = saved(going.join(last, "next").select("id", "end", total))
        if arrived.isEmpty():
            return ended
        ended = ended.unionByName(arrived)
        ahead = going.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        going = saved(going.join(ahead, "next").select("id", F.col("then").alias("next"), total))
