"""Merkle manifest of a table: one hash for all rows, one for each group, and proofs for each row.

Rows of a group stand in order, and every ``FAN`` consecutive hashes become the hash of their joined hex
text, until one is left.  Aligned blocks of rows each keep a level as one hex string: substrings of fixed
width are hashed into the next level, and what stands in them before and after a row's own
hash are its siblings.  The blocks' roots are then the rows of the next, much smaller, round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.llm.common import cut

FAN = 16
DIGEST = 64
LEVELS = 2  # within a block
BLOCK = FAN**LEVELS
SIBLINGS = "array<struct<before:string,after:string>>"


def row_hash(*columns: Column) -> Column:
    """Hash of some values: ``-`` for null, else length in bytes, ``:`` and the value as text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def with_positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place of each within its group ``g`` (from 0) by ``order``, and ``n``, the size of the group.

    Sorted ranges of rows are numbered apart and then moved by the sizes of earlier ranges, so a large group is spread over tasks.
    """
    ranged = rows.repartitionByRange("g", *order).sortWithinPartitions("g", *order)
    ranged = cut(ranged.withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()))
    parts = ranged.groupBy(F.col("g").alias("of"), F.col("part").alias("p")).agg(F.min("line").alias("first"), F.count("*").alias("here"))
    whole = Window.partitionBy("of")
    earlier = F.sum("here").over(whole.orderBy("p").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("of", "p", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("here").over(whole).alias("n"))
    found = ranged.join(parts, (F.col("part") == F.col("p")) & F.col("g").eqNullSafe(F.col("of")))
    return found.withColumn("at", F.col("line") + F.col("shift")).drop("part", "line", "of", "p", "shift")


def runs(level: Column) -> Column:
    """A level's hex string cut into the runs whose hashes are the next level."""
    width = FAN * DIGEST
    count = F.ceil(F.length(level) / width).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(level, i * width + 1, F.lit(width)))


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a row's hash and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def build_tree(nodes: DataFrame, grouped: bool = True) -> DataFrame:
    """Each node with ``subroot`` (of its group ``g``), ``root`` (over all groups, in their order) and ``siblings``.

    ``nodes`` has ``g``, ``at``, ``n`` (see ``with_positions``) and ``hash``, and any other columns.
    """
    others = [c for c in nodes.columns if c not in ("g", "n", "at")]
    rows = F.sort_array(F.collect_list(F.struct("at", *others)))
    blocks = nodes.groupBy("g", "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(rows.alias("rows")).withColumn("level", F.array_join("rows.hash", ""))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"runs{k}", F.when(F.col("n") > FAN**k, runs(F.col("level"))))
        blocks = blocks.withColumn("level", F.coalesce(F.array_join(F.transform(f"runs{k}", lambda r: F.sha2(r, 256)), ""), "level"))
    blocks = cut(blocks)
    if not blocks.where(F.col("n") > BLOCK).isEmpty():
        upper = build_tree(blocks.select("g", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("level").alias("hash")), grouped)
        upper = upper.select(F.col("g").alias("of"), F.col("at").alias("b"), "subroot", "root", F.col("siblings").alias("above"))
        blocks = blocks.join(upper, F.col("g").eqNullSafe(F.col("of")) & (F.col("block") == F.col("b")))
    elif grouped:
        groups = with_positions(blocks.select(F.lit(0).alias("g"), F.col("g").alias("named"), F.col("level").alias("hash")), ["named"])
        upper = build_tree(groups, grouped=False).select(F.col("named").alias("of"), F.col("hash").alias("subroot"), "root", F.col("siblings").alias("above"))
        blocks = blocks.join(upper, F.col("g").eqNullSafe(F.col("of")))
    else:
        blocks = blocks.select("*", F.col("level").alias("subroot"), F.col("level").alias("root"), F.expr(f"cast(array() as {SIBLINGS})").alias("above"))

    def siblings(k: int) -> Column:
        place = F.floor(F.col("i") / FAN**k).cast("int")
        run, start = F.col(f"runs{k}")[F.floor(place / FAN).cast("int")], place % FAN * DIGEST
        parts = F.struct(F.substring(run, F.lit(1), start).alias("before"), F.substring(run, start + DIGEST + 1, F.lit(FAN * DIGEST)).alias("after"))
        return F.when(F.col(f"runs{k}").isNotNull(), parts)

    levels = [f"runs{k}" for k in range(LEVELS)]
    single = blocks.select("g", "n", "subroot", "root", "above", *levels, F.posexplode("rows").alias("i", "row"))
    within = F.filter(F.array(*[siblings(k) for k in range(LEVELS)]), lambda s: s.isNotNull())
    return single.select("g", "row.*", "subroot", "root", F.concat(within, "above").alias("siblings"))


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``siblings``, the hex text before and after a row's own in each run up to the root.

    ``leaves`` has ``hash`` and may have further columns.  Rows of a ``group`` stand in the order of the columns ``order``, then of
    their hashes; the groups' roots, in order of the groups, lead to ``root`` likewise.  Null comes first, as a group too.  Equal
    rows have places of their own.  An empty table gives an empty result.  Siblings come out of the last step,
    so a caller who folds them at once never stores them.
    """
    named = leaves.select(F.col(group).alias("g"), F.struct(*leaves.columns).alias("own"), "hash", *[F.col(c).alias(f"by{i}") for i, c in enumerate(order)])
    rows = with_positions(cut(named), [*[f"by{i}" for i in range(len(order))], "hash"])
    return build_tree(rows.select("g", "at", "n", "hash", "own")).select("own.*", "subroot", "root", "siblings")
