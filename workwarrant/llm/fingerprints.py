"""Document fingerprints from which the differing paragraphs of two versions can be recovered.

A text is cut into paragraphs and these at sentence ends; each part has a 64-bit
digest.  An invertible Bloom lookup table adds every digest to three cells, each with a
count, the xor of the digests and the xor of their checks.  Subtracting the
tables of two versions cancels what they share.  A cell left with a single
digest gives it away; taking that digest out of its other cells frees further
ones, until all differing digests are known.  Long texts fill several small tables,
chosen by bits of the digest; those of a shorter text are compared with them by
adding up tables whose numbers end alike.  A fingerprint has room for about half of its text
to differ: what it cannot resolve is repeated as eight tables with the digests hashed anew.

Everything here is made of DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.llm.common import cut

#: Cells for each of three hash functions.
SIDE = 8
ROUNDS = 6
#: Digests of a text for each of its tables.  A table gives back about half as many differing ones.
EACH = 24
#: Tables that take the place of one that cannot be resolved.
LARGER = 8
#: Ends of paragraphs and of sentences.
PART_END = r"\n+|(?<=[.!?])\s+"


def parts(text: Column) -> Column:
    """The distinct digests of a text's parts."""
    return F.array_distinct(F.transform(F.filter(F.split(text, PART_END), lambda x: x != ""), lambda x: F.xxhash64(x)))


def tables_for(size: Column) -> Column:
    """How many small tables, a power of two, hold ``size`` digests so that another text's can be taken out of them."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.lit(1.0), size / EACH)))).cast("bigint")


def fill_cells(rows: DataFrame, *key: str) -> DataFrame:
    """Lookup tables of the digests ``h`` with their ``sign`` and hash ``m``, a row for each cell ``i`` of each key.

    Each digest adds to one cell of each third.  Cells that come to nothing are left out.
    """
    places = F.array(*[F.expr(f"cast({j * SIDE} + (shiftrightunsigned(m, {3 * j}) & {SIDE - 1}) as int)") for j in range(3)])
    spread = rows.select(*key, F.col("sign").alias("n"), F.col("h").alias("k"), F.xxhash64("h").alias("c"), F.explode(places).alias("i"))
    return add_cells(spread, *key)


def add_cells(cells: DataFrame, *key: str) -> DataFrame:
    """Cells with the same key and place added up, without those that come to nothing."""
    return cells.groupBy(*key, "i").agg(F.sum("n").alias("n"), F.bit_xor("k").alias("k"), F.bit_xor("c").alias("c")).where("n != 0 or k != 0")


def whole_tables(cells: DataFrame, *key: str) -> DataFrame:
    """The cells of each key as one array ``cells``."""
    return cells.groupBy(*key).agg(F.collect_list(F.struct("i", "n", "k", "c")).alias("cells"))


def peeled(salt: int) -> Column:
    """From ``cells``: the digests ``found`` in a table, and the ``cells`` left after taking them out.

    Cells that come to nothing are dropped on the way.
    """
    bits = " | ".join(f"shiftleft(1, {j * SIDE} + cast(shiftrightunsigned(xxhash64(x.k, {salt}), {3 * j}) & {SIDE - 1} as int))" for j in range(3))
    pure = f"array_distinct(transform(filter(s.cells, x -> abs(x.n) = 1 and x.c = xxhash64(x.k)), x -> named_struct('n', x.n, 'k', x.k, 'c', x.c, 'bits', {bits})))"
    less = "transform(s.cells, x -> aggregate(pure, x, (a, y) -> if(getbit(y.bits, x.i) = 1, named_struct('i', a.i, 'n', a.n - y.n, 'k', a.k ^ y.k, 'c', a.c ^ y.c), a)))"
    more = f"named_struct('cells', filter({less}, x -> x.n != 0 or x.k != 0), 'found', concat(s.found, transform(pure, p -> named_struct('side', p.n, 'digest', p.k))))"
    step = f"element_at(transform(array({pure}), pure -> if(size(pure) = 0, s, {more})), 1)"
    return F.expr(f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', cells, 'found', cast(array() as array<struct<side: bigint, digest: bigint>>)), (s, r) -> {step})")


def sketches(rows: DataFrame, *key: str) -> DataFrame:
    """The fingerprint of each array ``parts`` of digests, as cells of its ``block`` tables.

    It depends on the digests alone, and those of long texts have more tables.  The
    low bits of a digest's hash choose its table, so that a fingerprint can be folded to fewer.
    """
    found = rows.select(*key, (tables_for(F.size("parts")) - 1).alias("last"), F.explode("parts").alias("h"), F.lit(1).alias("sign"))
    found = found.withColumn("m", F.xxhash64("h", F.lit(1)))
    return fill_cells(found.withColumn("block", F.expr("shiftrightunsigned(m, 16) & last")), *key, "block")


def differences(cells: DataFrame, pairs: DataFrame, *key: str) -> DataFrame:
    """``key``, and the digests that only one of two texts has, ``only_left`` and ``only_right``.

    ``cells`` are the fingerprints of both, those of the right one with the signs
    turned, and ``folded`` is one less than the number of tables both are folded to.  Tables that
    cannot be resolved are filled again, larger, from the arrays ``left`` and ``right``
    of ``pairs``.  The key must be unique.  A pair has a row for each table with a
    difference, and none if nothing differs.
    """
    of_side = lambda s, name: F.expr(f"transform(filter(s.found, x -> x.side {s} 0), x -> x.digest)").alias(name)
    signed = lambda c, s: F.transform(c, lambda x: F.struct(x.alias("h"), F.lit(s).alias("sign")))
    known, salt, block = None, 1, "(shiftrightunsigned(xxhash64(h, 1), 16) & folded)"
    cells = add_cells(cells.withColumn("block", F.expr("block & folded")), *key, "folded", "block")
    while True:
        done = whole_tables(cells, *key, "folded", "block").withColumn("s", peeled(salt))
        done = cut(done.select(*key, "folded", "block", of_side(">", "only_left"), of_side("<", "only_right"), F.expr("exists(s.cells, x -> x.n != 0 or x.k != 0)").alias("stuck")))
        found = done.where("not stuck").select(*key, "only_left", "only_right")
        known = found if known is None else known.union(found)
        stuck = done.where("stuck")
        if stuck.isEmpty():
            return known
        # The first key alone joins, so that pairs partitioned by it stay where they are.
        again = stuck.groupBy(*key, "folded").agg(F.collect_set("block").alias("blocks"))
        again = again.groupBy(key[0]).agg(F.collect_list(F.struct(*key[1:], "folded", "blocks")).alias("again"))
        same = " and ".join([f"a.{k} = {k}" for k in key[1:]] or ["true"])
        rows = pairs.join(again, key[0]).withColumn("a", F.explode(F.expr(f"filter(again, a -> {same})")))
        rows = rows.select(*key, "a.folded", "a.blocks", F.explode(F.concat(signed("left", 1), signed("right", -1))).alias("x"))
        rows = rows.select(*key, "folded", "blocks", "x.*").where(f"array_contains(blocks, {block})")
        salt += 1
        block = f"({block} * {LARGER} + (shiftrightunsigned(xxhash64(h, {salt}), 40) & {LARGER - 1}))"
        cells = fill_cells(rows.select(*key, "folded", "h", "sign", F.xxhash64("h", F.lit(salt)).alias("m"), F.expr(block).alias("block")), *key, "folded", "block")


def likeness(digests: Column, differing: Column) -> Column:
    """Shared digests as a part of all, from the number in both texts together; two texts without parts are alike."""
    return F.when(digests == 0, F.lit(1.0)).otherwise((digests - differing) / (digests + differing))


def fold_to(left: str, right: str) -> Column:
    """One less than the number of tables that the fingerprints of both digest arrays can be folded to."""
    return F.least(tables_for(F.size(left)), tables_for(F.size(right))) - 1


def compare_versions(pairs: DataFrame, *key: str) -> DataFrame:
    """``pairs`` with the digests that only one of the arrays ``left`` and ``right`` has, and their ``likeness`` between 0 and 1."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(c).alias("parts")) for s, c in ((1, "left"), (-1, "right"))])
    cells = sketches(pairs.select(*key, fold_to("left", "right").alias("folded"), F.explode(sides).alias("x")).select(*key, "folded", "x.*"), *key, "folded", "side")
    only = ["only_left", "only_right"]
    found = differences(cells.withColumn("n", F.col("n") * F.col("side")), pairs, *key).groupBy(*key).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in only])
    rows = pairs.join(found, list(key), "left").withColumns({c: F.coalesce(c, F.array().cast("array<bigint>")) for c in only})
    return rows.withColumn("likeness", likeness(F.size("left") + F.size("right"), F.size(only[0]) + F.size(only[1])))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows_each: int = 2000, most: int = 10_000) -> DataFrame:
    """``bucket``, ``doc_id``, ``text``, and text and digests of the document with the next id.

    The last document is followed by the first; rows with equal ids follow in order of
    text, and a null id comes before all others.  Documents are dealt to at most
    ``most`` ranges of ids with about as many rows in each, and each range also gets the first
    document of the next one, so texts move once and no range waits for another.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = max(1, min(most, rows.count() // rows_each))
    limits = sorted(set(rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ends = [float("-inf"), *(limits or [0.0]), float("inf")]
    rows = Bucketizer(splits=ends, inputCol="place", outputCol="bucket").transform(rows.withColumn("place", place)).drop("place")
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).alias("id"))
    first = rows.groupBy("bucket").agg(F.min(order).alias("first"))
    every = Window.orderBy("bucket")
    last = first.agg(F.max("bucket").alias("last"))
    guests = first.withColumn("before", F.lag("bucket").over(every)).crossJoin(last)
    guests = guests.select(F.col("first").alias("at"), F.coalesce("before", "last").alias("before"), F.col("before").isNull().alias("wraps"))
    joined = rows.withColumn("at", order).join(F.broadcast(guests), "at", "left")
    home = F.struct("bucket", F.lit(0).alias("guest"))
    places = F.when(F.col("before").isNull(), F.array(home)).otherwise(F.array(home, F.struct(F.col("before").alias("bucket"), F.lit(1).alias("guest"))))
    dealt = joined.select("doc_id", "text", parts(F.col("text")).alias("parts"), F.explode(places).alias("p")).select("p.*", "doc_id", "text", "parts")
    follow = Window.partitionBy("bucket").orderBy("guest", F.col("doc_id").asc_nulls_first(), "text")
    return dealt.withColumn("next_text", F.lead("text").over(follow)).withColumn("next_parts", F.lead("parts").over(follow)).where("guest = 0").drop("guest")


def fingerprint_texts(cells: DataFrame, *key: str) -> DataFrame:
    """Fingerprints as text ``print``: place, count, and xor of digests and of checks of each cell in order."""
    whole = cells.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct((F.col("block") * 3 * SIDE + F.col("i")).alias("i"), "n", "k", "c"))).alias("cells"))
    return whole.select(*key, F.expr("array_join(transform(cells, x -> concat(x.i, ':', x.n, ':', hex(x.k), ':', hex(x.c))), ',')").alias("print"))


def edited_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited version, and how alike they are.

    The edited text has its last quarter replaced by as many characters from the start
    of the next document.  ``near_edited`` and ``near_next`` compare the text with
    its edited version and with the next document.  Null texts count as empty.
    """
    rows = with_next(docs, id_col, text_col)
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"), F.expr("left(next_text, cast(floor(length(text) / 4) as int))"))
    rows = rows.withColumn("edited", edited)
    rows = cut(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "parts", parts(F.col("edited")).alias("edited_parts"), "next_parts").withColumns({f"digests{k}": F.size("parts") + F.size(c) for k, c in enumerate(("edited_parts", "next_parts"))}))
    # The short arrays move here, so that the many cells made of them need not.
    facts, rows = rows.drop("parts", "edited_parts", "next_parts"), rows.repartition("row")
    texts = ("parts", "edited_parts", "next_parts")
    folds = [fold_to("parts", c).alias(f"fold{k}") for k, c in enumerate(texts[1:])]
    each = lambda of: F.explode(F.array(*[F.struct(F.lit(k).alias("text"), F.col(c).alias("parts")) for k, c in enumerate(of)])).alias("x")
    cells = sketches(rows.select("row", *folds, each(texts)).select("row", "fold0", "fold1", "x.*"), "row", "fold0", "fold1", "text")
    # The text's own fingerprint meets both others; theirs are taken away from it.
    meets = F.expr("filter(array(named_struct('kind', 0, 'folded', fold0), named_struct('kind', 1, 'folded', fold1)), x -> text in (0, x.kind + 1))")
    cells = cells.withColumn("n", F.expr("if(text = 0, n, -n)")).select("row", F.explode(meets).alias("p"), "block", "i", "n", "k", "c").select("row", "p.*", "block", "i", "n", "k", "c")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("right")) for k, c in enumerate(texts[1:])])
    pairs = rows.select("row", F.col("parts").alias("left"), F.explode(kinds).alias("k")).select("row", "left", "k.*")
    counts = differences(cells, pairs, "row", "kind").groupBy("row").agg(*[F.sum(F.when(F.col("kind") == k, F.size("only_left") + F.size("only_right"))).alias(f"d{k}") for k in (0, 1)])
    own = fingerprint_texts(sketches(rows.select("row", each(texts[:2])).select("row", "x.*"), "row", "text"), "row", "text")
    own = own.groupBy("row").agg(*[F.max(F.when(F.col("text") == k, F.col("print"))).alias(name) for k, name in ((0, "fingerprint"), (1, "edited_fingerprint"))])
    near = lambda k: likeness(F.col(f"digests{k}"), F.coalesce(f"d{k}", F.lit(0)))
    joined = facts.join(counts, "row", "left").join(own, "row", "left")
    prints = [F.coalesce(c, F.lit("")).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return joined.select("doc_id", "n_chars", "edited_sha256", *prints, near(0).alias("near_edited"), near(1).alias("near_next"))
