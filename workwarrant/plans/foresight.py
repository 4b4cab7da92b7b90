"""What will go wrong if nobody acts: credentials that run out before a shift, and cover that runs out at a site.

Both look at each person's holdings of a credential as islands of cover, so that a
renewal on record closes the gap it was meant to close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date, days_between, in_force
from workwarrant.operators.intervals import islands
from workwarrant.plans.clearance import out_of_scope, requirements_wide
from workwarrant.plans.network import coverage_depth
from workwarrant.sources.extracts import Extracts

PAIR = ["employee_id", "qualification_id"]


def cover_islands(holdings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Days on which each person holds each credential: from issue until expiry or revocation, renewals joined."""
    return islands(holdings, keys or PAIR, F.col("issued_on"), F.least("expires_on", "revoked_on"))


def lapse_before_shift(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Credentials held today that are not held on a day with a shift that needs them."""
    today = as_date(as_of)
    people = x.active_people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"), F.col("supvid").alias("supervisor_id"))
    needs = requirements_wide(x, x.schedule.filter(F.col("work_date") > today)).select(*PAIR, "work_date", "work_center_id")
    cover = cover_islands(x.holdings)
    ending = cover.filter(in_force(F.col("held_from"), F.col("held_until"), today)).select(*PAIR, F.col("held_until").alias("ends_on"))
    late = needs.join(ending, PAIR).filter(F.col("work_date") >= F.col("ends_on")).alias("n")
    again = cover.filter(F.col("held_from") > today).alias("c")
    renewed = (
        (F.col("n.employee_id") == F.col("c.employee_id"))
        & (F.col("n.qualification_id") == F.col("c.qualification_id"))
        & in_force(F.col("c.held_from"), F.col("c.held_until"), F.col("n.work_date"))
    )
    gaps = late.join(again, renewed, "left_anti").groupBy(*PAIR).agg(F.min("work_date").alias("first_gap_on"), F.count("*").alias("shifts_at_risk"))
    return gaps.join(people, "employee_id").select(
        *PAIR, "location", "supervisor_id", "first_gap_on", days_between(F.col("first_gap_on"), today).alias("days_left"), "shifts_at_risk"
    )


def cover_runout(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per site and regulated credential: when one holder is left, and when none, if nobody renews.

    Holders come and go only on some days; sums over those days tell how many there are after each.
    """
    today, pair = as_date(as_of), ["location", "qualification_id"]
    wanted = coverage_depth(x, as_of).filter("is_regulated").select(*pair)
    people = x.active_people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    scope = x.qualification.select("qualification_id", "scope")
    held = x.holdings.join(people, "employee_id").join(scope, "qualification_id").join(wanted, pair, "left_semi")
    held = held.filter(~F.coalesce(out_of_scope(F.col("scope"), F.col("scoped_to"), F.col("location")), F.lit(False)))
    cover = cover_islands(held, [*pair, "employee_id"]).filter(F.col("held_until").isNull() | (F.col("held_until") > today))
    changes = cover.select(*pair, F.explode(F.array(
        F.struct(F.greatest("held_from", today).alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("held_until").alias("day"), F.lit(-1).alias("change")),
    )).alias("e")).select(*pair, "e.*").filter("day is not null")
    changes = changes.unionByName(wanted.select(*pair, today.alias("day"), F.lit(0).alias("change")))
    days = changes.groupBy(*pair, "day").agg(F.sum("change").alias("change"))
    holders = F.sum("change").over(Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    runout = days.withColumn("holders", holders).groupBy(*pair).agg(
        F.max(F.when(F.col("day") == today, F.col("holders"))).alias("holders_now"),
        F.min(F.when(F.col("holders") <= 1, F.col("day"))).alias("single_on"),
        F.min(F.when(F.col("holders") == 0, F.col("day"))).alias("none_on"),
    )
    last = cover.groupBy(*pair, F.col("held_until").alias("none_on")).agg(F.min("employee_id").alias("last_holder"))
    return runout.join(last, [*pair, "none_on"], "left").select(*pair, "holders_now", "single_on", "none_on", "last_holder")
