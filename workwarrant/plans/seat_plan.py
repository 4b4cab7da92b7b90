"""Free places in coming training sessions, given to those who need the credential most.

Everybody wants the earliest session they can attend.  People take turns in order of
need, one credential at a time; those whom no place can reach are left out before.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date
from workwarrant.plans.clearance import states_wide
from workwarrant.plans.roster import requirement_as_of_now
from workwarrant.session import saved
from workwarrant.sources.extracts import Extracts

PAIR = ["employee_id", "qualification_id"]


def in_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each person the earliest place left to them.

    Rows are sorted by credential, its sessions before its people, and these by need.  Only the sessions of
    one credential are kept.
    """
    credential, offers = None, {}
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("qualification_id", "location", "offer")]
        people, given = [], []
        for row, (qualification, location, offer) in enumerate(zip(*columns)):
            if qualification != credential:
                credential, offers = qualification, {}
            if offer:
                heapq.heappush(offers.setdefault(location, []), [offer["starts_on"], offer["session_id"], offer["free"]])
                continue
            open_ = [offers[place] for place in {location, None} if offers.get(place)]
            best = min(open_, key=lambda sessions: sessions[0][:2], default=None)
            people.append(row)
            given.append(best[0][:2] if best else [None, None])
            if best and best[0][2] is not None:
                best[0][2] -= 1
                if not best[0][2]:
                    heapq.heappop(best)
        rest = batch.drop_columns(["offer"]).take(pa.array(people, pa.int64()))
        places = [pa.array([g[1] for g in given], pa.int64()), pa.array([g[0] for g in given], pa.date32())]
        yield pa.RecordBatch.from_arrays([*rest.columns, *places], [*rest.schema.names, "session_id", "starts_on"])


def give_places(needs: DataFrame, sessions: DataFrame) -> DataFrame:
    """``needs`` with ``session_id`` and ``starts_on`` of the place each one gets, null if none is left.

    ``needs`` has ``qualification_id``, ``location`` and ``need``, a value that is smaller the greater the
    need, without ties for one credential.  ``sessions`` has ``session_id``, ``qualification_id``, ``location`` (null for
    anywhere), ``starts_on`` and ``free`` places (null for no limit).  Only as many people of a location as
    there are places within their reach can get one of these, so only they take turns.
    """
    offers = saved(sessions.filter("free is null or free > 0").withColumn("session_id", F.col("session_id").cast("long")))
    open_ended = F.min(F.when(F.col("free").isNull(), F.struct("starts_on", "session_id")))
    count = lambda rows, by, name: rows.groupBy(*by).agg(F.coalesce(F.sum("free"), F.lit(0)).alias(name), open_ended.alias(f"{name}_open"))
    near = count(offers.filter("location is not null"), ["qualification_id", "location"], "near")
    anywhere = count(offers.filter("location is null"), ["qualification_id"], "anywhere")
    turn = F.row_number().over(Window.partitionBy("qualification_id", "location").orderBy("need"))
    ranked = needs.withColumn("turn", turn).join(near, ["qualification_id", "location"], "left").join(anywhere, "qualification_id", "left")
    ranked = saved(ranked.withColumn("first", F.col("turn") <= F.coalesce("near", F.lit(0)) + F.coalesce("anywhere", F.lit(0))))
    left = F.array_min(F.array("near_open", "anywhere_open"))
    late = ranked.filter("not first").select(*needs.columns, left["session_id"].alias("session_id"), left["starts_on"].alias("starts_on"))
    offer = F.struct("starts_on", "session_id", "free").alias("offer")
    asking = ranked.filter("first").select(*needs.columns)
    rows = asking.unionByName(offers.select("qualification_id", "location", offer), allowMissingColumns=True)
    rows = rows.repartition("qualification_id").sortWithinPartitions("qualification_id", F.col("offer").isNull(), "need")
    return rows.mapInArrow(in_turn, late.schema).unionByName(late)


def training_seat_plan(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A place, or none, for everyone who lacks a required regulated credential or is about to."""
    today = as_date(as_of)
    site = x.site.select("site_id", F.col("locationname").alias("location"))
    coming = x.sessions.filter(F.col("starts_on") > today).filter("qualification_id is not null")
    enrolled = x.enrolment.filter("status = 'ENROLLED'").select("session_id", "employee_id").distinct()
    taken = enrolled.groupBy("session_id").agg(F.count("*").alias("taken"))
    sessions = coming.join(taken, "session_id", "left").join(site, "site_id", "left").filter("site_id is null or location is not null")
    free = F.when(F.col("seats").isNotNull(), F.greatest(F.col("seats") - F.coalesce("taken", F.lit(0)), F.lit(0)))
    going = enrolled.join(coming, "session_id").select(*PAIR).distinct()
    regulated = x.qualification.filter("is_regulated").select("qualification_id")
    ends = F.max(F.when(F.col("state") == "EXPIRING", F.col("expires_on"))).alias("ends_on")
    states = states_wide(x, as_of).groupBy(*PAIR).agg(F.max(F.col("state") == "CURRENT").alias("current"), ends)
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    needs = requirement_as_of_now(x, as_of).join(regulated, "qualification_id").join(states, PAIR, "left").filter("not coalesce(current, false)")
    needs = needs.join(going, PAIR, "left_anti").join(people, "employee_id").withColumn("blocked", F.col("ends_on").isNull())
    needs = saved(needs.select(*PAIR, "location", "blocked", F.struct(~F.col("blocked"), "ends_on", "employee_id").alias("need")))
    plan = give_places(needs, sessions.select("session_id", "qualification_id", "location", "starts_on", free.alias("free")))
    return plan.select(*PAIR, "blocked", "session_id", "starts_on")
