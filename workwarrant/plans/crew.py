"""Crew plan for forward days: seats, qualified pool, conflict-free assignment.

Seats are the regulated (day, work center, scheduled person) slots of shift
clearance.  Eligibility is relational division ("holds every needed
credential"), computed once per plant and required set.  Pairs of seats and
workers grow with the square of a plant, so they are made only where they are
the result, from lists of seats and lists of workers, and are not shuffled.
The plan needs none: ``teams`` decides how many workers of each group fill how
many seats of each required set.  Where pairs are given, ``assign`` plans by
them in propose/accept rounds.  Either plan is maximal: no open seat keeps a
free eligible worker with a free supervisor where one is needed.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, HELD_STATES, as_date, verdict_of_rank, verdict_rank
from workwarrant.operators.sizing import broadcast_if_small
from workwarrant.plans.clearance import _first_exercised, clearance_wide, reason_column, states_wide
from workwarrant.plans.lapse_jobs import risk_on
from workwarrant.plans.teams import filled_seats, outlook_and_roles
from workwarrant.session import saved, work_dir
from workwarrant.sources.extracts import Extracts

UNSCORED_RISK = 0.5
KIND = ["plant", "required"]
LIST = 1000  # seats or workers in one list of those that are paired
EXPOSED = ["NOT_CLEARED", "SUPERVISION_REQUIRED"]


def supervisory(level: Column) -> Column:
    text = F.lower(level)
    return F.coalesce(text.contains("supervisor") | text.contains("manager"), F.lit(False))


def crew_seats(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = clearance_wide(x, as_of).filter(
        (F.col("work_date") > as_date(as_of)) & F.coalesce(F.col("is_regulated"), F.lit(False))
    )
    rows = rows.withColumn("reason", reason_column(as_of)).withColumn("_rank", verdict_rank(F.col("clearance")))
    seats = rows.groupBy("work_date", "work_center_id", "employee_id").agg(
        F.max("location").alias("plant"),
        F.array_sort(F.collect_set("qualification_id")).alias("required"),
        F.min(F.struct("_rank", "qualification_id", "reason")).alias("_worst"),
        F.max(F.col("clearance") == "SUPERVISION_REQUIRED").alias("first_time_regulated"),
    )
    current = verdict_of_rank(F.col("_worst._rank"))
    return seats.select(
        "work_date",
        F.concat_ws("|", "work_center_id", "employee_id").alias("seat_id"),
        "plant",
        "work_center_id",
        F.col("employee_id").alias("scheduled_id"),
        "required",
        current.alias("current_clearance"),
        F.col("_worst.reason").alias("current_reason"),
        "first_time_regulated",
        current.isin(*EXPOSED).alias("exposed"),
    )


def qualified_workers(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active people who hold any regulated credential, with their plant and sorted credentials."""
    held = (
        states_wide(x, as_of)
        .filter(F.col("is_regulated") & F.col("state").isin(*HELD_STATES))
        .groupBy("employee_id")
        .agg(F.array_sort(F.collect_set("qualification_id")).alias("held"))
    )
    return x.active_people.select(
        F.col("id").alias("employee_id"),
        F.col("locationname").alias("plant"),
        supervisory(F.col("careerleveldescription")).alias("supervisory"),
    ).join(held, "employee_id")


def crew_pool(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seats: DataFrame | None = None,
              risk: DataFrame | None = None) -> DataFrame:
    seats = crew_seats(x, as_of) if seats is None else seats
    risk = risk_on(x, as_of) if risk is None else risk
    risks = risk.groupBy("employee_id").agg(F.collect_list(F.struct("qualification_id", "lapse_risk")).alias("risks"))
    workers = qualified_workers(x, as_of).join(risks, "employee_id", "left")
    demanded = F.array_distinct(F.flatten(F.collect_set("required"))).alias("demanded")
    days = broadcast_if_small(saved(seats.groupBy("work_date", "plant").agg(demanded)))
    relevant = F.array_intersect("held", "demanded")
    scored = F.filter("risks", lambda r: F.array_contains(relevant, r["qualification_id"]) & r["lapse_risk"].isNotNull())
    unscored = F.when(F.coalesce(F.size(scored), F.lit(0)) < F.size(relevant), F.lit(UNSCORED_RISK))
    highest = F.coalesce(F.greatest(F.array_max(scored["lapse_risk"]), unscored), F.lit(UNSCORED_RISK))
    return workers.join(days, "plant").withColumn("risk", highest).select(
        "work_date",
        "employee_id",
        "plant",
        "held",
        "supervisory",
        F.when(F.col("supervisory"), F.col("held")).otherwise(F.array().cast("array<string>")).alias(
            "can_supervise"
        ),
        F.coalesce("risk", F.lit(UNSCORED_RISK)).alias("risk"),
    )


def seat_kinds(x: Extracts, seats: DataFrame) -> DataFrame:
    """Required sets of each plant, with those credentials (``guarded``) whose first performance needs a supervisor."""
    guarded = x.qualification.filter("requires_supervised_first_performance").select("qualification_id", F.col("qualification_id").alias("_guarded"))
    needs = seats.select(*KIND).distinct().select(*KIND, F.explode("required").alias("qualification_id"))
    return saved(needs.join(guarded, "qualification_id", "left").groupBy(*KIND).agg(F.array_sort(F.collect_set("_guarded")).alias("guarded")))


def practice(x: Extracts) -> DataFrame:
    """Per person the credentials that need a supervised first performance, each with the day of the first one."""
    guarded = x.qualification.filter("requires_supervised_first_performance").select("qualification_id")
    firsts = _first_exercised(x).join(guarded, "qualification_id", "left_semi")
    return firsts.groupBy("employee_id").agg(F.array_sort(F.collect_list(F.struct("qualification_id", "first_exercised_on"))).alias("practised"))


def _in_lists(rows: DataFrame, name: str, item: Column) -> DataFrame:
    """``item`` of the rows of each plant and required set, in lists of about ``LIST``."""
    sizes = rows.groupBy(*KIND).agg(F.count("*").alias("_n"))
    part = F.pmod(F.xxhash64(item), F.ceil(F.col("_n") / LIST)).alias(f"{name}_part")
    return rows.join(sizes, KIND).groupBy(*KIND, part).agg(F.collect_list(item).alias(name))


def _pairs(seats: DataFrame, workers: DataFrame, item: Column) -> DataFrame:
    """Each seat (``s``) with each of the ``workers`` (``w``, made by ``item``) of its plant and required set."""
    lists = _in_lists(seats, "seats", F.struct("work_date", "seat_id")).join(_in_lists(workers, "workers", item), KIND)
    dealt = lists.repartition(*KIND, "seats_part", "workers_part")
    return dealt.select("workers", F.explode("seats").alias("s")).select("s", F.explode("workers").alias("w"))


def crew_eligible(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seats: DataFrame | None = None,
                  pool: DataFrame | None = None) -> DataFrame:
    """Each seat with every worker of its plant who holds all it needs.

    Without a ``pool``, all qualified workers take part; in a ``pool``, a worker has a row for each day with seats at the plant.
    """
    seats = saved(crew_seats(x, as_of)) if seats is None else seats
    workers = qualified_workers(x, as_of) if pool is None else pool.select("plant", "employee_id", "held").distinct()
    able = workers.join(broadcast_if_small(seat_kinds(x, seats)), "plant").filter(F.size(F.array_except("required", "held")) == 0)
    done = F.filter("practised", lambda p: F.array_contains("guarded", p["qualification_id"]))["first_exercised_on"]
    ready = F.when(F.size("guarded") == 0, F.lit("0001-01-01").cast("date")).when(F.size(done) == F.size("guarded"), F.array_max(done))
    able = saved(able.join(practice(x), "employee_id", "left").select(*KIND, "employee_id", ready.alias("practised_on")))
    pairs = _pairs(seats, able, F.struct("employee_id", "practised_on"))
    first_time = F.coalesce(F.col("w.practised_on") >= F.col("s.work_date"), F.lit(True))
    return pairs.select("s.work_date", "s.seat_id", "w.employee_id", first_time.alias("first_time"))


def crew_supervisors(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seats: DataFrame | None = None,
                     pool: DataFrame | None = None) -> DataFrame:
    """Each seat with every supervisory worker of its plant who holds some of what it needs."""
    seats = saved(crew_seats(x, as_of)) if seats is None else seats
    workers = qualified_workers(x, as_of) if pool is None else pool
    workers = workers.filter("supervisory").select("plant", "employee_id", "held").distinct()
    kinds = broadcast_if_small(saved(seats.select(*KIND).distinct()))
    able = saved(workers.join(kinds, "plant").filter(F.arrays_overlap("required", "held")).select(*KIND, "employee_id"))
    return _pairs(seats, able, F.struct("employee_id")).select("s.work_date", "s.seat_id", "w.employee_id")


def assign(
    eligible: DataFrame,
    supervisors: DataFrame,
    pool: DataFrame,
) -> DataFrame:
    """Propose/accept rounds until no open seat has a feasible candidate.

    Returns (work_date, seat_id, performer, supervisor, performer_risk).  Each
    round: every open seat proposes to one free candidate, preferring pairs
    that need no supervisor, then lower risk (in 0.05 bands), then the
    scheduled person, then a per-round hash that spreads seats with identical
    candidate lists over different workers; every worker accepts the scarcest
    seat proposing to it; accepted first-time pairs claim a free supervisor
    the same way.  When a round fills no seat, because performers wait for each
    other as supervisors, the next admits one seat a day, which can always be
    filled.  Choices are grouped ``min(struct)`` aggregates per seat or
    per worker, never a window over a plant.
    """
    spark = eligible.sparkSession
    work_dir(spark, "checkpoints")
    risk = pool.select("work_date", "employee_id", "risk")
    scarcity = eligible.groupBy("work_date", "seat_id").agg(F.count("*").alias("_candidates"))
    cand_all = (
        eligible.join(risk, ["work_date", "employee_id"], "left")
        .join(scarcity, ["work_date", "seat_id"])
        .withColumn("_band", F.floor(F.coalesce("risk", F.lit(UNSCORED_RISK)) / 0.05).cast("int"))
        .withColumn("_other", ~F.col("seat_id").endswith(F.concat(F.lit("|"), F.col("employee_id"))))
        .checkpoint()
    )
    sups_all = supervisors.checkpoint()
    plan = spark.createDataFrame(
        [], "work_date date, seat_id string, performer string, supervisor string, performer_risk double"
    )
    new = plan
    barren = False
    for round_no in count():
        # seats only get taken and workers only get busy, so pairs dropped here
        # never return: each round works on the shrinking remainder
        busy = new.select("work_date", F.col("performer").alias("employee_id")).unionByName(
            new.filter(F.col("supervisor").isNotNull()).select("work_date", F.col("supervisor").alias("employee_id"))
        )
        taken = new.select("work_date", "seat_id")
        cand = cand_all = (
            cand_all.join(taken, ["work_date", "seat_id"], "left_anti")
            .join(busy, ["work_date", "employee_id"], "left_anti")
            .checkpoint()
        )
        sups = sups_all = (
            sups_all.join(taken, ["work_date", "seat_id"], "left_anti")
            .join(busy, ["work_date", "employee_id"], "left_anti")
            .checkpoint()
        )
        sup_count = sups.groupBy("work_date", "seat_id").agg(
            F.count("*").alias("_n_sup"), F.min("employee_id").alias("_only_sup")
        )
        feasible = cand.join(sup_count, ["work_date", "seat_id"], "left").filter(
            ~F.col("first_time")
            | ((F.col("_n_sup") > 1) | ((F.col("_n_sup") == 1) & (F.col("_only_sup") != F.col("employee_id"))))
        ).checkpoint()
        if feasible.isEmpty():
            break
        spread = F.xxhash64(F.lit(round_no), "seat_id", "employee_id")
        proposal = feasible.groupBy("work_date", "seat_id").agg(
            F.min(
                F.struct(
                    F.col("first_time").alias("f"),
                    F.col("_band").alias("b"),
                    F.col("_other").alias("o"),
                    spread.alias("h"),
                    F.col("employee_id").alias("e"),
                    F.col("risk").alias("r"),
                    F.col("_candidates").alias("c"),
                )
            ).alias("p")
        )
        accepted = (
            proposal.groupBy("work_date", F.col("p.e").alias("employee_id"))
            .agg(F.min(F.struct(F.col("p.c").alias("c"), "seat_id", F.col("p.f").alias("f"),
                                F.col("p.r").alias("r"))).alias("a"))
            .select(
                "work_date",
                F.col("a.seat_id").alias("seat_id"),
                "employee_id",
                F.col("a.f").alias("first_time"),
                F.col("a.r").alias("risk"),
            )
            .checkpoint()
        )
        if barren:
            alone = accepted.groupBy("work_date").agg(F.min("seat_id").alias("seat_id"))
            accepted = accepted.join(alone, ["work_date", "seat_id"], "left_semi").checkpoint()
        needing = accepted.filter("first_time").select("work_date", "seat_id", F.col("employee_id").alias("_perf"))
        sup_cand = (
            sups.join(needing, ["work_date", "seat_id"])
            .filter(F.col("employee_id") != F.col("_perf"))
            .join(accepted.select("work_date", "employee_id"), ["work_date", "employee_id"], "left_anti")
        )
        sup_pick = (
            sup_cand.groupBy("work_date", "seat_id")
            .agg(F.min(F.struct(F.xxhash64(F.lit(round_no), "seat_id", "employee_id").alias("h"),
                                "employee_id")).alias("s"))
            .groupBy("work_date", F.col("s.employee_id").alias("supervisor"))
            .agg(F.min("seat_id").alias("seat_id"))
        )
        new = (
            accepted.join(sup_pick, ["work_date", "seat_id"], "left")
            .filter(~F.col("first_time") | F.col("supervisor").isNotNull())
            .select(
                "work_date",
                "seat_id",
                F.col("employee_id").alias("performer"),
                F.when(F.col("first_time"), F.col("supervisor")).alias("supervisor"),
                F.col("risk").alias("performer_risk"),
            )
            .checkpoint()
        )
        barren = new.isEmpty()
        plan = plan.unionByName(new).checkpoint()
    return plan


def _inputs(x: Extracts, as_of: dt.date):
    """Seats, pool, eligible pairs and supervisor pairs; seats and pool checkpointed once."""
    seats, pool = _seats_and_pool(x, as_of)
    return seats, pool, crew_eligible(x, as_of, seats, pool), crew_supervisors(x, as_of, seats, pool)


def _seats_and_pool(x: Extracts, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    seats = saved(crew_seats(x, as_of))
    return seats, saved(crew_pool(x, as_of, seats))


def staff(x: Extracts, seats: DataFrame, pool: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan for ``seats`` from the workers in ``pool``, and what each seat could hope for.

    The plan has the columns of ``assign``.  The second table has ``work_date``, ``seat_id``, ``candidates``
    (how many workers hold all it needs), ``practised`` (some of them need no supervisor) and ``led`` (a
    supervisor knows the work).
    """
    outlook, roles, workers = outlook_and_roles(seats, pool, seat_kinds(x, seats), saved(practice(x)))
    hopes = seats.select("work_date", "seat_id", *KIND).join(outlook, ["work_date", *KIND], "left")
    hopes = hopes.select("work_date", "seat_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), "practised", "led")
    return saved(filled_seats(seats, workers, roles)), hopes


def crew_assign(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return staff(x, *_seats_and_pool(x, as_of))[0]


def open_seat_reasons(plan: DataFrame, hopes: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("candidates") == 0, F.lit("NO_QUALIFIED_WORKER"))
        .when(~F.col("practised") & ~F.col("led"), F.lit("NO_SUPERVISOR"))
        .otherwise(F.lit("CAPACITY_COMMITTED"))
    )
    return hopes.join(plan, ["work_date", "seat_id"], "left_anti").select("work_date", "seat_id", reason.alias("reason"))


def crew_uncovered_reason(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return open_seat_reasons(*staff(x, *_seats_and_pool(x, as_of)))


def nearest_substitute(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For seats without any eligible worker, who holds most of what is needed; found once per plant and required set."""
    seats = saved(crew_seats(x, as_of))
    alike = qualified_workers(x, as_of).groupBy("plant", "held").agg(F.min("employee_id").alias("employee_id"))
    overlap = F.size(F.array_intersect("required", "held"))
    kinds = broadcast_if_small(saved(seats.select(*KIND).distinct()))
    near = alike.join(kinds, "plant").withColumn("overlap", overlap).filter("overlap > 0")
    best = near.groupBy(*KIND).agg(F.min(F.struct((-F.col("overlap")).alias("o"), "employee_id", "held")).alias("b"))
    best = best.filter(-F.col("b.o") < F.size("required"))
    return seats.join(best, KIND).select(
        "work_date",
        "seat_id",
        F.col("b.employee_id").alias("employee_id"),
        (-F.col("b.o")).cast("int").alias("overlap"),
        F.array_sort(F.array_except("required", "b.held")).alias("missing"),
    )


def summary_of(seats: DataFrame, plan: DataFrame, eligible: DataFrame) -> DataFrame:
    coverable = eligible.select("work_date", "seat_id").distinct().withColumn("_c", F.lit(True))
    rows = (
        seats.join(plan, ["work_date", "seat_id"], "left")
        .join(coverable, ["work_date", "seat_id"], "left")
    )
    covered = F.col("performer").isNotNull()
    out = rows.groupBy("work_date").agg(
        F.count("*").alias("seats"),
        F.count_if(covered).alias("covered"),
        F.count_if(F.col("_c").isNotNull()).alias("coverable"),
        F.count_if(covered & F.col("exposed")).alias("exposure_cleared"),
        F.count_if(covered & (F.col("performer") != F.col("scheduled_id"))).alias("reassigned"),
        F.round(F.coalesce(F.sum("performer_risk"), F.lit(0.0)), 2).alias("total_risk"),
    )
    return out.select(
        "work_date",
        "seats",
        "covered",
        (F.col("seats") - F.col("covered")).alias("uncovered"),
        "coverable",
        "exposure_cleared",
        "reassigned",
        "total_risk",
    )


def crew_summary(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    seats, pool = _seats_and_pool(x, as_of)
    plan, hopes = staff(x, seats, pool)
    return summary_of(seats, plan, hopes.filter("candidates > 0"))


def default_excluded(x: Extracts, as_of: dt.date, seats: DataFrame, n: int = 3) -> DataFrame:
    """The n supervisory workers with the smallest ids at the plant with most seats tomorrow."""
    tomorrow = seats.filter(F.col("work_date") == F.date_add(as_date(as_of), 1))
    top_plant = (
        tomorrow.filter(F.col("plant").isNotNull())
        .groupBy("plant")
        .agg(F.count("*").alias("_n"))
        .orderBy(F.col("_n").desc(), "plant")
        .limit(1)
    )
    people = x.active_people.filter(supervisory(F.col("careerleveldescription"))).select(
        F.col("id").alias("employee_id"), F.col("locationname").alias("plant")
    )
    return people.join(top_plant, "plant", "left_semi").orderBy("employee_id").limit(n).select("employee_id")


def crew_exclude(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, excluded: list[str] | None = None) -> DataFrame:
    seats = saved(crew_seats(x, as_of))
    if excluded is None:
        ex = default_excluded(x, as_of, seats)
    else:
        ex = x.spark.createDataFrame([(e,) for e in excluded], "employee_id string")
    pool = saved(crew_pool(x, as_of, seats).join(ex, "employee_id", "left_anti"))
    return staff(x, seats, pool)[0].select("work_date", "seat_id", "performer", "supervisor")


def crew_plan_run(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Nightly plan: seats, pool, plan, open-seat reasons and summary written under ``root``; returns the summary."""
    root = root or work_dir(x.spark, f"tables/crew_plan/as_of={as_of.isoformat()}")
    seats, pool = _seats_and_pool(x, as_of)
    plan, hopes = staff(x, seats, pool)
    reasons = open_seat_reasons(plan, hopes)
    summary = summary_of(seats, plan, hopes.filter("candidates > 0"))
    for name, df in [("seats", seats), ("plan", plan), ("open_seats", reasons), ("summary", summary)]:
        df.repartition("work_date").write.mode("overwrite").partitionBy("work_date").parquet(f"{root}/{name}")
    return x.spark.read.parquet(f"{root}/summary")
