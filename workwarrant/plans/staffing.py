"""The best staffing a plant's day allows, counted over groups of like seats and like workers.

Seats that need the same credentials are alike, and so are workers who hold the same.  A
plant has few such groups however many people it has, so the most seats that can
be filled follow from augmenting paths between groups, and no seat ever meets a worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.plans.crew import crew_seats, qualified_workers
from workwarrant.plans.teams import fill_up
from workwarrant.sources.extracts import Extracts

Groups = list[tuple[frozenset[str], int]]


def fill_most(seats: Groups, workers: Groups) -> tuple[int, list[bool]]:
    """How many seats stay open at least, and for each group whether one of its seats may be among them."""
    fits = [[j for j, (held, _) in enumerate(workers) if needs <= held] for needs, _ in seats]
    unfilled, free = [n for _, n in seats], [n for _, n in workers]
    reached = fill_up(fits, unfilled, free, [{} for _ in workers])
    return sum(unfilled), [i in reached for i in range(len(seats))]


BEST = "struct<shortfall: bigint, groups: array<struct<required: array<string>, candidates: bigint, may_stay_open: boolean>>>"


def best_staffing(seats, workers):
    """``BEST`` of one plant's day, from its seats by ``required`` set and its workers by ``held`` set, with numbers ``n``."""
    wanted = [(frozenset(s.required), s.n) for s in seats]
    there = [(frozenset(w.held), w.n) for w in workers or []]
    shortfall, may = fill_most(wanted, there)
    candidates = [sum(n for held, n in there if needs <= held) for needs, _ in wanted]
    return shortfall, [(s.required, c, m) for s, c, m in zip(seats, candidates, may)]


def crew_shortfall(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each forward seat with its number of candidates, whether a best staffing may leave it open, and how many its plant leaves open that day."""
    seats = crew_seats(x, as_of).select("work_date", "seat_id", "plant", "required")
    kinds = seats.groupBy("work_date", "plant", "required").agg(F.count("*").alias("n"))
    days = kinds.groupBy("work_date", "plant").agg(F.collect_list(F.struct("required", "n")).alias("seats"))
    alike = qualified_workers(x, as_of).groupBy("plant", "held").agg(F.count("*").alias("n"))
    plants = alike.groupBy("plant").agg(F.collect_list(F.struct("held", "n")).alias("workers"))
    best = days.join(plants, "plant", "left").select("work_date", "plant", F.udf(best_staffing, BEST)("seats", "workers").alias("best"))
    groups = best.select("work_date", "plant", F.col("best.shortfall").alias("plant_shortfall"), F.inline("best.groups")).alias("g")
    same = (F.col("s.work_date") == F.col("g.work_date")) & F.col("s.plant").eqNullSafe(F.col("g.plant")) & (F.col("s.required") == F.col("g.required"))
    return seats.alias("s").join(groups, same).select("s.work_date", "s.seat_id", "s.plant", "g.candidates", "g.may_stay_open", "g.plant_shortfall")
