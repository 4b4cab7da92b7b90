"""What people have done before, worked out row by row in plain Python from the cleaned tables."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pandas as pd

from workwarrant.plans.checks_sql import SQL_DIR, _strip_comments


def cleaned(con: duckdb.DuckDBPyConnection, table: str) -> list[dict]:
    """Rows of a table of the fragments silver_tables and state_core."""
    parts = ", ".join(_strip_comments((SQL_DIR / f"{name}.sql").read_text()) for name in ("silver_tables", "state_core"))
    found = con.execute(f"WITH {parts} SELECT * FROM {table}")
    names = [c[0] for c in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def in_force(row: dict, start: str, day, *ends: str) -> bool:
    return row[start] <= day and all(row[e] is None or row[e] > day for e in ends)


class Experience:
    """``presence``: who was where on which day; ``practice``: which credential they used that day while they held it."""

    def __init__(self, con: duckdb.DuckDBPyConnection):
        self.people = {p["id"]: p["locationname"] for p in cleaned(con, "silver_people")}
        self.scope = {q["qualification_id"]: q["scope"] for q in cleaned(con, "silver_qualification")}
        self.needs = cleaned(con, "requirement_rows")
        rules, owned = defaultdict(list), defaultdict(list)
        for r in cleaned(con, "silver_wc_req"):
            rules[r["work_center_id"]].append(r)
        for h in cleaned(con, "silver_holdings"):
            owned[h["employee_id"], h["qualification_id"]].append(h)
        past = [s for s in cleaned(con, "silver_schedule") if s["assignment_status"] not in ("SCHEDULED", None)]
        self.presence = {(s["employee_id"], s["work_date"], s["actual_wc_code"] or s["scheduled_wc_code"]) for s in past}
        self.practice = {
            (who, day, r["qualification_id"])
            for who, day, center in self.presence if who in self.people
            for r in rules[center] if in_force(r, "effective_from", day, "effective_to")
            and any(in_force(h, "issued_on", day, "expires_on", "revoked_on") for h in owned[who, r["qualification_id"]])
        }
        self.arrived, self.began = {}, {}
        for who, day, center in sorted(self.presence, key=lambda p: p[1]):
            self.arrived.setdefault((who, center), day)
        for who, day, credential in sorted(self.practice, key=lambda p: p[1]):
            self.began.setdefault((who, credential), day)

    def new_to_center(self, need: dict) -> bool:
        day = self.arrived.get((need["employee_id"], need["work_center_id"]))
        return day is None or day >= need["work_date"]

    def new_to_task(self, need: dict) -> bool:
        """Experience with a site-bound credential counts only for people who have a site."""
        who, credential = need["employee_id"], need["qualification_id"]
        day, scope = self.began.get((who, credential)), self.scope.get(credential)
        counts = scope == "PORTABLE" or (scope is not None and self.people[who] is not None)
        return not (day and day < need["work_date"] and counts)


def add_experience(con: duckdb.DuckDBPyConnection) -> None:
    """Add the tables ``first_times``, which verdicts in SQL are built on, and ``exercised``."""
    e = Experience(con)
    con.register("exercised_rows", pd.DataFrame(sorted(e.practice), columns=["employee_id", "work_date", "qualification_id"]))
    con.execute("CREATE TABLE exercised AS SELECT * REPLACE (CAST(work_date AS DATE) AS work_date) FROM exercised_rows")
    rows = [n | {"location": e.people[n["employee_id"]], "first_time_at_work_center": e.new_to_center(n), "first_time_performing": e.new_to_task(n)}
            for n in e.needs if n["employee_id"] in e.people]
    first_times = pd.DataFrame(rows, columns=[*e.needs[0], "location", "first_time_at_work_center", "first_time_performing"])
    con.register("first_times_rows", first_times)
    con.execute("CREATE TABLE first_times AS SELECT * REPLACE (CAST(work_date AS DATE) AS work_date) FROM first_times_rows")
