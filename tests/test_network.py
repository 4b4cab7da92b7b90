"""Readiness, training and access of the small and the odd extract against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from workwarrant import queries
from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.sources.extracts import Extracts

HELD = ("CURRENT", "EXPIRING")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def x(request, spark, data_root):
    return Extracts(spark, str(data_root / request.param))


@pytest.fixture(scope="module")
def roster(x):
    return queries.site_roster(x.spark, x.folder).collect()


def test_readiness_of_sites(x, roster):
    people = defaultdict(lambda: defaultdict(list))
    for r in roster:
        if r.is_regulated:
            people[r.location][r.employee_id].append(r.qualification_state)
    due = Counter(r.location for r in queries.renewal_worklist(x.spark, x.folder).collect())
    sites = queries.site_readiness(x.spark, x.folder).collect()
    assert len(sites) == x.site.count()
    for s in sites:
        own = list(people[s.location].values()) if s.location in people else []
        covered, gaps = sum(all(t in HELD for t in states) for states in own), sum(any(t not in HELD for t in states) for states in own)
        assert (s.people_assessed, s.people_covered, s.people_with_gap) == ((len(own), covered, gaps) if own else (None,) * 3)
        assert s.expiring_90 == due[s.location] and (s.coverage_pct is None or abs(s.coverage_pct - 100 * covered / len(own)) <= 0.5)
        assert s.readiness == ("NOT_ONBOARDED" if not own else "ACTION_REQUIRED" if gaps else "WATCH" if due[s.location] else "CLEAR")


def test_cover_and_the_training_that_helps(x, roster):
    valid = Counter((r.employee_location, r.qualification_id) for r in queries.qualification_state(x.spark, x.folder).collect() if r.state in HELD)
    depth = {(r.location, r.qualification_id): r for r in queries.coverage_depth(x.spark, x.folder).collect()}
    state = lambda n: ["NO_COVER", "SINGLE_POINT", "THIN", "THIN"][n] if n < 4 else "ADEQUATE"
    for key, r in depth.items():
        n = valid[key] if key[0] is not None else 0
        assert (r.qualified_now, r.cover_state) == (n, state(n))
    there = Counter(r.session_id for r in x.enrolment.collect() if r.status in ("ENROLLED", "ATTENDED"))
    lacking = {(r.location, r.qualification_id, r.employee_id) for r in roster if r.qualification_state not in HELD}
    sites = {r.site_id: r.locationname for r in x.site.collect()}
    sessions = {r.session_id: r for r in x.sessions.collect()}
    got = queries.upcoming_training(x.spark, x.folder).collect()
    assert sorted(r.session_id for r in got) == sorted(sessions)
    for r in got:
        where, what = sites.get(sessions[r.session_id].site_id), r.qualification_id
        gaps = sum(l == where and q == what for l, q, _ in lacking) if what and where else 0
        assert (r.location, r.enrolled, r.would_close_gaps) == (where, there[r.session_id], gaps)
        assert r.relieves_thin_cover == bool(what and where and (where, what) in depth and depth[where, what].cover_state in ("NO_COVER", "SINGLE_POINT"))
        assert r.days_away == (sessions[r.session_id].starts_on - DEFAULT_AS_OF).days


def test_default_viewer_sees_the_largest_location(x, roster):
    sizes = Counter(r.locationname for r in x.people.collect() if r.locationname)
    largest = min(sizes, key=lambda place: (-sizes[place], place))
    seen = queries.viewer_scope_filter(x.spark, x.folder).collect()
    assert seen and len(seen) == sum(r.location == largest or r.supervisor_id == "E0000000000" for r in roster)
