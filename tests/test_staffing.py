"""The best staffing of small made-up plants against every possible one."""

from __future__ import annotations

import random

from workwarrant.plans.staffing import fill_most


def most_filled(seats, workers):
    """Largest number of seats filled, one augmenting path per seat."""
    taken = {}

    def place(seat, seen):
        for w, held in enumerate(workers):
            if seats[seat] <= held and w not in seen:
                seen.add(w)
                if w not in taken or place(taken[w], seen):
                    taken[w] = seat
                    return True
        return False

    return sum(place(s, set()) for s in range(len(seats)))


def test_shortfall_and_seats_that_may_stay_open():
    rng = random.Random(1)
    some = lambda most: frozenset(rng.sample("abcd", rng.randrange(most)))
    for _ in range(300):
        seats, workers = [some(4) for _ in range(rng.randrange(1, 9))], [some(5) for _ in range(rng.randrange(9))]
        alike = lambda people: sorted(((k, people.count(k)) for k in set(people)), key=lambda g: sorted(g[0]))
        shortfall, may = fill_most(alike(seats), alike(workers))
        most = most_filled(seats, workers)
        assert shortfall == len(seats) - most
        for (needs, _), open_ in zip(alike(seats), may):
            rest = seats.copy()
            rest.remove(needs)
            assert open_ == (most_filled(rest, workers) == most)
