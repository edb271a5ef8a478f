"""What came before a rating, against a scan in time order; sessions open at once; all on made-up ratings."""

import random
from reelstat.operators.sessions import peak_open

DAY = 86_400


def made_up_ratings(seed=1):
    """Few users, movies and times, around midnights, so that equal seconds and repeats are common."""
    draw = random.Random(seed)
    times = [d * DAY + s for d in (0, 1, 5) for s in (-1, 0, 1, 7) if d * DAY + s >= 0]
    rows = [(draw.randint(1, 3), draw.randint(1, 3), draw.choice([0.5, 3.0, 5.0]), draw.choice(times)) for _ in range(120)]
    return rows + [(1, None, 3.0, 5), (1, 1, 3.7, 5), (1, 1, 3.0, None), (1, 1, 3.0, 10_000_000_000), (1, 1, None, 5)]


def valid(rows):
    return {r for r in rows if r[1] and r[2] in (0.5, 3.0, 5.0) and r[3] is not None and r[3] < 10_000_000_000}


def moves(df):
    """How often the plan sends rows to other tasks by their key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_peak_equals_a_count_per_second(spark):
    draw = random.Random(4)
    intervals = [(a, a + draw.choice([0, 3, 40])) for a in (draw.randint(DAY - 60, DAY + 60) for _ in range(40))]
    intervals += [(5, 5), (DAY * 3 - 1, DAY * 5)]  # one second, and a day that is open throughout
    found = {(r.day.toordinal() - 719163, r.peak, r.peak_at) for r in
             peak_open(spark.createDataFrame(intervals, "a long, b long"), "a", "b").collect()}
    expected = set()
    for day in range(7):
        moments = {day * DAY} | {a for a, _ in intervals if a // DAY == day}
        peak, at = max((sum(a <= t <= b for a, b in intervals), -t) for t in moments)
        if peak:
            expected.add((day, peak, -at))
    assert found == expected
