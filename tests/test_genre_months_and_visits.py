"""Results that are kept up to date equal a full recount, whatever the order of arrival. Made-up ratings."""

import os
import random

import pytest

from reelstat import schemas
from reelstat.plans.genre_months import follow_ratings, update_genre_months
from reelstat.sources.releases import read_release
from reelstat.streaming.ratings import publish_visits
from reelstat.streaming.sources import stream_table

MONTH = 31 * 86_400
GENRES = [(1, "Drama"), (1, "Drama"), (2, "Drama"), (2, "drama"), (3, None), (3, "Comedy")]


def made_up_ratings(seed, times):
    draw = random.Random(seed)
    rows = [(draw.randint(1, 4), draw.randint(1, 4), draw.choice([0.5, 2.0, 3.5, 5.0]), draw.choice(times)) for _ in range(150)]
    return rows + rows[:20] + [(1, None, 3.0, 5), (1, 1, 3.7, 5), (1, 1, 3.0, None), (1, 1, 3.0, -1)]


def recount(rows):
    """The summary from all ratings, month by month."""
    label = lambda t: f"1970-{t // MONTH + 1:02d}"
    valid = {r for r in rows if r[1] and r[2] != 3.7 and r[3] is not None and r[3] >= 0}
    found = {}
    for month in {label(r[3]) for r in valid}:
        force = {}
        for user, movie, rating, time in sorted(valid, key=lambda r: (r[3], r[2])):
            if label(time) <= month:
                force.setdefault(movie, {})[user] = rating
        for genre in {g for m, g in GENRES if g and any(r[1] == m and label(r[3]) == month for r in valid)}:
            pairs = [force[m].values() for m, g in GENRES if g == genre and m in force]
            found[genre, month] = (len(pairs), sum(map(len, pairs)), pytest.approx(sum(sum(p) / len(p) for p in pairs) / len(pairs)))
    return found


def summary(spark, root):
    rows = read_release(spark, root)["summary"].collect()
    found = {(r.genre, r.month): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_updates_equal_a_recount_after_each_arrival(spark, scratch):
    # The first days of the months 1970-01, 1970-02 (day 31) and, counted in steps of 31 days, 1970-03 and 1970-04.
    rows = made_up_ratings(1, [m * MONTH + s for m in range(4) for s in (0, 60, 86_400)])
    random.Random(2).shuffle(rows)
    genres = spark.createDataFrame(GENRES, schemas.MOVIE_GENRES)
    seen = []
    for part in (rows[:40], rows[40:120], rows[120:], rows[30:60]):
        seen += part
        update_genre_months(spark.createDataFrame(part, schemas.RATINGS), genres, scratch)
        assert summary(spark, scratch) == recount(seen)


def test_landed_files_are_followed_once(spark, scratch):
    rows = made_up_ratings(3, [m * MONTH for m in range(3)])
    genres = spark.createDataFrame(GENRES, schemas.MOVIE_GENRES)
    landing, root, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    for i, part in enumerate((rows[::2], rows[1::2])):
        spark.createDataFrame(part, schemas.RATINGS).coalesce(1).write.parquet(f"{landing}/{i}")
        follow_ratings(stream_table(spark, f"{landing}/*", "ratings"), genres, root, checkpoint)
    assert summary(spark, root) == recount(rows)


def visits(rows):
    found = []
    for user in {r[0] for r in rows}:
        last = None
        for row in sorted({r for r in rows if r[0] == user and r[1] and r[2] != 3.7 and r[3] is not None and r[3] >= 0}, key=lambda r: r[3]):
            if last is None or row[3] - last > 1800:
                found.append([])
            found[-1].append(row)
            last = row[3]
    return {(v[0][0], v[0][3], v[-1][3], len(v), len({r[1] for r in v}), sum(r[2] for r in v) / len(v)) for v in found}


def test_late_ratings_extend_and_join_visits_across_restarts(spark, scratch):
    rows = made_up_ratings(4, [0, 1800, 3601, 5401, 7202, 20_000, 21_799, 23_600, 900_000])
    # Three arrivals: the ends of visits first, what joins them last, and copies of what was there.
    parts = [[r for r in rows if r[3] not in (1800, 21_799)], [r for r in rows if r[3] in (1800, 21_799)], rows[:30]]
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    seen = []
    for i, part in enumerate(parts):
        seen += part
        spark.createDataFrame(part, schemas.RATINGS).coalesce(1).write.parquet(f"{landing}/{i}")
        publish_visits(stream_table(spark, f"{landing}/*", "ratings"), out, checkpoint)
        found = spark.read.parquet(out).collect()
        assert {tuple(r) for r in found} == visits(seen) and len(found) == len(visits(seen))
