"""Physical plans: pushed filters, join strategies, no Python in the hot path,
sorted output files, approximate bounds and model quality."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from reelstat.plans import approximate, catalog, joins, profit, summaries
from reelstat.plans.common import load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf_small):
    p = plan(profit.top_profit_per_year(load(spark, sf_small, "movies")))
    assert "PushedFilters: [IsNotNull(release_date), GreaterThanOrEqual(release_date,2000)" in p


def test_genre_filter_reaches_the_scan(spark, sf_small):
    movies, genres = load(spark, sf_small, "movies", "movie_genres")
    p = plan(summaries.summary_length_by_period(movies, genres))
    assert "EqualTo(genre,Drama)" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_sql_functions_run_without_python(spark, sf_small):
    movies, genres = load(spark, sf_small, "movies", "movie_genres")
    p = plan(summaries.summary_length_by_period_sql(spark, movies, genres))
    assert "Python" not in p


def test_broadcast_and_shuffle_joins_plan_as_asked(spark, sf_small):
    genres, ratings = load(spark, sf_small, "movie_genres", "ratings")
    b = plan(joins.genres_ratings_join(genres, ratings, "broadcast"))
    s = plan(joins.genres_ratings_join(genres, ratings, "salted"))
    assert "BroadcastHashJoin" in b
    assert "SortMergeJoin" in s and "BroadcastHashJoin" not in s
    assert joins.genres_ratings_join(genres, ratings, "broadcast").count() == \
        joins.genres_ratings_join(genres, ratings, "salted").count()


def test_genre_sample_join_same_rows_either_way(spark, sf_small):
    genres, ratings = load(spark, sf_small, "movie_genres", "ratings")
    on = joins.genre_sample_ratings_join(genres, ratings, "enabled")
    off = joins.genre_sample_ratings_join(genres, ratings, "disabled")
    assert "SortMergeJoin" in plan(off)
    assert sorted(map(tuple, on.collect()), key=repr) == sorted(map(tuple, off.collect()), key=repr)
    assert joins.timed_run(off) >= 0
    with pytest.raises(ValueError):
        joins.genre_sample_ratings_join(genres, ratings, "maybe")


def test_sample_extract_written_as_csv(spark, sf_small, scratch):
    genres = load(spark, sf_small, "movie_genres")
    path = joins.save_genre_sample(genres, os.path.join(scratch, "extract"))
    assert spark.read.csv(path).count() == 100
    with pytest.raises(Exception):
        joins.save_genre_sample(genres, path)


def test_catalog_sorted_files_follow_the_order(spark, sf_small, scratch):
    numbered = catalog.catalog_sorted_by_release(load(spark, sf_small, "movies"), num_partitions=4)
    path = catalog.write_catalog_sorted(numbered, os.path.join(scratch, "sorted"))
    positions = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        positions += [r.position for r in spark.read.parquet(part).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_catalog_upsert_is_idempotent(spark, sf_small):
    movies, updates = load(spark, sf_small, "movies", "movie_updates")
    once = catalog.apply_catalog_changes(movies, updates)
    twice = catalog.apply_catalog_changes(once, updates)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_approximate_answers_within_bounds(spark, data_root):
    ratings, genres = load(spark, os.path.join(data_root, "sf0.01"), "ratings", "movie_genres")
    pairs = (ratings.filter("rating IS NOT NULL AND movie_id IS NOT NULL")
             .join(genres.filter("genre IS NOT NULL"), "movie_id"))
    exact = {r.genre: r.n for r in pairs.groupBy("genre").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.genre: r.n_users_est for r in approximate.approx_distinct_raters_per_genre(ratings, genres).collect()}
    assert est.keys() == exact.keys()
    for g, n in exact.items():
        assert est[g] == n if n < 100 else abs(est[g] - n) <= 0.05 * n
    top = {r.movie_id: r.count_est for r in approximate.approx_most_rated_movies(ratings).collect()}
    counts = ratings.filter("movie_id IS NOT NULL").groupBy("movie_id").count()
    total = ratings.filter("movie_id IS NOT NULL").count()
    must = {r.movie_id: r["count"] for r in counts.filter(F.col("count") >= 0.01 * total).collect()}
    assert 1 in top and set(must) <= set(top)
    for m, c in top.items():
        assert c == must.get(m, c) and c >= 0.009 * total
    sample = {r.genre: r for r in approximate.sampled_genre_mean_rating(ratings, genres).collect()}
    full = {r.genre: (r.n, r.m) for r in pairs.groupBy("genre").agg(F.count("*").alias("n"),
                                                                    F.avg("rating").alias("m")).collect()}
    for g, (n, m) in full.items():
        if n >= 10000:
            assert abs(sample[g].mean_est - m) <= 0.02 * m


def test_quartiles_have_their_ranks(spark, sf_small):
    ratings, genres = load(spark, sf_small, "ratings", "movie_genres")
    pairs = (ratings.filter("rating IS NOT NULL AND movie_id IS NOT NULL")
             .join(genres.filter("genre IS NOT NULL"), "movie_id"))
    values = {}
    for r in pairs.select("genre", "rating").collect():
        values.setdefault(r.genre, []).append(r.rating)
    for row in approximate.approx_rating_quantiles_per_genre(ratings, genres).collect():
        xs = sorted(values[row.genre])
        n = len(xs)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = -(-int(q * n * 1e9) // int(1e9)) if q * n != int(q * n) else int(q * n)
            assert v == xs[target - 1]


def test_catalog_merge_in_place_is_idempotent_and_restartable(spark, sf_small, scratch):
    from reelstat.sources.versioned import current_version, read_versioned, write_versioned
    movies, updates = load(spark, sf_small, "movies", "movie_updates")
    table = os.path.join(scratch, "catalog")
    write_versioned(catalog.apply_catalog_changes(movies.limit(0), updates.limit(0)).unionByName(
        movies.withColumn("updated_at", F.lit(None).cast("timestamp"))), table)
    # A write that stopped before committing leaves a snapshot without _SUCCESS.
    os.makedirs(os.path.join(table, "v=000000002.interrupted"))
    assert catalog.merge_catalog_changes(spark, table, updates) == 2
    first = sorted(map(tuple, read_versioned(spark, table).collect()), key=repr)
    catalog.merge_catalog_changes(spark, table, updates)
    assert current_version(spark, table) == 3
    assert sorted(map(tuple, read_versioned(spark, table).collect()), key=repr) == first
    expected = sorted(map(tuple, catalog.apply_catalog_changes(movies, updates).collect()), key=repr)
    merged = sorted(map(tuple, catalog.current_movies(read_versioned(spark, table)).collect()), key=repr)
    assert merged == expected


def test_positional_join_strategies_agree(spark, sf_small, scratch):
    from reelstat.plans.joins import positional_text_join, save_positional_join
    genres, ratings = load(spark, sf_small, "movie_genres", "ratings")
    left, right = os.path.join(scratch, "l"), os.path.join(scratch, "r")
    genres.select(F.concat_ws(",", F.coalesce(F.col("movie_id").cast("string"), F.lit("")),
                              F.coalesce("genre", F.lit("")))).write.text(left)
    ratings.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                      for c in ratings.columns])).write.text(right)
    results = [sorted(map(repr, positional_text_join(spark, left, 0, right, 1, s).collect()))
               for s in ("broadcast", "shuffle", "salted")]
    assert results[0] == results[1] == results[2] and len(results[0]) > 0
    out = save_positional_join(positional_text_join(spark, left, 0, right, 1, "broadcast"),
                               os.path.join(scratch, "out"))
    assert spark.read.text(out).count() == len(results[0])


@pytest.mark.parametrize("n_parts", [1, 7])
def test_ties_are_stable_under_repartitioning(spark, data_root, n_parts):
    from reelstat.plans import genres as g, users as u
    odd = os.path.join(data_root, "odd")
    data_dir = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")
    ratings, labels, movies = load(spark, data_dir, "ratings", "movie_genres", "movies")
    shuffled = [df.repartition(n_parts, F.rand(seed=n_parts)) for df in (ratings, labels, movies)]
    for job in (lambda r, gg, m: g.genre_top_raters(r, gg, m),
                lambda r, gg, m: u.user_best_worst_movies(r, m),
                lambda r, gg, m: profit.top_profit_per_year_single(m),
                lambda r, gg, m: u.user_favorite_movies(r, m)):
        assert sorted(map(repr, job(*shuffled).collect())) == sorted(map(repr, job(ratings, labels, movies).collect()))
