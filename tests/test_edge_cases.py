"""Expected answers on the planted edge cases, including row order."""

import pytest

from reelstat.plans import genres, movies, profit, summaries, users
from tests import fixtures


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_profit_per_year_keeps_ties_and_orders(tables):
    m, _, _ = tables
    assert rows(profit.top_profit_per_year(m)) == [
        (2000, "Alpha", 200.0), (2000, "Beta, Two", 200.0), (2004, "Gamma", -50.0), (2020, "Late", 299900.0)]


def test_top_profit_single_breaks_ties_by_id(tables):
    m, _, _ = tables
    assert rows(profit.top_profit_per_year_single(m)) == [
        (2000, 1, "Alpha", 200.0), (2004, 3, "Gamma", -50.0), (2020, 8, "Late", 299900.0)]


def test_high_rater_share(tables):
    _, r, _ = tables
    assert rows(users.high_rater_share(r)) == [(50.0,)]


def test_high_rater_share_empty_input_is_null(spark, tables):
    _, r, _ = tables
    assert rows(users.high_rater_share(r.limit(0))) == [(None,)]


def test_genre_rating_summary(tables):
    _, r, g = tables
    got = rows(genres.genre_rating_summary(r, g))
    assert [x[0] for x in got] == ["Comedy", "Drama", "Ghost"]
    assert [x[2] for x in got] == [3, 3, 1]
    assert [round(x[1], 6) for x in got] == [2.611111, 3.111111, 4.0]


def test_summary_length_by_period(tables):
    m, _, g = tables
    assert rows(summaries.summary_length_by_period(m, g)) == [
        ("2000-2004", 2.0), ("2005-2009", 1.0), ("2020-2024", 3.0)]


def test_summary_length_by_period_sql_matches(spark, tables):
    m, _, g = tables
    assert rows(summaries.summary_length_by_period_sql(spark, m, g)) == rows(summaries.summary_length_by_period(m, g))


def test_genre_top_raters(tables):
    m, r, g = tables
    assert rows(genres.genre_top_raters(r, g, m)) == [
        ("Comedy", 30, 3, "Beta, Two", 4.0, "Alpha", 2.0),
        ("Drama", 10, 3, "Beta, Two", 5.0, "Gamma", 1.0),
        ("Drama", 20, 3, "Beta, Two", 3.0, "Beta, Two", 3.0)]


def test_ratings_join_genres_row_count(tables):
    _, r, g = tables
    assert r.join(g, "movie_id").count() == 16


def test_user_genre_extremes_worst_goes_to_less_popular(tables):
    m, r, g = tables
    got = rows(genres.user_genre_extremes(r, g, m, user_id=20, genre="Drama"))
    assert got == [("Drama", 20, "Beta, Two", 3.0, "Alpha", 3.0)]


def test_user_genre_extremes_no_candidate_gives_no_row(tables):
    m, r, g = tables
    assert rows(genres.user_genre_extremes(r, g, m, user_id=40, genre="Drama")) == []


def test_user_favorite_movies_keeps_most_popular(tables):
    m, r, _ = tables
    got = sorted(rows(users.user_favorite_movies(r, m)))
    assert got == [(10, "Beta, Two", 5.0), (20, "Beta, Two", 3.0), (20, "Gamma", 3.0), (30, "Beta, Two", 4.0)]


def test_most_popular_ranks(tables):
    m, _, _ = tables
    got = rows(movies.most_popular_movies(m, k=3))
    assert got == [(1, 2, "Beta, Two", 9.0), (2, 3, "Gamma", 9.0), (3, 1, "Alpha", 5.0)]
