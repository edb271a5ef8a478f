"""A small made-up catalogue that plants ties, zero finances, NULLs, orphans and
period boundaries. None of it is real data."""

from reelstat import schemas

MOVIES = [
    (1, "Alpha", "one two  three", "2000-01-01", 90.0, 100, 300, 5.0),
    (2, "Beta, Two", "well-known 42 -- x9 end.", "2000-12-31", 90.0, 50, 150, 9.0),
    (3, "Gamma", "123 !!!", "2004-06-01", 90.0, 200, 100, 9.0),
    (4, "Delta", None, "2005-01-01", 90.0, 0, 500, 1.0),
    (5, "Épsilon", "café 東京", "2005-03-01", 90.0, 10, 0, 2.0),
    (6, "Old", "too early", "1999-12-31", 90.0, 1, 1000, 3.0),
    (7, "Undated", "no date", None, 90.0, 1, 1000, 3.0),
    (8, "Late", "far future film", "2020-01-01T00:00:00.000+02:00", 90.0, 1000000, 3000000000, 4.0),
]

GENRES = ([(m, "Drama") for m in range(1, 9)] + [(1, "Comedy"), (2, "Comedy"), (99, "Comedy"), (98, "Ghost")])

RATINGS = [
    (10, 1, 5.0, 0), (10, 2, 5.0, 0), (10, 3, 1.0, 0),
    (20, 1, 3.0, 0), (20, 2, 3.0, 0), (20, 3, 3.0, 0),
    (30, 1, 2.0, 0), (30, 2, 4.0, 0), (30, 99, 0.5, 0),
    (40, 98, 4.0, 0), (40, 97, 4.5, 0),
]


def frames(spark):
    return (spark.createDataFrame(MOVIES, schemas.MOVIES),
            spark.createDataFrame(RATINGS, schemas.RATINGS),
            spark.createDataFrame(GENRES, schemas.MOVIE_GENRES))
