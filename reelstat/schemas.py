"""Declared schemas of the catalogue tables, in file column order."""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("cost", T.LongType()),
    T.StructField("income", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre", T.StringType()),
])

MOVIE_CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

MOVIE_UPDATES = T.StructType(MOVIES.fields + [
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("change_kind", T.StringType()),
])

# Typed catalogue after release_date is parsed to a calendar date.
MOVIES_TYPED = T.StructType([
    f if f.name != "release_date" else T.StructField("release_date", T.DateType())
    for f in MOVIES.fields
])

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "movie_genres": MOVIE_GENRES,
    "movie_csv_lines": MOVIE_CSV_LINES,
    "movie_updates": MOVIE_UPDATES,
    "movie_edits": MOVIE_UPDATES,
}

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RATING_COLUMNS = [f.name for f in RATINGS.fields]
