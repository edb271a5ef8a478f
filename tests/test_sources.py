"""Loading, parsing and sinks: round trips and an independent CSV parser."""

import csv
import io
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.plans import catalog
from reelstat.plans.common import load
from reelstat.sources.csv_lines import parse_movie_lines
from reelstat.sources.sinks import write_result
from reelstat.sources.tables import check_format, read_table


def test_unknown_format_is_refused(spark, sf_small):
    with pytest.raises(ValueError):
        check_format("json")
    with pytest.raises(ValueError):
        read_table(spark, sf_small, "movies", "orc")


def test_csv_round_trip_is_lossless(spark, data_root, scratch):
    candidates = [os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")]
    data_dir = next((c for c in candidates if os.path.isdir(c)), os.path.join(data_root, "sf0.001"))
    movies = load(spark, data_dir, "movies")
    # Made-up rows that stress quoting: NULL, empty, blank, quotes, commas, newlines.
    extra = spark.createDataFrame([
        (1, "", None, "   ", None, None, None, None),
        (2, 'say "hi", twice', "line one\nline two\ttab, \"q\"", "", 1.0000000000000002, 0, -5, 1e-300),
        (3, "\\", "trailing space ", " lead", -0.0, 9223372036854775807, None, 0.1)], schemas.MOVIES)
    source = movies.unionByName(extra)
    back = catalog.movies_csv_round_trip(spark, source, os.path.join(scratch, "csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)


def test_json_lines_parse_back(spark, sf_small, scratch):
    movies = load(spark, sf_small, "movies")
    lines = catalog.movies_json_lines_export(spark, movies, os.path.join(scratch, "json"))
    parsed = [json.loads(r.line) for r in lines.collect()]
    got = sorted((tuple(d.get(c) for c in schemas.MOVIE_COLUMNS) for d in parsed), key=repr)
    assert got == sorted(map(tuple, movies.collect()), key=repr)


def test_csv_and_parquet_inputs_give_the_same_answer(spark, sf_small, scratch):
    from reelstat.plans import profit
    write_result(load(spark, sf_small, "movies"), os.path.join(scratch, "movies.csv"), "csv")
    from_csv = profit.top_profit_per_year_job(spark, scratch, fmt="csv").collect()
    from_parquet = profit.top_profit_per_year_job(spark, sf_small).collect()
    assert from_csv == from_parquet


def _python_parse(line):
    """Independent reading of the landed-line rules with Python's csv module."""
    if line.endswith("\r"):
        line = line[:-1]
    pos, fields = 0, []
    while True:
        if line.startswith('"', pos):
            j, buf = pos + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if line.startswith('""', k):
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                pos = k + 1
                break
            fields.append("".join(buf))
            if pos == len(line):
                break
            if line[pos] != ",":
                return None
            pos += 1
        else:
            k = line.find(",", pos)
            fields.append(line[pos:] if k < 0 else line[pos:k])
            if k < 0:
                break
            pos = k + 1
    if len(fields) != 8:
        return None
    integer = re.compile(r"[+-]?[0-9]+")
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    f = [x if x != "" else None for x in fields]
    if f[0] is None or not integer.fullmatch(f[0]):
        return None
    for i in (5, 6):
        if f[i] is not None and not integer.fullmatch(f[i]):
            return None
    for i in (4, 7):
        if f[i] is not None and not number.fullmatch(f[i]):
            return None
    conv = [int, str, str, str, float, int, int, float]
    return tuple(None if v is None else c(v) for c, v in zip(conv, f))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_csv_line_parser_matches_python(spark, data_root, folder):
    lines = load(spark, os.path.join(data_root, folder), "movie_csv_lines")
    got = {r.line_id: (None if r.reason else tuple(r)[3:11]) for r in parse_movie_lines(lines).collect()}
    expected = {r.line_id: _python_parse(r.line) for r in lines.collect()}
    assert got == expected


def test_csv_line_parser_odd_lines(spark):
    # Made-up lines covering each rule.
    lines = [
        (1, "f", '5,"A, ""B""",sum,2001-01-01,90.0,1,2,3.5'),
        (2, "f", "6,T,s,d,90,,,\r"),
        (3, "f", '7,"open,s,d,1,2,3,4'),
        (4, "f", "8,T,s,d,1,2,3"),
        (5, "f", "x9,T,s,d,1,2,3,4"),
        (6, "f", "10,T,s,d,n/a,2,3,4"),
        (7, "f", ""),
        (8, "f", '11,ab"c,s,d,1,2,3,4'),
    ]
    df = spark.createDataFrame(lines, schemas.MOVIE_CSV_LINES)
    got = {r.line_id: r.reason is None for r in parse_movie_lines(df).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False, 8: True}
    good = {r.line_id: r for r in parse_movie_lines(df).collect()}
    assert good[1].title == 'A, "B"' and good[1].popularity == 3.5
    assert good[2].cost is None and good[2].popularity is None and good[2].duration == 90.0


def test_convert_table_both_ways(spark, sf_small, scratch):
    from reelstat.sources.tables import convert_table
    convert_table(spark, sf_small, os.path.join(scratch, "csv"), "movie_genres", "parquet", "csv")
    convert_table(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "pq"), "movie_genres", "csv", "parquet")
    back = read_table(spark, os.path.join(scratch, "pq"), "movie_genres")
    original = read_table(spark, sf_small, "movie_genres")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_write_extract_takes_first_rows(spark, sf_small, scratch):
    from reelstat.sources.sinks import write_extract
    genres = read_table(spark, sf_small, "movie_genres")
    path = write_extract(genres, os.path.join(scratch, "ex"), 7, [F.col("movie_id").desc(), F.col("genre")])
    got = [int(r[0]) for r in spark.read.csv(path).collect()]
    top = sorted((r.movie_id for r in genres.collect()), reverse=True)[:7]
    assert got == top


def test_csv_line_parser_handles_very_long_fields(spark):
    # Made-up line with a 200,000-character quoted summary holding doubled quotes.
    summary = ('word, ""quoted"" ' * 12500)
    line = f'1,T,"{summary}",2001-01-01,90,1,2,3'
    df = spark.createDataFrame([(1, "f", line)], schemas.MOVIE_CSV_LINES)
    row = parse_movie_lines(df).collect()[0]
    assert row.reason is None and row.summary == summary.replace('""', '"')


def test_write_sorted_parquet_parts_follow_the_order(spark, sf_small, scratch):
    import glob
    from reelstat.sources.sinks import write_sorted_parquet
    ratings = read_table(spark, sf_small, "ratings").filter("rated_at IS NOT NULL")
    path = write_sorted_parquet(ratings, os.path.join(scratch, "sorted"), [F.col("rated_at")], num_partitions=5)
    times = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        times += [r.rated_at for r in spark.read.parquet(part).collect()]
    assert times == sorted(times) and len(times) == ratings.count()
