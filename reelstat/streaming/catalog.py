"""Streaming load of landed catalogue CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstat.sources.csv_lines import parse_movie_lines, split_good_bad
from reelstat.streaming.sources import run_until_caught_up


def load_landed_movie_lines(lines: DataFrame, movies_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Parse each landed file of lines once: good rows are appended to the movies
    table, bad lines to the quarantine. The schema is declared; nothing is inferred."""
    good, bad = split_good_bad(parse_movie_lines(lines))
    run_until_caught_up(good.writeStream.format("parquet").option("path", movies_path), f"{checkpoint}/good")
    run_until_caught_up(bad.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint}/bad")
