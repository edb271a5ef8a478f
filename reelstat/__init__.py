"""reelstat: batch and streaming analytics over a movie catalogue and its rating log.

The library is a set of functions from Spark DataFrames to Spark DataFrames.
Every job reads the catalogue tables (``movies``, ``ratings``, ``movie_genres``,
``movie_csv_lines``, ``movie_updates``), expresses its work with built-in Spark
SQL expressions, joins, aggregates and windows, and leaves physical planning to
Catalyst and adaptive query execution.

Layout:

- ``sources``   typed table loading (Parquet or headerless CSV), CSV line parsing,
                delimited text, and the sinks (CSV, Parquet, JSON lines).
- ``functions`` column expressions: release dates, periods, profit, word counts,
                rating validity, UTC calendar buckets, SQL-callable functions.
- ``operators`` reusable relational building blocks: strategy-selectable
                equi-joins with skew handling, top rows per group, best and worst
                rows, sessionisation, graph and similarity algorithms, sketches,
                rating models.
- ``plans``     the analytical jobs, each a DataFrame function plus a
                ``*_job(spark, data_dir)`` entry point that loads its tables.
- ``streaming`` Structured Streaming ingestion and running aggregates.
- ``jobs``      the catalogue of runnable jobs; ``python -m reelstat`` runs one
                and writes its result.
"""

__version__ = "0.1.0"
