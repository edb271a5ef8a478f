"""Parse landed lines of headerless catalogue CSV into typed movie records.

Parsing is one regular expression per line evaluated in the JVM: a line is good
when it splits into exactly eight fields without a quote error. A field either
starts with a double quote and runs to the next single quote (``""`` inside is a
literal quote) which must be followed by a comma or the line end, or it runs to
the next comma with quotes taken literally. Good lines become typed rows; every
other line goes to a quarantine with the reason it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat import schemas

# Unrolled, possessive forms: runs of ordinary characters are matched by one
# iterative loop, so a field of any length does not deepen the regex stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"][^,]*+'
_FIELD = f"({_QUOTED}|{_PLAIN}|)"
# Exactly eight comma-separated fields spanning the whole line.
LINE_PATTERN = "^" + _FIELD + ("," + _FIELD) * 7 + r"\z"
# One field per match on a line that passed LINE_PATTERN.
FIELD_PATTERN = "(?:^|,)" + _FIELD
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(raw: Column) -> Column:
    """Strip a quoted field's quotes and undouble inner quotes; empty becomes NULL."""
    value = F.when(raw.startswith('"'),
                   F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
                   ).otherwise(raw)
    return F.when(value != "", value)


def _int_ok(value: Column) -> Column:
    return value.isNull() | (value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull())


def _num_ok(value: Column) -> Column:
    return value.isNull() | (value.rlike(NUMBER_PATTERN) & value.try_cast("double").isNotNull())


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Split and validate every line.

    Input: ``line_id, file_name, line``. Output: the input columns, the eight typed
    movie fields (NULL on bad lines) and ``reason`` (NULL on good lines).
    """
    text = strip_one_cr(F.col("line"))
    shape_ok = text.rlike(LINE_PATTERN)
    # One lambda unquotes all eight fields, which keeps the generated code small.
    raw = F.when(shape_ok, F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1), _unquote))
    staged = (lines.select("line_id", "file_name", "line", shape_ok.alias("_shape_ok"), raw.alias("_raw"))
              .select("line_id", "file_name", "line", "_shape_ok",
                      *[F.get(F.col("_raw"), i).alias(f"_f{i}") for i in range(8)]))
    f = [F.col(f"_f{i}") for i in range(8)]
    reason = (
        F.when(~F.col("_shape_ok"), F.lit("not_8_fields_or_quote_error"))
        .when(f[0].isNull() | ~_int_ok(f[0]), F.lit("bad_movie_id"))
        .when(~_num_ok(f[4]), F.lit("bad_duration"))
        .when(~_int_ok(f[5]), F.lit("bad_cost"))
        .when(~_int_ok(f[6]), F.lit("bad_income"))
        .when(~_num_ok(f[7]), F.lit("bad_popularity"))
    )
    typed = [
        f[i].try_cast(field.dataType).alias(field.name) if field.dataType.typeName() != "string"
        else f[i].alias(field.name)
        for i, field in enumerate(schemas.MOVIES.fields)
    ]
    return staged.select("line_id", "file_name", "line", *typed, reason.alias("reason"))


def split_good_bad(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows as ``line_id`` plus the movie columns; bad lines with their reason."""
    good = parsed.filter(F.col("reason").isNull()).select("line_id", *schemas.MOVIE_COLUMNS)
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")
    return good, bad
