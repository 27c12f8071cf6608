"""Column expressions used by the loaders, transforms and reports.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms the feeds use.
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"          # race start, HH:mm:ss
CLOCK_PATTERN_PARTS = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"   # lap or session time, M:SS.mmm
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def add_lineage(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Stamp the feed's source label and the batch date on every row."""
    return df.withColumns({"data_source": F.lit(data_source), "file_date": F.lit(file_date)})


def load_time(clock: _dt.datetime | None = None) -> Column:
    """The load time: the injected clock when given, else the query's start time."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def add_ingestion_time(df: DataFrame, clock: _dt.datetime | None = None,
                       name: str = "ingestion_date") -> DataFrame:
    """Stamp the load time on every row."""
    return df.withColumn(name, load_time(clock))


def full_name(forename: Column, surname: Column) -> Column:
    """'forename surname' exactly as given; NULL when either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def joined_text(left: Column, sep: str, right: Column) -> Column:
    """Concatenate with a separator; NULL when either side is NULL."""
    return F.concat(left, F.lit(sep), right)


def word_at(text: Column, index: int) -> Column:
    """Element ``index`` (0-based) of the text split at every single space.

    NULL when the text is NULL or has no such element; doubled spaces give
    empty words.
    """
    return F.get(F.split(text, " "), index)


def timestamp_from_parts(date: Column, time: Column) -> Column:
    """Date plus an ``HH:mm:ss`` start time as one timestamp, read in UTC
    whatever the session's time zone.

    Any other time text (missing marker, empty, 'TBC', '14:10', '25:00:00')
    gives NULL instead of failing the load.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(time, CLOCK_PATTERN_PARTS, i).try_cast("int")
    built = F.try_make_timestamp(F.year(date), F.month(date), F.dayofmonth(date),
                                 part(1), part(2), part(3), F.lit("UTC"))
    return F.when(time.rlike(CLOCK_PATTERN) & (part(3) < 60), built)


def whole_number(text: Column) -> Column:
    """The INT value of a text holding a whole number, surrounding white space
    ignored; NULL for anything else (such as the missing marker)."""
    digits = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("int"))


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` time text; NULL for any other form."""
    minutes = F.regexp_extract(text, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, LAP_TIME_PATTERN, 2).try_cast("bigint")
    millis = F.regexp_extract(text, LAP_TIME_PATTERN, 3).try_cast("bigint")
    total = minutes * 60000 + seconds * 1000 + millis
    return F.when(text.rlike(LAP_TIME_PATTERN), total.try_cast("int"))


def position_score(position: Column, cutoff: int = 10) -> Column:
    """Score of a finish: places 1..cutoff give cutoff..1 (11 - position)."""
    return F.lit(cutoff + 1) - position


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move a column to the end, where a positional insert into a table
    partitioned by it expects it."""
    return df.select(*[c for c in df.columns if c != column], column)
