"""The eight raw feeds: where each batch's file lies and how it is read.

A batch is a dated folder ``<raw_root>/<file_date>/``. Each feed is declared
once here (format, file name, schema); one reader serves all eight instead of
one hand-written notebook per feed. Schemas are always declared: no inference
pass over the data, and a value that does not parse becomes NULL while the
rest of its row survives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared raw schemas, by feed. Ids are BIGINT, other integers INT.
CIRCUITS_SCHEMA = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_SCHEMA = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING"
)
CONSTRUCTORS_SCHEMA = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
DRIVERS_SCHEMA = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_SCHEMA = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed STRING, statusId STRING"
)
PIT_STOPS_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
    "milliseconds INT"
)
LAP_TIMES_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds STRING"
)
QUALIFYING_SCHEMA = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)


@dataclass(frozen=True)
class Feed:
    """How one feed's batch file is laid out and read."""

    name: str
    location: str          # file or folder name inside the batch folder
    fmt: str               # "csv" or "json"
    schema: str
    header: bool = False   # CSV only
    multi_line: bool = False  # JSON only: whole-file documents


FEEDS: dict[str, Feed] = {
    "circuits": Feed("circuits", "circuits.csv", "csv", CIRCUITS_SCHEMA, header=True),
    "races": Feed("races", "races.csv", "csv", RACES_SCHEMA, header=True),
    "constructors": Feed("constructors", "constructors.json", "json", CONSTRUCTORS_SCHEMA),
    "drivers": Feed("drivers", "drivers.json", "json", DRIVERS_SCHEMA),
    "results": Feed("results", "results.json", "json", RESULTS_SCHEMA),
    "pit_stops": Feed("pit_stops", "pit_stops.json", "json", PIT_STOPS_SCHEMA, multi_line=True),
    "lap_times": Feed("lap_times", "lap_times", "csv", LAP_TIMES_SCHEMA),
    "qualifying": Feed("qualifying", "qualifying", "json", QUALIFYING_SCHEMA, multi_line=True),
}

FEED_ORDER = ("circuits", "races", "constructors", "drivers",
              "results", "pit_stops", "lap_times", "qualifying")


def feed_path(raw_root: str, file_date: str, feed: str) -> str:
    """Path of one feed's file or folder within a batch."""
    return f"{raw_root.rstrip('/')}/{file_date}/{FEEDS[feed].location}"


def read_feed_path(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read a feed's file or folder with its declared schema.

    CSV keeps white space and reads only unquoted empty fields as NULL; JSON
    binds fields by name, so a field the schema lacks is ignored and a missing
    one is NULL.
    """
    spec = FEEDS[feed]
    reader = spark.read.schema(spec.schema)
    if spec.fmt == "csv":
        return reader.csv(path, header=spec.header, ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False, multiLine=False)
    return reader.json(path, multiLine=spec.multi_line)


def read_feed(spark: SparkSession, raw_root: str, file_date: str, feed: str) -> DataFrame:
    """Read one batch of one feed from ``<raw_root>/<file_date>/``."""
    return read_feed_path(spark, feed, feed_path(raw_root, file_date, feed))
