"""The feeds as plain Python rows, reduced the way the loaders store them."""

import re
from collections import defaultdict

import pyarrow.parquet as pq


class Feeds:
    def __init__(self, folder):
        self.folder = folder

    def raw(self, feed):
        return pq.read_table(f"{self.folder}/{feed}.parquet").to_pylist()

    def dates(self):
        return sorted({r["file_date"] for r in self.raw("races")})

    def snapshot(self, feed, key, file_date=None):
        """One row per id of a batch's snapshot, the last batch's by default."""
        return {r[key]: r for r in self.raw(feed) if r["file_date"] == (file_date or self.dates()[-1])}

    def stored(self, feed, key, up_to="9999"):
        """The latest batch's row per key; of a batch's results, the lowest id per race and driver."""
        found = {}
        for r in sorted(self.raw(feed), key=lambda r: (r["file_date"], -(r.get("resultId") or 0))):
            if r["file_date"] <= up_to:
                found[tuple(r[k] for k in key)] = r
        return list(found.values())

    def results(self, up_to="9999"):
        return self.stored("results", ["raceId", "driverId"], up_to)

    def laps(self):
        return self.stored("lap_times", ["raceId", "driverId", "lap"])

    def stops(self):
        return self.stored("pit_stops", ["raceId", "driverId", "stop"])

    def names(self):
        return {i: full_name(r) for i, r in self.snapshot("drivers", "driverId").items()}


def full_name(driver):
    name = driver["name"] or {}
    return None if None in (name.get("forename"), name.get("surname")) else f"{name['forename']} {name['surname']}"


def whole(text):
    return int(text) if text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", str(text)) else None


def grouped(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found


def least(values):
    return min((v for v in values if v is not None), default=None)
