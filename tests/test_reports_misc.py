"""Approximate reports within their stated error, a cut report, and plans."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import explore, laps, results


def test_lap_quantiles_within_rank_error(spark, sf_mid):
    got = {r["race_id"]: r for r in laps.lap_time_quantiles(spark, sf_mid).collect()}
    values = {}
    for r in laps.processed(spark, sf_mid, "lap_times").filter("milliseconds IS NOT NULL") \
            .select("race_id", "milliseconds").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for race, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[race]
        assert row["laps"] == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, row["median_ms"]), (0.9, row["p90_ms"])):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= slack + 1


def test_distinct_drivers_within_five_percent(spark, sf_mid):
    est = results.approx_distinct_drivers(spark, sf_mid)
    exact = results.race_results(spark, sf_mid).groupBy("race_year").agg(
        F.count_distinct("driver_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in est.join(exact, "race_year").collect():
        assert r["rows"] == r["n"]
        assert abs(r["drivers"] - r["exact"]) <= (1 if r["exact"] < 20 else 0.05 * r["exact"])


def test_recent_drivers_sorted_is_a_prefix_of_the_order(spark, sf_mid):
    got = explore.recent_drivers_sorted(spark, sf_mid, n=10).collect()
    everyone = explore.batch_snapshot(spark, sf_mid, "drivers") \
        .filter(F.col("dob") >= F.to_date(F.lit("1990-01-01"))).collect()
    key = lambda r: ((r["nationality"] is not None, r["nationality"] or ""), -r["dob"].toordinal())
    ordered = sorted(everyone, key=key)
    assert len(got) == min(10, len(ordered))
    assert [key(r) for r in got] == [key(r) for r in ordered[:len(got)]]


@pytest.mark.parametrize("query", [laps.driver_race_laps, laps.lap_times_enriched,
                                   results.driver_standings, explore.driver_name_functions])
def test_plans_stay_in_the_jvm(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_batch_filter_reaches_the_scan(spark, sf_small):
    plan = explore.batch_snapshot(spark, sf_small, "drivers", "2021-03-21") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-21)]" in plan


def test_lap_aggregation_combines_on_the_map_side(spark, sf_small):
    plan = laps.driver_race_laps(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan


def test_season_parameter_is_bound_not_spliced(spark, sf_small):
    assert results.race_results_by_year(spark, sf_small, 2019).count() >= 0
    # A made-up injection attempt: it must fail or match nothing, never widen.
    try:
        n = results.race_results_by_year(spark, sf_small, "2019 OR 1=1").count()
    except Exception:
        n = 0
    assert n == 0


def test_pit_stop_medians_are_medians(spark, sf_mid):
    from paddock.plans.explore import batch_snapshot
    got = {(r["circuit_id"], r["race_year"]): r
           for r in laps.pit_stop_times_by_circuit(spark, sf_mid).collect()}
    races = {r["race_id"]: (r["circuit_id"], r["race_year"])
             for r in batch_snapshot(spark, sf_mid, "races").collect()}
    values = {}
    for r in laps.processed(spark, sf_mid, "pit_stops").filter("milliseconds IS NOT NULL").collect():
        if r["race_id"] in races:
            values.setdefault(races[r["race_id"]], []).append(r["milliseconds"])
    assert set(got) == set(values)
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[k]["stops"] == n and got[k]["median_ms"] in vals
        ranks = [i + 1 for i, x in enumerate(vals) if x == got[k]["median_ms"]]
        assert min(abs(i - 0.5 * n) for i in ranks) <= max(1, 0.01 * n) + 1
