"""Dominance reports against the same results stated in SQL, plus ordering checks."""

import pytest

from helpers import assert_same_rows, duck_rows, rows_of
from paddock.plans import dominance

CASES = [
    ("dominant_drivers", dominance.dominant_drivers, dominance.DOMINANT_DRIVERS_SQL),
    ("dominant_drivers_era", dominance.dominant_drivers_era, dominance.DOMINANT_DRIVERS_ERA_SQL),
    ("dominant_teams", dominance.dominant_teams, dominance.DOMINANT_TEAMS_SQL),
    ("dominant_teams_era", dominance.dominant_teams_era, dominance.DOMINANT_TEAMS_ERA_SQL),
    ("driver_leaderboard", dominance.driver_leaderboard, dominance.DRIVER_LEADERBOARD_SQL),
    ("team_leaderboard", dominance.team_leaderboard, dominance.TEAM_LEADERBOARD_SQL),
    ("driver_season_ranking", dominance.driver_season_ranking,
     dominance.DRIVER_SEASON_RANKING_SQL),
    ("team_season_ranking", dominance.team_season_ranking, dominance.TEAM_SEASON_RANKING_SQL),
    ("top_drivers_trend", dominance.top_drivers_trend, dominance.TOP_DRIVERS_TREND_SQL),
    ("top_teams_trend", dominance.top_teams_trend, dominance.TOP_TEAMS_TREND_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_mid, name, query, sql):
    df = query(spark, sf_mid)
    assert_same_rows(rows_of(df), duck_rows(sf_mid, sql, df.columns))


def test_reports_sorted_by_average(spark, sf_mid):
    got = [r["avg_points"] for r in dominance.driver_leaderboard(spark, sf_mid).collect()]
    assert got == sorted(got, reverse=True)
    trend = [(r["race_year"], -r["avg_points"])
             for r in dominance.top_drivers_trend(spark, sf_mid).collect()]
    assert trend == sorted(trend)
