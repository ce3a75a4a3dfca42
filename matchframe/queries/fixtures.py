"""Queries that look up team features for each requested fixture."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import fixtures
from matchframe.operators.fixtures import Snapshots
from matchframe.operators.form import FORM_MEASURES, SHORT_FORM
from matchframe.operators.head_to_head import (
    H2H_COLUMNS,
    compute_recent_records,
    prefilter_requested_meetings,
    with_recent_record,
)
from matchframe.queries.features import TEAM_SNAPSHOTS_SQL, recent_meetings_sql
from matchframe.sources.tables import read_history, read_table

_RESOLVED_SQL = f"""
WITH chosen AS (
    SELECT * FROM ({TEAM_SNAPSHOTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY lower(team), venue ORDER BY match_date, match_id) = 1
)
SELECT f.*, home, away
FROM fixtures f
LEFT JOIN chosen home ON home.venue = 'home' AND lower(home.team) = lower(f.home_team)
LEFT JOIN chosen away ON away.venue = 'away' AND lower(away.team) = lower(f.away_team)
"""


def _values_sql(venue: str, measures: Iterable[str]) -> str:
    return ", ".join(f"{venue}.{measure} AS {venue}_{measure}" for measure in measures)


def snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fixture to its home team's home snapshot and its away team's away snapshot."""
    snapshots = Snapshots.take(read_history(spark, data_dir))
    return fixtures.snapshot_lookup(read_table(spark, data_dir, "fixtures"), snapshots)


SNAPSHOT_LOOKUP_SQL = f"""
SELECT fixture_id,
       home.team AS home_snapshot_team, home.match_id AS home_snapshot_match_id,
       {_values_sql("home", SHORT_FORM)},
       away.team AS away_snapshot_team, away.match_id AS away_snapshot_match_id,
       {_values_sql("away", SHORT_FORM)}
FROM ({_RESOLVED_SQL})
"""


def unscorable_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures where either team has insufficient history, with the reason."""
    snapshots = Snapshots.take(read_history(spark, data_dir))
    return fixtures.unscorable_fixtures(
        read_table(spark, data_dir, "fixtures"), snapshots
    )


UNSCORABLE_FIXTURES_SQL = f"""
SELECT fixture_id, home_team, away_team,
       if(home.team IS NULL, 'no_home_history', 'no_away_history') AS reason
FROM ({_RESOLVED_SQL}) WHERE home.team IS NULL OR away.team IS NULL
"""


def h2h_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fixture's record over the last five meetings, relative to its home team."""
    requests = read_table(spark, data_dir, "fixtures")
    h2h_records = compute_recent_records(
        prefilter_requested_meetings(read_history(spark, data_dir), requests)
    )
    return with_recent_record(requests, h2h_records).select("fixture_id", *H2H_COLUMNS)


H2H_LATEST_SQL = recent_meetings_sql("fixtures", "fixture_id")


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's input features for every fixture that can be scored."""
    history = read_history(spark, data_dir)
    requests = read_table(spark, data_dir, "fixtures")
    h2h_records = compute_recent_records(
        prefilter_requested_meetings(history, requests)
    )
    return fixtures.fixture_features(requests, Snapshots.take(history), h2h_records)


FIXTURE_FEATURES_SQL = f"""
WITH scorable AS (
    SELECT fixture_id, home, away, home.team AS home_team, away.team AS away_team
    FROM ({_RESOLVED_SQL}) WHERE home.team IS NOT NULL AND away.team IS NOT NULL
)
SELECT fixture_id, {_values_sql("home", FORM_MEASURES)}, {_values_sql("away", FORM_MEASURES)},
       home.avg_gf - away.avg_gf AS diff_avg_gf, home.avg_ga - away.avg_ga AS diff_avg_ga,
       home.avg_pts - away.avg_pts AS diff_avg_pts, home.win_rate - away.win_rate AS diff_win_rate,
       home.momentum - away.momentum AS diff_momentum,
       h2h_home_wins, h2h_away_wins, h2h_draws, h2h_matches,
       h2h_home_wins - h2h_away_wins AS diff_h2h,
       home.avg_sot_for - away.avg_sot_for AS diff_sot_for,
       home.avg_sot_against - away.avg_sot_against AS diff_sot_against, 'Unknown' AS league_name
FROM scorable JOIN ({recent_meetings_sql("scorable", "fixture_id")}) USING (fixture_id)
"""


def fixture_form_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' point-in-time form as of each fixture's request date."""
    requests = read_table(spark, data_dir, "fixtures")
    return fixtures.form_as_of(requests, read_history(spark, data_dir))


def _form_as_of_sql(venue: str, goals: str, conceded: str, win: str) -> str:
    return f"""
    SELECT fixture_id, count(match_id)::INT AS {venue}_played, max(match_date) AS {venue}_last_date,
           if(count({goals}) >= 3, avg({goals}), NULL) AS {venue}_avg_gf,
           if(count({conceded}) >= 3, avg({conceded}), NULL) AS {venue}_avg_ga,
           if(count(points) >= 3, avg(points), NULL) AS {venue}_avg_pts
    FROM (
        SELECT fixture_id, match_id, match_date, fthg, ftag,
               CASE WHEN ftr = '{win}' THEN 3 WHEN ftr = 'D' THEN 1
                    WHEN ftr IN ('H', 'A') THEN 0 END AS points
        FROM fixtures f LEFT JOIN (
            SELECT * FROM match_history WHERE home_team IS NOT NULL AND away_team IS NOT NULL
        ) m ON lower(m.{venue}_team) = lower(f.{venue}_team) AND match_date < requested_at::DATE
        QUALIFY row_number() OVER (
            PARTITION BY fixture_id ORDER BY match_date DESC, match_id DESC) <= 5
    )
    GROUP BY fixture_id
    """


FIXTURE_FORM_AS_OF_SQL = f"""
SELECT * FROM ({_form_as_of_sql("home", "fthg", "ftag", "H")})
JOIN ({_form_as_of_sql("away", "ftag", "fthg", "A")}) USING (fixture_id)
"""
