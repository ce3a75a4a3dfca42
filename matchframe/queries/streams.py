"""Queries that run each streaming job until its source table is fully processed."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.queries.models import trained_bundle
from matchframe.queries.reports import percentage_sql
from matchframe.queries.teams import APPEARANCES_SQL, MEETINGS_SQL
from matchframe.queries.updates import STANDING_MESSAGES_SQL, yearly_report_sql
from matchframe.sources.tables import read_history, read_table, stream_table
from matchframe.sources.workspace import new_output_folder
from matchframe.streaming import ingest, scoring, summaries, win_rates


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and clean all season files and return the ingested matches."""
    output_dir = new_output_folder(spark, "ingest")
    files = stream_table(spark, data_dir, "season_files")
    ingest.start_ingest(
        files, read_table(spark, data_dir, "leagues"), output_dir
    ).awaitTermination()
    return ingest.read_ingested(spark, output_dir)


def stream_league_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all matches and return the stored aggregates per league and year."""
    output_dir = new_output_folder(spark, "league-reports")
    matches = stream_table(spark, data_dir, "match_history")
    summaries.start_league_reports(matches, output_dir).awaitTermination()
    return summaries.read_league_reports(spark, output_dir)


STREAM_LEAGUE_REPORTS_SQL = f"""
SELECT *, 3 * (home_wins - away_wins) / matches AS home_advantage_points
FROM ({yearly_report_sql("match_history")})
"""


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all matches and return each team's stored home and away form."""
    output_dir = new_output_folder(spark, "team-form")
    matches = stream_table(spark, data_dir, "match_history")
    summaries.start_team_form(matches, output_dir).awaitTermination()
    return summaries.read_team_form(spark, output_dir)


def _recent_mean_sql(value: str, window_size: int, min_periods: int) -> str:
    filtered_expr = f"({value}) FILTER (n <= {window_size})"
    return f"if(count{filtered_expr} >= {min_periods}, avg{filtered_expr}, NULL)"


STREAM_TEAM_FORM_SQL = f"""
SELECT team, venue, count(*) AS played, max(match_date) AS last_date,
       {_recent_mean_sql("if(hosts, fthg, ftag)", 5, 3)} AS avg_gf,
       {_recent_mean_sql("if(hosts, ftag, fthg)", 5, 3)} AS avg_ga,
       {_recent_mean_sql("points", 5, 3)} AS avg_pts,
       {_recent_mean_sql("points // 3", 5, 3)} AS win_rate,
       {_recent_mean_sql("if(hosts, fthg, ftag)", 10, 5)} AS avg_gf_long,
       {_recent_mean_sql("points", 10, 5)} AS avg_pts_long,
       avg_pts - avg_pts_long AS momentum
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY team, venue ORDER BY match_date DESC, match_id DESC) AS n
    FROM ({APPEARANCES_SQL}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL
)
GROUP BY team, venue
"""


def stream_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all matches and return each pair's head-to-head record over its last five meetings."""
    output_dir = new_output_folder(spark, "head-to-head")
    matches = stream_table(spark, data_dir, "match_history")
    summaries.start_head_to_head(matches, output_dir).awaitTermination()
    return summaries.read_head_to_head(spark, output_dir)


STREAM_H2H_SQL = f"""
SELECT team_a, team_b, count(*)::INT AS meetings,
       (count(*) FILTER (winner = team_a))::INT AS wins_a,
       (count(*) FILTER (winner = team_b))::INT AS wins_b, (count(*) - count(winner))::INT AS draws,
       first(match_id ORDER BY n) AS last_match_id, max(match_date) AS last_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY team_a, team_b ORDER BY match_date DESC, match_id DESC) AS n
    FROM ({MEETINGS_SQL})
)
WHERE n <= 5 GROUP BY team_a, team_b
"""


def stream_corrected_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire result feed and return the stored win rates."""
    output_dir = new_output_folder(spark, "win-rates")
    feed = stream_table(spark, data_dir, "result_feed")
    win_rates.start_win_rates(feed, output_dir).awaitTermination()
    return win_rates.read_win_rates(spark, output_dir)


STREAM_CORRECTED_WIN_RATES_SQL = f"""
SELECT *, {percentage_sql("wins", "played")} AS win_rate_pct
FROM (
    SELECT league_name, team, count(*) FILTER (ftr = winning) AS wins, count(*) AS played
    FROM (
        SELECT *, unnest([home_team, away_team]) AS team, unnest(['H', 'A']) AS winning
        FROM ({STANDING_MESSAGES_SQL})
    )
    GROUP BY ALL
)
"""


def stream_score_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model bundle, score the fixture stream and return the stored predictions."""
    bundle = trained_bundle(spark, data_dir)
    output_dir = new_output_folder(spark, "answers")
    requests = stream_table(spark, data_dir, "fixtures")
    history = read_history(spark, data_dir)
    scoring.start_scoring(requests, bundle, history, output_dir).awaitTermination()
    return scoring.read_answers(spark, output_dir)
