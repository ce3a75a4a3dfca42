"""Queries for team standings, head-to-head records, streaks, statistics and ratings."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import connections, elo, head_to_head, ratings, streaks, teams
from matchframe.queries.reports import HOME_ADV_SQL, TEAM_RESULTS_SQL
from matchframe.sources.tables import read_history

APPEARANCES_SQL = f"""
SELECT m.*, venue, team, form_points AS points, venue = 'home' AS hosts
FROM match_history m JOIN ({TEAM_RESULTS_SQL}) USING (match_id)
"""


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final league standings for each season file."""
    return teams.season_standings(read_history(spark, data_dir))


SEASON_STANDINGS_SQL = f"""
SELECT *, (rank() OVER (
    PARTITION BY league_name, source_file
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INT AS ranking
FROM (
    SELECT league_name, source_file, team, count(*) AS played, count(*) FILTER (points = 3) AS won,
           count(*) FILTER (points = 1) AS drawn, count(*) FILTER (points = 0) AS lost,
           sum(if(hosts, fthg, ftag))::BIGINT AS goals_for,
           sum(if(hosts, ftag, fthg))::BIGINT AS goals_against, sum(points)::BIGINT AS points
    FROM ({APPEARANCES_SQL})
    WHERE home_team || away_team IS NOT NULL AND fthg + ftag + points IS NOT NULL
    GROUP BY league_name, source_file, team
)
"""


def pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of teams that have met."""
    return head_to_head.pair_records(read_history(spark, data_dir))


MEETINGS_SQL = """
SELECT match_id, match_date, least(home_team, away_team) AS team_a,
       greatest(home_team, away_team) AS team_b,
       CASE ftr WHEN 'H' THEN home_team WHEN 'A' THEN away_team END AS winner
FROM match_history WHERE home_team <> away_team
"""

PAIR_RECORDS_SQL = f"""
SELECT team_a, team_b, count(*) AS meetings, count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (winner = team_b) AS wins_b, count(*) - count(winner) AS draws,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM ({MEETINGS_SQL}) GROUP BY ALL
"""


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks and current win streak."""
    return streaks.team_streaks(read_history(spark, data_dir))


TEAM_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT team, points, match_date,
           row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS n
    FROM ({APPEARANCES_SQL}) WHERE home_team <> away_team AND points IS NOT NULL
), runs AS (
    SELECT team, n, n - max(if(points < 3, n, 0)) OVER so_far AS wins,
           n - max(if(points = 0, n, 0)) OVER so_far AS unbeaten,
           n - max(if(points > 0, n, 0)) OVER so_far AS losses
    FROM numbered WINDOW so_far AS (PARTITION BY team ORDER BY n)
), longest AS (
    SELECT team, count(*) AS played, max(wins) AS longest_wins, max(unbeaten) AS longest_unbeaten,
           max(losses) AS longest_losses, last(wins ORDER BY n) AS current_wins,
           first(n - wins + 1 ORDER BY wins DESC, n) FILTER (wins > 0) AS start
    FROM runs GROUP BY team
)
SELECT l.team, played, longest_wins, longest_unbeaten, longest_losses,
       match_date AS longest_wins_start, current_wins
FROM longest l LEFT JOIN numbered m ON m.team = l.team AND m.n = l.start
"""


def team_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home advantage, in points per match, with its league's."""
    return teams.team_home_advantage(read_history(spark, data_dir))


TEAM_HOME_ADVANTAGE_SQL = f"""
SELECT t.*, avg_home_points - avg_away_points AS home_advantage_points,
       l.home_advantage_points AS league_advantage_points
FROM (
    SELECT league_name, team, count(*) FILTER (venue = 'home') AS home_played,
           count(*) FILTER (venue = 'away') AS away_played,
           avg(report_points) FILTER (venue = 'home') AS avg_home_points,
           avg(report_points) FILTER (venue = 'away') AS avg_away_points
    FROM ({TEAM_RESULTS_SQL}) WHERE team IS NOT NULL
    GROUP BY league_name, team HAVING count(*) >= 30 AND count(DISTINCT venue) = 2
) t JOIN ({HOME_ADV_SQL}) l USING (league_name)
"""


def team_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shots, corners, fouls, cards and shot conversion per team, league and year."""
    return teams.team_statistics(read_history(spark, data_dir))


TEAM_STATISTICS_SQL = f"""
SELECT league_name, year(match_date) AS season_year, team, count(*) AS played,
       avg(if(hosts, home_shots, away_shots)) AS avg_shots, avg(on_target) AS avg_on_target,
       avg(if(hosts, hc, ac)) AS avg_corners, avg(if(hosts, hf, af)) AS avg_fouls,
       avg(if(hosts, hy, ay)) AS avg_yellow, avg(if(hosts, hr, ar)) AS avg_red,
       sum(goals + 0 * on_target) / nullif(sum(on_target + 0 * goals), 0) AS goals_per_on_target
FROM (
    SELECT *, if(hosts, fthg, ftag) AS goals, if(hosts, hst, ast) AS on_target
    FROM ({APPEARANCES_SQL}) WHERE team IS NOT NULL
)
GROUP BY ALL
"""


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's final and peak Elo rating within its league."""
    return elo.elo_ratings(read_history(spark, data_dir))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's all-time, opponent-adjusted strength across leagues."""
    return ratings.team_strengths(read_history(spark, data_dir))


def attack_defence_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's attack and defence per league and year, adjusted for opponent and venue."""
    return ratings.attack_defence_ratings(read_history(spark, data_dir))


def connected_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph, within which ratings are comparable."""
    return connections.connected_teams(read_history(spark, data_dir))
