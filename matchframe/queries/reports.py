"""Queries for league reports and chart tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchframe.operators import charts, league_profiles, reports
from matchframe.plans import publish
from matchframe.sources import filesystem
from matchframe.sources.tables import history_path, read_history
from matchframe.sources.workspace import new_output_folder


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the exact percentage of two counts, rounded half up to two decimals."""
    return f"(((20000 * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / 100)"


def total_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per league and calendar year."""
    return reports.total_matches(read_history(spark, data_dir))


TOTAL_MATCHES_SQL = """
SELECT league_name, year(match_date) AS season_year, count(*) AS matches
FROM match_history GROUP BY ALL
"""


def ftr_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each full-time result per league."""
    return reports.ftr_dist(read_history(spark, data_dir))


FTR_DIST_SQL = f"""
SELECT league_name, ftr, cnt, {percentage_sql("cnt", "total")} AS pct
FROM (SELECT league_name, ftr, count(*) AS cnt FROM match_history GROUP BY ALL)
JOIN (SELECT league_name, count(*) AS total FROM match_history GROUP BY ALL) USING (league_name)
"""


def avg_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average home, away and total goals per league and calendar year."""
    return reports.avg_goals(read_history(spark, data_dir))


AVG_GOALS_SQL = """
SELECT league_name, year(match_date) AS season_year, avg(fthg) AS avg_home_goals,
       avg(ftag) AS avg_away_goals, avg(fthg::BIGINT + ftag) AS avg_total_goals
FROM match_history GROUP BY ALL
"""


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into a home row and an away row, with a win flag and points."""
    return reports.team_results(read_history(spark, data_dir))


TEAM_RESULTS_SQL = """
SELECT match_id, venue, league_name, team, 1 AS played, if(points = 3, 1, 0) AS win,
       coalesce(points, 0) AS report_points, points AS form_points
FROM (
    SELECT match_id, 'home' AS venue, league_name, home_team AS team,
           CASE ftr WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS points
    FROM match_history
    UNION ALL
    SELECT match_id, 'away', league_name, away_team,
           CASE ftr WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
    FROM match_history
)
"""


def team_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, matches played and win rate for teams with at least 30 matches in a league."""
    return reports.team_win_rates(read_history(spark, data_dir))


TEAM_WIN_RATES_SQL = f"""
SELECT league_name, team, sum(win)::BIGINT AS wins, count(*) AS played,
       {percentage_sql("sum(win)", "count(*)")} AS win_rate_pct
FROM ({TEAM_RESULTS_SQL}) GROUP BY league_name, team HAVING count(*) >= 30
"""


def top_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 teams by win rate across all leagues."""
    return reports.top_winrate(read_history(spark, data_dir))


TOP_WINRATE_SQL = f"""
SELECT *, (row_number() OVER (
    ORDER BY win_rate_pct DESC, wins DESC, league_name, team NULLS LAST))::INT AS ranking
FROM ({TEAM_WIN_RATES_SQL}) QUALIFY ranking <= 50
"""


def home_adv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average home points, average away points and their difference per league."""
    return reports.home_adv(read_history(spark, data_dir))


HOME_ADV_SQL = f"""
SELECT league_name,
       avg(report_points) FILTER (venue = 'home') AS avg_home_points_per_match,
       avg(report_points) FILTER (venue = 'away') AS avg_away_points_per_match,
       sum(if(venue = 'home', 3, -3) * win) / count(DISTINCT match_id) AS home_advantage_points
FROM ({TEAM_RESULTS_SQL}) GROUP BY ALL
"""


def ftr_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot home win, draw and away win percentages into one row per league."""
    return reports.ftr_pivot(read_history(spark, data_dir))


FTR_PIVOT_SQL = f"""
SELECT league_name, max(if(ftr = 'H', pct, 0)) AS home_win_pct,
       max(if(ftr = 'D', pct, 0)) AS draw_pct, max(if(ftr = 'A', pct, 0)) AS away_win_pct
FROM ({FTR_DIST_SQL}) GROUP BY ALL
"""


def league_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``matches`` view with Spark SQL for each league's row count and date range."""
    publish.register_matches(spark, history_path(data_dir))
    return spark.sql(
        "SELECT league_name, count(*) AS matches, min(match_date) AS first_date, "
        "max(match_date) AS last_date FROM matches GROUP BY league_name"
    )


LEAGUE_ROW_COUNTS_SQL = """
SELECT league_name, count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date
FROM match_history GROUP BY ALL
"""


def home_adv_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home advantage by league and year, with subtotals and a significance z-score."""
    return league_profiles.home_adv_by_year(read_history(spark, data_dir))


HOME_ADV_BY_YEAR_SQL = """
SELECT *, 100 * home_wins / matches AS home_win_pct,
       3 * (home_wins - away_wins) / matches AS home_advantage_points,
       (home_wins - away_wins) / sqrt(nullif(home_wins + away_wins, 0)) AS z_score
FROM (
    SELECT league_name, season_year, count(*) AS matches,
           count(*) FILTER (ftr = 'H') AS home_wins, count(*) FILTER (ftr = 'A') AS away_wins
    FROM (SELECT *, year(match_date) AS season_year FROM match_history)
    GROUP BY CUBE (league_name, season_year) HAVING count(*) > 0
)
"""


def month_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's match count, average goals and home win rate by month and weekday."""
    return league_profiles.month_weekday_profile(read_history(spark, data_dir))


MONTH_WEEKDAY_PROFILE_SQL = """
SELECT league_name, period_kind, period_no::INT AS period_no, count(*) AS matches,
       avg(fthg::BIGINT + ftag) AS avg_total_goals, avg(if(ftr = 'H', 100, 0)) AS home_win_pct
FROM (
    SELECT *, 'month' AS period_kind, month(match_date) AS period_no FROM match_history
    UNION ALL
    SELECT *, 'weekday', isodow(match_date) FROM match_history
)
GROUP BY ALL
"""


def goals_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and trend of each league's yearly goal averages."""
    return league_profiles.goals_stability(read_history(spark, data_dir))


GOALS_STABILITY_SQL = f"""
SELECT league_name, count(*) AS year_count, avg(avg_total_goals) AS mean_goals,
       stddev_pop(avg_total_goals) AS std_goals,
       if(count(*) > 1, regr_slope(avg_total_goals, season_year), NULL) AS trend_per_year
FROM ({AVG_GOALS_SQL}) WHERE avg_total_goals IS NOT NULL GROUP BY league_name
"""


def half_time_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies from half-time to full-time result per league."""
    return league_profiles.half_time_transitions(read_history(spark, data_dir))


HALF_TIME_TRANSITIONS_SQL = """
SELECT league_name, htr, ftr, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY league_name, htr) AS share
FROM match_history WHERE htr IN ('H', 'D', 'A') AND ftr IN ('H', 'D', 'A')
GROUP BY league_name, htr, ftr
"""


def referee_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referee's average home and away booking points and ratio to the league mean."""
    return league_profiles.referee_cards(read_history(spark, data_dir))


REFEREE_CARDS_SQL = """
SELECT league_name, referee, count(*) AS matches, avg(home) AS avg_home_booking_points,
       avg(away) AS avg_away_booking_points, avg(home + away) / nullif(max(usual), 0) AS strictness
FROM (
    SELECT *, avg(home + away) OVER (PARTITION BY league_name) AS usual
    FROM (SELECT *, 10 * hy + 25 * hr AS home, 10 * ay + 25 * ar AS away FROM match_history)
    WHERE home + away IS NOT NULL
)
WHERE referee IS NOT NULL GROUP BY ALL
"""

_SEASON_LABEL_SQL = (
    "right(season_year::TEXT, 2) || '/' || right((season_year + 1)::TEXT, 2)"
)


def goals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled line chart data for each league's average total goals."""
    return _sort_chart_points(charts.avg_goals_trend(avg_goals(spark, data_dir)))


GOALS_TREND_SQL = f"""
SELECT league_name, league_name AS series, season_year::TEXT AS item, avg_total_goals AS value,
       {_SEASON_LABEL_SQL} AS label
FROM ({AVG_GOALS_SQL})
"""


def goals_home_away_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled line chart data for each league's average home and away goals."""
    return _sort_chart_points(charts.avg_goals_home_away(avg_goals(spark, data_dir)))


GOALS_HOME_AWAY_SERIES_SQL = f"""
SELECT league_name, league_name || unnest([' (Home)', ' (Away)']) AS series,
       season_year::TEXT AS item, unnest([avg_home_goals, avg_away_goals]) AS value,
       {_SEASON_LABEL_SQL} AS label
FROM ({AVG_GOALS_SQL})
"""


def home_adv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled bar chart data for home advantage by league, in ascending order."""
    return charts.home_advantage(home_adv(spark, data_dir)).orderBy(
        "value", "league_name"
    )


HOME_ADV_RANKING_SQL = f"""
SELECT league_name, league_name AS series, NULL::TEXT AS item, home_advantage_points AS value,
       league_name || ' ' || round(home_advantage_points::DECIMAL(18, 12), 3) AS label
FROM ({HOME_ADV_SQL})
"""


def top10_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled bar chart data for the top ten win rates, in ascending order."""
    chart_df = charts.top_winrate_top10(team_win_rates(spark, data_dir))
    return chart_df.orderBy("value", "league_name", "item")


TOP10_WINRATE_SQL = f"""
SELECT league_name, league_name AS series, team AS item, win_rate_pct AS value,
       team || ' ' || round(win_rate_pct::DECIMAL(9, 2), 1) || '%' AS label
FROM ({TOP_WINRATE_SQL}) WHERE ranking <= 10
"""


def publish_league_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five league reports as CSV and read their measures back."""
    report_dir = new_output_folder(spark, "reports")
    publish.publish_reports(spark, history_path(data_dir), report_dir)
    return publish.read_reports(spark, report_dir)


def _measures_sql(report_name: str, statement: str, item: str, *measures: str) -> str:
    values = ", ".join(f"{measure}::DOUBLE" for measure in measures)
    return f"""
    SELECT '{report_name}' AS report, league_name, {item}::TEXT AS item,
           unnest({list(measures)}) AS measure, unnest([{values}]) AS value
    FROM ({statement})
    """


PUBLISH_LEAGUE_REPORTS_SQL = " UNION ALL ".join(
    [
        _measures_sql("total_matches", TOTAL_MATCHES_SQL, "season_year", "matches"),
        _measures_sql("ftr_dist", FTR_DIST_SQL, "ftr", "cnt", "pct"),
        _measures_sql(
            "avg_goals",
            AVG_GOALS_SQL,
            "season_year",
            "avg_home_goals",
            "avg_away_goals",
            "avg_total_goals",
        ),
        _measures_sql(
            "top_winrate", TOP_WINRATE_SQL, "team", "wins", "played", "win_rate_pct"
        ),
        _measures_sql(
            "home_adv",
            HOME_ADV_SQL,
            "NULL",
            "avg_home_points_per_match",
            "avg_away_points_per_match",
            "home_advantage_points",
        ),
    ]
)


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports and the five chart tables derived from them; return the chart data."""
    output_dir = new_output_folder(spark, "charts")
    report_dir = filesystem.join(output_dir, "reports")
    chart_dir = filesystem.join(output_dir, "charts")
    publish.publish_reports(spark, history_path(data_dir), report_dir)
    publish.publish_charts(spark, report_dir, chart_dir)
    return publish.read_charts(spark, chart_dir)


PUBLISH_CHART_TABLES_SQL = f"""
SELECT 'ftr_distribution' AS chart, league_name, series, NULL::TEXT AS item, value,
       if(value > 0, round(value::DECIMAL(9, 2), 1) || '%', NULL) AS label
FROM (
    SELECT league_name, unnest(['Home Win', 'Draw', 'Away Win']) AS series,
           unnest([home_win_pct, draw_pct, away_win_pct]) AS value
    FROM ({FTR_PIVOT_SQL})
)
UNION ALL SELECT 'avg_goals_trend', * FROM ({GOALS_TREND_SQL})
UNION ALL SELECT 'avg_goals_home_away', * FROM ({GOALS_HOME_AWAY_SERIES_SQL})
UNION ALL SELECT 'home_advantage', * FROM ({HOME_ADV_RANKING_SQL})
UNION ALL SELECT 'top_winrate_top10', * FROM ({TOP10_WINRATE_SQL})
"""


def _sort_chart_points(points: DataFrame) -> DataFrame:
    return points.orderBy("league_name", "series", col("item").cast("int"))
