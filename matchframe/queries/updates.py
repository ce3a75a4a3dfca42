"""Incremental loads and corrections, each applied to a table seeded from the match history."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.features import ALL_FEATURES
from matchframe.plans.corrections import CorrectedMatches, StoredFeatures, YearlyReports
from matchframe.plans.loads import ORIGIN_KEY, MatchUpsertTable, FileOverwriteTable
from matchframe.queries.features import FEATURE_TABLE_SQL
from matchframe.queries.ingest import CLEAN_STAGED_ROWS_SQL
from matchframe.schema import FEED_COLUMNS, FILE_KEY
from matchframe.sources.tables import read_history, read_table
from matchframe.sources.workspace import new_output_folder

_MATCH_VALUES = (
    "match_date",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
    "ftr",
    "hst",
    "ast",
)
_VALUES_SQL = ", ".join(_MATCH_VALUES)


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each staged file's previously loaded rows and return the stored matches."""
    job = FileOverwriteTable(spark, new_output_folder(spark, "matches-by-file"))
    job.store(read_history(spark, data_dir))
    job.load(read_table(spark, data_dir, "staged_rows"))
    return job.table.read().select(*ORIGIN_KEY, *FILE_KEY, *_MATCH_VALUES)


REPLACE_REDELIVERED_FILES_SQL = f"""
SELECT 'history' AS origin, match_id AS origin_id, league_name, source_file, {_VALUES_SQL}
FROM match_history ANTI JOIN staged_rows USING (league_name, source_file)
UNION ALL
SELECT 'staged', row_id, league_name, source_file, {_VALUES_SQL} FROM ({CLEAN_STAGED_ROWS_SQL})
"""


def upsert_staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows and return the latest record for each match."""
    job = MatchUpsertTable(spark, new_output_folder(spark, "current-matches"))
    job.store(read_history(spark, data_dir))
    job.upsert(read_table(spark, data_dir, "staged_rows"))
    return job.table.read().select(*FEED_COLUMNS, "source_file", "change_kind")


UPSERT_STAGED_MATCHES_SQL = f"""
SELECT league_name, {_VALUES_SQL}, source_file,
       CASE WHEN NOT is_staged THEN 'kept'
            WHEN bool_and(is_staged) OVER listings THEN 'inserted' ELSE 'updated' END AS change_kind
FROM (
    SELECT *, false AS is_staged, match_id AS row_id FROM match_history
    UNION ALL BY NAME
    SELECT *, true AS is_staged FROM ({CLEAN_STAGED_ROWS_SQL})
)
WHERE home_team IS NOT NULL AND away_team IS NOT NULL
WINDOW listings AS (PARTITION BY league_name, match_date, home_team, away_team)
QUALIFY row_number() OVER (listings ORDER BY is_staged DESC, row_id DESC) = 1
"""


def merge_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's late results, corrections and deletes and return the stored matches."""
    job = CorrectedMatches(spark, new_output_folder(spark, "corrected-matches"))
    job.store(read_history(spark, data_dir))
    job.merge(read_table(spark, data_dir, "result_feed"))
    return job.read().select("match_id", *FEED_COLUMNS, "change_kind")


STANDING_MESSAGES_SQL = """
SELECT * FROM result_feed
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY published_at DESC, message_id DESC) = 1
    AND NOT is_void
"""

MERGE_RESULT_FEED_SQL = f"""
SELECT match_id, league_name, {_VALUES_SQL}, 'kept' AS change_kind
FROM match_history ANTI JOIN result_feed USING (match_id)
UNION ALL
SELECT match_id, league_name, {_VALUES_SQL},
       if(match_id IN (SELECT match_id FROM match_history), 'updated', 'inserted')
FROM ({STANDING_MESSAGES_SQL})
"""


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the league-years affected by the feed and return the stored yearly reports."""
    history = read_history(spark, data_dir)
    job = YearlyReports(spark, new_output_folder(spark, "yearly-reports"))
    job.store(history)
    job.refresh(history, read_table(spark, data_dir, "result_feed"))
    return job.table.read()


def yearly_report_sql(matches: str) -> str:
    """Build SQL for a table's match counts, result counts and average goals per league and year."""
    return f"""
    SELECT league_name, year(match_date) AS season_year, count(*) AS matches,
           count(*) FILTER (ftr = 'H') AS home_wins, count(*) FILTER (ftr = 'D') AS draws,
           count(*) FILTER (ftr = 'A') AS away_wins, avg(fthg) AS avg_home_goals,
           avg(ftag) AS avg_away_goals, avg(fthg::BIGINT + ftag) AS avg_total_goals
    FROM {matches} GROUP BY ALL
    """


REFRESH_REPORTS_SQL = f"""
WITH touched AS (
    SELECT league_name, year(match_date) AS season_year, true AS is_touched
    FROM match_history SEMI JOIN result_feed USING (match_id)
    UNION
    SELECT league_name, year(match_date), true FROM ({STANDING_MESSAGES_SQL})
)
SELECT r.*, is_touched IS NOT NULL AS is_refreshed
FROM ({yearly_report_sql(f"({MERGE_RESULT_FEED_SQL})")}) r
LEFT JOIN touched USING (league_name, season_year)
"""


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table from the feed and return the inserted, updated and deleted rows."""
    history = read_history(spark, data_dir)
    job = StoredFeatures(spark, new_output_folder(spark, "stored-features"))
    job.store(history)
    return job.refresh(history, read_table(spark, data_dir, "result_feed"))


REFRESH_FEATURE_TABLE_SQL = f"""
WITH merged AS ({MERGE_RESULT_FEED_SQL}),
     b AS ({FEATURE_TABLE_SQL}),
     a AS ({FEATURE_TABLE_SQL.replace("match_history", "merged")})
SELECT * FROM (
    SELECT coalesce(a.match_id, b.match_id) AS match_id,
           CASE WHEN b.match_id IS NULL THEN 'inserted' WHEN a.match_id IS NULL THEN 'deleted'
                WHEN a.match_date <> b.match_date OR a.league_name <> b.league_name
                  OR a.ftr IS DISTINCT FROM b.ftr
                  OR greatest({", ".join(f"abs(a.{name} - b.{name})" for name in ALL_FEATURES)})
                     > 1e-9 THEN 'updated'
           END AS change_kind,
           a.* EXCLUDE (match_id)
    FROM a FULL JOIN b ON a.match_id = b.match_id
)
WHERE change_kind IS NOT NULL
"""
