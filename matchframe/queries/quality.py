"""Data quality checks and repairs for the cleaned match table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from matchframe.operators import quality
from matchframe.plans.quarantine import quarantine_inconsistent_matches, repair_matches
from matchframe.schema import MATCH_KEY
from matchframe.sources.tables import read_history
from matchframe.sources.workspace import new_output_folder


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches and flag those with conflicting scores or results."""
    return quality.duplicate_matches(read_history(spark, data_dir))


DUPLICATE_MATCHES_SQL = """
SELECT league_name, match_date, home_team, away_team, count(*) AS copies,
       count(DISTINCT source_file) AS file_count, min(match_id) AS first_match_id,
       max(match_id) AS last_match_id, count(DISTINCT (fthg, ftag, ftr)) > 1 AS is_conflicting
FROM match_history WHERE home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def result_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine matches that fail consistency checks and return one row per rule violation."""
    output_dir = new_output_folder(spark, "quarantine")
    return quarantine_inconsistent_matches(
        read_history(spark, data_dir), output_dir
    ).select(
        "match_id",
        explode("broken_rules").alias("rule_name"),
        "league_name",
        "source_file",
    )


RESULT_CONSISTENCY_SQL = """
SELECT * FROM (
    SELECT match_id, unnest([
        if(home_team IS NULL OR away_team IS NULL, 'missing_team', NULL),
        if(home_team = away_team, 'same_team', NULL),
        if(fthg IS NULL OR ftag IS NULL, 'missing_score', NULL),
        if(ftr IN ('H', 'D', 'A'), NULL, 'unknown_result'),
        if(list_position(['A', 'D', 'H'], ftr) - 2 <> sign(fthg - ftag), 'result_mismatch', NULL),
        if(list_position(['A', 'D', 'H'], htr) - 2 <> sign(hthg - htag),
           'half_time_mismatch', NULL),
        if(hthg > fthg OR htag > ftag, 'half_time_exceeds', NULL),
        if(hst > home_shots OR ast > away_shots, 'shots_mismatch', NULL)
    ]) AS rule_name, league_name, source_file
    FROM match_history
)
WHERE rule_name IS NOT NULL
"""


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that differ only in case, surrounding spaces or Unicode normalization."""
    return quality.team_name_variants(read_history(spark, data_dir))


TEAM_NAME_VARIANTS_SQL = """
SELECT *, first(team) OVER (PARTITION BY name_key ORDER BY appearances DESC, team) AS usual_team
FROM (
    SELECT team, lower(trim(nfc_normalize(team), ' ')) AS name_key, count(*) AS appearances
    FROM (SELECT unnest([home_team, away_team]) AS team FROM match_history)
    WHERE team IS NOT NULL GROUP BY team
)
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
"""


def repair_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired match table for reporting and training; return each input row's status."""
    status_df = repair_matches(
        read_history(spark, data_dir), new_output_folder(spark, "repaired")
    )
    return status_df.select(
        "match_id", "status", "kept_match_id", *MATCH_KEY, "fthg", "ftag", "ftr"
    )


REPAIR_MATCH_HISTORY_SQL = f"""
WITH variants AS ({TEAM_NAME_VARIANTS_SQL}), renamed AS (
    SELECT m.* REPLACE (coalesce(h.usual_team, home_team) AS home_team,
                        coalesce(a.usual_team, away_team) AS away_team)
    FROM match_history m
    LEFT JOIN variants h ON h.team = home_team LEFT JOIN variants a ON a.team = away_team
), faults AS ({RESULT_CONSISTENCY_SQL.replace("match_history", "renamed")}), sound AS (
    SELECT match_id, max(match_id) OVER (PARTITION BY {", ".join(MATCH_KEY)}) AS kept_match_id
    FROM renamed ANTI JOIN faults USING (match_id)
)
SELECT match_id, CASE WHEN kept_match_id IS NULL THEN 'quarantined'
                      WHEN kept_match_id = match_id THEN 'kept' ELSE 'duplicate' END AS status,
       kept_match_id, {", ".join(MATCH_KEY)}, fthg, ftag, ftr
FROM renamed LEFT JOIN sound USING (match_id)
"""
