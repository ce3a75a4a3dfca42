"""Feature engineering queries: team form, head-to-head records and model input."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.models import dataset
from matchframe.models.bundle import save_snapshots
from matchframe.operators import head_to_head
from matchframe.operators.features import ALL_FEATURES, BASE_FEATURES, build_features
from matchframe.operators.fixtures import Snapshots
from matchframe.operators.form import (
    LONG_FORM,
    SHORT_FORM,
    SHOTS_FORM,
    side_column_names,
    with_form,
)
from matchframe.sources.tables import read_history
from matchframe.sources.workspace import new_output_folder


def _side_form_sql(
    venue: str, goals: str, conceded: str, shots: str, shots_against: str, win: str
) -> str:
    points = f"CASE ftr WHEN '{win}' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 WHEN 'A' THEN 0 END"

    def rolling_avg(
        name: str, expr: str, window_size: int = 5, min_periods: int = 3
    ) -> str:
        window = (
            f"(PARTITION BY {venue}_team ORDER BY match_date, match_id "
            f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        )
        return (
            f"if(count({expr}) OVER {window} >= {min_periods}, avg({expr}) OVER {window}, NULL) "
            f"AS {venue}_{name}"
        )

    return ", ".join(
        [
            rolling_avg("avg_gf", goals),
            rolling_avg("avg_ga", conceded),
            rolling_avg("avg_pts", points),
            rolling_avg("win_rate", f"({points}) // 3"),
            rolling_avg("avg_gf_long", goals, 10, 5),
            rolling_avg("avg_pts_long", points, 10, 5),
            rolling_avg("avg_sot_for", shots),
            rolling_avg("avg_sot_against", shots_against),
        ]
    )


_FORM_SQL = f"""
SELECT *, home_avg_pts - home_avg_pts_long AS home_momentum,
       away_avg_pts - away_avg_pts_long AS away_momentum
FROM (
    SELECT *, {_side_form_sql("home", "fthg", "ftag", "hst", "ast", "H")},
           {_side_form_sql("away", "ftag", "fthg", "ast", "hst", "A")}
    FROM match_history WHERE home_team IS NOT NULL AND away_team IS NOT NULL
)
"""


def form_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean goals, points and win rate over its prior five home/away matches."""
    return with_form(read_history(spark, data_dir)).select(
        "match_id", *side_column_names(SHORT_FORM)
    )


FORM_SHORT_SQL = f"""
SELECT match_id, home_avg_gf, home_avg_ga, home_avg_pts, home_win_rate,
       away_avg_gf, away_avg_ga, away_avg_pts, away_win_rate
FROM ({_FORM_SQL})
"""


def form_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over its prior ten home/away matches, and its momentum."""
    feature_columns = side_column_names([*LONG_FORM, "momentum"])
    return with_form(read_history(spark, data_dir)).select("match_id", *feature_columns)


FORM_LONG_SQL = f"""
SELECT match_id, home_avg_gf_long, home_avg_pts_long, home_momentum,
       away_avg_gf_long, away_avg_pts_long, away_momentum
FROM ({_FORM_SQL})
"""


def shots_on_target_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's shots on target for and against over its prior five home/away matches."""
    return with_form(read_history(spark, data_dir)).select(
        "match_id", *side_column_names(SHOTS_FORM)
    )


SHOTS_ON_TARGET_FORM_SQL = f"""
SELECT match_id, home_avg_sot_for, home_avg_sot_against, away_avg_sot_for, away_avg_sot_against
FROM ({_FORM_SQL})
"""


def recent_meetings_sql(relation: str, key: str, join_condition: str = "true") -> str:
    """Build SQL for the head-to-head record of each row in ``relation``.

    Uses the last five meetings (aliased ``m``) that satisfy ``join_condition``.
    """
    return f"""
    SELECT {key},
           count(*) FILTER (winner = 'host') / greatest(count(met), 1) AS h2h_home_wins,
           count(*) FILTER (winner = 'visitor') / greatest(count(met), 1) AS h2h_away_wins,
           count(met) FILTER (winner IS NULL) / greatest(count(met), 1) AS h2h_draws,
           count(met)::DOUBLE AS h2h_matches
    FROM (
        SELECT r.{key}, m.match_id AS met,
               CASE WHEN m.ftr IN ('H', 'A')
                    THEN if((m.ftr = 'H') = (m.home_team = r.home_team), 'host', 'visitor')
               END AS winner
        FROM {relation} r LEFT JOIN (
            SELECT *, home_team AS one, away_team AS other FROM match_history
            UNION ALL
            SELECT *, away_team, home_team FROM match_history WHERE home_team <> away_team
        ) m ON m.one = r.home_team AND m.other = r.away_team AND {join_condition}
        QUALIFY row_number() OVER (
            PARTITION BY r.{key} ORDER BY m.match_date DESC, m.match_id DESC) <= 5
    )
    GROUP BY {key}
    """


def h2h_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's head-to-head record over the last five meetings before its date."""
    return head_to_head.h2h_history(read_history(spark, data_dir))


H2H_HISTORY_SQL = recent_meetings_sql(
    "(SELECT * FROM match_history WHERE home_team IS NOT NULL AND away_team IS NOT NULL)",
    "match_id",
    "m.match_date < r.match_date",
)

_ALL_VALUES_SQL = f"""
SELECT *, home_avg_gf - away_avg_gf AS diff_avg_gf, home_avg_ga - away_avg_ga AS diff_avg_ga,
       home_avg_pts - away_avg_pts AS diff_avg_pts, home_win_rate - away_win_rate AS diff_win_rate,
       home_momentum - away_momentum AS diff_momentum, h2h_home_wins - h2h_away_wins AS diff_h2h,
       home_avg_sot_for - away_avg_sot_for AS diff_sot_for,
       home_avg_sot_against - away_avg_sot_against AS diff_sot_against
FROM ({_FORM_SQL}) JOIN ({H2H_HISTORY_SQL}) USING (match_id)
"""
_COMPLETE_SQL = (
    f"SELECT * FROM ({_ALL_VALUES_SQL}) WHERE {' + '.join(ALL_FEATURES)} IS NOT NULL"
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26 features for every match with sufficient history."""
    return build_features(read_history(spark, data_dir)).published()


FEATURE_TABLE_SQL = f"""
SELECT match_id, match_date, league_name, ftr, {", ".join(ALL_FEATURES)} FROM ({_COMPLETE_SQL})
"""


def feature_table_without_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24 features that do not require shots on target, covering more matches."""
    return build_features(read_history(spark, data_dir).drop("hst", "ast")).published()


FEATURE_TABLE_WITHOUT_SHOTS_SQL = f"""
SELECT match_id, match_date, league_name, ftr, {", ".join(BASE_FEATURES)}
FROM ({_ALL_VALUES_SQL}) WHERE {" + ".join(BASE_FEATURES)} IS NOT NULL
"""


def team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each team's latest home and away form as two tables and return their union."""
    output_dir = new_output_folder(spark, "snapshots")
    snapshots = save_snapshots(
        spark, Snapshots.take(read_history(spark, data_dir)), output_dir
    )
    return snapshots.home.unionByName(snapshots.away)


def _snapshots_sql(venue: str) -> str:
    return f"""
    SELECT {venue}_team AS team, '{venue}' AS venue, match_id, match_date,
           {venue}_avg_gf AS avg_gf, {venue}_avg_ga AS avg_ga, {venue}_avg_pts AS avg_pts,
           {venue}_win_rate AS win_rate, {venue}_avg_gf_long AS avg_gf_long,
           {venue}_avg_pts_long AS avg_pts_long, {venue}_momentum AS momentum,
           {venue}_avg_sot_for AS avg_sot_for, {venue}_avg_sot_against AS avg_sot_against
    FROM complete
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) = 1
    """


TEAM_SNAPSHOTS_SQL = f"""
WITH complete AS ({_COMPLETE_SQL})
{_snapshots_sql("home")} UNION ALL {_snapshots_sql("away")}
"""

_DECISIVE_SQL = f"""
SELECT *, if(match_date < DATE '2022-01-01', 'train', 'test') AS split_name
FROM ({FEATURE_TABLE_SQL}) WHERE ftr IN ('H', 'A')
"""


def weighted_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split non-draw matches into train and test, with balanced class weights on training rows."""
    return dataset.build_weighted_split(build_features(read_history(spark, data_dir)))


WEIGHTED_TRAINING_SPLIT_SQL = f"""
SELECT match_id, match_date, ftr, split_name,
       if(split_name = 'train',
          count(*) OVER split / count(DISTINCT ftr) OVER split / count(*) OVER result,
          NULL) AS class_weight
FROM ({_DECISIVE_SQL})
WINDOW split AS (PARTITION BY split_name), result AS (PARTITION BY split_name, ftr)
"""


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode non-draw matches as a label and a feature array with the league one-hot encoded."""
    return dataset.encoded(build_features(read_history(spark, data_dir)))


ENCODE_FEATURES_SQL = f"""
WITH decisive AS ({_DECISIVE_SQL})
SELECT match_id, split_name, if(ftr = 'H', 1, 0) AS label,
       (list_position(known, league_name) - 1)::INT AS league_index,
       [{", ".join(ALL_FEATURES)}] || [(name = league_name)::DOUBLE FOR name IN known] AS features
FROM (
    SELECT *, (SELECT coalesce(list_sort(list(DISTINCT league_name)), [])
               FROM decisive WHERE split_name = 'train') AS known
    FROM decisive
)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and standard deviation between the train and test splits."""
    return dataset.compute_feature_drift(build_features(read_history(spark, data_dir)))


FEATURE_DRIFT_SQL = f"""
SELECT *, if(train_std >= 1e-9, (test_mean - train_mean) / train_std, NULL) AS mean_shift
FROM (
    SELECT feature,
           avg(value) FILTER (split_name = 'train') AS train_mean,
           avg(value) FILTER (split_name = 'test') AS test_mean,
           stddev_pop(value) FILTER (split_name = 'train') AS train_std,
           stddev_pop(value) FILTER (split_name = 'test') AS test_std
    FROM (SELECT unnest({list(ALL_FEATURES)}) AS feature)
    LEFT JOIN (
        SELECT split_name, unnest({list(ALL_FEATURES)}) AS feature,
               unnest([{", ".join(ALL_FEATURES)}]) AS value
        FROM ({_DECISIVE_SQL})
    ) USING (feature)
    GROUP BY feature
)
"""
