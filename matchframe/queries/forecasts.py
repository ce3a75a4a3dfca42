"""Evaluation metrics for bookmaker forecasts on the holdout period."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.models import market, metrics
from matchframe.sources.tables import read_history, read_table

_FORECASTS_SQL = """
SELECT bookmaker, is_closing, ftr, away_odds / (home_odds + away_odds) AS p,
       if(home_odds < away_odds, 'H', 'A') AS pred
FROM match_odds JOIN match_history USING (match_id)
WHERE isfinite(home_odds) AND isfinite(away_odds) AND home_odds > 1 AND away_odds > 1
  AND match_date >= DATE '2022-01-01' AND ftr IN ('H', 'A')
"""


def _class_scores_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, label, correct / greatest(predicted, 1) AS "precision",
           correct / greatest(support, 1) AS recall,
           2 * correct / (predicted + support) AS f1, support
    FROM (
        SELECT {group_keys}, label, count(*) FILTER (ftr = label) AS support,
               count(*) FILTER (pred = label) AS predicted, count(*) FILTER (pred = ftr) AS correct
        FROM (SELECT *, unnest(list_distinct([ftr, pred])) AS label FROM ({_FORECASTS_SQL}))
        GROUP BY ALL
    )
    """


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and log loss for each bookmaker's closing and pre-closing odds."""
    return metrics.overall_metrics(
        _read_forecasts(spark, data_dir), by=["bookmaker", "is_closing"]
    )


FORECAST_METRICS_SQL = f"""
SELECT bookmaker, is_closing, count(*) AS forecasts, avg(if(pred = ftr, 1, 0)) AS accuracy,
       macro_f1, avg(-ln(greatest(if(ftr = 'H', p, 1 - p), 1e-15))) AS log_loss
FROM ({_FORECASTS_SQL})
JOIN (
    SELECT bookmaker, is_closing, avg(f1) AS macro_f1
    FROM ({_class_scores_sql("bookmaker, is_closing")}) GROUP BY ALL
) USING (bookmaker, is_closing)
GROUP BY ALL
"""


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per bookmaker and result class."""
    report = metrics.class_report(_read_forecasts(spark, data_dir), by=["bookmaker"])
    return report.select("bookmaker", "label", "precision", "recall", "f1", "support")


FORECAST_CLASS_REPORT_SQL = f"""
WITH classes AS ({_class_scores_sql("bookmaker")})
SELECT * FROM classes
UNION ALL
SELECT bookmaker, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY bookmaker
UNION ALL
SELECT bookmaker, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY bookmaker
"""


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed home win rates per bookmaker in ten probability bins."""
    return metrics.calibration(_read_forecasts(spark, data_dir), by=["bookmaker"])


FORECAST_CALIBRATION_SQL = f"""
SELECT bookmaker, least(floor(10 * p + 1e-9), 9)::INT AS band, count(*) AS forecasts,
       avg(p) AS mean_p_home, avg(if(ftr = 'H', 1, 0)) AS home_win_share,
       avg(pow(p - if(ftr = 'H', 1, 0), 2)) AS brier_score
FROM ({_FORECASTS_SQL}) GROUP BY ALL
"""


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    odds = read_table(spark, data_dir, "match_odds")
    return market.get_bookmaker_forecasts(odds, read_history(spark, data_dir))
