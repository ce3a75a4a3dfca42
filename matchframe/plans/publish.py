"""Jobs that publish league reports from the cleaned table and chart tables from the reports."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, asc_nulls_last, col, desc, lit

from matchframe.operators import charts, reports
from matchframe.session import run_concurrently
from matchframe.sources import filesystem
from matchframe.sources.csv_tables import read_csv, write_csv
from matchframe.sources.matches import load_matches, with_all_columns
from matchframe.sources.workspace import materialized

MATCHES_VIEW = "matches"
MEASURES_SCHEMA = (
    "report string, league_name string, item string, measure string, value double"
)


class Report(NamedTuple):
    """A report definition: schema, optional key column within each league, and sort order."""

    schema: str
    item: str | None
    order: Callable[[], list[Column | str]]


class Chart(NamedTuple):
    """A chart table definition: source report, transformation to data points, and sort order."""

    report: str
    points: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column | str]]


REPORTS = {
    "total_matches": Report(
        "league_name string, season_year bigint, matches bigint",
        item="season_year",
        order=lambda: ["league_name", "season_year"],
    ),
    "ftr_dist": Report(
        "league_name string, ftr string, cnt bigint, pct double",
        item="ftr",
        order=lambda: ["league_name", desc("cnt"), asc_nulls_last("ftr")],
    ),
    "avg_goals": Report(
        "league_name string, season_year bigint, "
        "avg_home_goals double, avg_away_goals double, avg_total_goals double",
        item="season_year",
        order=lambda: ["league_name", "season_year"],
    ),
    "top_winrate": Report(
        "league_name string, team string, wins bigint, played bigint, win_rate_pct double",
        item="team",
        order=reports.best_first,
    ),
    "home_adv": Report(
        "league_name string, avg_home_points_per_match double, "
        "avg_away_points_per_match double, home_advantage_points double",
        item=None,
        order=lambda: [desc("home_advantage_points"), "league_name"],
    ),
}


def _by_year() -> list[Column | str]:
    return ["league_name", "series", col("item").cast("int")]


def _by_rising_value() -> list[Column | str]:
    return ["value", "league_name", "item"]


def _by_result() -> list[Column | str]:
    result_names = lit(list(charts.RESULT_NAMES.values()))
    return ["league_name", array_position(result_names, col("series"))]


CHARTS = {
    "ftr_distribution": Chart("ftr_dist", charts.ftr_distribution, _by_result),
    "avg_goals_trend": Chart("avg_goals", charts.avg_goals_trend, _by_year),
    "avg_goals_home_away": Chart("avg_goals", charts.avg_goals_home_away, _by_year),
    "home_advantage": Chart("home_adv", charts.home_advantage, _by_rising_value),
    "top_winrate_top10": Chart(
        "top_winrate", charts.top_winrate_top10, _by_rising_value
    ),
}


def register_matches(
    spark: SparkSession, matches_path: str, ordered: bool = True
) -> DataFrame:
    """Load the cleaned table with all match columns and register the ``matches`` temp view."""
    loaded = load_matches(spark, matches_path, ["match_date", "league_name"], ordered)
    matches = with_all_columns(loaded)
    matches.createOrReplaceTempView(MATCHES_VIEW)
    return matches


def publish_reports(spark: SparkSession, matches_path: str, report_dir: str) -> None:
    """Write each of the five league reports as a CSV table, overwriting any existing output.

    The matches are scanned twice: once for the team report and once for the other four.
    """
    matches = register_matches(spark, matches_path, ordered=False)

    def publish(name: str, df: DataFrame) -> None:
        write_csv(df, filesystem.join(report_dir, name), REPORTS[name].order())

    def publish_league_reports() -> None:
        with materialized(
            reports.preaggregate_matches(matches), "match-counts"
        ) as counts:
            report_dfs = {
                "total_matches": reports.total_matches(counts),
                "ftr_dist": reports.ftr_dist(counts),
                "avg_goals": reports.avg_goals(counts),
                "home_adv": reports.home_adv(counts),
            }
            run_concurrently(
                spark, [partial(publish, name, df) for name, df in report_dfs.items()]
            )

    top_teams = reports.top_winrate(matches).drop("ranking")
    run_concurrently(
        spark, [publish_league_reports, partial(publish, "top_winrate", top_teams)]
    )


def read_report(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read a published report with its declared schema, raising an error if it is missing."""
    path = filesystem.join(report_dir, name)
    return read_csv(spark, path, f"Report {name}", REPORTS[name].schema)


def read_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read all published reports in long format: one row per report, league, item and measure."""

    def unpivot_report(name: str) -> DataFrame:
        df = read_report(spark, report_dir, name)
        item = REPORTS[name].item
        measures = [
            col(c).cast("double") for c in df.columns if c not in ("league_name", item)
        ]
        item_text = (col(item) if item else lit(None)).cast("string").alias("item")
        return df.select(
            lit(name).alias("report"), "league_name", item_text, *measures
        ).unpivot(["report", "league_name", "item"], None, "measure", "value")

    return reduce(DataFrame.unionByName, map(unpivot_report, REPORTS))


def publish_charts(spark: SparkSession, report_dir: str, chart_dir: str) -> None:
    """Write each chart's data points as a CSV table, using only the published reports."""
    report_names = dict.fromkeys(chart.report for chart in CHARTS.values())
    report_dfs = {name: read_report(spark, report_dir, name) for name in report_names}

    def publish(name: str, chart: Chart) -> None:
        points = chart.points(report_dfs[chart.report])
        write_csv(points, filesystem.join(chart_dir, name), chart.order())

    run_concurrently(
        spark, [partial(publish, name, chart) for name, chart in CHARTS.items()]
    )


def read_charts(spark: SparkSession, chart_dir: str) -> DataFrame:
    """Union all published chart tables, adding a ``chart`` column with each chart's name."""

    def read_chart(name: str) -> DataFrame:
        path = filesystem.join(chart_dir, name)
        df = read_csv(spark, path, f"Chart {name}", charts.CHART_SCHEMA)
        return df.select(lit(name).alias("chart"), "*")

    return reduce(DataFrame.unionByName, map(read_chart, CHARTS))
