"""Tests for the outputs, failure handling and resumption of the cleaning, report and chart jobs."""

import pytest

from matchframe.operators.cleaning import CLEANED_COLUMNS
from matchframe.plans import end_to_end, publish
from matchframe.plans.preprocess import (
    NoSeasonFilesError,
    preprocess,
    write_without_empty_columns,
)
from matchframe.plans.quarantine import quarantine_inconsistent_matches
from matchframe.queries import ingest
from matchframe.queries.reports import PUBLISH_LEAGUE_REPORTS_SQL
from matchframe.sources.season_folders import SeasonFolders
from matchframe.sources.tables import history_path, read_table
from tests import brute_force, samples
from tests.comparison import assert_matches_sql, assert_same_rows, csv_rows
from tests.samples import make_match, make_season_file

# Synthetic season with two valid matches and one line that violates each cleaning rule.
SEASON_CSV = """Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HC,Time
02/01/20,Ash,Birch,1,0,H,,15:00
01/01/20,Birch,Ash,2.0,2,D,NA,15:00
01/01/99,Ash,Birch,1,0,H,7,15:00
soon,Ash,Birch,1,0,H,,15:00
03/01/20,,,,,,,
04/01/20,Ash,Birch,1,0,H,,15:00,
"""


@pytest.fixture
def leagues(spark):
    return samples.make_df(spark, "leagues", samples.LEAGUES)


@pytest.fixture
def files(spark):
    input_files = [
        make_season_file("north/a.csv", SEASON_CSV),
        make_season_file("south/empty.csv", ""),
    ]
    return samples.make_df(spark, "season_files", input_files)


def test_preprocess_writes_sorted_matches_and_audit_reports(files, leagues, tmp_path):
    preprocess(
        files.union(files.replace("north/a.csv", "north/b.csv")), leagues, tmp_path
    )
    summary = preprocess(files, leagues, tmp_path)

    matches = csv_rows(tmp_path / "matches")
    populated_columns = ["match_date", "home_team", "away_team", "fthg", "ftag", "ftr"]
    assert list(matches[0]) == [
        *populated_columns,
        "source_file",
        "league_name",
        "line_no",
    ]
    assert [m["match_date"] for m in matches] == ["2020-01-01", "2020-01-02"]
    assert [m["fthg"] for m in matches] == ["2", "1"]

    assert summary.rows_per_league == {"North": 2}
    assert summary.missing_leagues == ["Absent"]
    file_report = csv_rows(tmp_path / "file_report")
    assert [(f["file_path"], f["status"], f["rows_read"]) for f in file_report] == [
        ("north/a.csv", "loaded", "5"),
        ("south/empty.csv", "skipped", "0"),
    ]
    league_report = {
        row["league_name"]: row for row in csv_rows(tmp_path / "league_report")
    }
    assert (
        league_report["North"]["rows_kept"],
        league_report["Absent"]["is_missing"],
    ) == ("2", "true")
    rule_report = csv_rows(tmp_path / "rule_report")
    assert [(rule["rule"], rule["rows_removed"]) for rule in rule_report[:4]] == [
        (rule, "1")
        for rule in ("rows_too_wide", "no_date", "out_of_range", "blank_match")
    ]
    assert {rule["column_removed"] for rule in rule_report[4:]} == set(
        CLEANED_COLUMNS
    ) - set(matches[0])


def test_nothing_is_written_if_no_file_loads(files, leagues, tmp_path):
    with pytest.raises(NoSeasonFilesError):
        end_to_end.files_to_reports(
            files.filter("file_path like 'south%'"), leagues, tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_preprocess_from_folders_matches_reference(spark, leagues, tmp_path):
    root = tmp_path / "down loads [100%]"
    input_files = [
        *samples.edge_case_files(),
        make_season_file("north/a 5%+.csv", SEASON_CSV),
    ]
    for file in input_files:
        (root / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["file_path"]).write_bytes(file["file_bytes"])
    summary = preprocess(
        SeasonFolders.of(leagues, root).read(), leagues, tmp_path / "out"
    )

    expected = brute_force.cleaned_matches(input_files, samples.LEAGUES)
    assert_same_rows(
        [
            (m["source_file"], int(m["line_no"]))
            for m in csv_rows(tmp_path / "out" / "matches")
        ],
        [(m["source_file"], m["line_no"]) for m in expected],
    )
    assert summary.files_skipped == 4


def test_cleaned_batch_is_written_without_empty_columns(spark, awkward_data, tmp_path):
    write_without_empty_columns(
        read_table(spark, awkward_data, "staged_rows"), tmp_path
    )
    output_df = spark.read.parquet(str(tmp_path / "matches"))
    assert output_df.columns == [
        "row_id",
        *[name for name in CLEANED_COLUMNS if name != "hhw"],
    ]


def test_invalid_match_is_quarantined_once_with_all_violations(spark, tmp_path):
    rows = [
        make_match(1, "2020-01-01", "Ash", "Birch"),
        make_match(2, "2020-01-01", "Ash", "Ash", ftr="A"),
    ]
    quarantine_inconsistent_matches(samples.make_history_df(spark, rows), tmp_path)
    quarantined_df = spark.read.parquet(str(tmp_path / "inconsistent_matches"))
    violations = ["same_team", "result_mismatch"]
    assert_same_rows(
        quarantined_df.select("match_id", "broken_rules"), [(2, violations)]
    )


@pytest.fixture(scope="module")
def published(spark, awkward_data, small_data, tmp_path_factory):
    """Publish reports and charts for one dataset, then overwrite them with those of another."""
    output_dir = tmp_path_factory.mktemp("published")
    for data_dir in (awkward_data, small_data):
        publish.publish_reports(spark, history_path(data_dir), output_dir / "reports")
        publish.publish_charts(spark, output_dir / "reports", output_dir / "charts")
    return output_dir


@pytest.mark.parametrize(
    ("table", "order"),
    [
        ("reports/total_matches", lambda r: (r["league_name"], int(r["season_year"]))),
        ("reports/avg_goals", lambda r: (r["league_name"], int(r["season_year"]))),
        ("reports/ftr_dist", lambda r: (r["league_name"], -int(r["cnt"]))),
        ("reports/top_winrate", lambda r: (-float(r["win_rate_pct"]), -int(r["wins"]))),
        ("reports/home_adv", lambda r: -float(r["home_advantage_points"])),
        (
            "charts/ftr_distribution",
            lambda r: (r["league_name"], "HDA".index(r["series"][0])),
        ),
        ("charts/avg_goals_trend", lambda r: (r["series"], int(r["item"]))),
        ("charts/avg_goals_home_away", lambda r: (r["series"], int(r["item"]))),
        ("charts/home_advantage", lambda r: float(r["value"])),
        ("charts/top_winrate_top10", lambda r: float(r["value"])),
    ],
)
def test_each_table_is_overwritten_with_single_sorted_file(published, table, order):
    rows = csv_rows(published / table)
    assert len(list((published / table).glob("*.csv"))) == 1
    assert len(rows) > 1
    assert rows == sorted(rows, key=order)
    assert "North" not in {row["league_name"] for row in rows}


def test_cleaned_table_is_registered_as_sql_view(spark, awkward_data):
    publish.register_matches(spark, history_path(awkward_data))
    assert spark.sql("SELECT count(*) FROM matches").first()[0] == len(
        samples.edge_case_matches()
    )


def test_stage_raises_descriptive_error_for_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Cleaned match table not found"):
        publish.publish_reports(spark, tmp_path / "matches", tmp_path / "reports")
    with pytest.raises(FileNotFoundError, match="Report ftr_dist not found"):
        publish.publish_charts(spark, tmp_path / "reports", tmp_path / "charts")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("folder", ["small_data", "awkward_data"])
def test_reports_from_files_equal_reports_from_cleaned_matches(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    input_tables = [
        samples.read_rows(data_dir, name) for name in ("season_files", "leagues")
    ]
    cleaned_rows = [
        {**m, "match_id": n}
        for n, m in enumerate(brute_force.cleaned_matches(*input_tables))
    ]
    assert_matches_sql(
        ingest.files_to_reports(spark, data_dir),
        samples.write_tables(tmp_path, match_history=cleaned_rows),
        PUBLISH_LEAGUE_REPORTS_SQL,
    )


def test_resumed_run_reuses_completed_stage_outputs(
    spark, files, leagues, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    end_to_end.files_to_reports(
        files.replace("north/a.csv", "south/a.csv"), leagues, tmp_path
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "publish_reports", raise_interrupted)
        end_to_end.files_to_reports(files, leagues, tmp_path)
    end_to_end.files_to_reports(files.limit(0), leagues, tmp_path, resume=True)

    totals_df = publish.read_report(spark, tmp_path / "reports", "total_matches")
    assert_same_rows(totals_df, [("North", 2020, 2)])
    assert [bar["label"] for bar in csv_rows(tmp_path / "charts/home_advantage")] == [
        "North 1.500"
    ]
