"""End-to-end CLI tests, from league folders on disk to a printed prediction."""

import re

import pytest

from matchframe.cli import main
from matchframe.queries.streams import STREAM_H2H_SQL
from matchframe.queries.updates import MERGE_RESULT_FEED_SQL
from matchframe.streaming.ingest import read_ingested
from matchframe.streaming.summaries import read_head_to_head
from tests import samples
from tests.comparison import assert_matches_sql, csv_rows


def run(command_line: str, *extra_args: str) -> int:
    return main([*command_line.split(), *extra_args])


def test_documented_workflow_runs_end_to_end(spark, tmp_path, capsys, caplog):
    (tmp_path / "raw/north").mkdir(parents=True)
    (tmp_path / "raw/north/all.csv").write_text(
        samples.make_season_csv(samples.valid_matches(200))
    )
    matches_arg = f"--matches {tmp_path}/cleaned/matches"
    leagues_arg = "--leagues North=north,South"

    assert (
        run(f"clean --files {tmp_path}/raw {leagues_arg} --output {tmp_path}/cleaned")
        == 0
    )
    assert "No folder or no season file for: South" in caplog.text
    assert run(f"reports {matches_arg} --output {tmp_path}/reports") == 0
    assert run(f"charts --reports {tmp_path}/reports --output {tmp_path}/charts") == 0
    assert len(csv_rows(tmp_path / "charts/top_winrate_top10")) == len(
        samples.VALID_TEAMS
    )
    assert run(f"sql {matches_arg}", "SELECT count(*) FROM matches") == 0
    assert "|200 " in capsys.readouterr().out

    assert run(f"train {matches_arg} --output {tmp_path}/model") == 0
    assert run(f"predict --bundle {tmp_path}/model/bundle {matches_arg} oak Ash") == 0
    home_win_pct, away_win_pct = map(
        float, re.findall(r"([\d.]+)%", capsys.readouterr().out)
    )
    assert home_win_pct > 50 > away_win_pct
    assert run(f"predict --bundle {tmp_path}/model/bundle Oak Nobody") == 1
    assert "no_away_history" in caplog.text

    fixture = {"fixture_id": 1, "home_team": "Oak", "away_team": "Ash"}
    fixtures_arg = f"--fixtures {samples.write_tables(tmp_path, fixtures=[fixture])}/fixtures.parquet"
    for command, table in (("score", "scores"), ("stream-scores", "table")):
        input_args = f"--bundle {tmp_path}/model/bundle {fixtures_arg} {matches_arg}"
        assert run(f"{command} {input_args} --output {tmp_path}/{command}") == 0
        (prediction,) = spark.read.parquet(str(tmp_path / command / table)).collect()
        assert 100 * prediction["p_home"] == pytest.approx(home_win_pct, abs=0.005)


@pytest.mark.parametrize(
    ("command", "input_option", "table"),
    [
        ("replace-files", "--staged {}/staged_rows.parquet", "matches"),
        ("upsert", "--staged {}/staged_rows.parquet", "matches"),
        ("refresh-reports", "--feed {}/result_feed.parquet", "report"),
        ("refresh-features", "--feed {}/result_feed.parquet", "features"),
    ],
)
def test_update_commands_commit_initial_load_then_changes(
    spark, tmp_path, awkward_data, command, input_option, table
):
    input_args = f"--matches {awkward_data}/match_history.parquet {input_option.format(awkward_data)}"
    assert run(f"{command} --table {tmp_path} {input_args}") == 0
    assert len(list((tmp_path / table / "commits").glob("*.json"))) == 2


def test_batch_and_streaming_ingestion_row_counts_match(spark, tmp_path, awkward_data):
    input_args = f"--files {awkward_data}/season_files.parquet --leagues {awkward_data}/leagues.parquet"
    assert run(f"files-to-reports {input_args} --output {tmp_path}/batch --resume") == 0
    assert run(f"stream-files {input_args} --output {tmp_path}/stream") == 0
    batch_counts = [
        int(row["matches"])
        for row in csv_rows(tmp_path / "batch/reports/total_matches")
    ]
    assert sum(batch_counts) == read_ingested(spark, tmp_path / "stream").count() > 0


def test_summary_streams_run_concurrently(spark, tmp_path, awkward_data):
    matches_path = f"{awkward_data}/match_history.parquet"
    assert run(f"stream-summaries --matches {matches_path} --output {tmp_path}") == 0
    assert not spark.streams.active
    h2h_df = read_head_to_head(spark, tmp_path / "head_to_head")
    assert_matches_sql(h2h_df, awkward_data, STREAM_H2H_SQL)


def test_runs_query_by_name(spark, tmp_path, awkward_data, caplog):
    assert run(f"query ftr_pivot --data {awkward_data} --output {tmp_path}") == 0
    assert spark.read.parquet(str(tmp_path / "ftr_pivot")).count() == 5
    assert run(f"query no_such_query --data {awkward_data}") == 1
    assert "choose from" in caplog.text
