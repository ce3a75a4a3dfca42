"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchframe.queries import streams
from matchframe.sources.season_folders import SeasonFolders
from matchframe.sources.tables import stream_table
from matchframe.streaming import ingest, summaries, win_rates
from tests import brute_force, samples
from tests.comparison import assert_matches_sql, assert_same_rows


def write_shuffled_batches(
    input_dir: Path, table_name: str, rows: list[dict], count: int = 3
) -> Iterator[int]:
    """Write shuffled rows in batches, setting each file's mtime a year before the previous one."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True)
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    for batch_id in range(count):
        path = table_dir / f"{batch_id}.parquet"
        pq.write_table(
            samples.make_arrow_table(table_name, shuffled_rows[batch_id::count]), path
        )
        os.utime(path, (0, path.stat().st_mtime - batch_id * 365 * 86_400))
        yield batch_id


def remove_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a failure right after the batch is written."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / file_name).unlink()


@pytest.mark.parametrize(
    ("table", "start", "read", "statement"),
    [
        (
            "match_history",
            summaries.start_league_reports,
            summaries.read_league_reports,
            streams.STREAM_LEAGUE_REPORTS_SQL,
        ),
        (
            "match_history",
            summaries.start_team_form,
            summaries.read_team_form,
            streams.STREAM_TEAM_FORM_SQL,
        ),
        (
            "match_history",
            summaries.start_head_to_head,
            summaries.read_head_to_head,
            streams.STREAM_H2H_SQL,
        ),
        (
            "result_feed",
            win_rates.start_win_rates,
            win_rates.read_win_rates,
            streams.STREAM_CORRECTED_WIN_RATES_SQL,
        ),
    ],
    ids=["league_reports", "team_form", "head_to_head", "win_rates"],
)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    spark, tmp_path, awkward_data, table, start, read, statement
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch_id in write_shuffled_batches(
        input_dir, table, samples.read_rows(awkward_data, table)
    ):
        start(stream_table(spark, input_dir, table), output_dir).awaitTermination()
        if batch_id == 1:
            remove_batch_commit(output_dir, batch_id)
    assert_matches_sql(read(spark, output_dir), awkward_data, statement)


def test_single_match_batch_reads_only_affected_bucket(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    matches = [
        m for group_id in range(20) for m in samples.isolated_match_group(10, group_id)
    ]
    (input_dir / "match_history.parquet").mkdir(parents=True)

    def run_batch(file_name: str, rows: list[dict]) -> list[Path]:
        path = input_dir / "match_history.parquet" / file_name
        pq.write_table(samples.make_arrow_table("match_history", rows), path)
        stream_df = stream_table(spark, input_dir, "match_history")
        summaries.start_head_to_head(stream_df, output_dir).awaitTermination()
        return list((output_dir / "table").rglob("*.parquet"))

    team_pair = sorted(matches[0][team] for team in ("home_team", "away_team"))
    existing_files = run_batch("first.parquet", matches)
    for path in existing_files:
        if team_pair not in [
            [row["team_a"], row["team_b"]] for row in pq.read_table(path).to_pylist()
        ]:
            path.write_bytes(b"made unreadable for the test")
    (new_file,) = set(
        run_batch("second.parquet", [{**matches[0], "match_id": -1}])
    ) - set(existing_files)
    assert len(existing_files) > 20
    assert pq.read_table(new_file)["meetings"][0].as_py() >= 2


def test_report_stream_limits_state_store_partitions(
    spark, tmp_path, awkward_data, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    matches_df = stream_table(spark, awkward_data, "match_history")
    query = summaries.start_league_reports(matches_df, tmp_path)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numStateStoreInstances == summaries.REPORT_STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_win_rates_recover_from_failure_between_table_commits(
    spark, tmp_path, awkward_data, stop_before_commit
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    messages = samples.read_rows(awkward_data, "result_feed")
    for _ in write_shuffled_batches(input_dir, "result_feed", messages, count=2):
        feed_df = stream_table(spark, input_dir, "result_feed")
        with stop_before_commit("messages"):
            win_rates.start_win_rates(feed_df, output_dir).awaitTermination()
        win_rates.start_win_rates(feed_df, output_dir).awaitTermination()
    statement = streams.STREAM_CORRECTED_WIN_RATES_SQL
    assert_matches_sql(
        win_rates.read_win_rates(spark, output_dir), awkward_data, statement
    )
    stored_ids_df = win_rates.message_table(spark, output_dir).read().select("match_id")
    assert_same_rows(stored_ids_df, {(message["match_id"],) for message in messages})


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    files = samples.edge_case_files()
    leagues_df = samples.make_df(spark, "leagues", samples.LEAGUES)
    for batch_id in write_shuffled_batches(input_dir, "season_files", files):
        stream_df = stream_table(spark, input_dir, "season_files")
        ingest.start_ingest(stream_df, leagues_df, output_dir).awaitTermination()
        if batch_id == 1:
            remove_batch_commit(output_dir, batch_id)
    expected = [
        row.values() for row in brute_force.cleaned_matches(files, samples.LEAGUES)
    ]
    assert_same_rows(ingest.read_ingested(spark, output_dir), expected)


def test_running_stream_ingests_new_files_in_league_folder(spark, tmp_path):
    input_dir = tmp_path / "downloads"
    output_dir = tmp_path / "output"
    (input_dir / "north").mkdir(parents=True)
    leagues_df = samples.make_df(spark, "leagues", samples.LEAGUES)
    files_df = SeasonFolders.of(leagues_df, input_dir).stream(
        str(output_dir / "copies")
    )
    query = ingest.start_ingest(files_df, leagues_df, output_dir, "1 second")
    try:
        for count in (2, 3):
            temp_file = tmp_path / f"{count}.csv"
            temp_file.write_text(samples.make_season_csv(samples.valid_matches(count)))
            temp_file.rename(input_dir / "north" / temp_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    file_counts_df = (
        ingest.read_ingested(spark, output_dir).groupBy("source_file").count()
    )
    assert_same_rows(file_counts_df, [("2.csv", 2), ("3.csv", 3)])
