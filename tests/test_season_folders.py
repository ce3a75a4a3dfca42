"""Tests that batch and streaming reads of league folders pick up every season file."""

from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchframe.plans.preprocess import preprocess
from matchframe.sources.season_folders import SeasonFolders
from matchframe.streaming import ingest
from tests import samples
from tests.comparison import assert_same_rows, csv_rows, explain_plan

SEASON_CSV = samples.make_season_csv(samples.valid_matches(2))
SEASON_FILES = ["north/a.csv", "north/_b.csv", "north/.c.csv", "_south/a.csv"]
IGNORED_FILES = [
    "north/year=2020/a.csv",
    "north/_old.csv/a.csv",
    "north/_notes.txt",
    "other/_a.csv",
]


@pytest.fixture
def leagues(spark):
    rows = [{"league_name": name, "folder": name} for name in ("north", "_south")]
    return samples.make_df(spark, "leagues", rows)


@pytest.fixture
def root(tmp_path) -> Path:
    root_dir = tmp_path / "down loads, [100%]"
    for name in SEASON_FILES + IGNORED_FILES:
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_text(SEASON_CSV)
    return root_dir


def corrupt_checksum(path: Path) -> Path:
    """Make a file unreadable by writing an invalid Hadoop checksum file, and return its path."""
    checksum_path = path.with_name(f".{path.name}.crc")
    checksum_path.write_bytes(b"crc\0" + (512).to_bytes(4, "big") + b"oops")
    return checksum_path


def count_rows_by_source_file(spark, output_dir: Path):
    ingested_df = ingest.read_ingested(spark, output_dir)
    return (
        ingested_df.selectExpr("league_name || '/' || source_file AS path")
        .groupBy("path")
        .count()
    )


def test_loads_files_spark_treats_as_hidden(root, leagues, tmp_path):
    summary = preprocess(
        SeasonFolders.of(leagues, root).read(), leagues, tmp_path / "out"
    )
    assert (summary.files_loaded, summary.files_skipped, summary.missing_leagues) == (
        4,
        0,
        [],
    )
    assert [
        row["file_path"] for row in csv_rows(tmp_path / "out/file_report")
    ] == sorted(SEASON_FILES)


def test_reads_only_season_files_without_shuffle(root, leagues):
    files_df = SeasonFolders.of(leagues, root).read()
    assert "Exchange" not in explain_plan(files_df)
    assert {row["file_path"] for row in files_df.collect()} == set(SEASON_FILES)


def test_unreadable_file_is_reported_as_skipped(root, leagues, tmp_path):
    corrupt_checksum(root / "north/a.csv")
    summary = preprocess(
        SeasonFolders.of(leagues, root).read(), leagues, tmp_path / "out"
    )
    assert (summary.files_loaded, summary.files_skipped) == (3, 1)


def test_stream_retries_unreadable_file_on_restart(spark, root, leagues, tmp_path):
    checksum_path = corrupt_checksum(root / "north/a.csv")
    with pytest.raises(StreamingQueryException):
        list(ingest.poll_folders(root, leagues, tmp_path / "out"))
    checksum_path.write_bytes(b"")
    list(ingest.poll_folders(root, leagues, tmp_path / "out"))
    assert_same_rows(
        count_rows_by_source_file(spark, tmp_path / "out"),
        [(name, 2) for name in SEASON_FILES],
    )


def test_running_stream_ingests_new_files_including_hidden_ones(
    spark, root, leagues, tmp_path
):
    new_files = ["north/d.csv", "_south/_e.csv"]
    with closing(
        ingest.poll_folders(root, leagues, tmp_path / "out", "1 second", 1)
    ) as polls:
        next(polls).processAllAvailable()
        for name in new_files:
            (tmp_path / "draft").write_text(SEASON_CSV)
            (tmp_path / "draft").rename(root / name)
            next(polls).processAllAvailable()
    expected = [(name, 2) for name in SEASON_FILES + new_files]
    assert_same_rows(count_rows_by_source_file(spark, tmp_path / "out"), expected)
