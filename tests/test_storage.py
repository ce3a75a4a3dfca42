"""Tests for CSV I/O, table storage and the shared workspace."""

import datetime as dt
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchframe.session import run_concurrently
from matchframe.sources.commits import CommitFolder
from matchframe.sources.csv_tables import read_csv, write_csv
from matchframe.sources.matches import export_matches, load_export, load_matches
from matchframe.sources.tables import small_table, write_table
from matchframe.sources.workspace import (
    keeps_only_result,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests import samples
from tests.comparison import assert_same_rows, csv_rows, explain_plan


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that need special handling in CSV.
    rng, tokens = random.Random(0), [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "NA",
        "é",
        "\0",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2_000)),
    ]
    rows = [(t, n, t) for n, t in enumerate(texts)]
    schema = "first string, n int, last string"
    write_csv(small_table(spark, schema, rows), tmp_path / "texts", ["n"])
    assert_same_rows(read_csv(spark, tmp_path / "texts", "Texts", schema), rows)


def test_export_is_sorted_by_date_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = samples.edge_case_matches()
    path = tmp_path / "export"
    export_matches(samples.make_history_df(spark, samples.valid_matches(50)), path)
    export_matches(samples.make_history_df(spark, rows), path)

    sorted_ids = [
        m["match_id"]
        for m in sorted(rows, key=lambda m: (m["match_date"], m["match_id"]))
    ]
    assert len(list(path.glob("*.csv"))) > 1
    assert [int(row["match_id"]) for row in csv_rows(path)] == sorted_ids
    positions_df = load_export(spark, path).select("row_position", "match_id")
    assert_same_rows(positions_df, enumerate(sorted_ids, start=1))


def test_row_positions_are_independent_of_input_partitioning(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_matches(
        samples.make_history_df(spark, samples.valid_matches(200)), tmp_path / "export"
    )
    numbered_df = load_export(spark, tmp_path / "export")
    configure({"spark.sql.files.minPartitionNum": "1"})
    assert_same_rows(
        numbered_df.select("row_position", "match_id"), [(n, n) for n in range(1, 201)]
    )


def test_large_file_is_read_in_parallel_and_numbered_without_shuffle(
    spark, tmp_path, configure
):
    lines = [
        "Date,FTHG,FTR,Referee",
        *[f'2020-01-02,{n},H,"A, ""B"""' for n in range(1, 3001)],
    ]
    (tmp_path / "all.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    unordered_df = load_matches(spark, tmp_path / "all.csv", ordered=False)
    assert "match_id" not in unordered_df.columns
    assert unordered_df.selectExpr("spark_partition_id()").distinct().count() > 5
    numbered_df = load_export(spark, tmp_path / "all.csv").select(
        "row_position", "fthg", "referee"
    )
    assert " Exchange " not in explain_plan(numbered_df)
    assert_same_rows(numbered_df, [(n, n, 'A, "B"') for n in range(1, 3001)])


def test_loaded_table_can_be_reexported_to_path_with_special_characters(
    spark, tmp_path
):
    matches_df = samples.make_history_df(spark, samples.valid_matches(20))
    first_path = tmp_path / "my exports 100%/a"
    second_path = tmp_path / "my exports 100%/b"
    export_matches(matches_df.withColumnRenamed("match_id", "line_no"), first_path)
    export_matches(load_matches(spark, first_path), second_path)
    assert csv_rows(first_path) == csv_rows(second_path)
    assert load_export(spark, second_path).count() == 20


def test_writers_do_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine/notes.txt").write_text("keep me")
    matches_df = samples.make_history_df(spark, samples.valid_matches(5))
    for write in (export_matches, write_table):
        with pytest.raises(FileExistsError, match="not the output of an earlier run"):
            write(matches_df, str(tmp_path / "mine"))
    assert (tmp_path / "mine/notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("load", [load_matches, load_export])
def test_load_raises_on_missing_table_or_columns(spark, tmp_path, load):
    for path in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(FileNotFoundError, match="not found"):
            load(spark, path)
    (tmp_path / "matches.csv").write_text("match_id,match_date\n1,2020-01-01\n")
    with pytest.raises(ValueError, match="lacks the column.* ftr"):
        load(spark, tmp_path)


def test_load_matches_accepts_season_file_headers(spark, tmp_path):
    lines = [
        "Date,FTHG,FTR,AS,LeagueName",
        "2020-01-02,2.0,H,,N",
        "2020-01-02,0,D,7.0,N",
        "",
    ]
    (tmp_path / "all.csv").write_bytes("\r\n".join(lines).encode())
    match_date = dt.date(2020, 1, 2)
    loaded_df = load_matches(spark, tmp_path / "all.csv")
    assert loaded_df.columns == [
        "match_id",
        "match_date",
        "fthg",
        "ftr",
        "away_shots",
        "league_name",
    ]
    assert_same_rows(
        loaded_df, [(1, match_date, 2, "H", None, "N"), (2, match_date, 0, "D", 7, "N")]
    )


def test_parquet_table_without_ids_is_numbered_in_file_order(spark, tmp_path):
    matches_df = samples.make_history_df(
        spark, samples.valid_matches(20)
    ).withColumnRenamed("match_id", "n")
    matches_df.write.parquet(str(tmp_path / "matches"))
    loaded_df = load_matches(spark, tmp_path / "matches").orderBy("match_id")
    assert [row["n"] for row in loaded_df.collect()] == list(range(1, 21))


@pytest.fixture
def rows(spark):
    return lambda *pairs: small_table(spark, "key string, value int", pairs)


def test_latest_returns_most_recent_commit(spark, tmp_path):
    commit_folder = CommitFolder(spark, str(tmp_path))
    for version in range(1, 12):
        commit_folder.publish({"n": version}, after=commit_folder.latest())
        assert (commit_folder.latest().number, commit_folder.latest().record) == (
            version,
            {"n": version},
        )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    commit_folder = CommitFolder(spark, str(tmp_path))
    commit_folder.publish({"by": "first"}, after=None)
    with pytest.raises(FileExistsError):
        commit_folder.publish({"by": "second"}, after=None)
    assert commit_folder.latest().record == {"by": "first"}


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(rows(("a", 1)), "trial").inputFiles()
    assert files
    assert all(file.startswith(checkpoint_uri) for file in files)


def test_job_deletes_intermediates_and_scratch_scope_deletes_result(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    @keeps_only_result
    def tidy_job():
        (materialized_df,) = run_concurrently(
            spark, [lambda: materialize(rows(("a", 1)), "on-the-way")]
        )
        return materialized_df

    with scratch_scope():
        assert_same_rows(tidy_job(), [("a", 1)])
        assert not list(checkpoint_dir.glob("on-the-way-*"))
    assert not list(checkpoint_dir.glob("tidy_job-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
