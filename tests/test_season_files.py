"""Tests for season file ingestion against a pure-Python reference parser."""

from collections import Counter, defaultdict

import pytest

from matchframe.queries import ingest, streams
from matchframe.schema import MATCH_FIELDS
from tests import brute_force, samples
from tests.comparison import assert_same_rows


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def deliveries(data_dir) -> tuple[list[dict], list[dict]]:
    return samples.read_rows(data_dir, "season_files"), samples.read_rows(
        data_dir, "leagues"
    )


def test_records_are_read_as_strings_using_per_file_headers(
    spark, data_dir, deliveries
):
    headers = [field.header for field in MATCH_FIELDS]
    expected = [
        (file.league, file.path.rpartition("/")[2], line_no, *map(record.get, headers))
        for file in brute_force.parse_files(*deliveries)
        for line_no, record in file.records()
    ]
    assert_same_rows(ingest.csv_folder_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [ingest.preprocess_season_files, streams.stream_ingest_files]
)
def test_cleaning_returns_typed_matches_within_study_period(
    spark, data_dir, deliveries, query
):
    expected = [row.values() for row in brute_force.cleaned_matches(*deliveries)]
    assert_same_rows(query(spark, data_dir), expected)


def test_file_row_counts_cover_every_input_file(spark, data_dir, deliveries):
    stats_by_path = {
        file["file_path"]: ("ignored", *[None] * 5) for file in deliveries[0]
    }
    for file in brute_force.parse_files(*deliveries):
        rows_read = len(list(file.records()))
        counts = (len(file.header), rows_read, len(file.lines) - rows_read)
        stats_by_path[file.path] = (
            "loaded" if rows_read else "skipped",
            file.league,
            file.encoding,
            *counts,
        )
    expected = [(path, *stats) for path, stats in stats_by_path.items()]
    assert_same_rows(ingest.file_row_counts(spark, data_dir), expected)


def test_lines_with_mismatched_field_count_are_quarantined(spark, data_dir, deliveries):
    expected = [
        (
            file.path,
            line_no,
            header_width,
            len(fields),
            "dropped" if len(fields) > header_width else "padded",
            text,
        )
        for file in brute_force.parse_files(*deliveries)
        for line_no, text, fields in file.lines
        if len(fields) != (header_width := len(file.header))
    ]
    assert expected
    assert_same_rows(ingest.malformed_lines(spark, data_dir), expected)


def test_header_union_counts_files_leagues_and_values(spark, data_dir, deliveries):
    leagues_by_header, non_null_counts, total_rows = defaultdict(list), Counter(), 0
    for file in brute_force.parse_files(*deliveries):
        records = [record for _, record in file.records()]
        total_rows += len(records)
        for name in set(file.header) - {""} if records else ():
            leagues_by_header[name].append(file.league)
            non_null_counts[name] += sum(record[name] is not None for record in records)
    known_headers = {field.header for field in MATCH_FIELDS}
    expected = [
        (
            name,
            len(leagues),
            len(set(leagues)),
            non_null_counts[name],
            total_rows - non_null_counts[name],
            name in known_headers,
        )
        for name, leagues in leagues_by_header.items()
    ]
    assert_same_rows(ingest.header_union(spark, data_dir), expected)
