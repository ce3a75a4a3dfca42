"""End-to-end tests for the corpus CLI, from Parquet input to Parquet output."""

import os

import pytest

from matchframe.llm import cli, queries
from matchframe.sources.tables import table_path
from tests.llm import corpora
from tests.llm.corpora import replace_words, random_text

NOTICE = "A short notice"
TEXTS = [
    f"{random_text(0, 60)}\n{NOTICE}",
    f" {random_text(0, 60)} {NOTICE}",
    replace_words(random_text(0, 60), 0, 1),
    f"{corpora.BENCHMARK[0][1]}\n{NOTICE}",
    f"{random_text(1, 60)}\n{NOTICE}",
    f"{random_text(2, 60)}\n{NOTICE}",
]


@pytest.fixture
def run(spark, tmp_path, small_data):
    """Run a CLI command, expanding ``{name}`` placeholders to paths, and return the output rows."""
    data_dir = corpora.write_corpus(tmp_path, list(enumerate(TEXTS)), corpora.BENCHMARK)
    tables = ("documents", "benchmark", "labels", "pages")
    paths = {name: table_path(data_dir, name) for name in tables} | {
        "turns": table_path(small_data, "conversations"),
        "tokenizer": os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE),
        "folder": tmp_path,
    }

    def run_command(command_line: str, output: str = "out") -> list:
        args = [arg.format(**paths) for arg in command_line.split()]
        cli.main([*args, "--output", str(tmp_path / output)], spark)
        return sorted(spark.read.parquet(str(tmp_path / output)).collect())

    return run_command


@pytest.mark.parametrize(
    ("line", "kept"),
    [
        ("drop-copies --docs {documents}", [1, 2, 3, 4, 5]),
        ("drop-near-copies --docs {documents} --min-percent 70", [0, 3, 4, 5]),
        ("decontaminate --docs {documents} --benchmark {benchmark}", [0, 1, 2, 4, 5]),
    ],
)
def test_filter_commands_write_retained_rows(run, line, kept):
    assert [(row.doc_id, row.text) for row in run(line)] == [
        (n, TEXTS[n]) for n in kept
    ]


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("identify-languages --docs {documents} --examples {documents}", "spans"),
        ("score-quality --docs {documents} --labels {labels}", "score"),
        ("score-toxicity --docs {documents} --labels {labels}", "score"),
        ("extract-articles --pages {pages}", "blocks"),
    ],
)
def test_model_commands_write_prediction_for_every_row(run, line, column):
    assert [row[0] for row in run(line) if row[column]] == list(range(len(TEXTS)))


def test_drop_shared_lines_respects_threshold_options(run):
    rows = run("drop-shared-lines --docs {documents} --min-chars 10 --min-documents 4")
    assert [row.doc_id for row in rows if NOTICE in row.text.split("\n")] == [5]


def test_encode_decode_round_trip(run):
    run("encode --docs {documents} --tokenizer {tokenizer}", "tokens")
    decoded = run("decode --tokens {folder}/tokens --tokenizer {tokenizer}")
    assert [row.text for row in decoded] == TEXTS


def test_every_conversation_is_formatted(run, small_data):
    expected = {
        row["conv_id"] for row in corpora.read_rows(small_data, "conversations")
    }
    assert {
        row.conv_id for row in run("format-chats --turns {turns}") if row.is_last
    } == expected


@pytest.mark.parametrize(
    ("line", "output", "message"),
    [
        ("drop-copies --docs {documents}", "documents.parquet", "exists already"),
        ("drop-copies --docs {folder}/missing", "out", "Table --docs not found"),
        (
            "drop-near-copies --docs {documents} --min-percent 0",
            "out",
            "min_percent must be",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, output, message):
    with pytest.raises(SystemExit):
        run(line, output)
    assert message in capsys.readouterr().err
