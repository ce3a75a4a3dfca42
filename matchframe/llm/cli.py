"""Run corpus operators from the command line. Each reads Parquet tables and writes one table."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import bpe, html_extraction, language, quality, toxicity
from matchframe.llm.chat import format_conversations
from matchframe.llm.decontamination import drop_contaminated
from matchframe.llm.exact_dedup import drop_exact_duplicates
from matchframe.llm.frames import stored
from matchframe.llm.jaccard_join import JoinSettings, drop_near_duplicates
from matchframe.llm.line_dedup import LineRule, drop_repeated_lines
from matchframe.session import start_session
from matchframe.sources import filesystem
from matchframe.sources.tables import read_parquet
from matchframe.sources.workspace import scratch_scope


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = JoinSettings.shingle_words,
    min_percent: int = JoinSettings.min_percent,
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, based on word shingle similarity."""
    return drop_near_duplicates(docs, JoinSettings(shingle_words, min_percent))


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = LineRule.min_chars,
    min_documents: int = LineRule.min_documents,
) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping each line in only one document."""
    return drop_repeated_lines(docs, LineRule(min_chars, min_documents))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap too much with a benchmark table of (item_id, text)."""
    return drop_contaminated(docs, benchmark)


def identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Detect each document's language and language spans, training on (text, lang) examples."""
    return language.identify_languages(
        docs, language.fit_language_model(examples)
    ).drop("document")


def score_quality(
    docs: DataFrame, labels: DataFrame, column: str = "quality"
) -> DataFrame:
    """Score document quality, training on a table of doc_id and a 0/1 label column."""
    statistics_df = stored(quality.compute_document_statistics(docs), "statistics")
    model = quality.fit_quality_model(statistics_df, _select_labels(labels, column))
    return quality.score_quality(statistics_df, model)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, column: str = "toxic"
) -> DataFrame:
    """Score document toxicity, training on a table of doc_id and a 0/1 label column."""
    model, vectors = toxicity.fit_toxicity_model(docs, _select_labels(labels, column))
    return toxicity.score_toxicity(vectors, model)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article text blocks from each (page_id, url, html) row."""
    model = html_extraction.fit_content_model(html_extraction.label_by_markup(pages))
    return html_extraction.extract_main_text(pages, model)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each document to token ids using a local byte-level BPE tokenizer file."""
    return bpe.encode_documents(docs, bpe.Tokenizer.load(tokenizer))


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each (doc_id, ids) row of token ids back to text."""
    return bpe.decode_documents(tokens, bpe.Tokenizer.load(tokenizer))


def format_chats(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training text with a loss mask."""
    return format_conversations(turns)


# Each function's parameters become its CLI options. DataFrame parameters are passed as paths.
COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    drop_copies,
    drop_near_copies,
    drop_shared_lines,
    decontaminate,
    identify_languages,
    score_quality,
    score_toxicity,
    extract_articles,
    encode,
    decode,
    format_chats,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command, failing fast if the output path already exists."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    spark = spark or start_session()
    if filesystem.exists(spark, output_path):
        parser.error(f"{output_path} exists already")
    try:
        for name, annotation in command.__annotations__.items():
            if annotation is DataFrame and name in options:
                options[name] = read_parquet(spark, options[name], f"Table --{name}")
        with scratch_scope():
            command(**options).write.parquet(output_path)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m matchframe.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(flag, required=True, metavar="PATH")
            else:
                help_text = f"by default {default}"
                subparser.add_argument(
                    flag, type=parameter.annotation, default=default, help=help_text
                )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="a new folder"
        )
    return parser


def _select_labels(labels: DataFrame, column: str) -> DataFrame:
    return labels.select("doc_id", column).toDF("doc_id", "label")
