"""Clean league football results, report on them and predict matches, on Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.fixtures import SCORED
from matchframe.plans import (
    corrections,
    end_to_end,
    loads,
    preprocess,
    publish,
    scoring,
    training,
)
from matchframe.plans.bundle_refresh import StoredPredictions
from matchframe.plans.quarantine import repair_matches
from matchframe.plans.source_layout import publish_source_layout
from matchframe.queries.catalog import all_queries
from matchframe.schema import TABLE_SCHEMAS
from matchframe.session import start_session
from matchframe.sources import filesystem
from matchframe.sources.matches import load_matches
from matchframe.sources.season_folders import SeasonFolders
from matchframe.sources.tables import (
    read_parquet,
    small_table,
    stream_parquet,
    write_table,
)
from matchframe.streaming import ingest, summaries, win_rates
from matchframe.streaming.scoring import start_scoring
from matchframe.streaming.sinks import await_all

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]
Job = TypeVar("Job", bound=loads.StoredFromHistory)

ARGUMENTS = {
    "--files": "the folder that holds the league folders, or a .parquet table of whole files",
    "--leagues": "LEAGUE=FOLDER pairs or plain folder names, comma-separated, or a .parquet table",
    "--matches": "the cleaned match table, as CSV or Parquet",
    "--predictions": "the held-out predictions that training wrote",
    "--reports": "the folder of the published reports",
    "--bundle": "the saved model bundle",
    "--fixtures": "the Parquet table of requested fixtures",
    "--staged": "the Parquet table of fetched, uncleaned rows",
    "--feed": "the Parquet table of result messages",
    "--table": "the folder of the stored table; it is started from --matches if there is none",
    "--data": "the folder that holds the input tables as NAME.parquet",
    "--output": "the folder to write to",
    "--interval": "keep running and look for input this often, such as '1 minute'",
    "--resume": "skip the stages that an earlier, stopped run has finished",
    "home_team": "the host's name",
    "away_team": "the visitor's name",
    "statement": "a Spark SQL query over the view 'matches'",
    "name": "the name of a query in matchframe.queries",
}
MAX_DISPLAY_ROWS = 50

_COMMANDS: dict[Command, tuple[Sequence[str], Sequence[str]]] = {}


def register_command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand that takes the given :data:`ARGUMENTS`."""

    def decorator(func: Command) -> Command:
        _COMMANDS[func] = (required, optional)
        return func

    return decorator


@register_command("--files", "--leagues", "--output")
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the season files into one match table."""
    preprocess.preprocess(_files(spark, args), _load_leagues(spark, args), args.output)


@register_command("--files", "--leagues", "--output")
def odds(spark: SparkSession, args: Namespace) -> None:
    """Load the bookmakers' odds from the season files into the Parquet table 'quotes'."""
    preprocess.load_odds(_files(spark, args), _load_leagues(spark, args), args.output)


@register_command("--matches", "--output")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Normalize team names and quarantine duplicate and invalid matches."""
    repair_matches(_load_history(spark, args), args.output)


@register_command("--matches", "--output", optional=["--predictions"])
def export(spark: SparkSession, args: Namespace) -> None:
    """Export matches and predictions as CSV with the season files' original headers."""
    publish_source_layout(spark, args.matches, args.output, args.predictions)


@register_command("--matches", "--output")
def reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the five league reports."""
    publish.publish_reports(spark, args.matches, args.output)


@register_command("--reports", "--output")
def charts(spark: SparkSession, args: Namespace) -> None:
    """Publish the data tables for the five charts."""
    publish.publish_charts(spark, args.reports, args.output)


@register_command("--matches", "--output")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier, evaluate it on the held-out years and save the model bundle."""
    training.train(spark, args.matches, args.output)


@register_command("--bundle", "--fixtures", "--output", optional=["--matches"])
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of fixtures into the Parquet table 'scores'."""
    fixtures = read_parquet(spark, args.fixtures, "Fixtures")
    predictions = scoring.score_fixtures(
        args.bundle, fixtures, _load_history(spark, args)
    )
    write_table(predictions, filesystem.join(args.output, "scores"))


@register_command("--bundle", "home_team", "away_team", optional=["--matches"])
def predict(spark: SparkSession, args: Namespace) -> None:
    """Print the win probabilities of one fixture."""
    teams = (args.home_team, args.away_team)
    fixture = small_table(spark, TABLE_SCHEMAS["fixtures"], [(1, *teams, None)])
    prediction = scoring.score_fixtures(
        args.bundle, fixture, _load_history(spark, args)
    ).first()
    if prediction["status"] != SCORED:
        raise ValueError(
            f"Cannot score {' against '.join(teams)}: {prediction['status']}"
        )
    if prediction["p_home"] is None:
        raise ValueError(f"The bundle at {args.bundle} holds no fitted model")
    print(f"{args.home_team} (home): {prediction['p_home']:.2%}")
    print(f"{args.away_team} (away): {prediction['p_away']:.2%}")


@register_command("--files", "--leagues", "--output", optional=["--resume"])
def files_to_reports(spark: SparkSession, args: Namespace) -> None:
    """Clean the season files, then publish the reports and chart tables."""
    files = _files(spark, args)
    leagues = _load_leagues(spark, args)
    end_to_end.files_to_reports(files, leagues, args.output, args.resume)


@register_command("--files", "--leagues", "--output", optional=["--resume"])
def files_to_predictions(spark: SparkSession, args: Namespace) -> None:
    """Clean the season files, then train the classifier."""
    files = _files(spark, args)
    leagues = _load_leagues(spark, args)
    end_to_end.files_to_predictions(files, leagues, args.output, args.resume)


@register_command("--table", "--staged", optional=["--matches"])
def replace_files(spark: SparkSession, args: Namespace) -> None:
    """Load a staged batch into a stored match table, overwriting each file's existing rows."""
    table = _ensure_initialized(loads.FileOverwriteTable(spark, args.table), args)
    table.load(read_parquet(spark, args.staged, "Staged rows"))


@register_command("--table", "--staged", optional=["--matches"])
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a staged batch into a stored table that has one row per match."""
    table = _ensure_initialized(loads.MatchUpsertTable(spark, args.table), args)
    table.upsert(read_parquet(spark, args.staged, "Staged rows"))


@register_command("--table", "--feed", optional=["--matches"])
def merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Apply late results, corrections and annulments to a stored match table."""
    table = _ensure_initialized(corrections.CorrectedMatches(spark, args.table), args)
    table.merge(read_parquet(spark, args.feed, "Result feed"))


@register_command("--table", "--matches", "--feed")
def refresh_reports(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored yearly reports affected by the feed's match corrections."""
    table = _ensure_initialized(corrections.YearlyReports(spark, args.table), args)
    table.refresh(
        _load_history(spark, args), read_parquet(spark, args.feed, "Result feed")
    )


@register_command("--table", "--matches", "--feed")
def refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored features affected by the feed's match corrections."""
    table = _ensure_initialized(corrections.StoredFeatures(spark, args.table), args)
    table.refresh(
        _load_history(spark, args), read_parquet(spark, args.feed, "Result feed")
    )


@register_command("--bundle", "--table", "--matches", "--feed", "--fixtures")
def refresh_bundle(spark: SparkSession, args: Namespace) -> None:
    """Update the bundle snapshots and stored predictions affected by the feed's corrections."""
    history = _load_history(spark, args)
    fixtures = read_parquet(spark, args.fixtures, "Fixtures")
    job = StoredPredictions(spark, args.table, args.bundle)
    if not job.table.exists():
        job.store(history, fixtures)
    job.refresh(history, read_parquet(spark, args.feed, "Result feed"), fixtures)


@register_command("--files", "--leagues", "--output", optional=["--interval"])
def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Clean season files as they arrive."""
    leagues = _load_leagues(spark, args)
    if _is_parquet(args.files):
        files = stream_parquet(spark, args.files, "season_files")
        ingest.start_ingest(
            files, leagues, args.output, args.interval
        ).awaitTermination()
    else:
        for stream in ingest.poll_folders(
            args.files, leagues, args.output, args.interval
        ):
            log.debug("%s", stream.status["message"])


@register_command("--matches", "--output", optional=["--interval"])
def stream_summaries(spark: SparkSession, args: Namespace) -> None:
    """Update league reports, team form and head-to-head records as Parquet files arrive."""
    matches = stream_parquet(spark, args.matches, "match_history")
    start_fns = {
        "league_reports": summaries.start_league_reports,
        "team_form": summaries.start_team_form,
        "head_to_head": summaries.start_head_to_head,
    }
    streams = [
        start_fn(matches, filesystem.join(args.output, name), args.interval)
        for name, start_fn in start_fns.items()
    ]
    await_all(streams)


@register_command("--feed", "--output", optional=["--interval"])
def stream_win_rates(spark: SparkSession, args: Namespace) -> None:
    """Update team win rates as result messages arrive."""
    feed = stream_parquet(spark, args.feed, "result_feed")
    win_rates.start_win_rates(feed, args.output, args.interval).awaitTermination()


@register_command(
    "--bundle", "--fixtures", "--output", optional=["--matches", "--interval"]
)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score fixture requests as they arrive."""
    requests = stream_parquet(spark, args.fixtures, "fixtures")
    history = _load_history(spark, args)
    start_scoring(
        requests, args.bundle, history, args.output, args.interval
    ).awaitTermination()


@register_command("--matches", "statement", optional=["--output"])
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the cleaned table, and show the result or write it as the table 'result'."""
    publish.register_matches(spark, args.matches)
    _write_or_show(spark.sql(args.statement), args.output, "result")


@register_command("--data", "name", optional=["--output"])
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show the result or write it as a table named after the query."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(
            f"There is no query {args.name}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[args.name](spark, args.data), args.output, args.name)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand; on missing or invalid input, log the error and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchframe").setLevel(logging.INFO)
    try:
        args.run(start_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matchframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, (required, optional) in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=func)
        for argument in (*required, *optional):
            options = (
                {"required": argument in required} if argument.startswith("--") else {}
            )
            action = "store_true" if argument == "--resume" else "store"
            subparser.add_argument(
                argument, action=action, help=ARGUMENTS[argument], **options
            )
    return parser


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _files(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_parquet(args.files):
        return read_parquet(spark, args.files, "Season files")
    return SeasonFolders.of(_load_leagues(spark, args), args.files).read()


def _load_leagues(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_parquet(args.leagues):
        return read_parquet(spark, args.leagues, "Leagues")
    entries = [entry.partition("=") for entry in args.leagues.split(",")]
    rows = [(league, folder or league) for league, _, folder in entries]
    return small_table(spark, TABLE_SCHEMAS["leagues"], rows)


def _load_history(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return load_matches(spark, args.matches) if args.matches else None


def _ensure_initialized(job: Job, args: Namespace) -> Job:
    if args.matches and not job.table.exists():
        job.store(_load_history(job.table.spark, args))
    return job


def _write_or_show(df: DataFrame, output_dir: str | None, name: str) -> None:
    if output_dir:
        write_table(df, filesystem.join(output_dir, name))
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
