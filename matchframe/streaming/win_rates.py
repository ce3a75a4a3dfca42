"""Incremental team win rates over a feed of redelivered, corrected and voided results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from matchframe.operators.feed import current_messages, mentioned, standing
from matchframe.operators.keyed import lookup
from matchframe.operators.reports import sum_win_counts, win_counts, with_win_rate
from matchframe.schema import TEAM_KEY
from matchframe.sources.stored_table import StoredTable
from matchframe.sources.workspace import cached
from matchframe.streaming import sinks

MESSAGES = "messages"


def start_win_rates(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains each match's latest message and the team win rates."""
    writer = feed.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_messages(batch_df, batch_id, output_dir)
    )
    return sinks.start(writer, output_dir, interval)


def read_win_rates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored wins, games and win percentage per league and team."""
    return sinks.current_table(spark, output_dir, TEAM_KEY).read()


def message_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the state table holding the latest message per match, including void messages."""
    return sinks.state_table(spark, output_dir, ["match_id"], MESSAGES)


def apply_messages(batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
    """Retract the previous counts of the matches in the batch and add their updated counts.

    The rates are written first because computing them requires the previous messages. If the job
    fails between the two writes, the replayed batch skips the rates and only upserts the messages.
    """
    spark = batch_df.sparkSession
    rates = sinks.state_table(spark, output_dir, TEAM_KEY)
    messages = message_table(spark, output_dir)
    if messages.has_batch(batch_id):
        return
    previous_df = batch_df.filter(lit(False))
    if messages.exists():
        previous_df = mentioned(
            messages.read(batch_df), batch_df.select("match_id").distinct()
        )
    with cached(current_messages(batch_df.unionByName(previous_df))) as latest_df:
        if not rates.has_batch(batch_id):
            additions = win_counts(standing(latest_df))
            retractions = win_counts(standing(previous_df), weight=lit(-1))
            _apply_count_deltas(rates, additions.unionByName(retractions), batch_id)
        messages.upsert(latest_df, batch_id)


def _apply_count_deltas(rates: StoredTable, deltas: DataFrame, batch_id: int) -> None:
    if not rates.exists():
        rates.write(with_win_rate(deltas, min_games=1), batch_id)
        return
    with cached(deltas):
        teams = deltas.select(*TEAM_KEY).distinct()
        existing = lookup(rates.read(teams), teams, TEAM_KEY, "left_semi").select(
            *deltas.columns
        )
        totals = sum_win_counts(existing.unionByName(deltas))
        rates.replace(
            with_win_rate(totals, min_games=1), removed=teams, batch_id=batch_id
        )
