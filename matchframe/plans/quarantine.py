"""Jobs that quarantine invalid input in Parquet tables for inspection and repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchframe.operators.quality import STATUS_KEPT, inconsistent_matches, repaired
from matchframe.operators.season_files import malformed_lines
from matchframe.sources import filesystem
from matchframe.sources.tables import write_table
from matchframe.sources.workspace import materialize, scratch_scope

MALFORMED_LINES = "malformed_lines"
INCONSISTENT_MATCHES = "inconsistent_matches"
REPAIRED_MATCHES = "matches"
QUARANTINE = "quarantine"


def quarantine_malformed_lines(
    files: DataFrame, leagues: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the lines whose field count does not match their file's header."""
    path = filesystem.join(output_dir, MALFORMED_LINES)
    return write_table(malformed_lines(files, leagues), path)


def quarantine_inconsistent_matches(matches: DataFrame, output_dir: str) -> DataFrame:
    """Write and return one row per match that fails consistency checks, with ``broken_rules``."""
    path = filesystem.join(output_dir, INCONSISTENT_MATCHES)
    return write_table(inconsistent_matches(matches), path)


@scratch_scope()
def repair_matches(matches: DataFrame, output_dir: str) -> DataFrame:
    """Write ``matches`` with standardized team names and one valid row per match.

    All other rows are written to ``quarantine`` with their ``reasons``. Returns the union of both
    tables, with each row's ``status`` and the ``kept_match_id`` of its surviving record.
    """
    df = materialize(repaired(matches), "repaired")
    is_kept = col("status") == STATUS_KEPT
    paths = [
        filesystem.join(output_dir, name) for name in (REPAIRED_MATCHES, QUARANTINE)
    ]
    valid_df = write_table(df.filter(is_kept).select(*matches.columns), paths[0])
    quarantined_df = write_table(df.filter(~is_kept), paths[1])
    tagged_df = valid_df.withColumns(
        {"status": lit(STATUS_KEPT), "kept_match_id": col("match_id")}
    )
    return tagged_df.unionByName(quarantined_df.drop("reasons"))
