"""Export matches and predictions for consumers that expect the original season file headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.cleaning import CLEANED_COLUMNS
from matchframe.plans.preprocess import MATCHES
from matchframe.plans.training import PREDICTION_COLUMNS, PREDICTIONS
from matchframe.sources import filesystem
from matchframe.sources.matches import export_with_source_headers, load_matches
from matchframe.sources.workspace import scratch_scope


@scratch_scope()
def publish_source_layout(
    spark: SparkSession,
    matches_path: str,
    output_dir: str,
    predictions_path: str | None = None,
) -> None:
    """Write ``matches`` and optional ``predictions`` as date-sorted CSV with source headers.

    Headers follow the season files (``Div, Date, ...``). ID columns are omitted. All-null match
    columns are also dropped, unless the table is empty. The exported matches are valid input for
    the other jobs. Rerunning overwrites the tables.
    """
    matches = load_matches(spark, matches_path)
    export_with_source_headers(
        matches, filesystem.join(output_dir, MATCHES), _non_empty_columns(matches)
    )
    if predictions_path is not None:
        predictions = load_matches(spark, predictions_path, PREDICTION_COLUMNS)
        path = filesystem.join(output_dir, PREDICTIONS)
        export_with_source_headers(predictions, path, PREDICTION_COLUMNS)


def _non_empty_columns(matches: DataFrame) -> list[str]:
    columns = [name for name in CLEANED_COLUMNS if name in matches.columns]
    non_null_counts = matches.agg(*map(F.count, columns)).first()
    return [
        name for name, count in zip(columns, non_null_counts, strict=True) if count
    ] or columns
