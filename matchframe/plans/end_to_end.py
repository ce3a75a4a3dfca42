"""End-to-end pipelines from raw season files to charts or a trained model.

Each stage reads only the previous stage's output. Completed stages are checkpointed, so an
interrupted run can resume without repeating them.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from matchframe.plans.preprocess import MATCHES, preprocess
from matchframe.plans.publish import publish_charts, publish_reports
from matchframe.plans.training import TrainingResult, train
from matchframe.sources import filesystem
from matchframe.sources.commits import CommitFolder

log = logging.getLogger(__name__)

CLEANED = "cleaned"
REPORTS = "reports"
CHARTS = "charts"
MODEL = "model"
PROGRESS = "progress"


def files_to_reports(
    files: DataFrame, leagues: DataFrame, output_dir: str, resume: bool = False
) -> None:
    """Write ``cleaned``, then ``reports``, then ``charts`` in ``output_dir``."""
    spark = files.sparkSession
    cleaned, reports, charts = (
        filesystem.join(output_dir, n) for n in (CLEANED, REPORTS, CHARTS)
    )
    stages = {
        CLEANED: lambda: preprocess(files, leagues, cleaned),
        REPORTS: lambda: publish_reports(
            spark, filesystem.join(cleaned, MATCHES), reports
        ),
        CHARTS: lambda: publish_charts(spark, reports, charts),
    }
    _run_stages(spark, output_dir, stages, resume)


def files_to_predictions(
    files: DataFrame, leagues: DataFrame, output_dir: str, resume: bool = False
) -> TrainingResult:
    """Write ``cleaned`` in ``output_dir``, then train ``model`` from the written table."""
    spark = files.sparkSession
    cleaned = filesystem.join(output_dir, CLEANED)
    _run_stages(
        spark,
        output_dir,
        {CLEANED: lambda: preprocess(files, leagues, cleaned)},
        resume,
    )
    return train(
        spark, filesystem.join(cleaned, MATCHES), filesystem.join(output_dir, MODEL)
    )


def _run_stages(
    spark: SparkSession,
    output_dir: str,
    stages: Mapping[str, Callable[[], object]],
    resume: bool,
) -> None:
    progress = CommitFolder(spark, filesystem.join(output_dir, PROGRESS))
    last_commit = progress.latest()
    finished = last_commit.record["finished"] if last_commit and resume else []
    if last_commit and not resume:
        # Reset the checkpoint so that resuming this run cannot reuse a previous run's stale output.
        progress.publish({"finished": finished}, after=last_commit)
    for name, run_stage in stages.items():
        if name in finished:
            log.info("Stage %s is already finished", name)
            continue
        run_stage()
        finished = [*finished, name]
        progress.publish({"finished": finished}, after=progress.latest())
