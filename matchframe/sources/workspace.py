"""Room for intermediate tables, in the folder that the cluster's machines share."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from matchframe.sources import filesystem
from matchframe.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

_scoped_checkpoints: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "copies", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark's own checkpoints use as well.

    A local session without the setting gets a temporary folder. A cluster must name one, since
    executors cannot see each other's disks.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="matchframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_output_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder, for a job whose caller names no output folder."""
    return filesystem.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame, label: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This cuts the lineage, so a lost executor costs only a reread, and it tells the planner the
    true size of the rows, so it broadcasts them only when they are small. The copy lasts until the
    enclosing :func:`scratch_scope` ends, or else the application.
    """
    return _write(rows, _register_in_scope(_new_folder(rows, label)), partition_by)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the copies that :func:`materialize` makes within the block when it ends.

    The block gets a function like :func:`materialize` for the results that must outlast it.
    """
    folders: list[TemporaryFolder] = []
    outside = copy_context()
    token = _scoped_checkpoints.set(folders)
    try:
        yield partial(outside.run, materialize)
    finally:
        _scoped_checkpoints.reset(token)
        for folder in folders:
            folder.remove()


def keeps_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make a function write its result, and then remove the copies that it made on the way."""

    @wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as keep:
            return keep(job(*args, **kwargs), job.__name__.strip("_"))

    return run


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a copy that is needed only inside the ``with`` block."""
    folder = _new_folder(rows, label)
    try:
        yield _write(rows, folder)
    finally:
        folder.remove()


def iterate_with_checkpoints(
    start: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]], label: str
) -> DataFrame:
    """Apply the steps in turn, each to a written copy of the result before it.

    A copy is removed as soon as the next one is written, so there are never more than two.
    """
    rows, used = start, None
    for step in steps:
        folder = _new_folder(rows, label)
        rows = step(_write(rows, folder))
        if used is not None:
            used.remove()
        used = folder
    if used is not None:
        _register_in_scope(used)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` on the executors while several actions read them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _register_in_scope(folder: TemporaryFolder) -> TemporaryFolder:
    if (folders := _scoped_checkpoints.get()) is not None:
        folders.append(folder)
    return folder


def _new_folder(rows: DataFrame, label: str) -> TemporaryFolder:
    return TemporaryFolder(rows.sparkSession, shared_folder(rows.sparkSession), label)


def _write(
    rows: DataFrame, folder: TemporaryFolder, partition_by: list[str] | None = None
) -> DataFrame:
    path = filesystem.join(folder.path, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
