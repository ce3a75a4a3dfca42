"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from matchframe.operators.blocks import BLOCK_ROWS_SETTING
from matchframe.queries.features import FEATURE_TABLE_SQL
from matchframe.session import start_session
from matchframe.sources.commits import CommitFolder
from tests import samples
from tests.comparison import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to a dataset of about 2,000 matches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a dataset of about 20,000 matches, large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_features(medium_data: str) -> list[dict]:
    """Feature table for the medium dataset, computed with DuckDB."""
    return run_sql(medium_data, FEATURE_TABLE_SQL).to_pylist()


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an edge-case dataset with nulls, unusual names, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    samples.write_tables(data_dir, **samples.edge_case_tables())
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit() -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that fails a job just before it commits to the named directory."""

    @contextmanager
    def inject_failure(dir_name: str) -> Iterator[None]:
        original_publish = CommitFolder.publish

        def publish_or_fail(folder: CommitFolder, *args, **kwargs) -> None:
            if os.path.basename(folder.root) == dir_name:
                raise InterruptedError("stopped before the commit")
            original_publish(folder, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(CommitFolder, "publish", publish_or_fail)
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="stopped before"
            ):
                yield

    return inject_failure


@pytest.fixture
def small_blocks(configure: Callable[[dict[str, str]], None]) -> None:
    """Lower the block size so that any key with more than a few dozen rows is a hot key."""
    configure({BLOCK_ROWS_SETTING: "40"})
