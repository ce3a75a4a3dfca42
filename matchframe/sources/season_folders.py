"""Read season files from league folders as ``file_path`` and ``file_bytes`` rows.

Spark's file sources skip hidden files, whose names start with ``_`` or ``.``. These are listed
directly through the file system and read from copies renamed so that Spark accepts them.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from matchframe.session import run_concurrently
from matchframe.sources import filesystem
from matchframe.sources.tables import STREAM_OPTIONS, small_table
from matchframe.sources.workspace import shared_folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Recursive lookup disables partition discovery. Otherwise, a subfolder named like a partition
# would hide its sibling files.
_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
_COPY_MARKER = "copy"


@dataclass(frozen=True)
class SeasonFolders:
    """Reader for the CSV files directly inside ``folders``, with paths relative to ``root``."""

    spark: SparkSession
    root: str
    folders: Sequence[str]

    @classmethod
    def of(cls, leagues_df: DataFrame, root: str) -> "SeasonFolders":
        """Create a reader for the configured league folders; raise if ``root`` does not exist."""
        filesystem.require_exists(leagues_df.sparkSession, root, "Season file folder")
        folders = sorted(
            {row["folder"] for row in leagues_df.select("folder").collect()}
        )
        return cls(leagues_df.sparkSession, str(root), folders)

    def read(self) -> DataFrame:
        """Return a content row for each readable file, plus an empty placeholder for every file.

        Spark's scan returns no rows for empty or unreadable files. The placeholders come from the
        file listing and let the cleaning job report those files without a join on the contents.
        """
        staging_dir = filesystem.TemporaryFolder(
            self.spark, shared_folder(self.spark), "renamed"
        ).path
        self.copy_hidden_files(staging_dir)
        dfs = [small_table(self.spark, "file_path string, file_bytes binary")]
        reader = self.spark.read.format("binaryFile").options(
            **_OPTIONS, ignoreCorruptFiles=True
        )
        for root in (self.root, staging_dir):
            paths = [filesystem.join(root, folder) for folder in self.folders]
            if existing_paths := [
                path for path in paths if filesystem.exists(self.spark, path)
            ]:
                scan_df = reader.load(
                    [filesystem.escape_glob(path) for path in existing_paths]
                )
                listing_df = filesystem.scanned_files(scan_df)
                dfs.append(
                    self._files(scan_df, root, "_metadata.file_path", col("content"))
                )
                dfs.append(self._files(listing_df, root, "uri", lit(b"")))
        return reduce(DataFrame.union, dfs)

    def stream(self, staging_dir: str) -> DataFrame:
        """Stream arriving files regardless of age; a read error fails the batch so it is retried.

        Hidden files are picked up once :meth:`copy_hidden_files` copies them to ``staging_dir``.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(**_OPTIONS, **STREAM_OPTIONS)
        folder_glob = "{" + ",".join(map(filesystem.escape_glob, self.folders)) + "}"
        dfs = []
        for root in (self.root, staging_dir):
            scan_df = reader.load(
                filesystem.join(filesystem.escape_glob(root), folder_glob, "*.csv")
            )
            dfs.append(
                self._files(scan_df, root, "_metadata.file_path", col("content"))
            )
        return reduce(DataFrame.union, dfs)

    def copy_hidden_files(self, staging_dir: str) -> None:
        """Copy the hidden files that Spark ignores to ``staging_dir``, skipping existing copies."""
        copy_tasks = []
        for folder in self.folders:
            source = filesystem.join(self.root, folder)
            target = filesystem.join(staging_dir, folder)
            for name in filesystem.file_names(self.spark, source, "[._]*.csv"):
                paths = filesystem.join(source, name), filesystem.join(
                    target, _COPY_MARKER + name
                )
                if not filesystem.exists(self.spark, paths[1]):
                    copy_tasks.append(partial(filesystem.copy_file, self.spark, *paths))
        run_concurrently(self.spark, copy_tasks)

    def _files(
        self, df: DataFrame, root: str, uri_column: str, content: Column
    ) -> DataFrame:
        """Select the relative path and content of the files directly inside the league folders.

        The filter uses only file metadata, so Spark never opens files in subfolders.
        """
        prefix = posixpath.join(filesystem.absolute_path(self.spark, root), "")
        without_scheme = regexp_replace(uri_column, "^[^:/]+:(//[^/]*)?", "")
        encoded_path = replace(without_scheme, lit("+"), lit("%2B"))
        path = substr(url_decode(encoded_path), lit(len(prefix) + 1))
        df = df.filter(regexp_replace(path, r"/[^/]*\z", "").isin(*self.folders))
        if root != self.root:
            path = regexp_replace(path, rf"/{_COPY_MARKER}(?=[^/]*\z)", "/")
        return df.select(path.alias("file_path"), content.alias("file_bytes"))
