"""Distribute this library to executors that do not have it installed."""

import io
import threading
import uuid
import zipfile
from importlib.resources import files
from weakref import WeakSet

from pyspark.sql import SparkSession

from matchframe.sources import filesystem
from matchframe.sources.workspace import shared_folder

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Add this library's source to the executors' import path, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        temp_dir = filesystem.TemporaryFolder(spark, shared_folder(spark), "library")
        zip_path = filesystem.join(temp_dir.path, f"{_PACKAGE}-{uuid.uuid4().hex}.zip")
        filesystem.create_file(spark, zip_path, _zip_package_source())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)


def _zip_package_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [(files(_PACKAGE), _PACKAGE)]
        while stack:
            entry, name = stack.pop()
            if entry.is_dir():
                stack += [(child, f"{name}/{child.name}") for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
