"""Distribute this package to executors that do not have it installed."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from shelftick.storage.folders import HadoopPath
from shelftick.storage.scratch import new_scratch_path

PACKAGE_DIR = Path(__file__).parents[1]

_shipped: set[str] = set()
_shipped_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it with `addPyFile`, once per application.

    Does nothing if the package was imported from an archive.
    """
    sc = spark.sparkContext
    with _shipped_lock:
        if sc.applicationId in _shipped or not PACKAGE_DIR.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            for source in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = HadoopPath(spark, new_scratch_path(spark, PACKAGE_DIR.name) + ".zip")
        zip_path.write(zip_buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _shipped.add(sc.applicationId)
