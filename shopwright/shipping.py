"""Distribute the library to Python workers on clusters where it is not installed."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from shopwright.sources.files import StoragePath
from shopwright.sources.scratch import application_scratch_path

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        zip_buffer = BytesIO()
        # A package imported from an archive was already distributed with the application.
        if package_dir.is_dir():
            with ZipFile(
                zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False
            ) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.write(module, module.relative_to(package_dir.parent))
            zip_path = StoragePath(
                spark, application_scratch_path(spark, package_dir.name) + ".zip"
            )
            zip_path.publish(zip_buffer.getvalue())
            sc.addPyFile(zip_path.uri)
        _shipped_app_ids.add(sc.applicationId)
