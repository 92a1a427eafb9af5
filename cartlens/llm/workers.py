"""Make this package importable on a Spark session's Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cartlens.sources.scratch import create_session_dir
from cartlens.sources.storage import join_path, write_bytes

_ARCHIVE = "cartlens-workers.zip"
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application.

    Tasks import UDF helpers by name, so executors need the package even if it is only on the
    driver's path. If the package was imported from an archive, it is assumed to have been
    distributed with `--py-files` already.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                name = module.relative_to(package_dir.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        path = join_path(create_session_dir(spark), _ARCHIVE)
        write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
