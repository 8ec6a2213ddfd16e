"""Making this package importable by Python workers.

Pandas UDFs and ``mapInPandas`` functions defined in this package are
unpickled on executors, which must be able to import it. When the package is
not installed on the cluster, :func:`ship_package` zips it into the shared
workspace once per application and adds it with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[str, str]] = set()


def ship_directory(spark: SparkSession, package_dir: str, zip_dir: str) -> None:
    """Zip the Python package at ``package_dir`` into ``zip_dir`` and add it to the workers' path."""
    sc = spark.sparkContext
    name = os.path.basename(os.path.normpath(package_dir))
    key = (sc.applicationId, name)
    if key in _SHIPPED:
        return
    os.makedirs(zip_dir, exist_ok=True)
    path = os.path.join(zip_dir, f"{name}-{sc.applicationId}.zip")
    root = os.path.dirname(os.path.normpath(package_dir))
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the workers; Spark serves the zip from the driver to every executor."""
    import tempfile

    sc = spark.sparkContext
    if (sc.applicationId, "reviewlake") in _SHIPPED:
        return
    ship_directory(spark, os.path.dirname(os.path.abspath(__file__)), tempfile.mkdtemp(prefix="reviewlake-pyfiles-"))
