"""A configured SparkSession for running the jobs locally."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "candela") -> SparkSession:
    """Local-mode session with UTC session time, AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``candela`` importable by the session's Python workers, once per application.

    Arrow kernels and state functions are pickled by reference to this
    package, so executors must be able to import it. An installed package
    is left alone; otherwise the package is zipped and added to the session.
    """
    import os
    import shutil
    import tempfile

    import candela

    pkg_dir = os.path.dirname(os.path.abspath(candela.__file__))
    if "site-packages" in pkg_dir.split(os.sep):
        return
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = str(id(spark))
    if app in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="candela-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(folder, "candela"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="candela"
    )
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(app)
