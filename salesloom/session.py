"""Session helpers: the shared work folder and a local session for trials."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  On a
    local master with neither set, a fresh folder is made and set on the session;
    on a cluster an unset folder is an error, because every executor must see it.
    """
    found = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by all executors before writing tables"
        )
    made = tempfile.mkdtemp(prefix="salesloom-")
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set(CHECKPOINT_KEY, made)
    return made


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("salesloom")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Pandas UDFs and ``applyInPandas`` functions defined in this package then
    run on executors where the package itself is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
