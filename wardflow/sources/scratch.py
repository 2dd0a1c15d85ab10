"""Scratch space on storage shared by all executors."""

import hashlib
import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.files import HadoopPath

_application_folders: dict[tuple[str, str | None], str] = {}
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's directory under `spark.checkpoint.dir`.

    Its `scratch` subdirectory is deleted on application exit. Only a local session may omit the checkpoint
    directory; it gets a temporary directory that is deleted entirely on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _lock:
        key = sc.applicationId, checkpoint_dir
        if key not in _application_folders:
            app_dir = f"{checkpoint_dir or 'file:' + tempfile.gettempdir()}/wardflow-{uuid4().hex}"
            HadoopPath(
                spark, f"{app_dir}/scratch" if checkpoint_dir else app_dir
            ).make_temporary_folder()
            _application_folders[key] = app_dir
        return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that is deleted on application exit."""
    return f"{_get_application_folder(spark)}/scratch/{uuid4().hex}"


def get_job_folder(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Return a job's default output directory.

    The path is stable for a given job and input within the session, so reruns find the saved tables.
    """
    return f"{_get_application_folder(spark)}/{job_name}-{hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet on shared storage and return a DataFrame backed by those files.

    Unlike caching, this survives executor loss. It also gives the planner accurate size statistics, so a
    small result is broadcast without first shuffling the other side of a join.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def release(*saved: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in saved:
        HadoopPath(df.sparkSession, _materialized.pop(df)).remove()
