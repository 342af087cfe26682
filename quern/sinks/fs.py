"""Small file-system helpers over Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that must not exist yet."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        data = text.encode("utf-8")
        out.write(data)
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out += "/" + part.strip("/")
    return out


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    The cluster names it in ``spark.checkpoint.dir``; when neither that nor a
    context checkpoint directory is set, a local session gets a fresh temporary
    folder, and any other session fails rather than guess a location.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        import tempfile

        local = tempfile.mkdtemp(prefix="quern-work-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return join(work_root(spark), "quern", f"{label}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` as Parquet in a fresh folder, so that whatever reads it next doesn't compute it again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the work root when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(join(work_root(spark), "checkpoints"))
