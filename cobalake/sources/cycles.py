"""Tables kept cycle by cycle, and the small marker files that say which write of a cycle counts.

Every write goes to a new folder. Afterwards each cycle that it covers gets a marker naming that
folder, and readers follow the newest marker of every cycle. So a repeated load replaces its
cycles, also by nothing where no rows are left, a load that stops midway changes nothing, and no
earlier file is touched.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as Hadoop's own object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file atomically: a temporary name, then a rename. Never replaces an
    existing file; callers give every version its own name."""
    fs, target = file_system(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def versioned_name(run_id: str) -> str:
    """A name that sorts after every earlier version: milliseconds, then the run id."""
    return f"{int(time.time() * 1000):015d}-{run_id}.json"


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    lines = []
    while (line := reader.readLine()) is not None:
        lines.append(line)
    reader.close()
    return "\n".join(lines)


def list_markers(spark: SparkSession, folder: str) -> dict[str, dict]:
    """The newest marker of every cycle: ``folder/<cycle>/<version>.json``."""
    fs, p = file_system(spark, folder)
    out: dict[str, dict] = {}
    for cycle in (fs.listStatus(p) if fs.exists(p) else []):
        names = [st.getPath().getName() for st in fs.listStatus(cycle.getPath())] if cycle.isDirectory() else []
        done = [n for n in names if n.endswith(".json")]
        if done:
            marker = json.loads(_read_text(spark, f"{cycle.getPath().toString()}/{max(done)}"))
            out[marker["cycle_date"]] = marker
    return out


def write_cycles(df: DataFrame, path: str, column: str, cycles: list[str] | None = None) -> None:
    """Write the rows of ``df`` as the newest state of their cycles, named by ``column``.

    ``cycles`` names those that the write replaces even if ``df`` has no rows for them.
    """
    spark, run = df.sparkSession, f"run={uuid.uuid4().hex[:12]}"
    df.write.option("compression", "snappy").partitionBy(column).parquet(f"{path}/{run}")
    fs, p = file_system(spark, f"{path}/{run}")
    folders = [st.getPath().getName() for st in fs.listStatus(p)]
    written = {name.partition("=")[2]: f"{run}/{name}" for name in folders if name.startswith(f"{column}=")}
    for cycle in sorted({*written, *(cycles or [])}):
        marker = {"cycle_date": cycle, "folder": written.get(cycle)}
        write_text(spark, f"{path}/_cycles/{cycle}/{versioned_name(run[4:])}", json.dumps(marker))


def read_cycles(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest state of all cycles under ``path``; an empty table before the first write."""
    folders = [f"{path}/{m['folder']}" for m in list_markers(spark, f"{path}/_cycles").values() if m["folder"]]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*folders).select(*[F.col(f"`{c}`") for c in schema.names])
