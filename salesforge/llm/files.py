"""Files and intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from salesforge.session import unique_dir


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared folder.  Spark deletes what is in it
    when the session's JVM ends."""
    folder = unique_dir(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a scratch table and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.  A
    join on the result also gets a shuffle of its own, so adaptive execution
    can split a hot key."""
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_file(folder: str, suffix: str):
    """A new file in ``folder``, and its address.  Its name is unique, so a
    repeated task writes another file; only the address that it returns counts."""
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(address)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None), address


def open_file(address: str):
    """The file at ``address``, open for reads at any position."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)
