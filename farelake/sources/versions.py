"""Numbered lists on shared storage that say which folders hold the current data.

A job first writes its data to new folders and then publishes the next list, so a reader
finds either all of a load or nothing of it. A list is one small JSON file under the
next free number; of two writers that want the same number one starts again from the other's
list. Old folders stay until someone removes them, so running readers can finish.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself in this run."""
    folder = _path(spark, path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def latest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the newest list in a folder; 0 and nothing where there is none."""
    path = _path(spark, folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return 0, {}
    names = [status.getPath().getName() for status in store.listStatus(path)]
    numbers = [int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name)]
    if not numbers:
        return 0, {}
    stream = store.open(_path(spark, f"{folder}/{max(numbers):010d}.json"))
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return max(numbers), json.loads(text)


def publish(spark: SparkSession, folder: str, change: Callable[[dict], dict]) -> int:
    """Write the next list, made by ``change`` from the newest one; returns its number."""
    conf = spark._jsc.hadoopConfiguration()
    store = _path(spark, folder).getFileSystem(conf)
    files = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(store.getUri(), conf)
    no_options = spark.sparkContext._gateway.new_array(getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    while True:
        number, content = latest(spark, folder)
        draft = _path(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
        stream = store.create(draft, False)
        stream.write(bytearray(json.dumps(change(content), sort_keys=True).encode()))
        stream.close()
        try:
            files.rename(draft, _path(spark, f"{folder}/{number + 1:010d}.json"), no_options)
            return number + 1
        except Py4JJavaError as error:
            store.delete(draft, False)
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
