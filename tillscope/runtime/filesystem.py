"""File listing and small-file I/O on any file system that Spark is configured for."""

import hashlib
import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

from tillscope.runtime.task_files import resolve_arrow_filesystem


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """Return the values of a directory's `column=<number>` partitions in ascending order.

    The listing is fetched from the JVM as one string, because a Py4J call per entry is slow for thousands of them.
    """
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(child_paths)
    return sorted(int(value) for value in re.findall(rf"/{column}=(\d+)[,}}]", listing))


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size of each file at `path`, keyed by qualified path, including empty files that Spark scans skip.

    As in Spark, names starting with a dot or underscore are ignored, and only `name=value` directories are traversed.
    """
    path = qualify_path(spark, path)
    arrow_fs, arrow_path = resolve_arrow_filesystem(path)
    if (file_info := arrow_fs.get_file_info(arrow_path)).is_file:
        return {path: file_info.size}
    sizes, subdirs = {}, [""]
    for subdir in subdirs:
        for entry in arrow_fs.get_file_info(fs.FileSelector(arrow_path + subdir)):
            if entry.base_name.startswith((".", "_")):
                continue
            if entry.is_file:
                sizes[f"{path}{subdir}/{entry.base_name}"] = entry.size
            elif "=" in entry.base_name:
                subdirs.append(f"{subdir}/{entry.base_name}")
    return sizes


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileNotFoundError` if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write or overwrite a small JSON document."""
    write_text(spark, path, json.dumps(document, indent=2))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write or overwrite a small UTF-8 file, so that readers never see a partial write."""
    directory, file_name = path.rsplit("/", 1)
    file_system, temp_path = resolve_path(
        spark, f"{directory}/.{file_name}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, hadoop.Path(path), options)


def read_document(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document written by `write_document`, or return None if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of the files at `path`."""
    files_df = spark.read.format("binaryFile").load(path)
    summary = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()
