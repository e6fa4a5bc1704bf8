"""Tables and arrays in the folder that all executors share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_folder, state_root

#: Arrays that a process keeps mapped. Tasks visit all arrays of a table in turn, so if they were
#: more than this, each visit would open its file again. Linux allows a process 65,530 maps.
MOST_MAPPED = 40_000


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each table written meanwhile as soon as it is. Otherwise they stay
    on disk until the driver next collects garbage, which may be after many more queries."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it below the session's checkpoint folder and read it from
    there afterwards, so lost executors cost no recomputation. Its shuffle files are removed."""
    folder = new_run_folder(df.sparkSession, "saved")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_array_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays that tasks map into memory, below the session's checkpoint folder,
    which must be mounted on all machines."""
    root = state_root(spark)
    if "://" in root and not root.startswith("file://"):
        raise ValueError(f"arrays are mapped into memory, so {root} must be a mounted folder")
    folder = f"{root.removeprefix('file://').removeprefix('file:')}/{name}-{uuid.uuid4().hex[:12]}"
    os.makedirs(folder)
    return folder


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write under another name first, so that a repeated or lost attempt leaves no half file."""
    attempt = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(attempt, "wb") as file:
        np.save(file, array)
    os.replace(attempt, f"{folder}/{name}.npy")


@lru_cache(maxsize=MOST_MAPPED)
def read_array(path: str) -> np.ndarray | None:
    """The stored array, mapped into memory; None if there is none."""
    return np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)
