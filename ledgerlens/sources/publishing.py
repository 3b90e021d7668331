"""Publishing several tables together: readers find all of them or none."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def published_together(spark: SparkSession, folder: str) -> Iterator[str]:
    """A staging folder that becomes ``folder`` when the ``with`` block ends well.

    Write every table below the staging folder, and check them there.  The tables
    appear in one step, a rename.  If anything fails before, the staging folder is
    deleted and ``folder`` does not exist.  ``folder`` must be new, so that no run
    mixes its tables with those of another.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(folder)
    staging = hadoop.Path(f"{folder.rstrip('/')}.staging-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(f"{folder} exists already")
    try:
        yield staging.toString()
        # An existing target would take the staging folder in as a subfolder.
        if files.exists(target) or not files.rename(staging, target):
            raise FileExistsError(f"{folder} could not be published")
    finally:
        files.delete(staging, True)
