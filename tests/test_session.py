"""Helpers of the session: what a written table leaves behind."""

import glob
import os
import tempfile
import time

from loglens.session import new_work_dir, write_and_free


def _shuffle_files():
    return set(glob.glob(os.path.join(tempfile.gettempdir(), "blockmgr-*", "*", "shuffle_*.data")))


def test_written_tables_leave_no_shuffled_rows(spark):
    df, path = spark.range(1000).repartition(3, "id"), new_work_dir(spark, "freed")
    before = _shuffle_files()
    write_and_free(df, path)
    for _ in range(50):
        if not _shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files() - before
    assert spark.read.parquet(path).count() == 1000
    df.write.parquet(new_work_dir(spark, "kept"))
    assert _shuffle_files() - before
