"""Sampling, shuffling and grouping jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import sampling as S
from loglens.operators.weblogs import status_by_sex
from loglens.plans import common as C
from loglens.session import checkpoint_root, new_work_dir

DEFAULT_SEED = 42


def sample_log_lines(spark: SparkSession, folder: str, percent: float = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """About ``percent`` % of log rows, chosen by seed and line_id."""
    return S.sample_rows(C.logs(spark, folder), percent, seed, "line_id", "logs")


def sampled_status_by_sex(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                          percent: float = 10) -> DataFrame:
    """Status-by-sex over independent samples of log rows and user rows."""
    logs = S.sample_rows(C.logs(spark, folder), percent, seed, "line_id", "logs")
    users = S.sample_rows(C.users(spark, folder), percent, seed, "line_id", "users")
    return status_by_sex(logs, users)


def shuffle_ids(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return S.shuffle_ids(S.id_entries(C.lines(spark, folder, "id_lines")), seed)


def random_groups(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Random groups of 1-5 ids, written one group per line into text files.

    Returns the groups from a stored table, as ids may hold commas and line
    breaks that the lines can't tell from their own.
    """
    checkpoint_root(spark)
    groups = S.random_groups(S.id_entries(C.lines(spark, folder, "id_lines")), seed).checkpoint()
    groups.select("ids").write.mode("errorifexists").text(output or new_work_dir(spark, "random_groups"))
    return groups.select("ids", "size")
