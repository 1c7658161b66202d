"""Q&A post dump jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import forum as Q
from loglens.plans import common as C
from loglens.session import new_work_dir


def best_answers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.best_answers(C.lines(spark, folder, "forum_posts"))


BEST_ANSWERS_SQL = """
SELECT parent_id AS question_id, post_id AS answer_id, owner_user_id, score FROM (
  SELECT *, rank() OVER (PARTITION BY parent_id ORDER BY score DESC) AS r FROM forum_posts
  WHERE post_type_id = 2 AND parent_id IS NOT NULL) WHERE r = 1
"""


def expert_askers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Expert askers, written one id per line to ``<output>/users``, and their
    number to ``<output>/total``; returns the written ids."""
    experts = Q.expert_askers(C.lines(spark, folder, "forum_posts"), min_favorites=100)
    out = output or new_work_dir(spark, "expert_askers")
    experts.selectExpr("CAST(user_id AS STRING) AS value").write.mode("errorifexists").text(f"{out}/users")
    users = spark.read.text(f"{out}/users")
    users.selectExpr("CAST(count(*) AS STRING) AS value").write.mode("errorifexists").text(f"{out}/total")
    return users.selectExpr("CAST(value AS BIGINT) AS user_id")


EXPERT_ASKERS_SQL = f"""
SELECT DISTINCT owner_user_id AS user_id FROM forum_posts
WHERE post_type_id = 1 AND favorite_count >= 100 AND owner_user_id IS NOT NULL
  AND owner_user_id IN (SELECT owner_user_id FROM ({BEST_ANSWERS_SQL}) WHERE owner_user_id IS NOT NULL)
"""
