"""Q&A post dump reports: best answers and expert askers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.weblogs import best_per_group


def best_answers(posts: DataFrame) -> DataFrame:
    """Every answer tied for the top score of its question.

    The rank filter is planned as a WindowGroupLimit that keeps only each
    task's top-scoring answers per question before the shuffle, so a question
    with a huge number of answers does not move them all.
    """
    answers = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
    return (
        best_per_group(answers.select("parent_id", "post_id", "owner_user_id", "score"), ["parent_id"],
                       [F.desc("score")], 1)
        .select(
            F.col("parent_id").alias("question_id"),
            F.col("post_id").alias("answer_id"),
            "owner_user_id",
            "score",
        )
    )


def expert_askers(posts: DataFrame, min_favorites: int = 100) -> DataFrame:
    """Users who asked a question with at least ``min_favorites`` favourites
    and wrote a top-scoring answer to any question."""
    askers = posts.where(
        (F.col("post_type_id") == 1) & (F.col("favorite_count") >= min_favorites) & F.col("owner_user_id").isNotNull()
    ).select(F.col("owner_user_id").alias("user_id"))
    answerers = best_answers(posts).where(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("user_id")
    )
    return askers.distinct().join(answerers, "user_id", "left_semi")
