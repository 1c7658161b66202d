"""PageRank over a directed edge list, as repeated joins of scores with edges.

A round sends each vertex's score in equal shares along its edges and adds up
what arrives.  Shares are summed in each task before the shuffle, so a vertex that
everyone follows costs one row per task; the edges of one that follows many lie in
several partitions (see ``loglens.operators.graph``).  Every round writes its
scores as a table and starts from the last one, so plans keep their length and a
lost executor costs one round at most.  The convergence test and the score
mass of vertices without edges are measured while the table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loglens.operators.graph import _expand, _prepared
from loglens.session import new_work_dir

_COLUMNS = ["vertex", "followers", "follows", "score"]


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5, max_rounds: int = 200) -> DataFrame:
    """(vertex, followers, follows, score) of every vertex of ``edges`` (src, dst).

    score = (1 - damping) / n + damping * (what followers pass on + what vertices
    without edges hold / n).  Repeated edges count once.  Rounds end when no
    score changes by more than ``tolerance`` of itself.  As a round keeps only the
    share ``damping`` of an error, what is left is then about
    tolerance * damping / (1 - damping), 0.03 % by default.
    """
    spark = edges.sparkSession
    if edges.isEmpty():
        return spark.createDataFrame([], "vertex bigint, followers bigint, follows bigint, score double")
    root = new_work_dir(spark, "influence")
    e, hot = _prepared(edges, None)

    def written(scores: DataFrame, name: str, *measures) -> tuple[DataFrame, dict]:
        seen = Observation(name)
        scores.observe(seen, *measures).select(*_COLUMNS).write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}"), seen.get

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    idle = F.coalesce(F.sum(F.when(F.col("follows") == 0, F.col("score"))), F.lit(0.0)).alias("idle")
    try:
        degrees = (
            e.select(F.col("src").alias("vertex"), none.alias("followers"), one.alias("follows"))
            .union(e.select("dst", one, none))
            .groupBy("vertex").agg(F.sum("followers").alias("followers"), F.sum("follows").alias("follows"))
        )
        # The first scores are 1 each, and are divided by the number of vertices once it is known.
        scores, seen = written(degrees.withColumn("score", F.lit(1.0)), "start", F.count(F.lit(1)).alias("n"), idle)
        n = seen["n"]
        scores, mass = scores.withColumn("score", F.lit(1.0 / n)), seen["idle"] / n
        for number in range(max_rounds):
            sending = scores.where("follows > 0").select("vertex", (F.col("score") / F.col("follows")).alias("share"))
            # A merge join keeps the scores in the tasks; a broadcast would pass them through the driver every round.
            shares = _expand(sending, e.hint("merge"), hot).select(F.col("dst").alias("vertex"), "share")
            rows = scores.withColumn("share", F.lit(0.0)).unionByName(shares, allowMissingColumns=True)
            after = rows.groupBy("vertex").agg(
                F.max("followers").alias("followers"), F.max("follows").alias("follows"),
                F.max("score").alias("before"), F.sum("share").alias("share"))
            after = after.withColumn("score", F.lit((1 - damping + damping * mass) / n) + damping * F.col("share"))
            change = F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change")
            scores, seen = written(after, f"round-{number}", change, idle)
            mass = seen["idle"]
            if seen["change"] <= tolerance:
                return scores
        raise RuntimeError(f"scores still change by {seen['change']:.2g} after {max_rounds} rounds")
    finally:
        e.unpersist()
