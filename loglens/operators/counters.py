"""Job counters: conditional counts gathered while another job runs.

The counts ride along as observed metrics of the pass that computes the main
result, so they cost no extra scan and no shuffle of their own.  They are
read after that pass's action has finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_counts(df: DataFrame, name: str, **predicates: Column) -> tuple[DataFrame, Observation]:
    """Attach a row counter and one counter per predicate to ``df``.

    A predicate that is NULL for a row does not count it.  Returns the
    observed DataFrame (use it in place of ``df``) and the observation,
    whose ``get`` holds ``rows`` and one entry per predicate name.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(pred).alias(key) for key, pred in predicates.items()]
    return df.observe(obs, *metrics), obs
