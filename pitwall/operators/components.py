"""Connected components of a bipartite graph by label propagation on DataFrames.

Every node starts with its own label; each round, a node takes the smallest label among
itself and its neighbours.  The number of rounds is the graph's diameter, small for
racing data (drivers meet at circuits).  Each round is two joins and two aggregations
over the edge table; the labels are persisted and checkpointed every round (or every
``checkpoint_every`` frames), so the lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import Rounds, ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, group: Sequence[str], left: str, right: str,
                         checkpoint_every: int = 1) -> tuple[DataFrame, DataFrame]:
    """Component labels of the ``left`` and ``right`` nodes of ``edges`` within ``group``.

    Returns (left labels, right labels): ``group + [left, "component"]`` and
    ``group + [right, "component"]``; a component is named by its smallest node label.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    rounds = Rounds(edges.sparkSession, checkpoint_every)
    group = list(group)
    pairs = edges.select(*group, left, right).distinct().persist().checkpoint()
    lab_l = pairs.select(*group, left).distinct().withColumn("component", F.concat(F.lit("L:"), F.col(left).cast("string")))
    lab_r = pairs.select(*group, right).distinct().withColumn("component", F.concat(F.lit("R:"), F.col(right).cast("string")))
    lab_l, lab_r = lab_l.persist().checkpoint(), lab_r.persist().checkpoint()
    while True:
        from_l = pairs.join(lab_l, on=[*group, left]).groupBy(*group, right).agg(F.min("component").alias("_c"))
        new_r = (lab_r.join(from_l, on=[*group, right], how="left")
                 .select(*group, right, F.least("component", F.coalesce("_c", "component")).alias("component")))
        new_r = rounds.keep(new_r)
        from_r = pairs.join(new_r, on=[*group, right]).groupBy(*group, left).agg(F.min("component").alias("_c"))
        new_l = (lab_l.join(from_r, on=[*group, left], how="left")
                 .select(*group, left, F.least("component", F.coalesce("_c", "component")).alias("component"),
                         F.col("component").alias("_old")))
        new_l = rounds.keep(new_l)
        changed = new_l.filter(F.col("component") != F.col("_old")).limit(1).count()
        lab_l, lab_r = new_l.drop("_old"), new_r
        if not changed:
            break
    return lab_l, lab_r
