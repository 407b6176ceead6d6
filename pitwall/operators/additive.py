"""Two-way additive least squares on DataFrames: y ~ a[row] + b[col].

The data enter only through cell statistics (count and sum of y per (group, row,
col)), so laps are aggregated once and the solver works on a table of cells, whose
size is the number of distinct (row, col) pairs, not the number of laps.

The normal equations are solved by conjugate gradients with a diagonal (Jacobi)
preconditioner.  One iteration is a join of the cell edges (each cell once from its row
to its column and once back) with the current search direction, one aggregation and a
join back to the nodes, persisted and checkpointed (locally, a longer lineage between
checkpoints costs more in planning than the checkpoint writes it saves); the scalars
of each group (season) are tiny tables.  The system is singular by one degree of freedom per
connected component (a + c, b - c); starting from zero, CG converges to a solution,
which is then normalised so that the unweighted mean of ``b`` is 0 in every component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.components import bipartite_components
from pitwall.session import Rounds, ensure_checkpoint_dir


def _incidence(cells: DataFrame, group: list[str]) -> DataFrame:
    """Each cell as two directed edges between its row node and its column node, with
    the cell count as weight: ``A p`` is then one join and one aggregation."""
    to_row = cells.select(*group, F.lit("b").alias("kind"), F.col("_col").alias("name"),
                          F.lit("a").alias("_tkind"), F.col("_row").alias("_target"), "_n")
    to_col = cells.select(*group, F.lit("a").alias("kind"), F.col("_row").alias("name"),
                          F.lit("b").alias("_tkind"), F.col("_col").alias("_target"), "_n")
    return to_row.unionByName(to_col)


def _apply(edges: DataFrame, nodes: DataFrame, group: list[str], src: str = "p", dst: str = "q") -> DataFrame:
    """nodes with ``dst`` = A ``src`` for the normal-equation matrix A: the node's own
    count times its value plus the count-weighted values of its neighbours."""
    values = nodes.select(*group, "kind", "name", F.col(src).alias("_p"))
    off = (edges.join(values, on=[*group, "kind", "name"])
           .groupBy(*group, "_tkind", "_target").agg(F.sum(F.col("_n") * F.col("_p")).alias("_off"))
           .select(*group, F.col("_tkind").alias("kind"), F.col("_target").alias("name"), "_off"))
    return (nodes.join(off, on=[*group, "kind", "name"], how="left")
            .withColumn(dst, F.col("m") * F.col(src) + F.coalesce("_off", F.lit(0.0))).drop("_off"))


def _per_group(values: dict, group_col: str, default: float = 0.0) -> Column:
    """A column holding each group's scalar from ``values`` (one entry per group)."""
    if not values:
        return F.lit(default)
    expr = None
    for key, value in values.items():
        cond = F.col(group_col).isNull() if key is None else (F.col(group_col) == F.lit(key))
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return expr.otherwise(F.lit(default))


def fit_additive(cells: DataFrame, group: str, row: str, col: str, count: str, total: str,
                 tol: float = 1e-10, max_iter: int = 5000,
                 checkpoint_every: int = 1) -> tuple[DataFrame, DataFrame]:
    """Least-squares effects a[row] and b[col] per ``group`` from cell counts and sums.

    Returns (row effects ``[group, row, "effect"]``, column effects
    ``[group, col, "effect", "component"]``), with mean(b) = 0 in each component.
    Raises an error if ``max_iter`` iterations do not bring the residual below ``tol``.
    Per iteration the driver receives one scalar per group (a season), never data.
    The node table is persisted every iteration and checkpointed every
    ``checkpoint_every`` iterations, each one by default (see
    :class:`pitwall.session.Rounds`).
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    g = [group]
    cells = cells.select(F.col(group), F.col(row).alias("_row"), F.col(col).alias("_col"),
                         F.col(count).cast("double").alias("_n"), F.col(total).cast("double").alias("_s"))
    # Persisted first, so writing the checkpoint does not compute the laps pipeline again.
    cells = cells.persist().checkpoint()
    rows = cells.groupBy(*g, "_row").agg(F.sum("_n").alias("m"), F.sum("_s").alias("rhs")).select(
        *g, F.lit("a").alias("kind"), F.col("_row").alias("name"), "m", "rhs")
    cols = cells.groupBy(*g, "_col").agg(F.sum("_n").alias("m"), F.sum("_s").alias("rhs")).select(
        *g, F.lit("b").alias("kind"), F.col("_col").alias("name"), "m", "rhs")
    # Preconditioned conjugate gradients in the single-reduction form (Chronopoulos and
    # Gear): each iteration updates the vectors elementwise, applies A once (w = A u) and
    # takes both dot products in the same pass.  Start: x = 0, r = rhs, u = r / m.
    start = rows.unionByName(cols).select(
        *g, "kind", "name", "m", F.lit(0.0).alias("x"), F.col("rhs").alias("r"),
        (F.col("rhs") / F.col("m")).alias("u"), F.lit(0.0).alias("p"), F.lit(0.0).alias("s"))
    edges = _incidence(cells, g).persist().checkpoint()
    rounds = Rounds(spark, checkpoint_every)
    nodes = rounds.keep(_apply(edges, start, g, "u", "w"))

    def reductions(df: DataFrame) -> dict:
        aggs = (F.sum(F.col("r") * F.col("u")), F.sum(F.col("w") * F.col("u")),
                F.max(F.abs(F.col("r") / F.col("m"))))
        return {r[0]: tuple(r[1:]) for r in df.groupBy(*g).agg(*aggs).collect()}

    stats = reductions(nodes)
    gamma = {k: v[0] for k, v in stats.items()}
    alpha = {k: (v[0] / v[1] if v[1] else 0.0) for k, v in stats.items()}
    beta = {k: 0.0 for k in stats}
    # A group (season) whose residual is below ``tol`` is frozen: further steps would
    # only add rounding noise to it.
    done = {k for k, v in stats.items() if (v[2] or 0.0) < tol}
    for _ in range(max_iter):
        if len(done) == len(stats):
            break
        a_now = {k: (0.0 if k in done else v) for k, v in alpha.items()}
        b_now = {k: (0.0 if k in done else v) for k, v in beta.items()}
        stepped = (nodes.withColumn("_a", _per_group(a_now, group)).withColumn("_b", _per_group(b_now, group))
                   .withColumn("p", F.col("u") + F.col("_b") * F.col("p"))
                   .withColumn("s", F.col("w") + F.col("_b") * F.col("s"))
                   .withColumn("x", F.col("x") + F.col("_a") * F.col("p"))
                   .withColumn("r", F.col("r") - F.col("_a") * F.col("s"))
                   .withColumn("u", F.col("r") / F.col("m"))
                   .drop("_a", "_b", "w"))
        nodes = rounds.keep(_apply(edges, stepped, g, "u", "w"))
        stats = reductions(nodes)
        for k, (g_new, delta, worst) in stats.items():
            if k in done:
                continue
            if (worst or 0.0) < tol:
                done.add(k)
                continue
            b_k = g_new / gamma[k] if gamma[k] else 0.0
            denom = delta - b_k * g_new / alpha[k] if alpha[k] else delta
            beta[k], alpha[k], gamma[k] = b_k, (g_new / denom if denom else 0.0), g_new
    if len(done) < len(stats):
        raise RuntimeError(f"no fit within {tol} after {max_iter} iterations")
    a = nodes.filter(F.col("kind") == "a").select(*g, F.col("name").alias(row), F.col("x").alias("effect"))
    b = nodes.filter(F.col("kind") == "b").select(*g, F.col("name").alias(col), F.col("x").alias("effect"))
    lab_rows, lab_cols = bipartite_components(cells, g, "_row", "_col")
    b = b.join(lab_cols.withColumnRenamed("_col", col), on=[*g, col])
    shift = b.groupBy(*g, "component").agg(F.avg("effect").alias("_shift"))
    b = b.join(shift, on=[*g, "component"]).select(*g, col, (F.col("effect") - F.col("_shift")).alias("effect"),
                                                   "component")
    a = (a.join(lab_rows.withColumnRenamed("_row", row), on=[*g, row])
         .join(shift, on=[*g, "component"])
         .select(*g, row, (F.col("effect") + F.col("_shift")).alias("effect")))
    return a, b
