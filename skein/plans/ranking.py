"""PageRank queries over the follow graph.

Damping 0.85 and ten rounds, as in the original job.  ``retained`` is the job as coded (N = accounts
that follow someone, unreferenced accounts keep their start rank); ``formula`` is the method as
documented (N = all accounts, every account updates each round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.arithmetic import contribution
from skein.functions.formatting import rank_line
from skein.operators.degrees import vertex_ids
from skein.operators.pagerank import pagerank
from skein.operators.pregel import propagate
from skein.sources.tables import follow_edges, table_path
from skein.sources.tables import follows_as_edges

# Damping factor, number of rounds and report length of the original PageRank job.
DAMPING = 0.85
ROUNDS = 10
REPORT_ROWS = 30


def pagerank_retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank as coded: N = accounts with out-edges; accounts nobody follows keep 1/N."""
    return pagerank(follow_edges(spark, tables_dir), DAMPING, ROUNDS, "retained")


def pagerank_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank as documented: N = all accounts; every account updates every round."""
    return pagerank(follow_edges(spark, tables_dir), DAMPING, ROUNDS, "formula")


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one update from the start state, as coded."""
    return pagerank(follow_edges(spark, tables_dir), DAMPING, 1, "retained")


def pagerank_top30_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole PageRank job: the 30 highest-ranked accounts as fixed-width lines."""
    return top_ranked_report(spark, table_path(tables_dir, "follow_edges"))


def top_ranked_report(spark: SparkSession, input_path: str, k: int = REPORT_ROWS) -> DataFrame:
    """Read a follow table, rank it (as coded) and return the top ``k`` rows with their lines.

    Ranks equal to 9 decimals count as tied; ties go to the smaller id.
    """
    edges = follows_as_edges(spark.read.parquet(input_path))
    ranks = pagerank(edges, DAMPING, ROUNDS, "retained")
    top = ranks.orderBy(F.round("rank", 9).desc(), F.col("id").asc()).limit(k)
    return top.select("id", "rank", rank_line("id", "rank").alias("line"))


def message_passing_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (as coded) written with the generic message-passing operator.

    Vertex attribute: ``struct(rank, outdeg)``.  Every edge sends ``rank / outdeg`` to its
    destination, messages are summed, and a vertex that receives a sum takes the damped update.
    Vertices that receive nothing keep their start rank, which is exactly the coded behaviour.
    """
    edges = follow_edges(spark, tables_dir)
    deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdeg"))
    n = deg.count()
    if n == 0:
        return vertex_ids(edges).select("id", F.lit(None).cast("double").alias("rank"))
    init = 1.0 / n
    vertices = (vertex_ids(edges).join(deg, "id", "left")
                .select("id", F.struct(F.lit(init).alias("rank"),
                                       F.coalesce(F.col("outdeg"), F.lit(0)).alias("outdeg")).alias("attr")))

    base = (1 - DAMPING) * init

    def update(attr, msg):
        # The initial message is NULL and changes nothing; a sum of shares gives the damped rank.
        damped = F.struct((F.lit(base) + F.lit(DAMPING) * msg).alias("rank"), attr["outdeg"].alias("outdeg"))
        return F.when(msg.isNull(), attr).otherwise(damped)

    state, _ = propagate(vertices, edges.select("src", "dst"), F.lit(None).cast("double"),
                         update=update, send=lambda s, e, d: contribution(s["rank"], s["outdeg"]),
                         merge=F.sum, max_iter=ROUNDS, active="either", uses_dst=False)
    return state.select("id", F.col("attr.rank").alias("rank"))


def _pagerank_sql(mode: str, rounds: int) -> str:
    n_expr = "(SELECT count(*) FROM deg)" if mode == "retained" else "(SELECT count(*) FROM v)"
    parts = [
        "WITH e AS (SELECT follower_id AS s, user_id AS d FROM follow_edges WHERE follower_id IS NOT NULL)",
        "deg AS (SELECT s, count(*) AS outdeg FROM e GROUP BY s)",
        "v AS (SELECT s AS id FROM e UNION SELECT d FROM e)",
        f"n AS (SELECT {n_expr} AS n)",
        "r0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM n) AS rank FROM v)",
    ]
    for i in range(1, rounds + 1):
        sums = (f"(SELECT e.d AS id, sum(r.rank / deg.outdeg) AS s FROM e JOIN r{i - 1} r ON e.s = r.id "
                f"JOIN deg ON e.s = deg.s GROUP BY e.d)")
        if mode == "retained":
            rank = "coalesce(0.15 / (SELECT n FROM n) + 0.85 * c.s, 1.0 / (SELECT n FROM n))"
        else:
            rank = "0.15 / (SELECT n FROM n) + 0.85 * coalesce(c.s, 0.0)"
        parts.append(f"r{i} AS MATERIALIZED (SELECT v.id, {rank} AS rank FROM v LEFT JOIN {sums} c ON v.id = c.id)")
    return ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_RETAINED_SQL = _pagerank_sql("retained", ROUNDS)
PAGERANK_FORMULA_SQL = _pagerank_sql("formula", ROUNDS)
PAGERANK_ONE_ROUND_SQL = _pagerank_sql("retained", 1)
PAGERANK_TOP30_REPORT_SQL = (
    "SELECT id, rank, printf('%12d', id) || chr(9) || printf('%.6f', rank) AS line FROM ("
    + PAGERANK_RETAINED_SQL + ") ORDER BY round(rank, 9) DESC, id LIMIT 30")
