"""Queries over the follow graph (``follow_edges``): degrees, histograms, vertex tables and profiles.

Each row ``(user_id, follower_id, followed_at)`` is the directed edge follower_id -> user_id.
Rows without a follower are not edges.  Repeated rows, repeated pairs and self-loops are all kept:
degrees count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.formatting import comma_line, tab_line, tuple_line
from skein.operators import degrees
from skein.operators.relational import merge_counts, partial_counts, sort_by, top_k
from skein.operators.skew import hot_keys, join_in_place, split_threshold
from skein.session import cut_lineage, shuffle_partitions
from skein.sources.tables import follow_edges, read_table


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many followers follow exactly k users, for every k that occurs."""
    return degrees.degree_histogram(follow_edges(spark, tables_dir))


DEGREE_HISTOGRAM_SQL = """
SELECT degree, count(*) AS n_users
FROM (SELECT follower_id, count(*) AS degree
      FROM follow_edges WHERE follower_id IS NOT NULL GROUP BY follower_id)
GROUP BY degree
"""


def degree_histogram_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The histogram from per-partition partial counts that are summed, as a combiner would do.

    The result is the same for any partitioning of the input.
    """
    partials = partial_counts(follow_edges(spark, tables_dir), "src")
    per_follower = merge_counts(partials, "src", alias="degree")
    return degrees.histogram_of(per_follower)


def degree_histogram_sorted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The histogram as ``(degree,n_users)`` lines in ascending degree order."""
    hist = degrees.degree_histogram(follow_edges(spark, tables_dir))
    return sort_by(hist.select("degree", "n_users", tuple_line("degree", "n_users").alias("line")), "degree")


DEGREE_HISTOGRAM_SORTED_REPORT_SQL = """
SELECT degree, n_users, '(' || degree || ',' || n_users || ')' AS line
FROM (""" + DEGREE_HISTOGRAM_SQL + """)
ORDER BY degree
"""


def format_histogram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each histogram row rendered in the tab, comma and tuple styles."""
    hist = degrees.degree_histogram(follow_edges(spark, tables_dir))
    return hist.select(
        "degree",
        tab_line("degree", "n_users").alias("tab_line"),
        comma_line("degree", "n_users").alias("comma_line"),
        tuple_line("degree", "n_users").alias("tuple_line"),
    )


FORMAT_HISTOGRAM_LINES_SQL = """
SELECT degree, degree || chr(9) || n_users AS tab_line, degree || ',' || n_users AS comma_line,
       '(' || degree || ',' || n_users || ')' AS tuple_line
FROM (""" + DEGREE_HISTOGRAM_SQL + """)
"""


def degree_histogram_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the two histogram laws against the edge table in one row.

    sum(n_users) must equal the number of distinct followers, and sum(degree * n_users) the number
    of edges.  Both sides are computed from the same scan of the edge table.
    """
    edges = follow_edges(spark, tables_dir)
    per_follower = degrees.out_degrees(edges)
    # Both the edge-side figures and the histogram come from the per-follower counts, but along
    # separate paths: counting rows/followers directly and summing the histogram's buckets.
    direct = per_follower.agg(F.sum("degree").alias("n_edges"),
                              F.count(F.lit(1)).alias("n_followers"))
    hist = degrees.histogram_of(per_follower).agg(
        F.sum("n_users").alias("hist_users"),
        F.sum(F.col("degree") * F.col("n_users")).alias("hist_edges"))
    n_edges = edges.agg(F.count(F.lit(1)).alias("n_edges"))
    figures = (n_edges.unpivot([], None, "metric", "value")
               .unionByName(direct.select("n_followers").unpivot([], None, "metric", "value"))
               .unionByName(hist.unpivot([], None, "metric", "value")))
    m = F.col("metric")

    def pick(name):
        return F.coalesce(F.max(F.when(m == name, F.col("value"))), F.lit(0)).cast("bigint")

    out = figures.agg(pick("n_edges").alias("n_edges"), pick("n_followers").alias("n_followers"),
                      pick("hist_users").alias("hist_users"), pick("hist_edges").alias("hist_edges"))
    return out.withColumn("ok", (F.col("hist_users") == F.col("n_followers"))
                          & (F.col("hist_edges") == F.col("n_edges")))


DEGREE_HISTOGRAM_INVARIANTS_SQL = """
WITH h AS (""" + DEGREE_HISTOGRAM_SQL + """),
e AS (SELECT count(*) AS n_edges, count(DISTINCT follower_id) AS n_followers
      FROM follow_edges WHERE follower_id IS NOT NULL),
s AS (SELECT coalesce(sum(n_users), 0)::BIGINT AS hist_users,
             coalesce(sum(degree * n_users), 0)::BIGINT AS hist_edges FROM h)
SELECT e.n_edges, e.n_followers, s.hist_users, s.hist_edges,
       (s.hist_users = e.n_followers AND s.hist_edges = e.n_edges) AS ok
FROM e, s
"""


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users each follower follows."""
    return degrees.out_degrees(follow_edges(spark, tables_dir))


OUT_DEGREES_SQL = """
SELECT follower_id AS id, count(*) AS degree
FROM follow_edges WHERE follower_id IS NOT NULL GROUP BY follower_id
"""


def top_k_out_degree(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k accounts that follow the most users, highest first (ties by smaller id)."""
    return top_k(degrees.out_degrees(follow_edges(spark, tables_dir)), "degree", k, "id")


TOP_K_OUT_DEGREE_SQL = """
SELECT id, degree FROM (""" + OUT_DEGREES_SQL + """)
ORDER BY degree DESC, id ASC LIMIT 30
"""


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each follower, every user they follow, sorted, repeats kept."""
    return degrees.adjacency(follow_edges(spark, tables_dir))


ADJACENCY_LISTS_SQL = """
SELECT follower_id AS id, list_sort(list(user_id)) AS neighbors
FROM follow_edges WHERE follower_id IS NOT NULL GROUP BY follower_id
"""


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct ids at either end of a follow row (followed users of follower-less rows too)."""
    return degrees.vertex_ids(read_table(spark, tables_dir, "follow_edges"), ("user_id", "follower_id"))


VERTEX_SET_SQL = """
SELECT user_id AS id FROM follow_edges
UNION
SELECT follower_id FROM follow_edges WHERE follower_id IS NOT NULL
"""


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct accounts in the follow graph."""
    return degrees.vertex_count(read_table(spark, tables_dir, "follow_edges"), ("user_id", "follower_id"))


VERTEX_COUNT_SQL = "SELECT count(*) AS n_vertices FROM (" + VERTEX_SET_SQL + ")"


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct accounts, from a mergeable HyperLogLog++ sketch."""
    return degrees.approx_vertex_count(read_table(spark, tables_dir, "follow_edges"),
                                       ("user_id", "follower_id"))


def source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of accounts that follow anyone, and its reciprocal (the PageRank start rank)."""
    return degrees.source_count(follow_edges(spark, tables_dir))


SOURCE_COUNT_SQL = """
SELECT n_sources, CASE WHEN n_sources = 0 THEN NULL ELSE 1.0 / n_sources END AS init
FROM (SELECT count(DISTINCT follower_id) AS n_sources FROM follow_edges)
"""


def graph_vertices_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its out-degree (0 for accounts that follow nobody) and start rank 1/N,
    N being the number of accounts that follow someone.

    Vertices and out-degrees come from one scan; N is counted on the stored result.
    """
    raw = read_table(spark, tables_dir, "follow_edges")
    roles = (raw.select(F.explode(F.array(
                F.struct(F.col("user_id").alias("id"), F.lit(0).alias("o")),
                F.struct(F.col("follower_id").alias("id"), F.lit(1).alias("o")))).alias("r"))
             .select("r.*").where(F.col("id").isNotNull()))
    table = cut_lineage(roles.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree")))
    n = table.where(F.col("out_degree") > 0).count()
    init = 1.0 / n if n else None
    return table.select("id", "out_degree", F.lit(init).cast("double").alias("rank"))


GRAPH_VERTICES_WITH_DEFAULTS_SQL = """
WITH v AS (""" + VERTEX_SET_SQL + """),
d AS (""" + OUT_DEGREES_SQL + """),
n AS (SELECT count(*) AS n FROM d)
SELECT v.id, coalesce(d.degree, 0) AS out_degree,
       CASE WHEN n.n = 0 THEN NULL ELSE 1.0 / n.n END AS rank
FROM v LEFT JOIN d ON v.id = d.id, n
"""


def edges_with_source_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every follow edge with its follower's out-degree attached.

    The degree table is computed once (one scan of the edges) and stored; it also says which
    followers are hot, so their edges are joined where they lie (``join_in_place``), however often
    one pair repeats.
    """
    edges = follow_edges(spark, tables_dir)
    deg = cut_lineage(degrees.out_degrees(edges).select(F.col("id").alias("src"),
                                                        F.col("degree").alias("src_degree")))
    split = split_threshold(_total(deg, "src_degree"), shuffle_partitions(spark))
    hot = hot_keys(deg, "src", "src_degree", split)
    return join_in_place(edges, deg, "src", hot).select("src", "dst", "src_degree")


def _total(table: DataFrame, col: str) -> int:
    """Sum of a stored count column (the number of edges behind a degree table)."""
    return table.agg(F.sum(col)).first()[0] or 0


EDGES_WITH_SOURCE_DEGREE_SQL = """
SELECT e.follower_id AS src, e.user_id AS dst, d.degree AS src_degree
FROM follow_edges e JOIN (""" + OUT_DEGREES_SQL + """) d ON e.follower_id = d.id
"""


def edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every follow edge with the out-degrees of both endpoints (0 for a vertex that follows nobody).

    Out- and in-degrees come from one scan and are stored once.  Neither join shuffles the
    edges of its hot keys, which these exact counts name: heavy followers on the source side, heavily
    followed accounts on the destination side.
    """
    edges = follow_edges(spark, tables_dir)
    deg = cut_lineage(degrees.degree_table(edges))
    split = split_threshold(_total(deg, "out_degree"), shuffle_partitions(spark))
    src_deg = deg.where(F.col("out_degree") > 0).select(F.col("id").alias("src"),
                                                         F.col("out_degree").alias("src_degree"))
    dst_deg = deg.select(F.col("id").alias("dst"), F.col("out_degree").alias("dst_degree"),
                         F.col("in_degree"))
    with_src = join_in_place(edges, src_deg, "src", hot_keys(src_deg, "src", "src_degree", split))
    with_dst = join_in_place(with_src, dst_deg.drop("in_degree"), "dst",
                             hot_keys(dst_deg, "dst", "in_degree", split))
    return with_dst.select("src", "dst", "src_degree", "dst_degree")


EDGE_TRIPLETS_SQL = """
WITH d AS (""" + OUT_DEGREES_SQL + """)
SELECT e.follower_id AS src, e.user_id AS dst, s.degree AS src_degree,
       coalesce(t.degree, 0) AS dst_degree
FROM follow_edges e JOIN d s ON e.follower_id = s.id LEFT JOIN d t ON e.user_id = t.id
"""


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: edges, vertices, sources, sinks, unfollowed vertices, duplicates,
    self-loops and rows without a follower."""
    return degrees.graph_profile(read_table(spark, tables_dir, "follow_edges"))


GRAPH_PROFILE_SQL = """
WITH e AS (SELECT follower_id AS s, user_id AS d FROM follow_edges WHERE follower_id IS NOT NULL),
v AS (SELECT s AS id FROM e UNION SELECT d FROM e)
SELECT (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(DISTINCT s) FROM e) AS n_sources,
       (SELECT count(*) FROM v) - (SELECT count(DISTINCT s) FROM e) AS n_sinks,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT d FROM e)) AS n_no_in_edge,
       (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT s, d FROM e)) AS n_duplicate_edges,
       (SELECT count(*) FROM e WHERE s = d) AS n_self_loops,
       (SELECT count(*) FROM follow_edges WHERE follower_id IS NULL) AS n_null_follower
"""


def _partial_counts(counts):
    """Counts taken from ``RunningCounts`` as rows."""
    import pandas as pd

    return None if counts is None else pd.DataFrame({"id": counts[0], "n": counts[1]})


def _count_followers(batch, state):
    """Add one batch's rows per follower to the partition's running counts; emits them only when they are many."""
    return _partial_counts(state.add(batch["src"]))


def _flush_counts(state):
    """Emit the partition's remaining per-follower counts at the end of the partition."""
    return _partial_counts(state.take())


def flat_map_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degrees by in-mapper combining: a user function keeps per-partition counts of rows per
    follower and flushes them when they are many and when the partition ends; the partial counts are then
    summed.

    Equals ``out_degrees`` for any partitioning of the input.
    """
    from skein.operators.custom import RunningCounts, flat_map

    partials = flat_map(follow_edges(spark, tables_dir).select("src"), _count_followers,
                        "id bigint, n bigint", init=RunningCounts, flush=_flush_counts)
    return merge_counts(partials, "id", alias="degree")
