"""Whole-graph facts per account: followers, growth, components, suggestions and a joint profile."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.components import connected_components
from skein.operators.degrees import histogram_of
from skein.operators.graph import build_graph
from skein.operators.skew import hot_keys
from skein.plans.ranking import pagerank_retained
from skein.plans.traversals import hop_distances
from skein.plans.weighted import weighted_shortest_paths
from skein.session import TASK_ROWS, cut_lineage, partitions_for, shuffle_partitions
from skein.sources.tables import follow_edges, read_table, weighted_links

SUGGESTIONS = 10
LIST_LENGTH = 10_000  # ids that one row holds
LOW_BITS, SIGN_BIT = 2**32 - 1, 2**31
HOUR = 3_600_000_000  # microseconds


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts have exactly k follow rows, for every k that occurs."""
    counts = follow_edges(spark, tables_dir).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return histogram_of(counts)


IN_DEGREE_HISTOGRAM_SQL = """
SELECT degree, count(*) AS n_users FROM (
  SELECT user_id, count(*) AS degree FROM follow_edges WHERE follower_id IS NOT NULL GROUP BY user_id)
GROUP BY degree
"""


def account_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account with the smallest account it hangs together with, follows counting both ways."""
    follows = read_table(spark, tables_dir, "follow_edges")
    parts = connected_components(follows, "user_id", "follower_id")
    ids = follows.select(F.col("user_id").alias("id")).union(follows.select("follower_id")).where("id IS NOT NULL").distinct()
    return (ids.join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def follower_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New followers per account and UTC day, and how many there were by then.

    A follower is new on the day of the pair's earliest follow.  Pairs, and the accounts' days, are nearly as
    many as rows, so both are dealt out to as many tasks as the table needs.
    """
    follows = read_table(spark, tables_dir, "follow_edges")
    parts = partitions_for(spark, follows.count())
    day = F.date_from_unix_date(F.floor(F.unix_micros("followed_at") / F.lit(86_400_000_000)).cast("int"))
    new = (follows.where(F.col("follower_id").isNotNull() & F.col("followed_at").isNotNull())
           .select("user_id", "follower_id", day.alias("day")).repartition(parts, "user_id", "follower_id")
           .groupBy("user_id", "follower_id").agg(F.min("day").alias("day"))
           .repartition(parts, "user_id", "day").groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_new")))
    return new.repartition(parts, "user_id").withColumn("n_total", F.sum("n_new").over(Window.partitionBy("user_id").orderBy("day")))


FOLLOWER_GROWTH_DAILY_SQL = """
WITH first AS (SELECT user_id, follower_id, min(CAST(followed_at AS DATE)) AS day FROM follow_edges
               WHERE follower_id IS NOT NULL AND followed_at IS NOT NULL GROUP BY ALL),
d AS (SELECT user_id, day, count(*) AS n_new FROM first GROUP BY ALL)
SELECT user_id, day, n_new, CAST(sum(n_new) OVER (PARTITION BY user_id ORDER BY day) AS BIGINT) AS n_total FROM d
"""


def follow_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most follows that each account made within 60 minutes, and when the earliest such span began.

    A span begins at one of the account's follows.  It ends in the clock hour it begins in or in the next,
    so each hour is counted on its own with the following one beside it, and a busy account's follows
    are spread over many tasks.  A follow delivered twice counts once.
    """
    at = F.unix_micros("followed_at")
    moments = (read_table(spark, tables_dir, "follow_edges").where("follower_id IS NOT NULL AND followed_at IS NOT NULL")
               .select("user_id", F.col("follower_id").alias("id"), at.alias("at")).distinct()
               .groupBy("id", "at").agg(F.count(F.lit(1)).alias("n")))
    hour = F.col("at") - F.pmod("at", F.lit(HOUR))
    span = Window.partitionBy("id", "hour").orderBy("at").rangeBetween(0, HOUR - 1)
    best = F.max(F.struct("n_follows", (-F.col("at")).alias("earliest")))
    return (moments.withColumn("hour", F.explode(F.array(hour, hour - HOUR))).withColumn("n_follows", F.sum("n").over(span))
            .where(F.col("at") < F.col("hour") + HOUR).groupBy("id").agg(best.alias("best"))
            .select("id", "best.n_follows", F.timestamp_micros(-F.col("best.earliest")).alias("started_at")))


FOLLOW_BURSTS_SQL = """
WITH f AS (SELECT DISTINCT user_id, follower_id AS id, followed_at FROM follow_edges
           WHERE follower_id IS NOT NULL AND followed_at IS NOT NULL),
s AS (SELECT id, followed_at, count(*) OVER (PARTITION BY id ORDER BY followed_at
        RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING) AS n FROM f)
SELECT id, n AS n_follows, followed_at AS started_at FROM s
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, followed_at) = 1
"""


def account_graph_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account of the follow and link graph with its follows, followers, rank, hops and cost.

    Accounts without follow edges take the start rank 1/N, N being the number of accounts that follow.
    """
    follows = follow_edges(spark, tables_dir)
    degrees = cut_lineage(
        follows.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                         F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("v"))
        .select("v.*").groupBy("id").agg(F.sum("out").alias("n_follows"), F.sum("in").alias("n_followers")))
    following = degrees.where("n_follows > 0").count()
    # Users whose rows all lack a follower have no edge; a missing end keeps them as vertices.
    lone = read_table(spark, tables_dir, "follow_edges").where("follower_id IS NULL").select(
        F.col("user_id").alias("src"), F.col("user_id").alias("dst"))
    edges = follows.union(weighted_links(spark, tables_dir).select("src", "dst")).union(lone)
    # Each table has at most one row per account, so one grouping puts its attributes side by side.
    parts = [pagerank_retained(spark, tables_dir), hop_distances(spark, tables_dir).withColumnRenamed("distance", "hops"),
             weighted_shortest_paths(spark, tables_dir).withColumnRenamed("distance", "cost")]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, degrees)
    facts = facts.groupBy("id").agg(*[F.max(c).alias(c) for c in facts.columns if c != "id"])
    graph = build_graph(edges, facts, {"n_follows": 0, "n_followers": 0, "cost": float("inf")})
    start = F.lit(1.0 / following if following else None).cast("double")
    return graph.map_vertices(rank=F.coalesce("rank", start)).vertices.select(
        "id", "n_follows", "n_followers", "rank", "hops", "cost")


def packed_lists(pairs: DataFrame, longest: int = LIST_LENGTH) -> DataFrame:
    """``(src, high, lows)``: whom each account follows, ids split into upper and lower 32 bits.

    A list holds about ``longest`` ids at most; who follows more has several.
    """
    many = hot_keys(pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "src", "n", longest)
    part = F.pmod(F.xxhash64("dst"), F.coalesce("n_salts", F.lit(1)))
    return (pairs.join(F.broadcast(many), F.col("src") == F.col("hot_key"), "left")
            .groupBy("src", F.shiftright("dst", 32).alias("high"), part.alias("part"))
            .agg(F.collect_list((F.col("dst").bitwiseAND(LOW_BITS) - SIGN_BIT).cast("int")).alias("lows"))
            .select("src", "high", "lows"))


def common_follows(pairs: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``(id, candidate, n_common)``: accounts that those whom ``id`` follows follow, and ``id`` doesn't.

    ``pairs`` are different rows ``(src, dst)``.  Lists travel to the followers whole and are counted where
    they arrive, in tasks of about ``task_rows`` steps.  An account with more steps than a task takes has its
    candidates dealt out to several.
    """
    lists = cut_lineage(packed_lists(pairs))
    sizes = lists.groupBy(F.col("src").alias("dst")).agg(F.sum(F.size("lows")).alias("n"))
    steps = cut_lineage(pairs.join(sizes, "dst").groupBy("src").agg(F.sum("n").alias("n")))
    total = steps.agg(F.sum("n")).first()[0] or 0
    parts = max(shuffle_partitions(pairs.sparkSession), math.ceil((total + 1) / task_rows))
    many = hot_keys(steps, "src", "n", task_rows)
    reached = pairs.join(lists.withColumnRenamed("src", "dst"), "dst").select(F.col("src").alias("id"), "high", "lows", F.lit(False).alias("known"))
    known = lists.select(F.col("src").alias("id"), "high", "lows", F.lit(True).alias("known"))
    pieces = F.when(F.col("n_salts").isNull(), F.array("lows")).otherwise(F.transform("lows", lambda low: F.array(low)))
    salt = F.when(F.col("n_salts").isNull(), 0).otherwise(F.pmod(F.xxhash64("high", "lows"), F.col("n_salts")))
    candidate = F.shiftleft("high", 32).bitwiseOR(F.col("low").cast("long") + SIGN_BIT)
    return (reached.union(known).join(F.broadcast(many), F.col("id") == F.col("hot_key"), "left")
            .select("id", "high", "known", "n_salts", F.explode(pieces).alias("lows"))
            .select("id", salt.cast("int").alias("salt"), "high", "lows", "known").repartition(parts, "id", "salt")
            .select("id", "salt", "high", "known", F.explode("lows").alias("low"))
            .select("id", "salt", candidate.alias("candidate"), "known").where("id != candidate")
            .groupBy("id", "salt", "candidate").agg(F.count(F.lit(1)).alias("n_common"), F.max("known").alias("known"))
            .where("NOT known").select("id", "candidate", "n_common"))


def who_to_follow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten accounts for everyone to follow: those that most of the accounts they follow follow."""
    pairs = cut_lineage(follow_edges(spark, tables_dir).where("src != dst").distinct())
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("n_common").desc(), "candidate"))
    return (common_follows(pairs).withColumn("position", place)
            .where(F.col("position") <= SUGGESTIONS).select("id", "position", "candidate", "n_common"))


WHO_TO_FOLLOW_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS s, user_id AS d FROM follow_edges
           WHERE follower_id IS NOT NULL AND follower_id <> user_id),
c AS (SELECT a.s AS id, b.d AS candidate, count(*) AS n_common FROM e a JOIN e b ON b.s = a.d
      WHERE a.s <> b.d AND NOT EXISTS (SELECT 1 FROM e k WHERE k.s = a.s AND k.d = b.d) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n_common DESC, candidate) AS position FROM c)
SELECT id, CAST(position AS INTEGER) AS position, candidate, n_common FROM r WHERE position <= 10
"""


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triangles of connected accounts that each account belongs to.

    Connections point from the account with fewer of them to the one with more, so nobody has many
    outgoing ones, however popular an account is.  Each account sends the later part of its list to
    everyone on it, and what both lists hold closes a triangle.
    """
    follows = read_table(spark, tables_dir, "follow_edges")
    links = cut_lineage(follows.where("follower_id IS NOT NULL AND user_id != follower_id")
                        .select(F.least("user_id", "follower_id").alias("a"), F.greatest("user_id", "follower_id").alias("b")).distinct())
    degree = cut_lineage(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    count = lambda c: degree.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"))
    a, b = F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))
    out = cut_lineage(links.join(count("a"), "a").join(count("b"), "b").select(F.least(a, b)["id"].alias("low"), F.greatest(a, b).alias("high"))
                      .groupBy("low").agg(F.sort_array(F.collect_list("high"))["id"].alias("highs")))
    sent = (out.select("low", "highs", F.posexplode("highs").alias("at", "high")).where(F.col("at") < F.size("highs") - 1)
            .select("high", "low", F.expr("slice(highs, at + 2, size(highs))").alias("others")))
    closed = (sent.join(out.select(F.col("low").alias("high"), "highs"), "high")
              .select("low", "high", F.array_intersect("others", "highs").alias("both")).where(F.size("both") > 0))
    ends = F.concat(F.array_repeat("low", F.size("both")), F.array_repeat("high", F.size("both")), "both")
    corners = closed.select(F.explode(ends).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    ids = follows.select(F.col("user_id").alias("id")).union(follows.select("follower_id")).where("id IS NOT NULL").distinct()
    return ids.join(corners, "id", "left").select("id", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"))


TRIANGLE_COUNT_SQL = """
WITH e AS (SELECT DISTINCT least(user_id, follower_id) AS a, greatest(user_id, follower_id) AS b
           FROM follow_edges WHERE follower_id IS NOT NULL AND user_id <> follower_id),
t AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON y.a = x.b JOIN e z ON z.a = x.a AND z.b = y.b),
v AS (SELECT user_id AS id FROM follow_edges UNION SELECT follower_id FROM follow_edges WHERE follower_id IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
SELECT v.id, coalesce(n.n, 0) AS n_triangles FROM v LEFT JOIN n ON n.id = v.id
"""
