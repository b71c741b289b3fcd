"""Connected components, and grouping of accounts linked by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.actions import has_session
from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, supersede


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, given undirected ``edges`` as two id columns.

    The root is the smallest node of the component and has no row of its own. This alternates the
    large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count.
    The number of iterations is logarithmic in the length of the longest path.
    """
    id_cols = edges.columns
    oriented = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = supersede(edges, _large_star(edges))
        edges = supersede(edges, _small_star(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def linked_accounts(actions: DataFrame) -> DataFrame:
    """Assign each signed-in user to a group of users transitively linked by shared session ids.

    A session's users are connected only to its smallest user id, which avoids pairwise edges.
    """
    signed_in = actions.filter(F.isnotnull("user_id"))
    session_users = materialize(signed_in.select("session_id", "user_id").distinct())
    in_session = session_users.filter(has_session())
    shared_sessions = (
        in_session.groupBy("session_id")
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_aggregate(in_session, shared_sessions, "session_id").select(
        "user_id", "first_user"
    )
    roots = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    user_groups = (
        session_users.select("user_id")
        .distinct()
        .join(roots, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return join_aggregate(user_groups, group_sizes, "group_id", "left").select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
