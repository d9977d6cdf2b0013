"""Connected components and shortest-path distances in an undirected graph.

Graphs are edge DataFrames with string columns ``a`` and ``b``. Each task holds at most about
``spark.tallyhouse.edgesPerTask`` edges at a time. Intermediate tables are removed on completion.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import graph_tasks
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import Stage, materialize, staging_area

TASK_EDGES_SETTING = "spark.tallyhouse.edgesPerTask"
TASK_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node``, with a ``component`` id shared by all connected nodes.

    Each task contracts its edges to a few roots. A node seen by several tasks links their roots,
    which produces a much smaller graph for the next pass. The number of passes is logarithmic in
    the size of the graph and doesn't depend on its diameter.
    """
    with staging_area(edges.sparkSession) as stage:
        return materialize(
            _contract_graph(edges, stage, with_depths=False).drop("depths")
        )


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` in hops for each reachable ``node``.

    ``sources`` has the column ``node``; ties go to the smallest source id. The edges are split once
    by ``partition_edges``. Each iteration searches the partitions to their full depth and
    propagates only the labels of boundary nodes. A path therefore costs one iteration per partition
    it crosses rather than one per edge.
    """
    labels = sources.selectExpr(
        "node", "struct(0 AS distance, node AS source) AS label"
    )
    with staging_area(edges.sparkSession) as stage:
        placed = partition_edges(stage(edges), stage)
        endpoints = placed.select(F.explode(F.array("a", "b")).alias("node"), "part")
        members = stage(
            endpoints.groupBy("node").agg(F.collect_set("part").alias("parts"))
        )
        boundary_nodes = members.filter("size(parts) > 1").select("node")

        labels = frontier = stage(labels)
        while not frontier.isEmpty():
            boundary_labels = _search(placed, members, frontier).join(
                boundary_nodes, "node", "left_semi"
            )
            candidates = boundary_labels.withColumn("known", F.lit(False)).union(
                labels.select("*", F.lit(True))
            )
            best_label, previous_label = F.min("label"), F.min(
                F.when(F.col("known"), F.col("label"))
            )
            is_unchanged = best_label.eqNullSafe(previous_label).alias("old")
            merged_labels = stage(
                candidates.groupBy("node").agg(best_label.alias("label"), is_unchanged)
            )
            labels, frontier = merged_labels.drop("old"), merged_labels.filter(
                "NOT old"
            ).drop("old")
        labels_by_node = _search(placed, members, labels).union(labels).groupBy("node")
        return materialize(
            labels_by_node.agg(F.min("label").alias("label")).select("node", "label.*")
        )


def partition_edges(edges: DataFrame, stage: Stage) -> DataFrame:
    """Assign each edge a ``part``, so that partitions are balanced and few paths cross them.

    Edges are range-partitioned by component and by depth within the component. This co-locates
    small components and contiguous path segments, and splits the edges of high-degree nodes.
    """
    node_positions = _contract_graph(edges, stage, with_depths=True).withColumnRenamed(
        "node", "a"
    )
    num_partitions = edges.count() // _get_edges_per_task(edges) + 1
    return stage(
        skew_aware_join(edges, stage(node_positions), ["a"])
        .repartitionByRange(num_partitions, "component", "depths", "a", "b")
        .select("a", "b", F.spark_partition_id().alias("part"))
    )


def _get_edges_per_task(edges: DataFrame) -> int:
    return int(edges.sparkSession.conf.get(TASK_EDGES_SETTING, str(TASK_EDGES)))


def _contract_graph(edges: DataFrame, stage: Stage, with_depths: bool) -> DataFrame:
    """Return each ``node`` with its ``component`` and its ``depths`` below the roots of all passes."""
    levels, arcs = [], _partition_arcs_by_tail(edges)
    while True:
        roots = _contract_partitions(arcs, len(levels), with_depths)
        # A node has at most one root per task that processed it.
        min_root = F.min(F.struct("root", "depth")).alias("least")
        level = stage(
            roots.groupBy("node").agg(min_root, F.collect_set("root").alias("roots"))
        )
        levels.append(
            level.selectExpr(
                "node", "least.root AS component", "array(least.depth) AS depths"
            )
        )
        root_edges = level.selectExpr("least.root AS a", "explode(roots) AS b").filter(
            "a != b"
        )
        num_root_edges = root_edges.count()
        if not num_root_edges:
            return reduce(partial(_propagate_component_labels, stage), reversed(levels))
        # Coalesce as the graph shrinks: one full partition contracts far more than many sparse ones.
        arcs = _partition_arcs_by_tail(root_edges).coalesce(
            2 * num_root_edges // _get_edges_per_task(edges) + 1
        )


def _propagate_component_labels(
    stage: Stage, upper: DataFrame, lower: DataFrame
) -> DataFrame:
    """Propagate components and depths from later passes (``upper``) to an earlier one (``lower``)."""
    root_labels = stage(upper.toDF("component", "final", "above"))
    return skew_aware_join(lower, root_labels, ["component"]).selectExpr(
        "node",
        "coalesce(final, component) AS component",
        "coalesce(concat(above, depths), depths) AS depths",
    )


def _partition_arcs_by_tail(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, partitioned by tail node. Skewed partitions are split."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint("rebalance", "a")


def _contract_partitions(arcs: DataFrame, seed: int, with_depths: bool) -> DataFrame:
    """Find local components in bounded chunks of arcs, returning ``node``, ``root`` and ``depth``."""
    contract = partial(
        graph_tasks.contract_runs, _get_edges_per_task(arcs), with_depths
    )
    # Sort so that a retried task sees the same chunks. Roots are chosen by hash, because a path
    # with ordered ids would otherwise contract slowly.
    return (
        arcs.sortWithinPartitions("a", "b")
        .withColumns(
            {
                f"{endpoint}_priority": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in "ab"
            }
        )
        .mapInArrow(contract, "node string, root string, depth int")
    )


def _search(placed: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the best ``label`` per ``node`` within each partition that contains a node in ``labels``."""
    start_nodes = labels.join(members, "node").selectExpr(
        "node AS a", "label.*", "explode(parts) part"
    )
    active_edges = placed.join(
        start_nodes.select("part").distinct(), "part", "left_semi"
    )
    return (
        active_edges.unionByName(start_nodes, allowMissingColumns=True)
        .groupBy("part")
        .applyInArrow(graph_tasks.search, "node string, distance int, source string")
        .selectExpr("node", "struct(distance, source) AS label")
    )
