"""Graph operators on DataFrames: connected components and manager chains.

Both iterate joins until nothing changes.  Each round's result is written to
the shared checkpoint folder (``DataFrame.checkpoint``), which cuts the plan
lineage so a long loop neither grows its plan nor recomputes earlier rounds
after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Over how many shares the members of one group are dealt.
PARTS = 32


def shared_links(memberships: DataFrame) -> DataFrame:
    """(node, near) pairs that connect all nodes holding the same grp; none for a grp that one node holds alone.

    Each node is linked to the smallest one of its share of the group, and those
    to the smallest of all, so a group of n nodes gives fewer than 2n links.  Its
    nodes are dealt over ``PARTS`` shares, so a very large group is no task of its own.
    """
    part = F.pmod(F.xxhash64("node"), F.lit(PARTS))
    rows = memberships.where(F.col("grp").isNotNull() & F.col("node").isNotNull()).select("node", "grp", part.alias("part"))
    within = rows.select("node", F.min("node").over(Window.partitionBy("grp", "part")).alias("near"))
    heads = rows.groupBy("grp", "part").agg(F.min("node").alias("node"))
    across = heads.select("node", F.min("node").over(Window.partitionBy("grp")).alias("near"))
    return within.unionByName(across).where(F.col("node") != F.col("near")).distinct()


def connected_components(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``memberships`` has columns (node, grp): nodes holding the same grp are
    linked.  ``nodes`` has column node and lists every node, linked or not.
    Returns (node, component) where component is the smallest node id of
    the component.  Each round gives every linked node the smallest label
    next to it, then shortcuts labels through the node they point to.  Nodes
    without links take no part in the rounds.
    """
    links = shared_links(memberships).checkpoint(eager=True)
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near"))).checkpoint(eager=True)
    labels = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("label")).checkpoint(eager=True)
    while True:
        next_to = both.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node").agg(F.min("label").alias("nlabel"))
        stepped = labels.join(next_to, "node").select("node", F.col("label").alias("old"), F.least("label", "nlabel").alias("label"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = (
            stepped.join(hop, "label")
            .select("node", "old", F.least("label", "hop").alias("label"))
            .checkpoint(eager=True)
        )
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            break
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("component"))


def ancestor_paths(links: DataFrame) -> DataFrame:
    """Every (node, ancestor, steps) reached by following parent links.

    ``links`` has one row per node: (node, parent), parent nullable.  A
    path stops at a null parent, at a parent that is not a node, or when the
    next ancestor already appears on the path (a cycle).  The work is the
    total length of all chains, which a management hierarchy keeps short.
    """
    known = links.select("node").distinct()
    parents = links.where(F.col("parent").isNotNull()).join(
        known.select(F.col("node").alias("parent")), "parent", "left_semi"
    )
    step = parents.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps")).checkpoint(eager=True)
    paths = step
    while not step.isEmpty():
        nxt = (
            step.join(parents.select(F.col("node").alias("ancestor"), F.col("parent").alias("next")), "ancestor")
            .select("node", F.col("next").alias("ancestor"), (F.col("steps") + 1).alias("steps"))
            .join(paths.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        ).checkpoint(eager=True)
        paths = paths.unionByName(nxt).checkpoint(eager=True)
        step = nxt
    return paths


def follow_to_end(links: DataFrame) -> DataFrame:
    """Where each node's parent chain ends, by pointer doubling.

    ``links``: one row per node, (node, parent) with parent nullable.  A chain
    ends at a node with a null parent ('top') or whose parent is not a node
    ('broken'); a chain that never ends runs into a cycle ('cycle').  Returns
    (node, end, steps, outcome), with end and steps null for cycles.

    Each round joins every unfinished node with the node it currently points
    to and jumps twice as far, so ceil(log2 n) + 1 rounds settle every chain
    however deep; a node still unfinished once its jump covers n steps can
    only be circling.
    """
    known = links.select("node").distinct().withColumn("is_node", F.lit(True))
    state = links.join(known.withColumnRenamed("node", "parent"), "parent", "left").select(
        "node",
        F.when(F.col("parent").isNull() | F.col("is_node").isNull(), F.col("node")).otherwise(F.col("parent")).alias("jump"),
        F.when(F.col("parent").isNull() | F.col("is_node").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
        F.when(F.col("parent").isNull(), F.lit("top")).when(F.col("is_node").isNull(), F.lit("broken")).alias("outcome"),
    ).checkpoint(eager=True)
    n = state.count()
    reach = 1
    while reach < 2 * max(n, 1):
        target = state.select(
            F.col("node").alias("jump"), F.col("jump").alias("t_jump"), F.col("steps").alias("t_steps"), F.col("outcome").alias("t_outcome")
        )
        stepped = state.join(target, "jump", "left").select(
            "node",
            F.when(F.col("outcome").isNotNull(), F.col("jump")).otherwise(F.col("t_jump")).alias("jump"),
            F.when(F.col("outcome").isNotNull(), F.col("steps")).otherwise(F.col("steps") + F.col("t_steps")).alias("steps"),
            F.coalesce(F.col("outcome"), F.col("t_outcome")).alias("outcome"),
        ).checkpoint(eager=True)
        state = stepped
        reach *= 2
        if state.where(F.col("outcome").isNull()).isEmpty():
            break
    return state.select(
        "node",
        F.when(F.col("outcome").isNotNull(), F.col("jump")).alias("end"),
        F.when(F.col("outcome").isNotNull(), F.col("steps")).alias("steps"),
        F.coalesce(F.col("outcome"), F.lit("cycle")).alias("outcome"),
    )
