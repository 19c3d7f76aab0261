"""Transfer graph operators: connected components and shortest paths from fraudsters.

Both algorithms iterate over aggregations and equi-joins until they converge. To avoid skew on
high-degree nodes, aggregations combine map-side and joins leave those nodes' edges in their
existing partitions. Each iteration is written to shared storage, which truncates the lineage and
survives executor loss, and is deleted once a later iteration supersedes it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import TRAIN
from ledger_risk.operators.kernels import lowest_connected
from ledger_risk.operators.labels import filter_splits
from ledger_risk.operators.slicing import look_up, slice_skewed_groups
from ledger_risk.operators.transactions import (
    IS_REFUSED,
    filter_action,
    with_overdraft_flag,
)
from ledger_risk.runtime import (
    broadcast_if_small,
    delete_spools,
    self_cleaning,
    spool,
    new_work_dir,
)
from ledger_risk.sources.outputs import write_table

# Most paths are short, so shortcut edges are only added in later iterations. Their length stops
# doubling at 2 ** 28.
_PASSES_THAT_ADD_SHORTCUTS = range(17, 45)


def build_transfer_edges(txns: DataFrame) -> DataFrame:
    """Return distinct ``sender``, ``recipient`` pairs of successful transfers, minus self-loops."""
    return (
        filter_action(with_overdraft_flag(txns), "TRANSFER")
        .where(f"NOT {IS_REFUSED} AND account_id != external_id")
        .selectExpr("account_id AS sender", "external_id AS recipient")
        .distinct()
    )


def transfer_networks(txns: DataFrame) -> DataFrame:
    """Assign each account to a network: its weakly connected component in the transfer graph.

    A network is identified by its smallest account id. A network that spans several splits
    indicates leakage: the train data is not independent of val or test.
    """
    accounts = spool(
        txns.where("account_id IS NOT NULL")
        .select("account_id", "split_name")
        .distinct()
        .groupBy("account_id")
        .agg(F.expr("collect_set(split_name) AS splits"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    account_edges = spool(build_transfer_edges(txns).toDF("a", "b"))
    edges = _relabel_edges(account_edges, accounts.select("account_id", "node"))
    members = connected_components(accounts, edges)
    delete_spools(accounts, account_edges)
    networks = members.groupBy("component").agg(
        F.expr("min(account_id) AS network_id"),
        F.expr("count(*) AS network_size"),
        F.expr("size(array_distinct(flatten(collect_set(splits)))) AS network_splits"),
    )
    return look_up(members, networks, ["component"]).select(
        "account_id", *networks.columns[1:]
    )


@self_cleaning
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label to ``nodes``, given edges ``a``, ``b`` between their ``node`` ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration hashes the ids
    and merges every node into the lowest node it is connected to within any one partition. The
    graph shrinks by a constant factor per iteration even if it is one long chain, and faster as
    each partition covers more of it. xxhash64 is one-to-one on 64-bit integers, so unconnected
    nodes never merge.
    """
    merge_maps = []
    edges = spool(edges)
    while not edges.isEmpty():
        hashed = edges.selectExpr("xxhash64(a) AS a", "xxhash64(b) AS b")
        merge_map = spool(
            hashed.mapInArrow(lowest_connected, "node bigint, lowest bigint")
            .groupBy("node")
            .agg(F.expr("min(lowest) AS merged_into"))
        )
        merge_maps.append(merge_map)
        contracted = spool(
            _relabel_edges(hashed, merge_map)
            .where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        delete_spools(edges)
        edges = contracted
    delete_spools(edges)

    # A component's label is the iteration in which it contracted to one node, plus that node's id.
    # Propagate labels from the last (smallest) iteration back to the first.
    levels = [nodes.selectExpr("*", "node AS merged_into"), *merge_maps]
    labelled = levels.pop().selectExpr(
        "*", f"struct({len(levels)}, merged_into) AS component"
    )
    while levels:
        parent_labels = labelled.selectExpr("node AS later_node", "component AS later")
        merged = levels.pop().withColumn("later_node", F.xxhash64("merged_into"))
        level = slice_skewed_groups(merged, ["later_node"])
        # A skewed lookup reads its table twice, so spool it to avoid compounding across levels.
        labelled = level.look_up(
            spool(parent_labels) if level.large else parent_labels
        ).selectExpr(
            "*", f"coalesce(later, struct({len(levels)}, merged_into)) AS component"
        )
    return labelled.select(*nodes.columns, "component")


def fraud_proximity(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the transfer hops to each account from the nearest fraudster in the train split.

    ``source_id`` is that fraudster, with ties broken by smallest id. Both ``hops`` and
    ``source_id`` are null for accounts that are unreachable from any fraudster.
    """
    accounts = txns.where("account_id IS NOT NULL").select("account_id").distinct()
    fraudsters = (
        filter_splits(labels, TRAIN).where("fraudster = 1").select("account_id")
    )
    # External accounts never send, so they cannot shorten a path, and the final join drops them.
    return accounts.join(
        shortest_paths(build_transfer_edges(txns), fraudsters), "account_id", "left"
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable account's ``hops`` from the nearest source, and that ``source_id``.

    Each iteration relaxes the outgoing edges of the accounts whose distance just improved. That
    takes one iteration per hop, so long searches also add shortcut edges of doubling length, which
    traverse a chain of n accounts in about log n iterations. Shortcuts represent real paths, so
    they do not change any distance.

    Each iteration writes only improved accounts and shuffles only those with a candidate path.
    """
    spark = edges.sparkSession
    work_dir = new_work_dir(edges.sparkSession, "paths")
    sliced_edges = slice_skewed_groups(
        spool(edges.selectExpr("sender", "recipient", "1 AS length")), ["sender"]
    )
    shortcuts = _initial_shortcuts(sliced_edges.rows)
    spools = [sliced_edges.rows]
    initial_paths = sources.selectExpr(
        "account_id", "struct(0 AS hops, account_id AS source_id) AS path"
    )
    frontier, iteration = write_table(initial_paths, f"{work_dir}/0"), 0

    def read_visited() -> DataFrame:
        return spark.read.schema(frontier.schema).parquet(
            work_dir, recursiveFileLookup=True
        )

    while frontier_size := frontier.count():
        iteration += 1
        if iteration in _PASSES_THAT_ADD_SHORTCUTS:
            spools.append(
                shortcuts := spool(_compose_shortcuts(shortcuts, read_visited()))
            )
            sliced_edges = slice_skewed_groups(
                sliced_edges.rows.unionByName(shortcuts), ["sender"]
            )
        candidates = spool(
            sliced_edges.look_up(
                broadcast_if_small(frontier.toDF("sender", "path"), frontier_size),
                "inner",
            )
            .groupBy(F.col("recipient").alias("account_id"))
            .agg(
                F.expr(
                    "min(struct(path.hops + length AS hops, path.source_id)) AS path"
                )
            )
        )
        candidate_lookup = broadcast_if_small(
            candidates.toDF("recipient", "offer"), candidates.count()
        )
        is_not_improved = F.expr("account_id = recipient AND path <= offer")
        unimproved = read_visited().join(candidate_lookup, is_not_improved, "semi")
        frontier = write_table(
            candidates.join(unimproved, "account_id", "anti"), f"{work_dir}/{iteration}"
        )
        delete_spools(candidates)
    delete_spools(*spools)
    best_paths = read_visited().groupBy("account_id").agg(F.expr("min(path) AS path"))
    return best_paths.select("account_id", "path.*")


def _relabel_edges(edges: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace endpoints ``a`` and ``b`` of persisted edges using a mapping of old to new ids."""
    num_edges = edges.count()
    by_a, by_b = (
        slice_skewed_groups(edges, [endpoint], num_edges) for endpoint in "ab"
    )
    with_new_a = by_a.look_up(id_map.toDF("a", "new_a"), "inner")
    relabelled = replace(by_b, rows=with_new_a).look_up(
        id_map.toDF("b", "new_b"), "inner"
    )
    return relabelled.selectExpr("new_a AS a", "new_b AS b")


def _compose_shortcuts(shortcuts: DataFrame, visited: DataFrame) -> DataFrame:
    """Self-join shortcuts end to end to build longer ones that lead to unvisited accounts."""
    to_unvisited = shortcuts.join(
        visited.selectExpr("account_id AS recipient"), "recipient", "anti"
    )
    incoming = shortcuts.selectExpr(
        "sender AS origin", "recipient AS sender", "length AS lead"
    )
    by_sender = replace(slice_skewed_groups(shortcuts, ["sender"]), rows=to_unvisited)
    composed = by_sender.look_up(incoming, "inner").where("origin != recipient")
    return _initial_shortcuts(
        composed.selectExpr("origin AS sender", "recipient", "lead + length AS length")
    )


def _initial_shortcuts(paths: DataFrame) -> DataFrame:
    """Select up to two incoming paths per account for shortcuts, as chains may be bidirectional."""
    incoming_sql = "array_distinct(array(min(struct(sender, length)), max(struct(sender, length))))"
    incoming = paths.groupBy("recipient").agg(F.expr(f"{incoming_sql} AS ways"))
    return incoming.selectExpr("recipient", "inline(ways)")
