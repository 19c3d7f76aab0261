"""Tests for graph algorithms on chains, hubs and cycles against a reference BFS."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest

from ledger_risk import schemas
from ledger_risk.operators import audits, networks, patterns
from ledger_risk.runtime import session_settings
from tests.support import physical_plan, table


def breadth_first_search(edges, sources):
    adjacency = defaultdict(list)
    for sender, recipient in edges:
        adjacency[sender].append(recipient)
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {account: (hops, source) for account, source in frontier.items()}
        candidates = [
            (dst, source)
            for node, source in frontier.items()
            for dst in adjacency[node]
        ]
        frontier = {
            dst: source
            for dst, source in sorted(candidates, reverse=True)
            if dst not in visited
        }
        hops += 1
    return visited


@pytest.mark.parametrize(
    "batch_rows", [1, 10_000], ids=["tasks see little", "tasks see much"]
)
def test_connected_components_converges_quickly_on_long_chain_and_hub(
    spark, batch_rows
):
    rng = random.Random(8)
    edges = [
        *pairwise(range(3000)),
        *((3000, leaf) for leaf in range(3001, 5000)),
        *((rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(450)),
    ]
    rng.shuffle(edges)
    with (
        session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ),
        patch.object(networks, "spool", wraps=networks.spool) as spool_spy,
    ):
        components_df = networks.connected_components(
            spark.range(6000).toDF("node"), table(spark, "a long, b long", edges)
        )
    components = defaultdict(set)
    for node, component in components_df.collect():
        components[component].add(node)

    undirected_edges = edges + [edge[::-1] for edge in edges]
    assert sum(map(len, components.values())) == 6000
    for nodes in components.values():
        assert nodes == set(breadth_first_search(undirected_edges, [min(nodes)]))
    assert spool_spy.call_count < 50


def test_shortest_paths_converges_quickly_on_thousand_hop_paths(spark):
    rng = random.Random(9)
    chain = [f"C{number}" for number in rng.sample(range(10_000), 1200)]
    edges = [
        *pairwise(["S2", *chain, chain[900]]),
        *pairwise(reversed(chain[100:800])),
        ("S1", chain[0]),
        (chain[300], chain[340]),
        *pairwise([chain[500], "D1", "D2", "D3", chain[502]]),
        *pairwise(["ring1", "ring2", "ring3", "ring1", chain[700]]),
    ]
    sources = ["S1", "S2", "S-without-links"]
    with patch.object(networks, "write_table", wraps=networks.write_table) as write_spy:
        paths_df = networks.shortest_paths(
            table(spark, "sender string, recipient string", edges),
            table(spark, "account_id string", [[source] for source in sources]),
        )
    assert {row[0]: row[1:] for row in paths_df.collect()} == breadth_first_search(
        edges, sources
    )
    assert write_spy.call_count < 50


@pytest.fixture
def hub(spark, as_if_huge):
    """Return transfers and labels for a hub with 200 bidirectional spokes, one starting a chain."""
    spokes = [("hub", f"C{n}") for n in range(200)]
    edges = [
        *spokes,
        *(edge[::-1] for edge in spokes),
        *pairwise(["C0", "D1", "D2", "D3"]),
    ]
    rows = [
        (n, "train", a, 0, "TRANSFER", b, 1.0, 0.0, 0.0, 0)
        for n, (a, b) in enumerate(edges)
    ]
    labels = [("hub", "train", 0, 1), ("C0", "train", 1, 0)]
    return table(spark, schemas.TRANSACTIONS, rows), table(
        spark, schemas.LABELS, labels
    )


def test_skewed_hub_pairs_use_broadcast_join(hub):
    exposure_df = patterns.counterparty_exposure(*hub)
    leakage_df = audits.split_leakage(hub[0])
    for report_df in (exposure_df, leakage_df):
        assert {"BroadcastHashJoin", "SortMergeJoin"} <= set(
            physical_plan(report_df).split()
        )
    shares = {row.external_id: row[4:] for row in exposure_df.collect()}
    assert (shares["C7"], shares["hub"], shares["D3"]) == (
        (1, 1, 1),
        (1, 0, 0),
        (0, 0, None),
    )
    expected = [
        ("train", "outside", 1, 1, 1, 1),
        ("train", "train", 402, 202, 203, 402),
    ]
    assert sorted(leakage_df.collect()) == expected


def test_hub_forms_single_connected_component(hub):
    rows = networks.transfer_networks(hub[0]).collect()
    assert len(rows) == 203
    assert {row[1:] for row in rows} == {("C0", 203, 1)}


def test_each_iteration_writes_only_accounts_with_improved_paths(spark, hub):
    paths_df = networks.fraud_proximity(*hub)
    hops = {row.account_id: row.hops for row in paths_df.collect()}
    assert hops == {"hub": 0, "D1": 2, "D2": 3} | {f"C{n}": 1 for n in range(200)}
    assert spark.read.parquet(*paths_df.inputFiles()).count() == 204
