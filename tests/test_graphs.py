"""Test connected components and hierarchy rollups against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from fieldlake.operators.graph import connected_components
from fieldlake.operators.hierarchy import team_totals
from tests.helpers import configured, collect_rows

EDGE_SCHEMA = "tenant_id string, node bigint, other bigint"
MEMBER_SCHEMA = "tenant_id string, employee_id bigint, parent_id bigint, visits bigint"


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_components_span_tasks_but_not_tenants(spark, edges_per_task):
    rng = random.Random(2)
    chain = rng.sample(range(-(2**61), 2**61), 400)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("hub", 0, n) for n in range(200)] + [("lonely", 5, 5)]
    edges += [("sparse", rng.randrange(300), rng.randrange(300)) for _ in range(170)]

    expected = {}
    for tenant, *nodes in edges:
        if nodes[0] != nodes[1]:
            group = frozenset().union(
                *(expected.get((tenant, n), {(tenant, n)}) for n in nodes)
            )
            expected.update(dict.fromkeys(group, group))

    actual = defaultdict(set)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = connected_components(
            spark.createDataFrame(edges * 2, EDGE_SCHEMA), edges_per_task
        )
        for tenant, node, component in collect_rows(components):
            actual[tenant, component].add((tenant, node))
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(label in members for label, members in actual.items())


def test_empty_graph_has_no_components(spark):
    assert (
        collect_rows(connected_components(spark.createDataFrame([], EDGE_SCHEMA))) == []
    )


def reference_hierarchy_rollup(members):
    parents = {(tenant, employee): parent for tenant, employee, parent, _ in members}
    teams = defaultdict(list)
    for tenant, employee, _, visits in members:
        seen = set()
        while (tenant, employee) in parents and employee not in seen:
            teams[tenant, employee].append((len(seen), visits))
            seen.add(employee)
            employee = parents[tenant, employee]
    return sorted(
        (
            *leader,
            len(team),
            max(depth for depth, _ in team),
            sum(visits for _, visits in team),
        )
        for leader, team in teams.items()
    )


def test_team_totals_handles_deep_hierarchy(spark):
    members = [("deep", n, n + 1, n % 3) for n in range(70)] + [("solo", 1, None, 4)]
    teams = team_totals(spark.createDataFrame(members, MEMBER_SCHEMA), ["visits"])
    assert collect_rows(teams) == reference_hierarchy_rollup(members)


def test_team_totals_handles_cycles(spark, everything_hot):
    rng = random.Random(3)
    cycle = rng.sample(range(100), 37)
    members = [("ring", a, b, 1) for a, b in zip(cycle, cycle[1:] + cycle[:1])]
    members += [
        ("ring", n, rng.choice([n - 1] * 60 + cycle), 2) for n in range(101, 160)
    ]
    members += [("own boss", 1, 1, 5), ("own boss", 2, 1, 1)]
    members += [
        (f"random {t}", n, rng.randrange(31), n) for t in range(8) for n in range(30)
    ]
    teams = team_totals(spark.createDataFrame(members, MEMBER_SCHEMA), ["visits"])
    assert collect_rows(teams) == reference_hierarchy_rollup(members)
