from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations, product
from random import Random

import numpy as np
import pytest

from tapewatch.functions.times import MINUTE
from tapewatch.operators import lockstep
from tapewatch.operators.counterparties import (
    find_circular_trades,
    find_matched_trader_pairs,
    propagate_risk,
)
from tapewatch.operators.lockstep import find_lockstep_traders
from tapewatch.plans.graphs import (
    symmetrize_edges,
    connected_components,
    find_directed_triangles,
)
from tapewatch.queries.common import read_timed_feed
from tests.building import buy, sell, table, make_timed_trades
from tests.comparing import values


def make_matched_trades(
    seconds: float, seller: str, buyer: str, **fields
) -> list[dict]:
    return [
        sell(seconds, trader_id=seller, **fields),
        buy(seconds, trader_id=buyer, **fields),
    ]


def solve_network_risk(trades) -> dict[str, tuple]:
    """Compute exact network risk per trader by enumerating all matches and solving the linear system."""
    rows = trades.collect()
    trades_by_key = defaultdict(lambda: defaultdict(list))
    index = {trader: i for i, trader in enumerate({row.trader_id for row in rows})}
    for row in rows:
        trades_by_key[row.stock_symbol, row.quantity, row.price][row.order_type].append(
            row
        )
    adjacency = np.zeros((len(index), len(index)))
    for sides in trades_by_key.values():
        for buy_row, sell_row in product(sides["BUY"], sides["SELL"]):
            if (
                buy_row.trader_id != sell_row.trader_id
                and abs(buy_row.trade_micros - sell_row.trade_micros) <= MINUTE
            ):
                adjacency[index[buy_row.trader_id], index[sell_row.trader_id]] += 1
    adjacency = adjacency + adjacency.T

    trade_counts = Counter(row.trader_id for row in rows)
    suspicious_counts = Counter(row.trader_id for row in rows if row.is_suspicious)
    base_risk = np.array(
        [
            (suspicious_counts[trader] + 1) / (trade_counts[trader] + 10)
            for trader in index
        ]
    )
    weights = adjacency + np.diag(adjacency.sum(axis=1) == 0)
    risk = np.linalg.solve(
        2 * np.eye(len(index)) - weights / weights.sum(axis=1, keepdims=True), base_risk
    )
    return {
        trader: (base_risk[i], np.count_nonzero(adjacency[i]), risk[i])
        for trader, i in index.items()
    }


def test_network_risk_matches_exact_solution_within_tolerance(spark, data_dir):
    trades = read_timed_feed(spark, data_dir)
    expected = {
        trader: pytest.approx(metrics, rel=1e-3)
        for trader, metrics in solve_network_risk(trades).items()
    }
    assert {
        row.trader_id: row[1:] for row in propagate_risk(trades).collect()
    } == expected


def test_matches_between_duplicate_trades_are_counted_without_enumerating_pairs(spark):
    trades = make_timed_trades(
        spark, *make_matched_trades(0, "ANNA", "BERT")
    ).selectExpr("*", "explode(sequence(1, 100000))")
    assert values(find_matched_trader_pairs(trades), "match_count") == [10**10]


def test_circular_trades_must_be_chronological_and_close_within_two_hours(spark):
    offsets_by_symbol = {
        "IN TIME": (0, 600, 7_200),
        "TOO SLOW": (0, 600, 7_201),
        "OUT OF ORDER": (0, 1_200, 600),
    }
    trades = [
        leg
        for symbol, offsets in offsets_by_symbol.items()
        for seconds, (seller, buyer) in zip(offsets, pairwise("ABCA"))
        for leg in make_matched_trades(
            seconds, seller, buyer, stock_symbol=symbol, price=10.0 + seconds
        )
    ]
    cycles = find_circular_trades(make_timed_trades(spark, *trades, *trades))
    assert values(cycles, "stock_symbol", "trader_a", "trader_b", "trader_c") == [
        ("IN TIME", "A", "B", "C")
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(150), range(200, 300), range(300, 302)]
    edges = [*pairwise(groups[0]), *[(200, leaf) for leaf in groups[1][1:]], (300, 301)]
    edges_df = table(
        spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges]
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(
        connected_components(symmetrize_edges(edges_df, "a", "b")), "node", "component"
    ):
        nodes_by_component[component].append(node)
    assert nodes_by_component == {min(group): list(group) for group in groups}


def test_each_directed_triangle_is_found_once(spark):
    rng = Random(2)
    edges = {
        (a, b)
        for a, b in permutations(range(15), 2)
        if 0 in (a, b) or rng.random() < 0.3
    }
    df = table(
        spark,
        {"source": "int", "target": "int"},
        [{"source": a, "target": b} for a, b in edges],
    )
    actual = [
        min((x, y, z), (y, z, x), (z, x, y))
        for x, y, z in values(find_directed_triangles(df, []), "x", "y", "z")
    ]
    cycles = [
        (x, y, z)
        for x, y, z in permutations(range(15), 3)
        if {(x, y), (y, z), (z, x)} <= edges
    ]
    assert sorted(actual) == [cycle for cycle in cycles if cycle[0] == min(cycle)]


@pytest.mark.parametrize(
    ("limit", "crowd"), [(0.1, 32), (0.35, 32), (0.1, 8), (0.35, 1)]
)
def test_lockstep_matches_brute_force_jaccard_across_set_sizes(
    spark, monkeypatch, limit, crowd
):
    monkeypatch.setattr(lockstep, "CROWD", crowd)
    rng = Random(3)
    minutes = {
        f"T{n:02}": set(rng.sample(range(300), rng.choice([9, 10, 30, 100, 250])))
        for n in range(25)
    }
    minutes |= {"ALL": set(range(100)), "A TENTH OF IT": set(range(10))}
    trades = [
        buy(60 * minute, trader_id=trader)
        for trader, slots in minutes.items()
        for minute in slots
    ]
    active_traders = sorted(
        trader for trader, slots in minutes.items() if len(slots) >= 10
    )
    expected = [
        (a, b, overlap)
        for a, b in combinations(active_traders, 2)
        if (overlap := len(minutes[a] & minutes[b])) / len(minutes[a] | minutes[b])
        >= limit
    ]
    assert (
        values(
            find_lockstep_traders(make_timed_trades(spark, *trades), limit),
            "trader_a",
            "trader_b",
            "shared_slots",
        )
        == expected
    )


def test_lockstep_is_exact_with_hot_slots_at_market_open(spark):
    """All traders share three of their 20 slots; only the pair sharing a fourth meets the similarity threshold."""
    trades = spark.range(8_000 * 20).selectExpr(
        "string(id div 20) AS trader_id",
        "'ACME' AS stock_symbol",
        f"CASE WHEN id % 20 < 3 THEN id % 20 WHEN id = 23 THEN 3 ELSE id END * {MINUTE} AS trade_micros",
    )
    assert values(
        find_lockstep_traders(trades), "trader_a", "trader_b", "shared_slots"
    ) == [("0", "1", 4)]


def test_lockstep_rejects_threshold_met_by_single_shared_slot(spark):
    with pytest.raises(ValueError, match="one chance meeting"):
        find_lockstep_traders(make_timed_trades(spark, buy()), min_similarity=0.01)
