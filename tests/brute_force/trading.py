"""Reference implementations for lot matching, graph algorithms and fuzzy name matching."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force.values import group_by


def _group_by_holding(trades: list[dict]):
    """Yield the purchases and sales for each insider and ticker."""
    valid_trades = (
        t for t in trades if t["trade_date"] and t["qty"] and (t["price"] or 0) > 0
    )
    for rows in group_by(
        valid_trades, lambda t: (t["insider_name"], t["ticker"].upper())
    ).values():
        yield (
            [dict(t) for t in rows if t["trade_type"] == "P" and t["qty"] > 0],
            [t for t in rows if t["trade_type"] == "S" and t["qty"] < 0],
        )


def _consume_purchases(sale: dict, purchases: list[dict]) -> list[tuple]:
    """Deduct a sale from purchases in order, in place, and return (shares, price) per match."""
    remaining_qty, lots = -sale["qty"], []
    for purchase in purchases:
        if shares := min(remaining_qty, purchase["qty"]):
            remaining_qty -= shares
            purchase["qty"] -= shares
            lots.append((shares, purchase["price"]))
    return lots


def compute_fifo_gains(trades: list[dict]) -> list[dict]:
    def sort_by_date(rows):
        return sorted(rows, key=lambda t: (t["trade_date"], t["id"]))

    gains = []
    for purchases, sales in _group_by_holding(trades):
        for sale in sort_by_date(sales):
            lots = _consume_purchases(
                sale,
                sort_by_date(
                    p for p in purchases if p["trade_date"] <= sale["trade_date"]
                ),
            )
            matched_qty = sum(n for n, _ in lots)
            cost = sum(n * price for n, price in lots)
            gains.append(
                {
                    "id": sale["id"],
                    "matched_qty": matched_qty,
                    "unmatched_qty": -sale["qty"] - matched_qty,
                    "cost": cost,
                    "gain": matched_qty * sale["price"] - cost,
                }
            )
    return gains


def compute_short_swing_profits(trades: list[dict]) -> list[dict]:
    profits = []
    for purchases, sales in _group_by_holding(trades):
        for sale in sorted(sales, key=lambda t: (-t["price"], t["id"])):
            eligible = (
                p
                for p in purchases
                if p["price"] < sale["price"]
                and abs((p["trade_date"] - sale["trade_date"]).days) <= 182
            )
            if lots := _consume_purchases(
                sale, sorted(eligible, key=lambda t: (t["price"], t["id"]))
            ):
                profits.append(
                    {
                        "id": sale["id"],
                        "matched_qty": sum(n for n, _ in lots),
                        "n_purchases": len(lots),
                        "profit": sum(n * (sale["price"] - price) for n, price in lots),
                    }
                )
    return profits


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pagerank(weights: dict[tuple, int]) -> dict:
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(200):
        contribs = {
            node: scores[node] / sum(edges.values())
            for node, edges in adjacency.items()
        }
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(contribs[src] * w for src, w in edges.items())
            for node, edges in adjacency.items()
        }
    return scores


def _one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def name_key(name: str) -> str:
    chars = unicodedata.normalize("NFKD", name).upper()
    return "".join(c for c in chars if unicodedata.category(c).startswith(("L", "Nd")))


def group_similar_names(trades: list[dict]) -> list[dict]:
    def is_match(a: str, b: str) -> bool:
        return a == b != "" or (min(len(a), len(b)) >= 8 and _one_edit_apart(a, b))

    result = []
    for symbol, rows in group_by(trades, lambda t: t["ticker"].upper()).items():
        name_counts = Counter(row["insider_name"] for row in rows)
        keys = {name: name_key(name) for name in name_counts}
        edges = [
            (a, b)
            for a, b in combinations(name_counts, 2)
            if is_match(keys[a], keys[b])
        ]
        result += [
            {
                "symbol": symbol,
                "insider_name": name,
                "name_key": keys[name],
                "main_name": min((-name_counts[variant], variant) for variant in group)[
                    1
                ],
                "n_names": len(group),
            }
            for name, group in components(name_counts, edges).items()
        ]
    return result
