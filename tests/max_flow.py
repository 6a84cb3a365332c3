"""Exact max-flow reference solver for the revenue-maximising allocation of cells to deals."""

from collections import Counter, defaultdict, deque


def matches_targeting(row, cell):
    targets = (row["target_segment"], row["target_device"])
    return all(
        target in (None, label) for target, label in zip(targets, cell, strict=True)
    )


def compute_max_revenue(deals, capacities):
    """Return the maximum revenue, filling deals by descending CPM and rerouting earlier flow."""
    residual, revenue = defaultdict(Counter), 0.0
    for cell, capacity in capacities.items():
        residual[cell]["sink"] = capacity
    for row in sorted(deals, key=lambda row: -row["agreed_cpm_inr"]):
        residual[row["rfp_id"]].update(
            {cell: 1e18 for cell in capacities if matches_targeting(row, cell)}
        )
        unmet_demand = row["committed_impressions"] / 6
        while unmet_demand > 1e-9 and (
            path := find_augmenting_path(residual, row["rfp_id"])
        ):
            flow = min(unmet_demand, *(residual[u][v] for u, v in path))
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
            unmet_demand -= flow
            revenue += flow * float(row["agreed_cpm_inr"]) / 1000
    return revenue


def find_augmenting_path(residual, source):
    paths, frontier = {source: []}, deque([source])
    while frontier and "sink" not in paths:
        node = frontier.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity > 1e-9 and neighbour not in paths:
                paths[neighbour] = [*paths[node], (node, neighbour)]
                frontier.append(neighbour)
    return paths.get("sink")
