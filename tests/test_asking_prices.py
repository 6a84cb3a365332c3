"""Test the price search without Spark, so that many more random markets can be covered."""

import random
from collections import Counter

import pytest

from availcast.operators.asking_prices import AskingPriceOptimiser, PriceTrial
from tests.max_flow import compute_max_revenue
from tests.support import deal


def fill_bids(bids, supply):
    """Allocate supply to ``(price, volume, ...)`` bids by descending price, yielding each fill."""
    for price, volume, *rest in sorted(bids, key=lambda bid: -bid[0]):
        allocated = min(volume, supply)
        supply -= allocated
        yield price, allocated, *rest


def get_bids_for_targets(deals, *targets):
    return [
        (row["agreed_cpm_inr"], row["committed_impressions"] / 6)
        for row in deals
        if (row["target_segment"], row["target_device"]) == targets
    ]


def run_auction(deals, capacities, trial):
    """Return segment-targeted revenue and released supply per device at the trial's prices."""
    revenue, released = 0.0, Counter()
    for segment in sorted({segment for segment, _ in capacities}):
        cells = {
            device: capacity
            for (cell_segment, device), capacity in capacities.items()
            if cell_segment == segment
        }
        bids = [(*bid, None) for bid in get_bids_for_targets(deals, segment, None)]
        for device, capacity in cells.items():
            asking_price = trial.base + trial.premiums.get(device, 0)
            for price, volume in fill_bids(
                [*get_bids_for_targets(deals, segment, device), (0, capacity)], capacity
            ):
                bids.append(
                    (price, volume, None)
                    if price > asking_price
                    else (asking_price, volume, device)
                )
        for price, volume, device in fill_bids(bids, sum(cells.values())):
            if device is None:
                revenue += price * volume
            else:
                released[device] += volume
    return revenue, released


def compute_mix_revenue(deals, capacities, mix):
    revenue, pools = 0.0, Counter()
    for trial in mix:
        segment_revenue, released = run_auction(deals, capacities, trial)
        revenue += trial.weight * segment_revenue
        for device, volume in released.items():
            share = trial.device_shares.get(device, 0)
            pools[device] += trial.weight * volume * share
            pools[None] += trial.weight * volume * (1 - share)
    for device, supply in pools.items():
        revenue += sum(
            p * volume
            for p, volume in fill_bids(
                get_bids_for_targets(deals, None, device), supply
            )
        )
    return revenue / 1000


def start_search(deals, capacities):
    demand = [
        (device, volume, price * volume)
        for device in dict.fromkeys(row["target_device"] for row in deals)
        for price, volume in get_bids_for_targets(deals, None, device)
    ]
    supply = sum(
        (Counter({device: capacity}) for (_, device), capacity in capacities.items()),
        Counter(),
    )
    return AskingPriceOptimiser(demand, supply)


def make_random_market(seed, digits):
    rng = random.Random(seed)
    segments = list("abcdef"[: rng.randint(1, 6)])
    devices = list("stuvwx"[: seed % 6 + 1])
    capacities = {
        (rng.choice(segments), rng.choice(devices)): 10 ** rng.uniform(0, digits / 2)
        for _ in range(20)
    }
    deals = [
        deal(
            f"D{i}",
            target_segment=rng.choice([rng.choice(segments), None]),
            target_device=rng.choice([*devices, *devices, "unknown", None, None]),
            committed_impressions=int(
                10 ** rng.uniform(0, rng.choice([digits / 2, digits]))
            ),
            agreed_cpm_inr=rng.randint(1, 300),
        )
        for i in range(rng.randint(1, 50))
    ]
    return deals, capacities


@pytest.mark.parametrize("digits", [2, 4, 9, 18])
def test_search_converges_quickly_to_near_optimal_revenue_at_any_scale(digits):
    for seed in range(300):
        deals, capacities = make_random_market(seed, digits)
        optimiser = start_search(deals, capacities)
        trial = PriceTrial()
        for _ in range(40):
            optimiser.record(trial, *run_auction(deals, capacities, trial))
            if not (trial := optimiser.next_trial()):
                break
        assert trial is None, seed
        revenue = compute_mix_revenue(deals, capacities, optimiser.mix())
        assert revenue == pytest.approx(
            compute_max_revenue(deals, capacities), rel=0.005
        ), seed
