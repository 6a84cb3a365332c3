"""Optimise one week's prices at which segments release supply to deals with no target segment.

This is the master problem of ``yield_allocation``. It uses aggregates only: its linear programme
has one or two rows per device, and a column per trial and per step of those deals' price ladder.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np

# Bids within this price ratio are bucketed together, and the search stops at this fraction of its
# upper bound. Combined, the two approximations lose less than 1% of the optimal revenue.
PRICE_STEP = 1.0025
_CONVERGENCE_RATIO = 0.995

_EPSILON = 1e-10


@dataclass(frozen=True)
class PriceTrial:
    """Candidate asking prices: a base price plus a premium per device.

    In a mix, a trial also holds its weight and how its released supply is allocated.
    ``device_shares`` is the fraction of a device's released supply that goes to deals targeting
    that device; the remainder goes to untargeted deals, if any.
    """

    base: float = 0.0
    premiums: Mapping[str, float] = field(default_factory=dict)
    weight: float = 1.0
    device_shares: Mapping[str, float] = field(default_factory=dict)
    serves_untargeted: bool = False


class AskingPriceOptimiser:
    """Finds the optimal mix of trial outcomes and derives the next trial from its shadow prices.

    Supply is a vector with one element per targeted device, followed by the total for all devices.
    """

    def __init__(
        self,
        demand: Iterable[tuple[str | None, float, float]],
        capacity: Mapping[str, float],
    ) -> None:
        """Build price ladders from (target device, volume, revenue) steps and supply by device."""
        # Cap demand at capacity: the excess can never be met and would cause loss of precision.
        remaining_capacity = Counter({**capacity, None: sum(capacity.values())})
        steps = defaultdict(list)
        for device, volume, revenue in sorted(
            demand, key=lambda step: -step[2] / step[1]
        ):
            if (capped_volume := min(volume, remaining_capacity[device])) > 0:
                steps[device].append((capped_volume, revenue * capped_volume / volume))
                remaining_capacity[device] -= capped_volume
        self._ladders = {
            device: np.cumsum(ladder, axis=0) for device, ladder in steps.items()
        }
        self._devices = sorted(device for device in steps if device is not None)
        self._outcomes: list[tuple[PriceTrial, float, np.ndarray]] = []
        self._ceiling = np.inf

    def record(
        self, trial: PriceTrial, revenue: float, released: Mapping[str | None, float]
    ) -> None:
        """Record a trial's segment revenue and the supply released per device."""
        supply = np.array(
            [*(released.get(d, 0.0) for d in self._devices), sum(released.values())]
        )
        self._outcomes.append((trial, revenue, supply))
        # Lagrangian upper bound: no feasible allocation beats unconstrained trade at these prices.
        prices = np.array(
            [*(trial.premiums.get(d, 0.0) for d in self._devices), trial.base]
        )
        surplus = sum(
            (ladder[:, 1] - ladder[:, 0] * (prices @ self._draws_on(device))).max(
                initial=0.0
            )
            for device, ladder in self._ladders.items()
        )
        self._ceiling = min(self._ceiling, revenue + prices @ supply + surplus)

    def next_trial(self) -> PriceTrial | None:
        """Return the next prices to evaluate, or None once the search has converged."""
        revenue, _, _, prices = self._solve()
        if revenue >= _CONVERGENCE_RATIO * self._ceiling:
            return None
        *premiums, base = prices.tolist()
        trial = PriceTrial(base, dict(zip(self._devices, premiums, strict=True)))
        # Repeating a trial adds no new column, so the current mix is already optimal.
        return (
            None
            if any(trial == previous for previous, _, _ in self._outcomes)
            else trial
        )

    def mix(self) -> list[PriceTrial]:
        """Return the trials in the optimal mix, with weights that sum to 1."""
        _, weights, allocated, _ = self._solve()
        weights[0] += max(0.0, 1 - weights.sum())
        supply = weights @ np.array([supply for _, _, supply in self._outcomes])
        shares = np.divide(
            allocated, supply, out=np.ones_like(allocated), where=supply > allocated
        )
        has_untargeted = None in self._ladders
        shares = shares[:-1].tolist() if has_untargeted else [1.0] * len(self._devices)
        device_shares = dict(zip(self._devices, shares, strict=True))
        return [
            replace(
                trial,
                weight=weight,
                device_shares=device_shares,
                serves_untargeted=has_untargeted,
            )
            for (trial, _, _), weight in zip(
                self._outcomes, weights.tolist(), strict=True
            )
            if weight > _EPSILON
        ]

    def _draws_on(self, device: str | None) -> np.ndarray:
        return np.array([*(device == d for d in self._devices), True], dtype=float)

    def _solve(self) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return the optimal mix's revenue, trial weights, allocated supply and shadow prices.

        Each block of the programme takes a convex combination of its columns: the trial outcomes
        for the segments, and the price ladder points for each demand pool.
        """
        columns = [(0, revenue, -supply) for _, revenue, supply in self._outcomes]
        for block_id, (device, ladder) in enumerate(self._ladders.items(), start=1):
            columns += [
                (block_id, revenue, volume * self._draws_on(device))
                for volume, revenue in ladder
            ]
        block_ids, revenues, usage = map(np.array, zip(*columns, strict=True))
        convexity_rows = block_ids == np.arange(len(self._ladders) + 1)[:, None]
        limits = np.concatenate(
            [np.zeros(usage.shape[1]), np.ones(len(convexity_rows))]
        )
        weights, prices = _solve_linear_program(
            revenues, np.vstack([usage.T, convexity_rows]), limits
        )
        is_demand = block_ids > 0
        allocated = weights[is_demand] @ usage[is_demand]
        return (
            revenues @ weights,
            weights[~is_demand],
            allocated,
            prices[: usage.shape[1]],
        )


def _solve_linear_program(
    objective: np.ndarray, constraints: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise ``objective @ x`` subject to ``constraints @ x <= limits`` and ``x >= 0``.

    Returns the solution and the constraints' shadow prices. Uses the simplex method starting from
    ``x = 0``, with Bland's rule after a degenerate pivot.
    """
    n_rows, n_vars = constraints.shape
    row_scales = np.abs(np.vstack([constraints, objective])).max(axis=1)
    row_scales[row_scales == 0] = 1.0
    scaled = (
        np.block([[constraints, limits[:, None]], [-objective, 0.0]])
        / row_scales[:, None]
    )
    tableau = np.hstack([scaled[:, :-1], np.eye(n_rows + 1, n_rows), scaled[:, -1:]])
    basis = np.arange(n_vars, n_vars + n_rows)
    is_degenerate = False
    while (improving := tableau[-1, :-1] < -_EPSILON).any():
        entering = improving.argmax() if is_degenerate else tableau[-1, :-1].argmin()
        candidate_rows = np.flatnonzero(tableau[:-1, entering] > _EPSILON)
        ratios = (
            np.maximum(tableau[candidate_rows, -1], 0.0)
            / tableau[candidate_rows, entering]
        )
        leaving = candidate_rows[np.lexsort((basis[candidate_rows], ratios))[0]]
        pivot_row = tableau[leaving] / tableau[leaving, entering]
        tableau -= np.outer(tableau[:, entering], pivot_row)
        tableau[leaving], basis[leaving], is_degenerate = (
            pivot_row,
            entering,
            ratios.min() < _EPSILON,
        )
    solution = np.zeros(n_vars + n_rows)
    solution[basis] = tableau[:-1, -1]
    shadow_prices = tableau[-1, n_vars:-1] * row_scales[-1] / row_scales[:-1]
    return np.maximum(solution[:n_vars], 0.0), np.maximum(shadow_prices, 0.0)
