"""Nearly cheapest transport between very many places.

Distances between all places would fill the memory of a task. Instead units travel
along *roads*: each place is joined to those around it, and ever fewer of them
to others ever farther away. Places with a surplus bid up their price until units
leave for cheaper ones. Prices also tell the least that any plan costs on these
roads, so steps get finer until the plan is close to that.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from dockwatch.operators.nearest import EARTH_RADIUS_M, HALVINGS

#: Cells between the ends of a road at most, at every size of cells.
REACH = 2
#: Share of the least cost on the roads by which a plan may exceed it.
GAP = 0.05
#: How much finer the steps of prices get each time, and the finest as a share of the longest road.
FINER = 4
FINEST = 1e-12


def on_globe(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Places on a globe of radius 1, one row each."""
    north, east = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)], axis=1)


def lengths_m(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres between places of two equally long lists."""
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(((some - others) ** 2).sum(axis=1)) / 2, 1))


def roads(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of each road. All places are connected.

    The globe lies in a cube that is cut into cells. At every size one place of each cell is joined
    to the others of its cell and to those of the cells around; only it counts at the next larger size.
    """
    cells = np.minimum(((places + 1) * 2.0 ** (HALVINGS - 1)).astype(np.int64), 2 ** HALVINGS - 1)
    number = lambda cell: (cell[..., 0] << 42) + (cell[..., 1] << 21) + cell[..., 2]
    around = [number(np.array(step)) for step in product(range(-REACH, REACH + 1), repeat=3) if step > (0, 0, 0)]
    left, found = np.arange(len(places)), []
    for cuts in range(HALVINGS, -1, -1):
        known, first, own = np.unique(number((cells[left] >> (HALVINGS - cuts)) + REACH), return_index=True, return_inverse=True)
        found.append((left, left[first[own]]))
        left = left[first]
        for step in around:
            at = np.minimum(np.searchsorted(known, known + step), len(known) - 1)
            hit = np.flatnonzero(known[at] == known + step)
            found.append((left[hit], left[at[hit]]))
    some, others = (np.concatenate(ends) for ends in zip(*found, strict=True))
    apart = some != others
    return np.divmod(np.unique((np.minimum(some, others) * len(places) + np.maximum(some, others))[apart]), len(places))


class Network:
    """Roads between places in both directions, ordered by the place where they start."""

    def __init__(self, places: np.ndarray, trip_m: float):
        some, others = roads(places)
        start, end = np.concatenate([some, others]), np.concatenate([others, some])
        order = np.argsort(start, kind="stable")
        position = np.empty(len(order), np.int64)
        position[order] = np.arange(len(order))
        self.start, self.end = start[order], end[order]
        self.back = position[(order + len(some)) % len(order)]
        self.cost = lengths_m(places[self.start], places[self.end]) + trip_m
        self.first = np.searchsorted(self.start, np.arange(len(places) + 1))

    def level(self, price: np.ndarray) -> np.ndarray:
        """Lower prices until they differ by no more than the cost of any road."""
        while True:
            lower = np.minimum(price, np.minimum.reduceat(self.cost + price[self.end], self.first[:-1]))
            if np.array_equal(lower, price):
                return price
            price = lower

    def flow(self, have: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Units to send along each road, and what each place then holds: ``least`` or ``most``."""
        price, reserve, step = np.zeros(len(have)), 0.0, self.cost.max() / FINER
        while True:
            sent, ends, price, reserve = self._settle(have, least, most, price, reserve, step)
            price = self.level(price)
            bound = np.minimum((price - reserve) * (have - least), (price - reserve) * (have - most)).sum()
            if (sent.clip(0) * self.cost).sum() <= (1 + GAP) * bound or step <= FINEST * self.cost.max():
                return sent.clip(0), ends
            step /= FINER

    def _settle(self, have: np.ndarray, least: np.ndarray, most: np.ndarray, price: np.ndarray, reserve: float, step: float):
        """Send all surplus away, raising prices by ``step`` more than needed.

        A place that may hold one unit more or less gives it to, or takes it from, a reserve with a price of its own.
        """
        price, sent = price.copy(), np.zeros(len(self.cost), np.int64)
        full = (most > least) & (price > reserve)
        surplus = have - np.where(full, most, least)
        lent = -surplus.sum()
        cost_now = lambda road: np.where(sent[road] < 0, -self.cost[road], self.cost[road]) + price[self.end[road]]
        while True:
            if lent > 0:
                cheapest = np.flatnonzero(full)
                cheapest = cheapest[np.argsort(price[cheapest], kind="stable")[:lent]]
                full[cheapest], reserve = False, max(reserve, price[cheapest[-1]] + step)
                surplus[cheapest] += 1
                lent -= len(cheapest)
            busy = np.flatnonzero(surplus > 0)
            if not busy.size:
                return sent, np.where(full, most, least), price, reserve

            count = self.first[busy + 1] - self.first[busy]
            offset = np.cumsum(count) - count
            road = np.arange(count.sum()) + np.repeat(self.first[busy] - offset, count)
            costs = cost_now(road)
            best = np.minimum.reduceat(costs, offset)
            hits = np.flatnonzero(costs == np.repeat(best, count))
            chosen = road[hits[np.searchsorted(hits, offset)]]
            spare = (most > least)[busy] & ~full[busy] & (reserve < best)
            best = np.where(spare, reserve, best)
            price[busy] = np.where(best >= price[busy], best + step, price[busy])

            keeps = busy[spare]
            full[keeps] = True
            surplus[keeps] -= 1
            lent += len(keeps)
            chosen = chosen[~spare]
            chosen = chosen[cost_now(chosen) < price[self.start[chosen]]]
            giver, taker = self.start[chosen], self.end[chosen]
            units = np.where(sent[chosen] < 0, np.minimum(surplus[giver], -sent[chosen]), surplus[giver])
            sent[chosen] += units
            sent[self.back[chosen]] -= units
            surplus[giver] -= units
            np.add.at(surplus, taker, units)

    def trips(self, sent: np.ndarray, surplus: np.ndarray) -> dict[tuple[int, int], int]:
        """Units by the places where they start and stay, given those on each road."""
        used = np.flatnonzero(sent)
        left, end = sent[used].tolist(), self.end[used].tolist()
        following = np.searchsorted(self.start[used], np.arange(len(surplus))).tolist()
        surplus, found = surplus.tolist(), {}
        for giver in range(len(surplus)):
            while surplus[giver] > 0:
                place, path, passed = giver, [], {}
                while surplus[place] >= 0 and place not in passed:
                    passed[place] = len(path)
                    while not left[following[place]]:
                        following[place] += 1
                    path.append(following[place])
                    place = end[path[-1]]
                if place in passed:  # a round trip moves nothing
                    path = path[passed[place]:]
                    units = min(left[road] for road in path)
                else:
                    units = min(surplus[giver], -surplus[place], *(left[road] for road in path))
                    surplus[giver] -= units
                    surplus[place] += units
                    found[giver, place] = found.get((giver, place), 0) + units
                for road in path:
                    left[road] -= units
        return found


def nearly_cheapest_trips(places: np.ndarray, have: np.ndarray, least: np.ndarray, most: np.ndarray,
                          trip_m: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trips after which every place holds ``least`` or ``most``: their start, end, units and length in metres.

    ``most`` is at most one above ``least``. Each trip costs ``trip_m`` more than its length.
    """
    network = Network(places, trip_m)
    sent, ends = network.flow(have, least, most)
    found = network.trips(sent, have - ends)
    start, end = np.array(list(found), np.int64).reshape(-1, 2).T
    return start, end, np.array(list(found.values()), np.int64), lengths_m(places[start], places[end])
