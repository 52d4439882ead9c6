"""The E8 lattice, the densest packing of balls in eight dimensions: nearest points and neighbours."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

DIM = 8


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    gap = x[odd] - near[odd]
    worst = np.abs(gap).argmax(axis=1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest lattice point of each row: whole or half coordinates with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    steps = []
    for a, b in combinations(range(DIM), 2):
        for signs in product((-1.0, 1.0), repeat=2):
            step = np.zeros(DIM)
            step[[a, b]] = signs
            steps.append(step)
    steps += [np.array(s) / 2 for s in product((-1.0, 1.0), repeat=DIM) if s.count(-1.0) % 2 == 0]
    return np.array(steps)


def nearby_points(x: np.ndarray, probes: int) -> np.ndarray:
    """Rows x (1 + probes) x 8: the nearest point and its neighbours that are closest to the row."""
    steps = shortest_vectors()
    own = nearest_point(x)
    toward = np.argsort(-((x - own) @ steps.T), axis=1, kind="stable")[:, :probes]
    return np.concatenate([own[:, None], own[:, None] + steps[toward]], axis=1)
