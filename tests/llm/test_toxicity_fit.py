"""The toxicity classifier's fit against its loss written out on whole matrices; all features are made up."""

import numpy as np
import pytest

from dockwatch.llm.toxicity import SIZE_PENALTY, SWAP_PENALTY, fit_weights


def steepest(own, twins, labels, importance):
    """Weights and intercept by Newton's method on dense matrices."""
    count, size = own.shape
    rows, change = np.hstack([own, np.ones((count, 1))]), np.hstack([own - twins, np.zeros((count, 1))])
    fixed = np.diag([*[SIZE_PENALTY] * size, 1e-6]) + SWAP_PENALTY * change.T @ change
    weights = np.zeros(size + 1)
    for _ in range(200):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (importance * (chance - labels)) + fixed @ weights
        curve = (rows.T * (importance * chance * (1 - chance))) @ rows + fixed
        weights -= 0.5 * np.linalg.solve(curve, slope)
    assert np.abs(slope).max() < 1e-6
    return weights


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fit_minimises_the_written_out_loss(seed):
    random = np.random.default_rng(seed)
    own = (random.random((80, 6)) < 0.4).astype(float)
    twins = own.copy()
    twins[:, [0, 1]] = own[:, [1, 0]]  # the first two features are terms that replace each other
    labels = (own @ [2, -1, 3, 0, -2, 1] + random.normal(size=80) > 1).astype(float)
    importance = random.choice([1.0, 4.0], 80)
    places = lambda rows: [np.flatnonzero(row) for row in rows]
    found = fit_weights(places(own), places(twins), labels, importance, 6)
    assert found == pytest.approx(steepest(own, twins, labels, importance), abs=1e-3)
    assert abs(found[0] - found[1]) < 0.1
