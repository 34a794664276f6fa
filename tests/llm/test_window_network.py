"""The window network behind language scores: one training step against plain arithmetic."""

import numpy as np

from chataudit.llm import pseudo_likelihood as pl


def test_a_step_follows_the_slopes_of_all_places():
    """The same word around several places moves once, by the sum of their slopes."""
    draw = np.random.default_rng(1)
    around, cls = draw.integers(0, 9, (20, len(pl.SIDES))), draw.integers(0, pl.CLASSES, 20)
    network, plain, squares = pl.WindowNetwork(), pl.WindowNetwork(), np.zeros(sum(a * b for a, b in pl.WindowNetwork.SHAPES), np.float32)
    network.train(around, cls, squares)
    x = plain.vectors[around].reshape(20, -1)
    h = np.tanh(x @ plain.inner)
    odds = np.exp(h @ plain.outer + plain.bias)
    share = odds / odds.sum(axis=1, keepdims=True)
    assert np.allclose(pl.WindowNetwork().log_probability(around, cls), np.log(share[np.arange(20), cls]), atol=1e-5)
    off = (share - np.eye(pl.CLASSES)[cls]) / 20
    back = (off @ plain.outer.T) * (1 - h ** 2)
    vectors = np.zeros(plain.vectors.shape)
    np.add.at(vectors, around.ravel(), (back @ plain.inner.T).reshape(-1, pl.VECTOR))
    slopes = np.concatenate([s.ravel() for s in (vectors, x.T @ back, h.T @ off, off.sum(axis=0))])
    assert np.allclose(squares, slopes ** 2, rtol=1e-3, atol=1e-9)
    assert np.allclose(network.weights, plain.weights - 0.05 * slopes / np.sqrt(slopes ** 2 + 1e-8), atol=1e-4)
