"""Probabilities of tagged chains against sums over every possible tagging."""

from itertools import product

import numpy as np

from ratelake.llm.personal_data import HIDDEN, TAGS, Tagger
from ratelake.llm.toxicity import ToxicModel


def enumerated(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of each tag at each place; ``scores`` are places x tags."""
    places, tags = scores.shape
    found = np.zeros((places, tags))
    for path in product(range(tags), repeat=places):
        weight = np.exp(sum(scores[i, t] for i, t in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        found[range(places), path] += weight
    return found / found.sum(axis=1, keepdims=True)


def test_toxic_marginals():
    draw = np.random.default_rng(8)
    for length in (1, 2, 5, 9):
        for marked in ([], [0], [length - 1], sorted({0, length // 2, length - 1}), range(length)):
            model = ToxicModel({}, float(draw.normal()), draw.normal(0, 1, (2, 2)))
            odds = {i: float(draw.normal(0, 2)) for i in marked}
            scores = np.array([[0.0, model.plain + odds.get(i, 0.0)] for i in range(length)])
            expected = enumerated(scores, model.steps)[list(marked) or [length // 2], 1]
            np.testing.assert_allclose(model.marginals(length, list(odds.items())), expected, rtol=1e-9)


def test_personal_data_marginals():
    draw, tagger = np.random.default_rng(9), Tagger.fresh()
    tagger.weights["steps"] = draw.normal(0, 1, (TAGS, TAGS)).astype(np.float32)
    hidden = draw.normal(0, 1, (4, 3, HIDDEN * 2)).astype(np.float32)
    likely, _ = tagger.chain(hidden)
    for text in range(3):
        scores = hidden[:, text] @ tagger.weights["tags"] + tagger.weights["bias"]
        np.testing.assert_allclose(likely[:, text], enumerated(scores, tagger.weights["steps"]), atol=1e-5)
