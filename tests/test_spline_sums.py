"""Tests for the spline knot search, which computes batch-invariant sums only once."""

import numpy as np
from hazeline.models.pooled.model import Hinge, evaluate_terms

Z = np.random.default_rng(0).normal(size=(3000, 4))


def test_term_values_match_with_and_without_parent_terms():
    parent = (Hinge(0, 0.5, -1),)
    child = (*parent, Hinge(2, -0.25, 1))
    expected = np.maximum(0.5 - Z[:, 0], 0) * np.maximum(Z[:, 2] + 0.25, 0)
    for terms in ([child], [(), parent, child], [child, parent, child]):
        np.testing.assert_array_equal(evaluate_terms(Z, terms)[-1], expected)
