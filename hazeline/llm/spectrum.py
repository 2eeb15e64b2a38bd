"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``v v'`` moves each eigenvalue to a root of the secular equation (Bunch, Nielsen and
Sorensen, 1978). The new eigenvectors are computed following Gu and Eisenstat (1994), which keeps
them orthogonal however close the eigenvalues are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PRECISION = 8 * np.finfo(float).eps


class Spectrum(NamedTuple):
    """The `mean` of `count` vectors and the eigendecomposition of their centered scatter matrix.

    `values` holds the ascending eigenvalues, and the columns of `vectors` are the eigenvectors.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with a batch of vectors.

        QR decomposition first reduces the centered rows to at most one per dimension. This
        preserves their scatter matrix and bounds the number of updates regardless of batch size.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._with_group(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Spectrum) -> Spectrum:
        """Merge with another spectrum, using one rank-one update per eigenvector."""
        return self._with_group(
            other.count, other.mean, (other.vectors * other.values**0.5).T
        )

    def _with_group(
        self, count: int, mean: np.ndarray, update_vectors: np.ndarray
    ) -> Spectrum:
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigvals, eigvecs = self.values, self.vectors
        for update_vector in (
            *update_vectors,
            mean_delta * (self.count * count / total_count) ** 0.5,
        ):
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, update_vector)
        return Spectrum(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigvals,
            eigvecs,
        )


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update_vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenpairs after adding the outer product of `update_vector` with itself."""
    weights = update_vector @ eigvecs
    scale = max(eigvals[-1], weights @ weights)
    if not scale:
        return eigvals, eigvecs
    eigvals = eigvals / scale
    eigvecs = eigvecs.copy()
    weights = weights / scale**0.5
    active_idx = _deflate(eigvals, eigvecs, weights)
    if len(active_idx):
        poles = eigvals[active_idx]
        weights = weights[active_idx]
        gaps = _solve_secular_equation(poles, weights**2)
        # Use Loewner's formula to recover the weights for which the computed roots are exact.
        pole_diffs = poles[None, :] - poles[:, None] - np.eye(len(poles))
        rotation = np.copysign((gaps / pole_diffs).prod(axis=0) ** 0.5, weights) / gaps
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        eigvals[active_idx] = poles - gaps.diagonal()
        eigvecs[:, active_idx] = eigvecs[:, active_idx] @ rotation.T
    order = np.argsort(eigvals)
    return eigvals[order] * scale, eigvecs[:, order]


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenvalues to update: distinct, with non-negligible weights.

    Eigenvectors of repeated eigenvalues are rotated in place so that one carries all their weight.
    """
    active_idx = np.flatnonzero(np.abs(weights) * np.linalg.norm(weights) > _PRECISION)
    repeated_idx = np.flatnonzero(np.diff(eigvals[active_idx]) <= _PRECISION)
    for pair in (active_idx[i : i + 2] for i in repeated_idx):
        norm = np.hypot(*weights[pair])
        sine, cosine = weights[pair] / norm
        eigvecs[:, pair] = eigvecs[:, pair] @ [[cosine, sine], [-sine, cosine]]
        weights[pair] = 0, norm
    return np.delete(active_idx, repeated_idx)


def _solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray
) -> np.ndarray:
    """Solve ``1 + sum(squared_weights / (poles - x)) = 0``.

    Row i of the result is `poles` minus the root above pole i. Each root is stored as an offset
    from the nearer pole to avoid catastrophic cancellation. Each iteration uses rational
    interpolation with the two surrounding poles (Li, 1994), falling back to bisection.
    """
    pole_idx = np.arange(len(poles))
    width = np.append(np.diff(poles), 4 * squared_weights.sum())
    midpoint_value = 1 + (
        squared_weights / (poles - poles[:, None] - width[:, None] / 2)
    ).sum(axis=1)
    use_upper_pole = midpoint_value < 0
    shifted_poles = poles - poles[pole_idx + use_upper_pole, None]
    lower_pole = -width * use_upper_pole
    upper_pole = width * ~use_upper_pole
    low, high = lower_pole / 2, upper_pole / 2
    offset, left_mask = low + high, np.tri(len(poles))
    with np.errstate(divide="ignore", invalid="ignore"):
        while True:
            gaps = shifted_poles - offset[:, None]
            terms = squared_weights / gaps
            residual, slopes = 1 + terms.sum(axis=1), terms / gaps
            low, high = np.where(residual < 0, offset, low), np.where(
                residual < 0, high, offset
            )
            unconverged = np.abs(residual) > _PRECISION * (
                1 + np.abs(terms).sum(axis=1)
            )
            unconverged &= high - low > _PRECISION * np.abs(offset)
            if not unconverged.any():
                return gaps
            slope, left_slope = slopes.sum(axis=1), (slopes * left_mask).sum(axis=1)
            left, right = lower_pole - offset, upper_pole - offset
            a = residual - left * left_slope - right * (slope - left_slope)
            b, c = (
                left + right
            ) * residual - left * right * slope, left * right * residual
            sqrt_disc = np.abs(b * b - 4 * a * c) ** 0.5
            candidate = offset + np.where(
                b > 0, 2 * c / (b + sqrt_disc), (b - sqrt_disc) / (2 * a)
            )
            next_offset = np.where(
                (low < candidate) & (candidate < high), candidate, (low + high) / 2
            )
            offset = np.where(unconverged, next_offset, offset)
