"""Matrix-free Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X.

Step j computes u from X v and the next v from X^T u, orthogonalising each against all earlier ones.
Then X V = U B with a small bidiagonal B, whose singular vectors give those of X.

Each u has one entry per row of X, so it is never stored. It is represented by coefficients w, with
u = X w, and each task computes its own slice. Both products of a step thus share one pass over X.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# One pass over X. For each input row w, returns the squared norm of u = X w, and X^T u.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# A small multiple of the identity is stacked below X. It preserves the singular vectors and bounds
# w if X is rank-deficient. This is its square, relative to the mean squared singular value.
DAMPING = 1e-4

# Relative to the largest singular value: the error at which a singular vector has converged, and
# the norms below which a new v lies nearly, or entirely, within the span of the earlier ones.
TOLERANCE = 1e-13
NEAR_BREAKDOWN_TOLERANCE = 1e-6
BREAKDOWN_TOLERANCE = 1e-14

# Squared singular values below this fraction of their sum are numerically zero.
ZERO_TOLERANCE = 1e-13

# The error at which the singular values have converged and probing for repeated ones starts,
# and the probability that the probe misses one.
PROBE_TOLERANCE = 1e-6
MISS_PROBABILITY = 1e-6


def compute_truncated_svd(
    matvec: MatVecFn, n_cols: int, sum_squares: float, k: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` positive squared singular values, descending, and right vectors as rows.

    Iterates until they converge, for at most ``n_cols`` steps. If singular values repeat, iteration
    continues until no further repeat is possible. Repeats are detected by an early breakdown, or by
    a probe orthogonal to the current basis, which shares the last few passes over X.

    :param sum_squares: the sum of the squares of all entries of X.
    """
    if sum_squares <= 0:
        return np.zeros(0), np.zeros((0, n_cols))
    rng = np.random.default_rng(seed)
    damping = DAMPING * sum_squares / n_cols
    v_basis = w_basis = xtu_rows = np.zeros((0, n_cols))
    diagonal = []
    superdiagonal = []
    has_repeats = False
    probe = None
    v = rng.normal(size=n_cols)
    while True:
        v = v / np.linalg.norm(v)
        w = _orthogonalize(v, xtu_rows, w_basis)
        if probe and probe.is_open:
            (sq_norm, probe_sq_norm), (xtu, probe_xtu) = matvec(
                np.stack([w, probe.next])
            )
            has_repeats |= probe.finds_repeat(probe_sq_norm, probe_xtu)
        else:
            (sq_norm,), (xtu,) = matvec(w[None])
        diagonal.append(np.sqrt(sq_norm + damping * w @ w))
        v_basis = np.vstack([v_basis, v])
        w_basis = np.vstack([w_basis, w / diagonal[-1]])
        xtu_rows = np.vstack([xtu_rows, (xtu + damping * w) / diagonal[-1]])
        v = _orthogonalize(xtu_rows[-1], v_basis, v_basis)
        residual_norm = np.linalg.norm(v)

        b_left, sigma, b_right = np.linalg.svd(
            np.diag(diagonal) + np.diag(superdiagonal, 1)
        )
        eigenvalues = sigma**2 - damping
        has_repeats |= residual_norm <= NEAR_BREAKDOWN_TOLERANCE * sigma[0]
        error = residual_norm * np.abs(b_left[-1, :k]).max() / sigma[0]
        cutoff = max(
            eigenvalues[k - 1] if len(eigenvalues) >= k else 0,
            ZERO_TOLERANCE * sum_squares,
        )
        may_have_more = (
            len(v_basis) < n_cols and sum_squares - eigenvalues.sum() > cutoff
        )
        if (
            may_have_more
            and not (has_repeats or probe)
            and k > 1
            and error <= PROBE_TOLERANCE
        ):
            probe = _Probe(v_basis, eigenvalues[:k], rng.normal(size=n_cols))
        may_repeat = may_have_more and (has_repeats or (probe and probe.is_open))
        if len(v_basis) == n_cols or (error <= TOLERANCE and not may_repeat):
            nonzero = np.flatnonzero(eigenvalues[:k] > ZERO_TOLERANCE * sum_squares)
            return eigenvalues[nonzero], b_right[nonzero] @ v_basis
        if residual_norm <= BREAKDOWN_TOLERANCE * sigma[0]:
            residual_norm = 0.0
            v = _orthogonalize(rng.normal(size=n_cols), v_basis, v_basis)
        superdiagonal.append(residual_norm)


class _Probe:
    """Searches the orthogonal complement of ``span`` for a repeated singular value.

    ``eigenvalues`` holds the top squared singular values, descending. One start vector finds only
    one direction per value, so any repeat lies outside ``span``. Lanczos steps from a new start
    there amplify it by a known factor, until it is either detected or ruled out.
    """

    def __init__(self, span: np.ndarray, eigenvalues: np.ndarray, start: np.ndarray):
        self._span = span
        self._values = eigenvalues
        self._diagonal = []
        self._below = []
        self.is_open = True
        self._extend(_orthogonalize(start, span, span))

    def finds_repeat(self, sq_norm: float, xtu: np.ndarray) -> bool:
        """Run one Lanczos step from the products of ``next``; return whether a repeat was found."""
        self._diagonal.append(sq_norm)
        ritz_values = np.linalg.eigvalsh(
            np.diag(self._diagonal) + np.diag(self._below, -1)
        )
        residual = _orthogonalize(xtu, self._span, self._span)
        n_cols = len(xtu)
        self._below.append(np.linalg.norm(residual))
        is_found = ritz_values[-1] >= self._values[-1]
        self.is_open = (
            not is_found
            and len(self._span) < n_cols
            and np.prod(self._below / (self._values[-2] - ritz_values))
            > MISS_PROBABILITY / np.sqrt(n_cols)
        )
        if self.is_open:
            self._extend(residual)
        return is_found

    def _extend(self, vector: np.ndarray) -> None:
        self.next = vector / np.linalg.norm(vector)
        self._span = np.vstack([self._span, self.next])


def _orthogonalize(
    vector: np.ndarray, dual_basis: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Project out ``basis`` using ``dual_basis`` coefficients. Two Gram-Schmidt passes suffice."""
    for _ in range(2):
        vector = vector - (dual_basis @ vector) @ basis
    return vector
