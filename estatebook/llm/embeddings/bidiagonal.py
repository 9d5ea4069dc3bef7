"""Compute the singular values and right singular vectors of a small square matrix.

The Gram matrix is never formed, as that would square the condition number and lose the smallest
singular values. Householder reflections reduce the matrix to bidiagonal form. The differential qd
algorithm with shifts (dqds; Fernando and Parlett, 1994) then finds each singular value to high
relative accuracy, and a twisted factorization (Parlett and Dhillon, 1997) gives its vector in
linear time.
"""

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# A unit vector whose norm falls below this after orthogonalization duplicates an earlier one.
_MIN_INDEPENDENCE = 0.9
# Relative offset from a repeated eigenvalue, so inverse iteration amplifies its vectors equally.
_SHIFT_PERTURBATION = 1e-13
_REFINEMENT_STEPS = 3


def compute_principal_axes(
    matrix: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values, descending, and the top ``num_components`` vectors as columns.

    Vectors beyond the numerical rank are omitted. Each vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, superdiagonal, rotation = bidiagonalise(matrix / scale)
    eigenvalues = compute_squared_singular_values(diagonal, superdiagonal)
    rank = np.count_nonzero(
        eigenvalues > eigenvalues[0] * (16 * len(matrix) * _EPSILON) ** 2
    )
    axes = rotation @ compute_singular_vectors(
        diagonal, superdiagonal, eigenvalues[: min(num_components, rank)]
    )
    largest = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return scale * np.sqrt(eigenvalues), axes * np.sign(largest)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor the matrix as ``U @ B @ V.T`` and return B's diagonal, B's superdiagonal and V."""
    work = matrix.astype(float)
    rotation = np.eye(len(matrix))
    for step in range(len(work) - 1):
        reflector = _compute_householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(reflector, 2 * reflector @ work[step:, step:])
        reflector = _compute_householder_vector(work[step, step + 1 :])
        for submatrix in (work[step:, step + 1 :], rotation[:, step + 1 :]):
            submatrix -= np.outer(submatrix @ reflector, 2 * reflector)
    return np.diag(work), np.diag(work, 1), rotation


def compute_squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Compute the eigenvalues of ``B.T @ B`` in descending order using dqds.

    Each step shifts a block's eigenvalues down until the smallest deflates at the end of the block.
    Shifts become more aggressive while they stay below that value, and are halved on overshoot.
    """
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        upper_bound, margin = 0.0, 0.5
        while e and (split := _find_deflation_index(q, e, total_shift)) is None:
            shift = upper_bound * (1 - margin)
            if (step := _dqds_step(q, e, shift)) is None:
                upper_bound, margin = shift, 0.5
                continue
            q, e, upper_bound = step
            total_shift = total_shift + shift
            margin = max(margin / 8, _EPSILON**0.5)
        if e:
            blocks += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(total_shift + q[0])
    return np.sort(eigenvalues)[::-1]


def compute_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal eigenvectors of ``B.T @ B`` as columns, for its top eigenvalues in order.

    A repeated eigenvalue would yield the same vector twice. The rest of its eigenspace is found by
    inverse iteration with a twisted factorization, orthogonalizing against the earlier vectors.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    rng = np.random.default_rng(0)

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector -= vectors @ (vector @ vectors)
        return vector

    for i, eigenvalue in enumerate(eigenvalues):
        vector = orthogonalize(
            _TwistedFactorization(diagonal, superdiagonal, eigenvalue).eigenvector()
        )
        if np.linalg.norm(vector) < _MIN_INDEPENDENCE:
            perturbed = _TwistedFactorization(
                diagonal, superdiagonal, eigenvalue * (1 + _SHIFT_PERTURBATION)
            )
            vector = orthogonalize(rng.standard_normal(len(diagonal)))
            for _ in range(_REFINEMENT_STEPS):
                vector = orthogonalize(perturbed.solve(vector))
        vectors[:, i] = vector / np.linalg.norm(vector)
    return vectors


class _TwistedFactorization:
    """Factorization of ``B.T @ B - shift`` from both ends, twisted at the most singular row."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = diagonal**2
        e = superdiagonal**2
        last = len(superdiagonal)
        d_plus, d_minus = np.empty(last), np.empty(last)
        forward = np.full(last + 1, -shift)
        backward = np.full(last + 1, q[last] - shift)
        for row in range(last):
            d_plus[row] = q[row] + forward[row] or _EPSILON * shift
            forward[row + 1] = forward[row] * e[row] / d_plus[row] - shift
        for row in reversed(range(last)):
            d_minus[row] = e[row] + backward[row + 1] or _EPSILON * shift
            backward[row] = backward[row + 1] * q[row] / d_minus[row] - shift

        twist_pivots = forward + backward + shift
        self._twist = twist = int(np.abs(twist_pivots).argmin())
        outer_pivots = np.concatenate([d_plus[:twist], d_minus[twist:]])
        self._factors = diagonal[:last] * superdiagonal / outer_pivots
        self._pivots = np.insert(
            outer_pivots, twist, twist_pivots[twist] or _EPSILON * shift
        )
        # (row, next row towards the twist index) pairs, in elimination order.
        self._steps = [(row, row + 1) for row in range(twist)]
        self._steps += [(row, row - 1) for row in range(last, twist, -1)]

    def eigenvector(self) -> np.ndarray:
        """Return the vector that is 1 at the twist index and satisfies all other rows."""
        return self._outwards(1.0 * (np.arange(len(self._pivots)) == self._twist))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted linear system for the right-hand side ``rhs``."""
        vector = rhs.copy()
        for outer, inner in self._steps:
            vector[inner] -= self._factors[min(outer, inner)] * vector[outer]
        return self._outwards(vector / self._pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for outer, inner in reversed(self._steps):
            vector[outer] -= self._factors[min(outer, inner)] * vector[inner]
        return vector


def _compute_householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit reflector that zeroes all but the first entry, or zeros if none is needed."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _find_deflation_index(
    q: list[float], e: list[float], total_shift: float
) -> int | None:
    """Return the index of an ``e`` entry with negligible effect on the eigenvalues, or None."""
    if e[-1] <= _EPSILON**2 * (total_shift + q[-1]):
        return len(e) - 1
    smallest = min(e)
    return e.index(smallest) if smallest <= _EPSILON**2 * total_shift else None


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float] | None:
    """Return the shifted qd arrays and an upper bound on their smallest eigenvalue.

    Returns None if the shift exceeds the smallest eigenvalue of the input.
    """
    new_q, new_e = [], []
    upper_bound = pivot = q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:]):
        if pivot < 0:
            return None
        total = pivot + off_diagonal
        new_q.append(total)
        new_e.append(next_q * (off_diagonal / total))
        pivot = next_q * (pivot / total) - shift
        upper_bound = min(upper_bound, pivot)
    return None if pivot < 0 else ([*new_q, pivot], new_e, upper_bound)
