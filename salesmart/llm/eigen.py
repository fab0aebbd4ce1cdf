"""Leading eigenpairs of a large symmetric matrix that is only known by its products.

Jacobi-Davidson: each round solves a projected correction equation for every pair that is still
open, adds the solutions to the search space, and takes new pairs from the space by
Rayleigh-Ritz. Pairs are locked once their residual is at rounding level.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def _outside(block: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The part of each column that is orthogonal to an orthonormal space."""
    for _ in range(2):
        block = block - space @ (space.T @ block)
    return block


def _orthonormal(block: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to ``space``; dependent columns vanish."""
    block = _outside(block, space)
    norms = np.linalg.norm(block, axis=0)
    block = block[:, norms > 0] / norms[norms > 0]
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    return np.linalg.qr(_outside(left[:, sizes > 1e-8], space))[0]


def correct(product: Product, shifts: np.ndarray, space: np.ndarray, rhs: np.ndarray, steps: int,
            reduction: float) -> np.ndarray:
    """MINRES for (I - QQ')(A - shift I)(I - QQ') t = rhs, one system per column.

    All systems share each product with A. A column stops changing once its residual has fallen
    by ``reduction``.
    """
    v, before = _outside(rhs, space), np.zeros_like(rhs)
    beta = first = np.linalg.norm(v, axis=0)
    v = v / np.where(beta > 0, beta, 1)
    out, d1, d2 = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    c1 = c2 = np.ones(len(shifts))
    s1 = s2 = np.zeros(len(shifts))
    left, open_ = beta, beta > 0
    for _ in range(steps):
        if not open_.any():
            break
        w = _outside(product(v) - shifts * v, space)
        alpha = np.einsum("ij,ij->j", v, w)
        w = w - alpha * v - beta * before * (before.any(axis=0))
        next_beta = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix, turned by the two rotations before it.
        low = s2 * beta
        middle = c2 * beta
        upper, diagonal = c1 * middle + s1 * alpha, c1 * alpha - s1 * middle
        length = np.hypot(diagonal, next_beta)
        safe = np.where(length > 0, length, 1)
        c, s = diagonal / safe, next_beta / safe
        d = (v - upper * d1 - low * d2) / safe
        out = out + np.where(open_, c * left, 0) * d
        left = -s * left
        open_ = open_ & (np.abs(left) > reduction * first) & (next_beta > 1e-14 * np.abs(shifts)) & (length > 0)
        d1, d2, c2, s2, c1, s1 = d, d1, c1, s1, c, s
        before, v, beta = v, w / np.where(next_beta > 0, next_beta, 1), next_beta
    return out


def leading_eigenpairs(product: Product, size: int, wanted: int, inner_steps: int = 2, reduction: float = 0.05,
                       max_space: int = 80, max_rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns. The result is exact to double
    precision: residuals are below ``size`` rounding errors of the largest eigenvalue. Equal
    eigenvalues give any orthonormal basis of their space.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    start = np.random.default_rng(7).standard_normal((size, min(size, 2 * wanted)))
    basis = _orthonormal(start, locked)
    image = product(basis)
    for _ in range(max_rounds):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = wanted - len(values)
        residual = _outside(image[:, :missing] - theta[:missing] * basis[:, :missing], locked)
        largest = max([*values[:1], *np.abs(theta[:1])])
        done = np.linalg.norm(residual, axis=0) <= max(size, 16) * np.finfo(float).eps * largest
        n = int(np.argmin(done)) if not done.all() else missing
        locked, values = np.hstack([locked, basis[:, :n]]), np.r_[values, theta[:n]]
        if n == missing:
            return values, locked
        basis, image, theta, residual = basis[:, n:], image[:, n:], theta[n:], residual[:, n:]
        missing -= n
        if basis.shape[1] + missing > max_space:
            basis, image = basis[:, :3 * missing], image[:, :3 * missing]
        step = correct(product, theta[:missing], np.hstack([locked, basis[:, :missing]]), -residual, inner_steps, reduction)
        # A space that stands still gets the residuals themselves, then random directions.
        space = np.hstack([locked, basis])
        for more in (step, residual, np.random.default_rng(len(values)).standard_normal((size, missing))):
            fresh = _orthonormal(more, space)
            if fresh.shape[1] or space.shape[1] == size:
                break
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
    raise ArithmeticError("eigenpairs did not converge")
