"""Leading eigenvectors of a symmetric matrix that is only known by its products.

A block form of the Jacobi-Davidson method: all wanted eigenvectors are improved together, so
that each product serves all of them.  This matters where a product is a pass over a large
table.  Everything kept here has one number per row of the matrix and vector.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def _minres(product: Product, rhs: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve ``product(x) = rhs`` for every column by itself, with one product per step for all.

    ``product`` may apply another symmetric matrix to each column.  Stops after ``steps`` or
    once every column's residual has shrunk by ``tolerance``.
    """
    size = np.linalg.norm(rhs, axis=0)
    safe = np.where(size > 0, size, 1.0)
    x = np.zeros_like(rhs)
    before, now = np.zeros_like(rhs), rhs / safe
    w_before, w_now = np.zeros_like(rhs), np.zeros_like(rhs)
    beta, left = np.zeros(rhs.shape[1]), size.copy()
    cos_before, cos, sin_before, sin = (np.full(rhs.shape[1], v) for v in (1.0, 1.0, 0.0, 0.0))
    for _ in range(steps):
        # Lanczos: the next direction, orthogonal to the last two.
        after = product(now) - beta * before
        alpha = np.sum(now * after, axis=0)
        after -= alpha * now
        beta_after = np.linalg.norm(after, axis=0)
        # Rotations keep the tridiagonal matrix triangular.
        turned = cos * alpha - cos_before * sin * beta
        top = np.hypot(turned, beta_after)
        top = np.where(top > 0, top, 1.0)
        above, far = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, sin_before, cos, sin = cos, sin, turned / top, beta_after / top
        w_before, w_now = w_now, (now - above * w_now - far * w_before) / top
        x += (cos * left) * w_now
        left = -sin * left
        if np.all(np.abs(left) <= tolerance * size):
            break
        before, now, beta = now, after / np.where(beta_after > 0, beta_after, 1.0), beta_after
    return x


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``bases``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second time removes what rounding left
        for base in bases:
            new = new - base @ (base.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenvectors(
    product: Product, size: int, wanted: int, inner_steps: int = 8, spare: int = 8, max_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each round takes the best approximations from the search space (Rayleigh-Ritz), locks the
    leading ones whose residual has come down to rounding error, and adds to the space an
    approximate solution of the correction equation of every other wanted one.  ``product``
    multiplies the matrix by a block of columns.
    """
    wanted = min(wanted, size)
    rounding = 64 * np.finfo(float).eps * np.sqrt(size)
    locked = np.zeros((size, 0))
    space = _orthonormal(np.random.default_rng(0).standard_normal((size, min(size, wanted + spare))))
    image, scale = product(space), 0.0
    for _ in range(max_rounds):
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        missing = wanted - locked.shape[1]
        residuals = (image - space * values)[:, :missing]
        residuals -= locked @ (locked.T @ residuals)
        scale = max(scale, np.abs(values).max())
        done = np.linalg.norm(residuals, axis=0) <= rounding * scale
        ready = missing if done.all() else int(np.argmin(done))
        locked = np.hstack([locked, space[:, :ready]])
        if locked.shape[1] == wanted:
            break
        space, image, values, residuals = space[:, ready:], image[:, ready:], values[ready:], residuals[:, ready:]
        if space.shape[1] > 4 * wanted:
            space, image = space[:, : wanted + spare], image[:, : wanted + spare]
        missing -= ready
        known = np.hstack([locked, space[:, :missing]])
        shifts = values[:missing]

        def corrected(block: np.ndarray) -> np.ndarray:
            found = product(block) - shifts * block
            return found - known @ (known.T @ found)

        fix = _minres(corrected, -(residuals - known @ (known.T @ residuals)), inner_steps, 0.05)
        fix = _orthonormal(fix, locked, space)
        if fix.shape[1]:
            space, image = np.hstack([space, fix]), np.hstack([image, product(fix)])
        else:  # the space is whole, so what is left is rounding in old products
            image = product(space)
    else:
        raise ArithmeticError(f"{locked.shape[1]} of {wanted} eigenvectors found after {max_rounds} rounds")
    # Once more with fresh products, in falling order.
    inner = locked.T @ product(locked)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]
