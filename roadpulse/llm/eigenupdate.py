"""Eigendecompositions that follow rank-one changes, for many matrices at a time.

Adding v v^T to a matrix with known eigenvalues d moves each eigenvalue to a root of
the secular equation 1 + sum(z_j^2 / (d_j - x)) = 0, where z is v in the basis of the
eigenvectors. Between two neighbouring d there is exactly one root. Directions that v
hardly touches and equal eigenvalues are set aside first (deflation).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPS = np.finfo(np.float64).eps
MOST_STEPS = 80


class Spectra(NamedTuple):
    """Several sets of vectors, each by its size, mean and the spectrum of its scatter matrix around that mean."""
    counts: np.ndarray
    means: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectra(sets: int, dims: int) -> Spectra:
    """Sets without vectors."""
    return Spectra(np.zeros(sets), np.zeros((sets, dims)), np.zeros((sets, dims)), np.tile(np.eye(dims), (sets, 1, 1)))


def _merge_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, least: np.ndarray) -> None:
    """Turn the eigenvectors of nearly equal eigenvalues, in place, so that only the last of them has a part of z."""
    equal = np.diff(values, axis=1) <= least
    for i in np.flatnonzero(equal.any(axis=0)):
        now = np.flatnonzero(equal[:, i] & (z[:, i] != 0))
        length = np.hypot(z[now, i], z[now, i + 1])
        cos, sin = (z[now, i + 1] / length)[:, None], (z[now, i] / length)[:, None]
        left, right = vectors[now, :, i], vectors[now, :, i + 1]
        vectors[now, :, i], vectors[now, :, i + 1] = cos * left - sin * right, sin * left + cos * right
        z[now, i], z[now, i + 1] = 0, length


def _secular_roots(poles: np.ndarray, squares: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The root above each pole, as ``poles`` minus root and as the root itself.

    Poles rise; those not ``used`` come last and are infinite. Every root is measured
    from its nearest pole, which keeps all digits of small distances.
    """
    sets, dims = poles.shape
    last = used & ~np.append(used[:, 1:], np.zeros((sets, 1), bool), axis=1)
    left = np.where(used, poles, 0)
    right = np.where(last, left + squares.sum(axis=1, keepdims=True), np.append(poles[:, 1:], np.ones((sets, 1)), axis=1))
    width = np.where(used, right - left, 1)
    below = np.tril(np.ones((dims, dims)))  # [root, pole]: 1 where the pole is at or below the root's left end
    above = 1 - below

    def sums(shifted: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        inverse = 1 / (shifted - at[:, :, None])
        terms = inverse * squares[:, None, :]
        return [np.einsum("srp,rp->sr", terms, side) for side in (below, above)] + [
            np.einsum("srp,srp,rp->sr", terms, inverse, side) for side in (below, above)]

    from_left = poles[:, None, :] - left[:, :, None]
    middle = sums(from_left, width / 2)
    upper = 1 + middle[0] + middle[1] < 0
    origin = np.where(upper & ~last, right, left)
    shifted = poles[:, None, :] - origin[:, :, None]
    pole_left, pole_right = left - origin, right - origin
    low = np.where(upper, np.where(last, width / 2, -width / 2), 0)
    high = np.where(upper, np.where(last, width, 0), width / 2)
    at = (low + high) / 2
    for _ in range(MOST_STEPS):
        under, over, slope_under, slope_over = sums(shifted, at)
        value = 1 + under + over
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        near = np.abs(value) <= 8 * EPS * dims * (1 + np.abs(under) + np.abs(over))
        done = ~used | near | (high - low <= EPS * np.minimum(np.abs(low), np.abs(high)))
        if done.all():
            break
        # Each sum is taken for a constant and one pole, which makes the next guess the root of a quadratic.
        to_left, to_right = pole_left - at, np.where(last, 1, pole_right - at)
        a, b = slope_under * to_left ** 2, np.where(last, 0, slope_over * to_right ** 2)
        c = value - slope_under * to_left - np.where(last, 0, slope_over * to_right)
        linear, constant = c * (to_left + to_right) + a + b, value * to_left * to_right
        root = np.sqrt(np.maximum(linear ** 2 - 4 * c * constant, 0))
        step = np.where(linear <= 0, (linear - root) / (2 * c), 2 * constant / (linear + root))
        guess = at + np.where(last, to_left + a / c, step)
        at = np.where(done, at, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    return shifted - at[:, :, None], origin + at


def add_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors, in columns, after adding ``change`` times itself to each matrix."""
    vectors = vectors.copy()
    z = np.einsum("sij,si->sj", vectors, change)
    size = np.sqrt((z ** 2).sum(axis=1, keepdims=True))
    least = 8 * EPS * np.maximum(values[:, -1:], size ** 2)
    _merge_equal(values, vectors, z, least)
    used = np.abs(z) * size > least
    order = np.argsort(~used, axis=1, kind="stable")
    used, z, kept = (np.take_along_axis(x, order, axis=1) for x in (used, z, values))
    vectors = np.take_along_axis(vectors, order[:, None, :], axis=2)
    z, poles = np.where(used, z, 0), np.where(used, kept, np.inf)
    with np.errstate(all="ignore"):
        apart, roots = _secular_roots(poles, z ** 2, used)
        # The vector z for which the roots are exact; with it, the eigenvectors come out at right angles.
        dims = z.shape[1]
        both = used[:, :, None] & used[:, None, :]  # [root, pole]
        beside = np.append(poles[:, 1:], np.full((len(z), 1), np.inf), axis=1)
        lower = np.triu(np.ones((dims, dims), bool), 1)  # the root is below the pole
        rest = np.where(lower, poles[:, :, None], beside[:, :, None]) - poles[:, None, :]
        ratio = np.where(np.isfinite(rest), -apart / rest, -apart)
        exact = np.sqrt(np.abs(np.where(both, ratio, 1).prod(axis=1)))
        turned = np.where(both, np.copysign(exact, z)[:, None, :] / apart, 0)
    turned /= np.where(used, np.sqrt((turned ** 2).sum(axis=2)), 1)[:, :, None]
    turned += np.where(used, 0, 1)[:, :, None] * np.eye(dims)
    found = np.where(used, roots, kept)
    order = np.argsort(found, axis=1, kind="stable")
    vectors = np.matmul(vectors, np.take_along_axis(turned, order[:, :, None], axis=1).transpose(0, 2, 1))
    return np.take_along_axis(found, order, axis=1), vectors


def add_vectors(spectra: Spectra, rows: np.ndarray, given: np.ndarray) -> Spectra:
    """Add one row to each set, except where ``given`` is false."""
    counts, means, values, vectors = spectra
    away = np.where(given[:, None], rows - means, 0)
    values, vectors = add_rank_one(values, vectors, away * np.sqrt(counts / (counts + 1))[:, None])
    return Spectra(counts + given, means + away / (counts + 1)[:, None], values, vectors)


def combine(spectra: Spectra) -> Spectra:
    """Unite all sets into one: in each round every second set adds its eigenpairs and mean to its neighbour's."""
    while len(spectra.counts) > 1:
        if len(spectra.counts) % 2:
            extra = empty_spectra(1, spectra.means.shape[1])
            spectra = Spectra(*map(np.concatenate, zip(spectra, extra, strict=True)))
        counts, means, values, vectors = (x[::2] for x in spectra)
        more = Spectra(*(x[1::2] for x in spectra))
        total = np.maximum(counts + more.counts, 1)
        away = more.means - means
        values, vectors = add_rank_one(values, vectors, away * np.sqrt(counts * more.counts / total)[:, None])
        for i in range(values.shape[1]):
            values, vectors = add_rank_one(values, vectors, more.vectors[:, :, i] * np.sqrt(np.maximum(more.values[:, i], 0))[:, None])
        spectra = Spectra(counts + more.counts, means + away * (more.counts / total)[:, None], values, vectors)
    return spectra
