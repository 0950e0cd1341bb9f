"""Monthly estimates of yearly sums by regression on a monthly index with autocorrelated errors (Chow and Lin 1971)."""

from __future__ import annotations

import numpy as np

YEAR = 12
#: Correlations between neighbouring months that are tried.
CORRELATIONS = np.arange(1000) / 1000


def monthly_estimates(years: np.ndarray, sums: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Months (year, month) whose sums are ``sums``, following ``index`` (year, month).

    A month is a + b index + u, where u is correlated by r to the power of the months
    between.  The r of the greatest likelihood is taken, the smallest on ties.  With under
    five years, or an index that sums to the same in all, each month gets a twelfth.
    """
    n = len(years)
    totals = index.sum(axis=1)
    if n < 5 or np.ptp(totals) <= 1e-12 * np.abs(totals).max():
        return np.repeat(sums[:, None] / YEAR, YEAR, axis=1)
    # A common scale changes neither r nor the estimates' proportions.
    scale, wide = np.abs(sums).max() or 1.0, np.abs(index).max()
    y, x = sums / scale, np.column_stack([np.full(n, float(YEAR)), totals / wide])
    apart = YEAR * (years[:, None] - years[None, :])
    # Covariance of two years' sums: twelve times twelve pairs of months, counted by their distance.
    steps = np.arange(1 - YEAR, YEAR)
    with np.errstate(invalid="ignore"):
        powers = CORRELATIONS[:, None, None, None] ** np.abs(apart[None, :, :, None] + steps)
    cover = powers @ (YEAR - np.abs(steps)).astype(float)
    inverse = np.linalg.inv(cover)
    design = x.T @ inverse
    slopes = np.linalg.solve(design @ x, (design @ y)[..., None])[..., 0]
    errors = y - slopes @ x.T
    misfit = np.einsum("ri,rij,rj->r", errors, inverse, errors)
    # Where the index explains every year apart from rounding, no r is likelier than another.
    likelihood = np.zeros(len(misfit)) if misfit[0] <= 1e-20 else -n * np.log(misfit) - np.linalg.slogdet(cover)[1]
    best = int(np.argmax(likelihood))
    months = (YEAR * years[:, None] + np.arange(YEAR)).ravel()
    near = CORRELATIONS[best] ** np.abs(months[:, None] - months[None, :])
    by_year = near.reshape(len(months), n, YEAR).sum(axis=2)
    level = slopes[best, 0] + slopes[best, 1] * index.ravel() / wide
    return ((level + by_year @ inverse[best] @ errors[best]) * scale).reshape(n, YEAR)
