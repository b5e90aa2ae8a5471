"""Many logistic regressions over overlapping parts of one table, all fitted together.

Rows belong to groups, such as months or model names, and each fit takes some of the groups: all months before its own,
for a rolling back-test.  A Newton step needs the gradient and the Hessian of a fit, which are sums over rows.  So one
pass over the table adds up those of every fit, and a handful of passes serve all fits, however many there are.

A pass brings (width + 1) rows for each fit to the driver, whatever the number of rows.

Defined cases: a fit without rows, or with one class only, is None; slots that say nothing beyond the others get the
smallest weights; where a plane separates the classes no minimum exists, and the fit stops at a loss of ``LOW_LOSS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A fit is done when the next step promises to lower the loss by less than this part of it.
GAIN = 1e-8
LOW_LOSS = 1e-6
MOST_STEPS = 60


@dataclass
class _Fit:
    """Where a fit stands: its best coefficients so far, and the step that the next pass tries."""

    best: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    done: bool = False
    empty: bool = False

    @property
    def tried(self) -> np.ndarray:
        return self.best + self.step

    def update(self, hessian: np.ndarray, gradient: np.ndarray, loss: float, rows: float, positives: float) -> None:
        if not 0 < positives < rows:
            self.done = self.empty = True
        elif loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2  # too far
            self.done = np.abs(self.step).max() < 1e-12
        else:
            self.best, self.loss = self.tried, loss
            size = np.sqrt(np.maximum(np.diag(hessian), 1e-300))
            values, turn = np.linalg.eigh(hessian / np.outer(size, size))
            known = values > 1e-11 * values[-1]
            turned = turn[:, known].T @ (gradient / size)
            self.step = turn[:, known] @ (turned / values[known]) / size
            self.done = bool(gradient @ self.step / 2 <= GAIN * loss or loss <= LOW_LOSS * rows)


def _sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hessian, gradient, and in the first row loss, rows and positives."""
    margin = x @ weights
    p = 1 / (1 + np.exp(-np.abs(margin)))
    p = np.where(margin < 0, 1 - p, p)
    loss = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))) - y * margin
    rest = np.zeros((x.shape[1], 3))
    rest[0] = loss.sum(), len(y), y.sum()
    return np.column_stack([x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p), rest])


def fit_groups(rows: DataFrame, takes: np.ndarray, width: int) -> list[tuple[float, list[float]] | None]:
    """Intercept and weights of the unregularised fit for each column of ``takes``.

    ``rows`` hold ``group int, label double, features array<double>`` of the width, all finite; ``takes[group, fit]``
    says whether a fit takes the rows of a group.
    """
    fits = [_Fit(np.zeros(width + 1), np.zeros(width + 1)) for _ in range(takes.shape[1])]
    names = [f"c{i}" for i in range(width + 5)]
    for _ in range(MOST_STEPS):
        tried = {i: f.tried for i, f in enumerate(fits) if not f.done}
        if not tried:
            break

        def run(batches: Iterable[pa.RecordBatch], tried=tried) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                group, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                x = np.column_stack([np.ones(len(batch)), batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)])
                for i, weights in tried.items():
                    own = takes[group, i]
                    if own.any():
                        total[i] = total.get(i, 0) + _sums(x[own], y[own], weights)
            for i, found in total.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(width + 1, i, np.int32)), pa.array(np.arange(width + 1, dtype=np.int32)), *map(pa.array, found.T)],
                                                 ["fit", "place", *names])

        parts = rows.select("group", "label", "features").mapInArrow(run, "fit int, place int, " + ", ".join(f"{n} double" for n in names))
        found = dict(iter(parts.groupBy("fit", "place").sum(*names).toPandas().sort_values("place").groupby("fit")))
        for i in tried:
            if i not in found:
                fits[i].done = fits[i].empty = True
                continue
            s = found[i].drop(columns=["fit", "place"]).to_numpy()
            fits[i].update(s[:, :width + 1], s[:, width + 1], *s[0, width + 2:])
    return [None if f.empty else (float(f.best[0]), f.best[1:].tolist()) for f in fits]
