"""A generalised additive model with pairwise interactions, learned by cyclic boosting."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_COARSE = 8  # bins per feature in the table of a pair


def _steps(gradient: np.ndarray, weight: np.ndarray, splits: int, ridge: float) -> np.ndarray:
    """A shallow regression tree over ordered bins, as its value for each bin."""
    if splits and len(gradient) > 1:
        left, left_weight = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        right, right_weight = gradient.sum() - left, weight.sum() - left_weight
        gain = left**2 / (left_weight + ridge) + right**2 / (right_weight + ridge)
        cut = int(gain.argmax()) + 1
        return np.concatenate(
            [
                _steps(gradient[:cut], weight[:cut], splits - 1, ridge),
                _steps(gradient[cut:], weight[cut:], splits - 1, ridge),
            ]
        )
    return np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))


def _blocks(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """A tree over a pair's table: one split of the rows, then one of the columns in each part."""
    rows = _steps(gradient.sum(axis=1), weight.sum(axis=1), 1, ridge)
    out = np.empty_like(gradient)
    for part in (rows == rows[0], rows != rows[0]):
        if part.any():
            out[part] = _steps(gradient[part].sum(axis=0), weight[part].sum(axis=0), 1, ridge)
    return out


@dataclass
class AdditiveModel:
    """Scores are sums of table look-ups, one per feature and one per chosen pair of features."""

    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cut, column, "right") for cut, column in zip(self.cuts, values.T)]

    def _coarse(self, feature: int, bins: np.ndarray) -> np.ndarray:
        return bins * _COARSE // (len(self.cuts[feature]) + 1)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self.bins(values)
        score = np.full(len(values), self.base)
        for table, column in zip(self.tables, bins):
            score += table[column]
        for (i, j), table in self.pairs.items():
            score += table[self._coarse(i, bins[i]), self._coarse(j, bins[j])]
        return 1 / (1 + np.exp(-score))

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        max_bins: int = 32,
        rounds: int = 80,
        n_pairs: int = 6,
        rate: float = 0.15,
        ridge: float = 2.0,
    ) -> AdditiveModel:
        """Learn one small tree per feature in turn, then the same for the most useful pairs.

        Without rows, every prediction is one half.
        """
        if not len(labels):
            return cls([np.empty(0)] * values.shape[1], [np.zeros(1)] * values.shape[1])
        places = np.linspace(0, 1, max_bins + 1)[1:-1]
        model = cls([np.unique(np.quantile(column, places)) for column in values.T])
        model.tables = [np.zeros(len(cut) + 1) for cut in model.cuts]
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model.base = float(np.log(share / (1 - share)))
        bins, score = model.bins(values), np.full(len(labels), model.base)

        def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-score))
            return (
                np.bincount(cells, labels - chance, size),
                np.bincount(cells, chance * (1 - chance), size),
            )

        for _ in range(rounds):
            for table, column in zip(model.tables, bins):
                change = rate * _steps(*sums(column, len(table)), 2, ridge)
                table += change
                score += change[column]

        coarse = [model._coarse(i, column) for i, column in enumerate(bins)]
        shape = (_COARSE, _COARSE)
        gains = {}
        for i, j in combinations(range(len(bins)), 2):
            gradient, weight = (
                x.reshape(shape) for x in sums(coarse[i] * _COARSE + coarse[j], _COARSE**2)
            )
            gains[i, j] = (_blocks(gradient, weight, ridge) * gradient).sum()
        for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
            model.pairs[pair] = np.zeros(shape)
        for _ in range(rounds // 2):
            for (i, j), table in model.pairs.items():
                cells = coarse[i] * _COARSE + coarse[j]
                gradient, weight = (x.reshape(shape) for x in sums(cells, _COARSE**2))
                change = rate * _blocks(gradient, weight, ridge)
                table += change
                score += change.ravel()[cells]
        return model
