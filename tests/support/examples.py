"""Synthetic training examples, with reference implementations of feature encoding and k-nearest neighbours."""

import random
from typing import Any

import numpy as np
import pandas as pd

from lodgelens.presets import NUMERIC_FEATURES, TEXT_FEATURES
from lodgelens.sources.tables import table_path

CLASSES = ["High Rating", "Medium Rating", "Very High Rating"]


def generate_examples(
    count: int, seed: int = 1, first_id: int = 1
) -> list[dict[str, Any]]:
    """Generate examples labelled by amenity count plus noise. Feature values repeat, which produces distance ties."""
    rng = random.Random(seed)
    examples = []
    for example_id in range(first_id, first_id + count):
        amenity_count = rng.randint(0, 30)
        score = amenity_count + rng.gauss(0, 3)
        example = {name: float(rng.randint(1, 2)) for name in NUMERIC_FEATURES}
        example |= {
            name: f"{name} {rng.randint(1, n_levels)}"
            for name, n_levels in zip(TEXT_FEATURES, (2, 3, 2, 12))
        }
        example |= {
            "example_id": example_id,
            "amenity_count": amenity_count,
            "listing_density": 7,
        }
        examples.append(
            example
            | {"rating_category": CLASSES[1 if score < 5 else 0 if score < 23 else 2]}
        )
    return examples


def load_complete_examples(
    source: str | list[dict[str, Any]], name: str = "train_examples"
) -> pd.DataFrame:
    df = (
        pd.read_parquet(table_path(source, name))
        if isinstance(source, str)
        else pd.DataFrame(source)
    )
    return df.dropna().sort_values("example_id").reset_index(drop=True)


class Dense:
    """Dense feature vectors: one-hot columns, then standardised numeric columns, both fitted on the training set."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.labels = labels
        self.vectors = np.asfortranarray(vectors)
        self.classes = sorted(set(labels))
        self._sizes = {
            power: (np.abs(vectors) ** power).sum(axis=1) for power in (1, 2)
        }

    @classmethod
    def of(cls, examples: pd.DataFrame, train: pd.DataFrame | None = None) -> "Dense":
        train = examples if train is None else train
        one_hot = [
            examples[name] == value
            for name in TEXT_FEATURES
            for value in sorted(set(train[name]))[1:]
        ]
        scaled = [
            (examples[name] - train[name].mean()) / (train[name].std(ddof=0) or 1)
            for name in NUMERIC_FEATURES
        ]
        vectors = np.column_stack([*one_hot, *scaled]).astype(float)
        return cls(
            examples.example_id.to_numpy(),
            examples.rating_category.to_numpy(dtype=str),
            vectors,
        )

    def row(self, example_id: int) -> int:
        return int(np.searchsorted(self.ids, example_id))

    def costs(self, vector: np.ndarray, power: int = 2) -> np.ndarray:
        """Return the sum of ``|difference| ** power`` between ``vector`` and each example."""
        nonzero = np.flatnonzero(vector)
        columns = self.vectors[:, nonzero]
        return self._sizes[power] + (
            np.abs(columns - vector[nonzero]) ** power - np.abs(columns) ** power
        ).sum(axis=1)

    def nearest(
        self, row: int, k: int, same_class: bool = False, power: int = 2
    ) -> np.ndarray:
        """Return the row indices of an example's ``k`` nearest neighbours, excluding itself."""
        order = np.argsort(self.costs(self.vectors[row], power).round(9), kind="stable")
        order = order[order != row]
        return (order[self.labels[order] == self.labels[row]] if same_class else order)[
            :k
        ]

    def vote(
        self,
        vector: np.ndarray,
        k: int = 7,
        weighting: str = "distance",
        power: int = 2,
    ) -> np.ndarray:
        """Return each class's vote share among the ``k`` nearest neighbours of ``vector``."""
        costs = self.costs(vector, power)
        neighbours = np.argsort(costs.round(9), kind="stable")[:k]
        is_exact_match = costs[neighbours].round(9) == 0
        if weighting == "uniform":
            weights = np.ones(len(neighbours))
        else:
            weights = (
                is_exact_match * 1.0
                if is_exact_match.any()
                else costs[neighbours] ** (-1 / power)
            )
        return (
            np.array(
                [
                    weights[self.labels[neighbours] == label].sum()
                    for label in self.classes
                ]
            )
            / weights.sum()
        )


def macro_f1(actual: list, predicted: list) -> float:
    actual, predicted = np.array(actual), np.array(predicted)
    scores = [
        2
        * ((actual == label) & (predicted == label)).sum()
        / ((actual == label).sum() + (predicted == label).sum())
        for label in {*actual, *predicted}
    ]
    return float(np.mean(scores))
