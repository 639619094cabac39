"""The eight model families, each with its default hyperparameters and search grid."""

import itertools
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from lodgelens import presets
from lodgelens.models import classifiers
from lodgelens.models.classifiers import MAX_DEPTH, Classifier

Hyperparameters = Mapping[str, Any]
ParamGrid = Mapping[str, Sequence[Any]]

SEARCH_STRATEGIES = ("fixed", "grid", "random")
RANDOM_CANDIDATES = 10


@dataclass(frozen=True)
class Family:
    """An estimator whose ``fit`` takes a training set and hyperparameters. Define a new family to add an estimator."""

    name: str
    fit: Callable[..., Classifier]
    fixed: Hyperparameters = field(default_factory=dict)
    grid: ParamGrid = field(default_factory=dict)

    @property
    def boosting_preset(self) -> Hyperparameters | None:
        """The hyperparameters shared by all candidates of a boosted-tree family, or ``None`` for other families."""
        fit = partial(self.fit)
        return fit.keywords if fit.func is classifiers.fit_boosted else None

    def candidates(
        self,
        search: str = "fixed",
        grid: ParamGrid | None = None,
        count: int = RANDOM_CANDIDATES,
    ) -> list[Hyperparameters]:
        """Return the ``fixed`` hyperparameters, all ``grid`` combinations, or ``count`` distinct ``random`` ones."""
        if search not in SEARCH_STRATEGIES:
            raise ValueError(
                f"unknown search {search!r}; choose from {', '.join(SEARCH_STRATEGIES)}"
            )
        if search == "fixed":
            return [self.fixed]
        grid = self.grid if grid is None else grid
        combos = [
            dict(zip(grid, values, strict=True))
            for values in itertools.product(*grid.values())
        ]
        return (
            combos
            if search == "grid" or len(combos) <= count
            else random.Random(presets.SEED).sample(combos, count)
        )


BASELINE = Family("baseline", classifiers.fit_majority)

LOGISTIC_REGRESSION = Family(
    "logistic_regression",
    classifiers.fit_logistic,
    fixed={"c": 1.0},
    grid={"c": (0.01, 0.1, 1.0, 10.0)},
)

RANDOM_FOREST = Family(
    "random_forest",
    classifiers.fit_forest,
    fixed={"trees": 200, "max_depth": 20, "min_leaf": 2, "split_features": "sqrt"},
    grid={
        "trees": (100, 200, 300),
        "max_depth": (10, 20, MAX_DEPTH),
        "min_leaf": (1, 2, 4),
        "split_features": ("sqrt", "log2"),
    },
)

GRADIENT_BOOSTING = Family(
    "gradient_boosting",
    classifiers.fit_boosted,
    fixed={"rounds": 200, "max_depth": 5, "learning_rate": 0.05, "row_share": 0.9},
    grid={
        "rounds": (100, 200, 300),
        "max_depth": (3, 5, 7),
        "learning_rate": (0.01, 0.05, 0.1),
        "row_share": (0.8, 0.9, 1.0),
    },
)

COLUMN_SAMPLED_BOOSTING = Family(
    "column_sampled_boosting",
    classifiers.fit_boosted,
    fixed={
        "rounds": 250,
        "max_depth": 7,
        "learning_rate": 0.05,
        "min_leaf": 2,
        "row_share": 0.9,
        "feature_share": 0.9,
    },
    grid={
        "rounds": (100, 200, 300),
        "max_depth": (3, 5, 7, 10),
        "learning_rate": (0.01, 0.05, 0.1),
        "row_share": (0.8, 0.9, 1.0),
        "feature_share": (0.8, 0.9, 1.0),
    },
)

EARLY_STOPPED_BOOSTING = Family(
    "early_stopped_boosting",
    partial(classifiers.fit_boosted, holdout=0.1),
    fixed={"rounds": 250, "max_depth": 10, "learning_rate": 0.1, "min_leaf": 50},
    grid={
        "rounds": (100, 200, 300),
        "max_depth": (5, 10, 15, MAX_DEPTH),
        "learning_rate": (0.05, 0.1, 0.2),
        "min_leaf": (20, 50, 100),
    },
)

CLASS_WEIGHTED_BOOSTING = Family(
    "class_weighted_boosting",
    partial(classifiers.fit_boosted, balanced=True),
    fixed={"rounds": 250, "max_depth": 7, "learning_rate": 0.07, "split_points": 64},
    grid={
        "rounds": (100, 200, 300),
        "max_depth": (4, 6, 8),
        "learning_rate": (0.03, 0.1, 0.2),
        "split_points": (32, 64, 128),
    },
)

KNN = Family(
    "knn",
    classifiers.fit_neighbours,
    fixed={"neighbours": 7, "vote": "distance", "metric": "euclidean"},
    grid={
        "neighbours": (3, 5, 7, 11, 15),
        "vote": ("distance", "uniform"),
        "metric": ("euclidean", "manhattan"),
    },
)

FAMILIES = {
    family.name: family
    for family in (
        BASELINE,
        LOGISTIC_REGRESSION,
        RANDOM_FOREST,
        GRADIENT_BOOSTING,
        COLUMN_SAMPLED_BOOSTING,
        EARLY_STOPPED_BOOSTING,
        CLASS_WEIGHTED_BOOSTING,
        KNN,
    )
}


def resolve(models: Iterable[str | Family] | None) -> list[Family]:
    """Resolve names to model families, or return all eight for ``None``. Unknown names raise ``ValueError``."""
    models = list(FAMILIES if models is None else models)
    if unknown := [
        model for model in models if isinstance(model, str) and model not in FAMILIES
    ]:
        raise ValueError(
            f"unknown model(s) {', '.join(unknown)}; choose from {', '.join(FAMILIES)}"
        )
    return [FAMILIES[model] if isinstance(model, str) else model for model in models]
