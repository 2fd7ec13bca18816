"""Brute-force, single-machine reference implementations for clustering and regression."""

import numpy as np
import pandas as pd

from tests.support import run_reference_sql_as_pandas

NUMERIC_FEATURES = [
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "temperature",
    "pressure",
    "precipitation",
]
CATEGORICAL_FEATURES = [
    "day_of_week",
    "part_of_day",
    "weekend_or_weekday",
    "weekday_rush_hour",
]


def parts_of_day(trips: pd.DataFrame) -> np.ndarray:
    names = np.array(["night", "morning", "afternoon", "evening"])
    return names[np.digitize(trips.pickup_datetime.dt.hour, [7, 12, 17])]


def load_points(data_dir: str, endpoint: str) -> np.ndarray:
    return run_reference_sql_as_pandas("trips_clean", data_dir)[
        [f"{endpoint}_longitude", f"{endpoint}_latitude"]
    ].to_numpy()


def load_layout_centers(data_dir: str, layout: str) -> np.ndarray:
    centers = pd.read_parquet(f"{data_dir}/zone_centers.parquet").sort_values("zone_no")
    return centers.loc[centers.layout == layout, ["longitude", "latitude"]].to_numpy()


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return squared_distances(points, centers).argmin(axis=1)


def sizes(points: np.ndarray, centers: np.ndarray) -> list[int]:
    return np.bincount(
        assign_clusters(points, centers), minlength=len(centers)
    ).tolist()


def cost(points: np.ndarray, centers: np.ndarray) -> float:
    return squared_distances(points, centers).min(axis=1).sum()


def run_lloyd_iterations(
    points: np.ndarray, centers: np.ndarray, times: int = 1
) -> np.ndarray:
    for _ in range(times):
        labels = assign_clusters(points, centers)
        groups = [points[labels == index] for index in range(len(centers))]
        centers = np.array(
            [g.mean(axis=0) if len(g) else c for g, c in zip(groups, centers)]
        )
    return centers


def next_iteration_cost_reduction(points: np.ndarray, centers: np.ndarray) -> float:
    return 1 - cost(points, run_lloyd_iterations(points, centers)) / cost(
        points, centers
    )


def silhouette_scores(
    points: np.ndarray, centers: np.ndarray, power: float = 2
) -> np.ndarray:
    """Compute each point's silhouette score from the full pairwise distance matrix."""
    labels = assign_clusters(points, centers)
    distances = squared_distances(points, points) ** (power / 2)
    scores = np.zeros(len(points))
    for index, (row, label) in enumerate(zip(distances, labels)):
        if (num_other_members := np.count_nonzero(labels == label) - 1) > 0:
            a = row[labels == label].sum() / num_other_members
            b = min(
                row[labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[index] = 0 if a == b else (b - a) / max(a, b)
    return scores


def predict_least_squares(
    df: pd.DataFrame,
    is_train: pd.Series,
    target: pd.Series,
    extra_features: tuple[str, ...] = (),
) -> pd.Series:
    """Fit least squares by SVD of the full training design matrix and predict all rows."""
    features = [
        df[[*extra_features, *NUMERIC_FEATURES]],
        pd.get_dummies(df[CATEGORICAL_FEATURES].astype(str)),
    ]
    design = pd.concat(features, axis=1).astype(float)
    design -= design[is_train].mean()
    mean = target[is_train].mean()
    weights = np.linalg.lstsq(design[is_train], target[is_train] - mean, rcond=1e-10)[0]
    return design @ weights + mean


def compute_regression_metrics(
    actual: pd.Series, predicted: pd.Series
) -> tuple[float, float, float, float]:
    """Return ``(mse, rmse, r2, mae)``."""
    mse = ((actual - predicted) ** 2).mean()
    return (
        mse,
        mse**0.5,
        1 - mse / actual.var(ddof=0),
        (actual - predicted).abs().mean(),
    )


def predict_forest(nodes: pd.DataFrame, vectors: list) -> np.ndarray:
    """Traverse every tree for each feature vector and average the leaf predictions."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def predict_tree(tree: int, vector: list[float]) -> float:
        node = nodes_by_id[tree, 0]
        while pd.isna(node.prediction):
            goes_left = vector[int(node.slot)] <= node.threshold
            node = nodes_by_id[tree, node.left_node if goes_left else node.right_node]
        return node.prediction

    trees = nodes.tree_no.unique()
    return np.array(
        [np.mean([predict_tree(tree, vector) for tree in trees]) for vector in vectors]
    )
