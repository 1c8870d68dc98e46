"""Brute-force reference implementations that use neither Spark nor the library's helpers."""

import numpy as np
import pandas as pd

from ridgeloom.plans.flights_sql import FLIGHTS_LOAD
from ridgeloom.plans.recommender_sql import RATINGS_SPLIT
from tests.support import load, run_sql


def split_ratings(folder: str, *split_names: str) -> pd.DataFrame:
    ratings = run_sql(RATINGS_SPLIT, folder).to_pandas()
    return ratings[ratings.split_name.isin(split_names)] if split_names else ratings


def saved_vectors(folder: str, side: str) -> dict[int, np.ndarray]:
    factors = load(folder, f"{side}_factors").to_pandas().query("model_name == 'rank8'")
    return {
        key: vector.astype(float)
        for key, vector in zip(factors[f"{side}_id"], factors.features)
    }


def side_vectors(table: pd.DataFrame, side: str) -> dict[int, np.ndarray]:
    rows = table[table.side == side]
    return dict(zip(rows.id, rows.features))


def least_squares(
    ratings: pd.DataFrame, key: str, fixed_factors: dict, reg: float = 0.1
) -> dict[int, np.ndarray]:
    fixed_key = "movie_id" if key == "user_id" else "user_id"
    matched = ratings[ratings[fixed_key].isin(fixed_factors)]
    design = np.array([fixed_factors[id_] for id_ in matched[fixed_key]])
    targets = matched.rating.to_numpy()
    factors = {}
    for id_, indices in matched.groupby(key).indices.items():
        x = design[indices]
        factors[id_] = np.linalg.solve(
            x.T @ x + reg * len(x) * np.eye(x.shape[1]), x.T @ targets[indices]
        )
    return factors


def fit_als(
    ratings: pd.DataFrame, initial_factors: dict, iterations: int
) -> tuple[dict, dict]:
    user_factors = {}
    movie_factors = {
        movie: initial_factors.get(movie, np.zeros(8)) for movie in ratings.movie_id
    }
    for _ in range(iterations):
        user_factors = least_squares(ratings, "user_id", movie_factors)
        movie_factors = least_squares(ratings, "movie_id", user_factors)
    return user_factors, movie_factors


def score_known_pairs(
    ratings: pd.DataFrame, user_factors: dict, movie_factors: dict
) -> pd.DataFrame:
    matched = ratings[
        ratings.user_id.isin(user_factors) & ratings.movie_id.isin(movie_factors)
    ]
    return matched.assign(
        score=[
            user_factors[user] @ movie_factors[movie]
            for user, movie in zip(matched.user_id, matched.movie_id)
        ]
    )


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def tokens(title: str) -> list[str]:
    return title.rstrip(" ").split(" ")


def to_word_vector_dict(table: pd.DataFrame) -> dict[str, np.ndarray]:
    return {
        word: vector.astype(float) for word, vector in zip(table.word, table.vector)
    }


def embed(titles, word_vectors: dict) -> np.ndarray:
    zero = np.zeros(100)
    return np.array(
        [
            np.mean([word_vectors.get(token, zero) for token in tokens(title)], axis=0)
            for title in titles
        ]
    )


def headline_vectors(folder: str) -> np.ndarray:
    return embed(
        load(folder, "headlines")["title"].to_pylist(),
        to_word_vector_dict(load(folder, "word_vectors").to_pandas()),
    )


def directions(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def assign(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.column_stack(
        [((points - center) ** 2).sum(axis=1) for center in centers]
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def move_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels, _ = assign(points, centers)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else center
            for i, center in enumerate(centers)
        ]
    )


def labelled_flights(folder: str) -> pd.DataFrame:
    flights = run_sql(FLIGHTS_LOAD, folder).to_pandas()
    return flights.assign(label=(flights.dep_delay > 40).astype(int))


def route(nodes: pd.DataFrame, flights: pd.DataFrame) -> dict[int, pd.DataFrame]:
    """Return the flights that reach each decision tree node, keyed by node id."""
    flights_by_node = {1: flights}
    for node in nodes.dropna(subset="feature").sort_values("node_id").itertuples():
        values = flights_by_node[node.node_id][node.feature]
        left_mask = (
            values <= node.threshold
            if node.left_values is None
            else values.astype(str).isin(node.left_values)
        )
        flights_by_node[2 * node.node_id] = flights_by_node[node.node_id][left_mask]
        flights_by_node[2 * node.node_id + 1] = flights_by_node[node.node_id][
            ~left_mask
        ]
    return flights_by_node


def classify(nodes: pd.DataFrame, flights: pd.DataFrame) -> pd.Series:
    flights_by_node = route(nodes, flights)
    predictions = pd.Series(-1, flights.index)
    for leaf in nodes[nodes.feature.isna()].itertuples():
        predictions[flights_by_node[leaf.node_id].index] = leaf.prediction
    return predictions


def load_valid_matrix(folder: str) -> np.ndarray:
    rows = [
        row
        for row in load(folder, "matrix_rows")["x"].to_pylist()
        if row and len(row) == 500
    ]
    matrix = np.array(rows, dtype=float)
    return matrix[np.isfinite(matrix).all(axis=1)]


def ridge(design: np.ndarray, targets: np.ndarray, reg: float) -> np.ndarray:
    """Solve ridge regression by QR decomposition of the augmented design matrix, avoiding the normal equations."""
    num_terms = design.shape[1]
    q, r = np.linalg.qr(np.vstack([design, np.sqrt(reg) * np.eye(num_terms)]))
    return np.linalg.solve(r, q.T @ np.concatenate([targets, np.zeros(num_terms)]))
