"""Long-running training jobs with checkpointing. Rerunning on the same folder resumes from the last checkpoint.

Checkpoints are keyed by a fingerprint of the input rows, so a run on changed data starts from scratch instead
of returning a stale model.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.operators.als import AlsStart, Trainer, als_trainer
from ridgeloom.operators.factor_model import FACTORS_SCHEMA, FactorModel
from ridgeloom.operators.kmeans import load_centers, measure_centers
from ridgeloom.operators.ratings import in_splits
from ridgeloom.operators.topics import TopicModel
from ridgeloom.operators.words import cached_title_vectors
from ridgeloom.runtime import frame_from_rows, run_in_parallel
from ridgeloom.sources.folders import VersionedFolder

CENTERS_SCHEMA = (
    "cluster_id bigint, center array<double>, member_count bigint, cost double"
)
SCORES_SCHEMA = "validation_scored bigint, train_rmse double, validation_rmse double"


def _fingerprint_folder(folder: str, *inputs: DataFrame | None) -> str:
    """Return a subfolder path derived from an order-independent fingerprint of the rows in `inputs`."""
    hashes = (
        df.select(F.hash(*df.columns).alias("hash")) for df in inputs if df is not None
    )
    [(count, checksum)] = (
        reduce(DataFrame.union, hashes)
        .selectExpr("count(*)", "coalesce(sum(hash), 0)")
        .collect()
    )
    return f"{folder}/rows{count}-{checksum % 2**48:012x}"


def _stops(iterations: int, save_every: int) -> list[int]:
    """Return the iteration counts at which to save a checkpoint."""
    if min(iterations, save_every) < 1:
        raise ValueError(
            f"iterations and save_every must be positive, got {iterations} and {save_every}"
        )
    return [*range(save_every, iterations, save_every), iterations]


def _latest_checkpoint(checkpoints: VersionedFolder, iterations: int) -> int:
    return max(
        (version for version in checkpoints.versions() if version <= iterations),
        default=0,
    )


class _FactorProgress:
    """Checkpointed models and scores for one ALS configuration, versioned by iteration count."""

    def __init__(self, spark: SparkSession, folder: str, start: AlsStart):
        run_folder = f"{folder}/rank{start.rank}-reg{float(start.reg)}-seed{start.seed}"
        self.models = VersionedFolder(spark, f"{run_folder}/models", FACTORS_SCHEMA)
        self.scores = VersionedFolder(spark, f"{run_folder}/scores", SCORES_SCHEMA)
        self.start = start

    def model(self, iterations: int) -> FactorModel:
        return FactorModel.from_table(self.models.read(iterations), self.start.rank)

    def resumed(self, completed: int) -> AlsStart:
        return (
            self.start._replace(movies=self.model(completed).movies)
            if completed
            else self.start
        )

    def score(self, iterations: int, splits: DataFrame) -> None:
        predictions = self.model(iterations).predict(splits)
        scores = predictions.selectExpr(
            "split_name = 'train' AS seen", "prediction - rating AS error"
        ).selectExpr(
            "count_if(NOT seen) AS validation_scored",
            "sqrt(avg(error * error) FILTER (WHERE seen)) AS train_rmse",
            "sqrt(avg(error * error) FILTER (WHERE NOT seen)) AS validation_rmse",
        )
        self.scores.write(iterations, scores)


def _resume_training(
    trainer: Trainer, runs: Sequence[_FactorProgress], iterations: int
) -> None:
    """Train each run from its latest checkpoint to `iterations` and save. Runs at the same iteration share passes."""
    completed_by_run = {run: _latest_checkpoint(run.models, iterations) for run in runs}
    for completed in sorted(set(completed_by_run.values()) - {iterations}):
        batch = [run for run in runs if completed_by_run[run] == completed]
        models = trainer.train(
            [run.resumed(completed) for run in batch], iterations - completed
        )
        save_tasks = (
            partial(run.models.write, iterations, model.to_table())
            for run, model in zip(batch, models)
        )
        run_in_parallel(runs[0].models.spark, save_tasks)


def retrain_factors(
    ratings: DataFrame,
    start: AlsStart,
    folder: str,
    iterations: int = 10,
    save_every: int = 5,
) -> FactorModel:
    """Run ALS on valid ratings from `start`, checkpointing the model every `save_every` iterations."""
    checkpoints = _FactorProgress(
        ratings.sparkSession, _fingerprint_folder(folder, ratings, start.movies), start
    )
    completed = _latest_checkpoint(checkpoints.models, iterations)
    save_steps = [step for step in _stops(iterations, save_every) if step > completed]
    if save_steps:
        with als_trainer(ratings, start.rank) as trainer:
            for step in save_steps:
                _resume_training(trainer, [checkpoints], step)
    return checkpoints.model(iterations)


def search_factor_grid(
    splits: DataFrame,
    folder: str,
    ranks: Sequence[int],
    regs: Sequence[float],
    iteration_counts: Sequence[int],
) -> DataFrame:
    """Run a grid search scored on 'train' and 'validation', fitting only combinations not yet saved in `folder`."""
    spark, splits = splits.sparkSession, in_splits(splits, "train", "validation")
    checkpoint_folder = _fingerprint_folder(folder, splits)
    runs = [
        _FactorProgress(spark, checkpoint_folder, AlsStart(rank, reg))
        for rank, reg in product(ranks, regs)
    ]
    grid = list(product(runs, iteration_counts))
    if not all(run.scores.has(iterations) for run, iterations in grid):
        with als_trainer(in_splits(splits, "train"), sum(ranks) * len(regs)) as trainer:
            for iterations in sorted(set(iteration_counts)):
                unscored_runs = [run for run in runs if not run.scores.has(iterations)]
                _resume_training(trainer, unscored_runs, iterations)
                run_in_parallel(
                    spark,
                    (partial(run.score, iterations, splits) for run in unscored_runs),
                )

    scores = run_in_parallel(
        spark, (run.scores.read(iterations).first for run, iterations in grid)
    )
    best_pos = np.argmin(
        [
            np.inf if row.validation_rmse is None else row.validation_rmse
            for row in scores
        ]
    )
    report = [
        (
            grid_pos,
            run.start.rank,
            run.start.reg,
            iterations,
            *scores[grid_pos],
            grid_pos == best_pos,
        )
        for grid_pos, (run, iterations) in enumerate(grid)
    ]
    schema = f"grid_pos int, factor_rank int, reg double, iterations int, {SCORES_SCHEMA}, is_best boolean"
    return frame_from_rows(spark, report, schema)


def refit_centers(
    titles: DataFrame,
    model: TopicModel,
    folder: str,
    iterations: int = 25,
    save_every: int = 5,
) -> DataFrame:
    """Run k-means on the titles, warm-started from a model's centers, checkpointing every `save_every` iterations.

    Cluster ids are preserved, empty clusters keep their centers, and training stops early once no center moves.
    Returns `cluster_id, center, member_count, cost`.
    """
    spark = titles.sparkSession
    checkpoints = VersionedFolder(
        spark,
        _fingerprint_folder(folder, titles, model.word_vectors, model.centers),
        CENTERS_SCHEMA,
    )
    save_steps = _stops(iterations, save_every)
    completed = _latest_checkpoint(checkpoints, iterations)
    centers_df = checkpoints.read(completed) if completed else model.centers
    if completed == iterations:
        return centers_df
    cluster_ids, initial_centers = load_centers(centers_df)
    with cached_title_vectors(titles, model.word_vectors, model.dimensions) as blocks:
        [fit] = measure_centers(blocks, [initial_centers])
        while completed < iterations and not np.array_equal(fit.means, fit.centers):
            [fit], completed = measure_centers(blocks, [fit.means]), completed + 1
            if completed in save_steps:
                checkpoints.write(completed, fit.to_table(spark, cluster_ids))
    return checkpoints.write(iterations, fit.to_table(spark, cluster_ids))
