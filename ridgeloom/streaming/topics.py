"""Streaming jobs over `title_id, title, published_at` headlines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import sum_by_label, to_lists, to_matrix
from ridgeloom.operators.kmeans import load_centers, nearest_centers
from ridgeloom.operators.partials import sum_to_array
from ridgeloom.operators.topics import TopicModel, label_centers
from ridgeloom.operators.words import build_title_embedder
from ridgeloom.runtime import broadcasted, frame_from_columns, repartition_if_needed
from ridgeloom.sources.folders import VersionedFolder
from ridgeloom.streaming.base import StreamJob, TotalsTable

# Days since the Unix epoch in UTC, regardless of the session time zone.
PUBLISHED_DAY = "unix_seconds(published_at) / 86400"
# A batch's event time is this quantile of its publication days. Decay per batch is capped at this many half-lives.
CLOCK_QUANTILE = 0.95
MAX_STEP_HALF_LIVES = 2


class TopicCounts(StreamJob):
    """Counts headlines per topic and UTC date, including late data."""

    def __init__(self, spark: SparkSession, folder: str, model: TopicModel):
        super().__init__(spark, folder)
        schema = (
            "published_on date, cluster_id bigint, topic string, title_count bigint"
        )
        self.counts = TotalsTable(
            spark, f"{folder}/counts", schema, ["published_on", "cluster_id"]
        )
        self.assign = model.assigner()
        self.topics = model.topics()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        assignments = self.assign(repartition_if_needed(batch)).selectExpr(
            f"date_from_unix_date(int(floor({PUBLISHED_DAY}))) AS published_on",
            "bigint(cluster_id) AS cluster_id",
        )
        counts = assignments.groupBy(*assignments.columns).agg(
            F.count("*").alias("title_count")
        )
        self.counts.add(
            batch_id,
            counts,
            derive=lambda totals: totals.join(self.topics, "cluster_id", "left"),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class DriftingCenters(StreamJob):
    """Updates topic centers using streaming k-means with exponential time decay.

    Each center is the weighted mean of its initial position and the headlines assigned to it on arrival.
    A headline's weight halves for every `half_life_days` that it lags the stream's event-time clock, so late
    headlines are down-weighted; those without a timestamp get full weight. The initial position has the weight of
    `start_weight` headlines and decays at the same rate.

    The clock depends only on headline timestamps, so replays are deterministic. A few outlier timestamps do not
    affect it, and even an entirely misdated batch cannot zero out the weight of earlier or later batches.
    """

    SCHEMA = "cluster_id bigint, center array<double>, weight double, title_count bigint, newest_day double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TopicModel,
        half_life_days: float = 30,
        start_weight: float = 10,
    ):
        super().__init__(spark, folder)
        self.centers = VersionedFolder(spark, f"{folder}/centers", self.SCHEMA)
        self.model = model
        self.half_life_days = half_life_days
        self.start_weight = start_weight
        self.embed = build_title_embedder(model.word_vectors, model.dimensions)

    def _current(self) -> DataFrame:
        if self.centers.latest_version() is not None:
            return self.centers.read_latest()
        return self.model.centers.selectExpr(
            "cluster_id",
            "center",
            f"{self.start_weight}D AS weight",
            "0L AS title_count",
            "double(NULL) AS newest_day",
        )

    def _member_sums(
        self, batch: DataFrame, centers: np.ndarray, current_day: float
    ) -> np.ndarray:
        """Return the count, total weight and weighted vector sum of the batch's headlines for each cluster."""
        age_days = F.greatest(current_day - F.expr(PUBLISHED_DAY), F.lit(0.0))
        weighted_df = self.embed(repartition_if_needed(batch)).select(
            "vector", F.pow(0.5, age_days / self.half_life_days).alias("weight")
        )
        with broadcasted(self.spark, centers) as centers_bc:

            def sum_by_cluster(record_batch: pa.RecordBatch) -> np.ndarray:
                points = to_matrix(record_batch["vector"])
                weights = record_batch["weight"].to_numpy()
                point_stats = np.column_stack(
                    [np.ones(len(points)), weights, points * weights[:, None]]
                )
                return sum_by_label(
                    nearest_centers(points, centers_bc.value)[0],
                    point_stats,
                    len(centers_bc.value),
                )

            return sum_to_array(
                weighted_df, sum_by_cluster, centers.size + 2 * len(centers)
            ).reshape(len(centers), -1)

    def _clock(
        self, batch: DataFrame, previous_day: float | None
    ) -> tuple[float | None, float]:
        """Return the event-time clock after this batch and the days of decay to apply to existing weights."""
        # Safe to collect: at most one row per calendar day.
        day_counts = sorted(
            batch.selectExpr(f"floor({PUBLISHED_DAY}) AS day")
            .dropna()
            .groupBy("day")
            .count()
            .collect()
        )
        if not day_counts:
            return previous_day, 0.0
        cum_counts = np.cumsum([count for _, count in day_counts])
        batch_day = float(
            day_counts[
                cum_counts.searchsorted(
                    int(CLOCK_QUANTILE * (cum_counts[-1] - 1)), "right"
                )
            ].day
        )
        if previous_day is None:
            return batch_day, 0.0
        max_step = MAX_STEP_HALF_LIVES * self.half_life_days
        return min(max(previous_day, batch_day), batch_day + max_step), min(
            max(batch_day - previous_day, 0.0), max_step
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.centers.has(batch_id):
            return
        current_df = self._current()
        cluster_ids, centers = load_centers(current_df)
        state = current_df.drop("center").toArrow().sort_by("cluster_id")
        current_day, decay_days = self._clock(batch, state["newest_day"][0].as_py())

        sums = self._member_sums(batch, centers, current_day or 0.0)
        decayed_weights = state["weight"].to_numpy() * 0.5 ** (
            decay_days / self.half_life_days
        )
        weights = decayed_weights + sums[:, 1]
        update_mask = sums[:, 1] > 0
        new_centers = centers.copy()
        new_centers[update_mask] = (centers * decayed_weights[:, None] + sums[:, 2:])[
            update_mask
        ] / weights[update_mask, None]
        counts = state["title_count"].to_numpy() + sums[:, 0].astype(np.int64)
        columns = [
            cluster_ids,
            to_lists(new_centers),
            weights,
            counts,
            [current_day] * len(counts),
        ]
        self.centers.write(
            batch_id, frame_from_columns(self.spark, columns, self.SCHEMA)
        )

    def result(self) -> DataFrame:
        """Return `cluster_id, center, weight, title_count` and each center's current `topic` label."""
        labelled = label_centers(self._current(), self.model.word_vectors)
        return labelled.select("cluster_id", "center", "weight", "title_count", "topic")
