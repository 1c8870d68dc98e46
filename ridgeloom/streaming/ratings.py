"""Streaming jobs over ratings and recommendation requests. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.operators.factor_model import FactorModel, error_sums, with_rmse
from ridgeloom.operators.least_squares import solve_side
from ridgeloom.operators.ratings import latest_ratings, valid_ratings
from ridgeloom.operators.recommend import build_request_recommender
from ridgeloom.runtime import checkpoint_frame
from ridgeloom.sources.folders import VersionedFolder
from ridgeloom.sources.tables import SCHEMAS
from ridgeloom.streaming.base import StreamJob, TotalsTable, UpsertTable

SECONDS_PER_DAY = 86_400


class CurrentRatings(StreamJob):
    """Maintains the latest rating per user and movie. An older row never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["user_id", "movie_id"]
        order_by = ["ts", "rating"]
        self.ratings = UpsertTable(
            spark, f"{folder}/ratings", SCHEMAS["ratings"], keys, order_by
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.ratings.upsert(batch_id, latest_ratings(batch))

    def result(self) -> DataFrame:
        return self.ratings.read()


class DailyError(StreamJob):
    """Tracks a factor model's coverage and RMSE for each day of ratings."""

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        schema = "epoch_day bigint, rating_count bigint, scored_rows bigint, squared_error double, rmse double"
        self.errors = TotalsTable(spark, f"{folder}/errors", schema, ["epoch_day"])
        self.model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        epoch_day_expr = (
            f"ts DIV {SECONDS_PER_DAY} - if(ts % {SECONDS_PER_DAY} < 0, 1, 0)"
        )
        return valid_ratings(stream).withColumn("epoch_day", F.expr(epoch_day_expr))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.errors.add(
            batch_id, error_sums(self.model, batch, "epoch_day"), derive=with_rmse
        )

    def result(self) -> DataFrame:
        return self.errors.read().drop("squared_error")


class UserVectors(StreamJob):
    """Incrementally updates user factors while holding the movie factors fixed.

    The state holds each user's normal equations, whose size is independent of the number of ratings.
    Each batch solves and upserts only the users that appear in it.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, movies: DataFrame, rank: int, reg: float
    ):
        super().__init__(spark, folder)
        schema = "user_id bigint, rating_count bigint, features array<double>"
        self.users = UpsertTable(spark, f"{folder}/users", schema, ["user_id"])
        self.movies = movies
        self.rank = rank
        self.reg = reg

    def prepare(self, stream: DataFrame) -> DataFrame:
        return solve_side(
            valid_ratings(stream), "user_id", self.movies, self.rank, self.reg
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.users.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.users.read()


class RequestAnswers(StreamJob):
    """Serves each request once, deduplicating retries however late. Requests without results get empty lists."""

    def __init__(
        self, spark: SparkSession, folder: str, model: FactorModel, catalog: DataFrame
    ):
        super().__init__(spark, folder)
        schema = "request_id bigint, user_id bigint, movie_ids array<bigint>, titles array<string>"
        self.answers = VersionedFolder(spark, f"{folder}/answers", schema)
        self.answer = build_request_recommender(model, catalog)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "user_id", "genre").dropDuplicates(
            ["request_id"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = checkpoint_frame(batch)
        by_request = self.answer(requests).groupBy("request_id")
        recommendations = by_request.agg(
            F.expr("sort_array(collect_list(struct(place, movie_id, title))) AS listed")
        )
        responses = requests.join(recommendations, "request_id", "left").selectExpr(
            "request_id",
            "user_id",
            "coalesce(listed.movie_id, array()) AS movie_ids",
            "coalesce(listed.title, array()) AS titles",
        )
        self.answers.write(batch_id, responses)

    def result(self) -> DataFrame:
        return self.answers.read_all()
