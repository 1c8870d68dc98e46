"""Streaming jobs over matrix rows. Gram matrices are additive across batches, so each row is read only once."""

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.functions.arrays import to_lists, to_matrix
from ridgeloom.operators.gram import gram_matrix
from ridgeloom.operators.ridge import NormalEquations, normal_equations
from ridgeloom.runtime import frame_from_columns
from ridgeloom.sources.folders import VersionedFolder
from ridgeloom.streaming.base import StreamJob, TotalsTable


class IncrementalRidge(StreamJob):
    """Writes the ridge regression coefficients and normal equations for all rows seen so far after each batch."""

    SCHEMA = "term int, beta double, rows_used bigint, rows_rejected bigint, products array<double>"

    def __init__(self, spark: SparkSession, folder: str, num_features: int, reg: float):
        if reg <= 0:
            raise ValueError(
                "A stream needs a positive reg, since its first rows may not determine a fit"
            )
        super().__init__(spark, folder)
        self.fits = VersionedFolder(spark, f"{folder}/fits", self.SCHEMA)
        self.width, self.reg = num_features, reg

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.fits.has(batch_id):
            return
        equations = normal_equations(batch, self.width)
        if self.fits.latest_version() is not None:
            previous_fit = self.fits.read_latest().toArrow().sort_by("term")
            rows_used, rows_rejected = (
                previous_fit[name][0].as_py() for name in ("rows_used", "rows_rejected")
            )
            equations += NormalEquations(
                to_matrix(previous_fit["products"]), rows_used, rows_rejected
            )
        num_terms = self.width + 1
        count_columns = (
            [count] * num_terms
            for count in (equations.rows_used, equations.rows_rejected)
        )
        columns = [
            range(num_terms),
            equations.solve(self.reg),
            *count_columns,
            to_lists(equations.products),
        ]
        self.fits.write(batch_id, frame_from_columns(self.spark, columns, self.SCHEMA))

    def result(self) -> DataFrame:
        return self.fits.read_latest().drop("products")


class IncrementalGram(StreamJob):
    """Maintains the upper triangle of the Gram matrix over all valid rows seen so far."""

    def __init__(self, spark: SparkSession, folder: str, num_columns: int):
        super().__init__(spark, folder)
        self.cells = TotalsTable(
            spark, f"{folder}/cells", "i int, j int, cell double", ["i", "j"]
        )
        self.width = num_columns

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.cells.add(batch_id, gram_matrix(batch, self.width).cells.filter("i <= j"))

    def result(self) -> DataFrame:
        return self.cells.read()
