"""Streaming jobs over `line_id, line` flight records. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.operators.categories import Dictionary, category_values
from ridgeloom.operators.delays import DELAY_MINUTES, FEATURES
from ridgeloom.operators.examples import threshold_label
from ridgeloom.operators.tree import Tree
from ridgeloom.runtime import checkpoint_frame, repartition_if_needed
from ridgeloom.sources.flight_files import PARSED_SCHEMA, parse_flights
from ridgeloom.sources.folders import VersionedFolder
from ridgeloom.sources.text import read_lines
from ridgeloom.streaming.base import StreamJob, TotalsTable, UpsertTable


class FlightIngest(StreamJob):
    """Parses each batch once, appends it to the accepted and quarantine partitions of `lines`, and updates `counts`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = VersionedFolder(
            spark, f"{folder}/lines", PARSED_SCHEMA, partition_by="status"
        )
        self.counts = TotalsTable(
            spark, f"{folder}/counts", "total_lines bigint, bad_lines bigint", keys=[]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        written_df = self.lines.write(
            batch_id, parse_flights(repartition_if_needed(batch)).by_status()
        )
        self.counts.add(
            batch_id,
            written_df.selectExpr(
                "count(*) AS total_lines", "count(reason) AS bad_lines"
            ),
        )

    def result(self) -> DataFrame:
        """Return every line with an `accepted` flag and either its rejection `reason` or its main fields."""
        return self.lines.read_all().selectExpr(
            "line_id",
            "reason IS NULL AS accepted",
            "reason",
            "dom",
            "carrier",
            "origin",
            "dest",
            "dep_delay",
        )


class FlightFileIngest(FlightIngest):
    """`FlightIngest` for a stream of text file paths. Line ids are consecutive across batches."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch.collect()]
        if paths and not self.counts.versions.has(batch_id):
            line_id_offset = sum(
                row.total_lines for row in self.counts.read().collect()
            )
            lines = read_lines(self.spark, paths)
            super().process(
                lines.withColumn("line_id", F.col("line_id") + line_id_offset), batch_id
            )


class DelayScoring(StreamJob):
    """Classifies flights with a decision tree and tracks the error rate per day and carrier."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, tree: Tree):
        super().__init__(spark, folder)
        schema = "dom int, carrier string, flight_count bigint, predicted_delayed bigint, wrong_count bigint"
        self.errors = UpsertTable(
            spark,
            f"{folder}/errors",
            f"{schema}, error_rate double",
            ["dom", "carrier"],
        )
        self.tree = tree

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = parse_flights(stream).rows.withColumns(
            {
                "label": threshold_label("dep_delay", DELAY_MINUTES),
                "prediction": self.tree.prediction(),
            }
        )
        counts = scored.groupBy("dom", "carrier").agg(
            F.count("*").alias("flight_count"),
            F.expr("count_if(prediction = 1) AS predicted_delayed"),
            F.expr("count_if(prediction != label) AS wrong_count"),
        )
        return counts.withColumn(
            "error_rate", F.col("wrong_count") / F.col("flight_count")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.errors.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.errors.read()


class IncrementalCategoryEncoder(StreamJob):
    """Assigns integer codes to new carriers and airports. Existing codes never change."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feature string, category string, code int, flight_count bigint"
        self.dictionary = VersionedFolder(spark, f"{folder}/dictionary", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.dictionary.has(batch_id):
            return
        existing_entries = self.dictionary.read_latest()
        batch_categories = category_values(
            parse_flights(repartition_if_needed(batch)).rows, FEATURES.text
        ).withColumn("flight_count", F.lit(1))
        merged_df = checkpoint_frame(
            existing_entries.unionByName(batch_categories, allowMissingColumns=True)
            .groupBy("feature", "category")
            .agg(
                F.max("code").alias("code"), F.sum("flight_count").alias("flight_count")
            )
        )
        new_codes = Dictionary.of_values(
            merged_df.filter("code IS NULL").drop("code"), FEATURES.text
        ).codes
        code_offsets = existing_entries.groupBy("feature").agg(
            F.count("*").alias("given")
        )
        new_entries = new_codes.join(code_offsets, "feature", "left").withColumn(
            "code", F.expr("int(code + coalesce(given, 0))")
        )
        self.dictionary.write(
            batch_id,
            merged_df.filter("code IS NOT NULL").unionByName(new_entries.drop("given")),
        )

    def result(self) -> DataFrame:
        return self.dictionary.read_latest()
