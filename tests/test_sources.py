"""Text sources, ingestion jobs and versioned folders. All input lines, including malformed ones, are synthetic."""

import gzip
from functools import partial

import pytest
from pyspark.errors import PySparkException

from ridgeloom.jobs import ingest
from ridgeloom.jobs.delays import train_delay_model
from ridgeloom.sources.flight_files import parse_flights
from ridgeloom.sources.folders import VersionedFolder
from ridgeloom.sources.tables import read_table
from ridgeloom.sources.text import MalformedInputError, read_lines, read_titles
from tests.odd_tables import VALID_FLIGHT_LINE, make_flight_line
from tests.support import read_parquet_output, rows


def write_and_read_lines(spark, path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return read_lines(spark, str(path))


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_lines_are_numbered_in_file_order_regardless_of_split_size(
    spark, tmp_path, configured, split_bytes
):
    lines = [f"line {i} " + "é" * (i % 30) if i % 11 else "" for i in range(120)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:10]))
    (tmp_path / "b.txt").write_text("\r\n".join(lines[10:101]) + "\n")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[101:]).encode()))
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        assert rows(read_titles(spark, str(tmp_path))) == list(enumerate(lines, 1))


def test_line_numbering_raises_when_input_splits_change(spark, tmp_path, configured):
    lines_df = write_and_read_lines(spark, tmp_path / "a.txt", map(str, range(100)))
    with configured({"spark.sql.files.maxPartitionBytes": 97}), pytest.raises(
        PySparkException, match="splits changed"
    ):
        lines_df.select("line_id").collect()


def test_rating_load_quarantines_malformed_lines_unchanged(spark, tmp_path):
    lines_df = write_and_read_lines(
        spark,
        tmp_path / "ratings.dat",
        ["1::2::3.5::4", " 1::2::3::4", "", "+01::-2:: 4e0 ::-5"],
    )
    assert rows(ingest.load_ratings(lines_df, str(tmp_path / "out"))) == [
        (1, 1, 2, 3.5, 4),
        (4, 1, -2, 4.0, -5),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/lines/status=quarantine")
    assert rows(quarantine_df.select("line_id", "line", "reason")) == [
        (2, " 1::2::3::4", "user_id"),
        (3, "", "user_id"),
    ]


def test_catalog_load_keeps_last_valid_line_per_movie(spark, tmp_path):
    lines_df = write_and_read_lines(
        spark,
        tmp_path / "movies.dat",
        ["1::Old::A", "01::New::B::C", "1::broken", "2::::"],
    )
    assert rows(ingest.load_catalog(lines_df, str(tmp_path / "out"))) == [
        (1, "New", "B::C"),
        (2, "", ""),
    ]
    assert list(
        read_parquet_output(tmp_path / "out" / "lines" / "status=quarantine").line
    ) == ["1::broken"]


@pytest.mark.parametrize("load", [ingest.load_ratings, ingest.load_catalog])
def test_strict_loads_fail_before_writing(spark, tmp_path, load):
    with pytest.raises(MalformedInputError, match="Line 2"):
        load(
            write_and_read_lines(spark, tmp_path / "bad.dat", ["1::2::3::4", "oops"]),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()
    valid_df = write_and_read_lines(spark, tmp_path / "good.dat", ["1::2::3::4"])
    assert load(valid_df, str(tmp_path / "out"), strict=True).count() == 1


@pytest.mark.parametrize(
    "job, line",
    [
        (ingest.load_ratings, "1::2::3::4"),
        (partial(ingest.load_catalog, strict=True), "1::Title::Drama"),
        (
            lambda lines_df, output_dir: ingest.load_flights(
                lines_df, output_dir
            ).report(),
            VALID_FLIGHT_LINE,
        ),
        (train_delay_model, VALID_FLIGHT_LINE),
    ],
)
def test_job_reads_each_raw_line_once(spark, tmp_path, job, line):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = spark.range(0, 20, 1, 2).selectExpr("id AS line_id", f"'{line}' AS line")
    job(
        lines_df.mapInArrow(count_rows, lines_df.schema), str(tmp_path / "out")
    ).collect()
    assert rows_read.value == 20


def test_flight_rejection_reason_is_first_invalid_field(spark, tmp_path):
    expected_reasons = {
        VALID_FLIGHT_LINE + ",extra": None,
        make_flight_line(f3="", f11="NaN", f9=" 0740. "): None,
        "": "short",
        VALID_FLIGHT_LINE.rpartition(",")[0]: "short",
        make_flight_line(f0="32", f4="x"): "dom",
        make_flight_line(f4=" 5"): "flight_num",
        make_flight_line(f9="NaN"): "sched_dep",
        make_flight_line(f10="", f11=""): "dep_time",
        make_flight_line(f14="inf"): "arr_delay",
        make_flight_line(f16="2147483648"): "distance",
    }
    parsed = parse_flights(
        write_and_read_lines(spark, tmp_path / "flights.csv", expected_reasons)
    )
    assert rows(parsed.rejected.select("line", "reason")) == sorted(
        entry for entry in expected_reasons.items() if entry[1]
    )
    assert rows(parsed.rows.select("line_id", "sched_dep", "distance")) == [
        (1, 740, 807),
        (2, 740, 807),
    ]


def test_each_split_is_readable_from_its_own_partition(spark, odd_tables, tmp_path):
    splits_df = ingest.write_splits(
        read_table(spark, odd_tables, "ratings"), str(tmp_path / "splits")
    )
    for name in ("train", "validation", "test"):
        partition_df = spark.read.parquet(f"{tmp_path}/splits/split_name={name}")
        assert rows(partition_df) == rows(
            splits_df.filter(splits_df.split_name == name).drop("split_name")
        )


def test_versioned_writes_are_idempotent_and_ignore_uncommitted_attempts(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path), "id bigint")
    assert folder.latest_version() is None and folder.read_all().isEmpty()
    folder.write(0, spark.range(1))
    folder.write(1, spark.range(5, 6))
    next(tmp_path.glob("v0000000001-*-complete")).unlink()
    assert folder.latest_version() == 0 and rows(folder.read_all()) == [(0,)]
    assert (
        rows(folder.write(1, spark.range(6, 7)))
        == rows(folder.write(1, spark.range(7, 8)))
        == [(6,)]
    )
    assert rows(folder.read_all()) == [(0,), (6,)]
