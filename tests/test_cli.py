"""End-to-end CLI tests that run commands on text and Parquet inputs and check their output."""

import re

import pytest

from ridgeloom.cli import main
from ridgeloom.plans import inputs
from ridgeloom.streaming.flights import FlightFileIngest
from tests.odd_tables import VALID_FLIGHT_LINE
from tests.support import load, read_parquet_output, rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def write_lines(path, lines):
    path.write_text("".join(line.replace("\n", "") + "\n" for line in lines))
    return path


def test_loads_dat_files_and_rejects_malformed_input_or_existing_output(
    run, odd_tables, tmp_path
):
    for name, lines in (
        load(odd_tables, "dat_lines").to_pandas().groupby("file_name").line
    ):
        write_lines(tmp_path / name, lines)
    run("load-ratings", tmp_path / "ratings.dat", tmp_path / "ratings")
    run("load-catalog", tmp_path / "movies.dat", tmp_path / "movies")
    assert (
        len(read_parquet_output(tmp_path / "ratings" / "lines" / "status=accepted"))
        > 600
    )
    assert set(read_parquet_output(tmp_path / "movies" / "catalog").movie_id) == {
        -5,
        1,
        2,
        3,
        6,
    }
    with pytest.raises(ValueError, match="malformed"):
        run("train-recommender", tmp_path, tmp_path / "model", "--strict")
    with pytest.raises(FileExistsError):
        run("train-recommender", tmp_path, tmp_path / "movies")


def test_saved_recommender_serves_requests(run, odd_tables, tmp_path, capsys):
    for name, lines in (
        load(odd_tables, "dat_lines").to_pandas().groupby("file_name").line
    ):
        write_lines(tmp_path / name, lines)
    run(
        "train-recommender",
        tmp_path,
        tmp_path / "model",
        "--ranks",
        3,
        2,
        "--regs",
        0.5,
        "--iterations",
        2,
        1,
    )
    report = read_parquet_output(tmp_path / "model" / "report").sort_values("grid_pos")
    assert list(zip(report.factor_rank, report.iterations)) == [
        (3, 2),
        (3, 1),
        (2, 2),
        (2, 1),
    ]
    run("recommend", tmp_path / "model", 2, "--genre", "COM")
    assert "Second" in capsys.readouterr().out
    run("recommend", tmp_path / "model", 2, "--genre", "COM", "--history")
    assert re.search("recommended.*Second.*history", capsys.readouterr().out, re.S)
    run(
        "answer-requests",
        tmp_path / "model",
        f"{odd_tables}/rec_requests.parquet",
        tmp_path / "answers",
    )
    assert set(read_parquet_output(tmp_path / "answers").movie_id) == {1, 2, 3, 6}


def test_refreshed_model_serves_recommendations_and_rating_history(
    spark, run, odd_tables, tmp_path
):
    ratings, movies, requests = (
        f"{odd_tables}/{name}.parquet" for name in ("ratings", "movies", "rec_requests")
    )
    inputs.load_factor_model(spark, odd_tables).save(str(tmp_path / "old"))
    run(
        "refresh-recommender",
        ratings,
        tmp_path / "old",
        tmp_path / "new",
        "--ranks",
        2,
        "--iterations",
        2,
    )
    assert list(read_parquet_output(tmp_path / "new" / "report").promoted) == [
        True,
        False,
    ]
    run("serve-saved", tmp_path / "new", ratings, movies, requests, tmp_path / "served")
    assert set(read_parquet_output(tmp_path / "served" / "lists").list_name) == {
        "recommended",
        "history",
    }


def test_saved_topic_model_reproduces_training_labels(run, odd_tables, tmp_path):
    titles_path = write_lines(
        tmp_path / "titles.txt", load(odd_tables, "headlines")["title"].to_pylist()
    )
    run("find-topics", titles_path, tmp_path / "model", "--k", 4)
    run("label-texts", titles_path, tmp_path / "model", tmp_path / "labels")
    joined = read_parquet_output(tmp_path / "model" / "titles").merge(
        read_parquet_output(tmp_path / "labels"), on="title_id"
    )
    assert (
        len(joined) == len(load(odd_tables, "headlines"))
        and (joined.topic_x == joined.topic_y).all()
    )


def test_saved_tree_classifies_flight_files(run, odd_tables, tmp_path, capsys):
    flights_path = write_lines(
        tmp_path / "flights.csv", load(odd_tables, "flight_lines")["line"].to_pylist()
    )
    run("load-flights", flights_path, tmp_path / "loaded")
    run(
        "train-delay-tree",
        flights_path,
        tmp_path / "model",
        "--impurity",
        "entropy",
        "--depth",
        2,
    )
    run(
        "predict-delays", flights_path, tmp_path / "model" / "tree", tmp_path / "scored"
    )
    scored = read_parquet_output(tmp_path / "scored")
    saved_predictions = read_parquet_output(tmp_path / "model" / "predictions").dropna()
    assert len(scored) == len(
        read_parquet_output(tmp_path / "loaded" / "lines" / "status=accepted")
    )
    assert len(saved_predictions.merge(scored, on=["line_id", "prediction"])) == len(
        saved_predictions
    )
    assert "error_rate" in capsys.readouterr().out


def test_watch_flights_ingests_each_file_exactly_once(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in (
        ("day 1 [a].csv", [VALID_FLIGHT_LINE, "bad"]),
        ("empty.csv", []),
        ("100%.csv", ["", VALID_FLIGHT_LINE]),
    ):
        write_lines(tmp_path / "in" / name, lines)
        run("watch-flights", tmp_path / "in", tmp_path / "state")
    ingested = FlightFileIngest(spark, str(tmp_path / "state")).result()
    assert rows(ingested.select("line_id", "accepted")) == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_matrix_commands_read_parquet(run, odd_tables, tmp_path):
    input_path = f"{odd_tables}/regression_rows.parquet"
    run(
        "fit-ridge",
        input_path,
        3,
        tmp_path / "fit",
        "--reg",
        0.001,
        "--expected",
        "3,25,10,-4",
    )
    run("gram-matrix", input_path, 3, tmp_path / "gram")
    assert read_parquet_output(tmp_path / "fit" / "coefficients").accepted.all()
    assert len(read_parquet_output(tmp_path / "gram" / "cells")) == 9
    run("reduce-matrix", input_path, 3, 2, tmp_path / "reduced")
    assert list(
        read_parquet_output(tmp_path / "reduced" / "directions").direction_no
    ) == [1, 2]


def test_queries_run_by_name(run, odd_tables, tmp_path):
    run(
        "query",
        "stream_ridge_update",
        odd_tables,
        "--state",
        tmp_path / "state",
        "--output",
        tmp_path / "out",
    )
    assert len(read_parquet_output(tmp_path / "out")) == 4
    with pytest.raises(SystemExit, match="Unknown query"):
        run("query", "no_such_query", odd_tables)
