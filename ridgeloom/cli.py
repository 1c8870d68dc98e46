"""Command-line interface. Each subcommand is a function whose parameters define its CLI arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.jobs import delays, ingest, matrices, recommender, topics
from ridgeloom.jobs.recommender import Grid
from ridgeloom.operators.factor_model import FactorModel
from ridgeloom.operators.skip_gram import SkipGramSettings
from ridgeloom.operators.tree import Tree
from ridgeloom.operators.tree_training import TreeSettings
from ridgeloom.plans.registry import all_queries
from ridgeloom.runtime import frame_from_rows
from ridgeloom.session import build_session
from ridgeloom.sources.flight_files import parse_flights
from ridgeloom.sources.tables import write_table
from ridgeloom.sources.text import read_lines, read_titles, stream_file_paths
from ridgeloom.streaming.flights import FlightFileIngest


def load_ratings(
    spark: SparkSession, files: str, output: str, strict: bool = False
) -> DataFrame:
    """Load '::'-delimited rating files into a typed table, quarantining malformed lines."""
    return ingest.load_ratings(read_lines(spark, files), output, strict)


def load_catalog(
    spark: SparkSession, files: str, output: str, strict: bool = False
) -> DataFrame:
    """Load '::'-delimited catalog files into one row per movie, quarantining malformed lines."""
    return ingest.load_catalog(read_lines(spark, files), output, strict)


def load_flights(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load comma-delimited flight files into a typed table, quarantining malformed lines."""
    return ingest.load_flights(read_lines(spark, files), output).report()


def watch_flights(
    spark: SparkSession, folder: str, state: str, interval: str = ""
) -> DataFrame:
    """Ingest new flight files from a folder. Runs continuously if given a trigger interval such as '1 minute'."""
    job = FlightFileIngest(spark, state)
    job.start(stream_file_paths(spark, folder), interval).awaitTermination()
    return job.counts.read()


def train_recommender(
    spark: SparkSession,
    folder: str,
    model: str,
    strict: bool = False,
    grid: Grid = Grid(),
) -> DataFrame:
    """Tune a factor model on a folder's ratings.dat and movies.dat, and save the best model."""
    return recommender.train_recommender_from_files(spark, folder, model, strict, grid)


def refresh_recommender(
    spark: SparkSession, ratings: str, model: str, output: str, grid: Grid = Grid()
) -> DataFrame:
    """Tune a factor model on Parquet ratings, and publish it or the saved model, whichever has lower test error."""
    return recommender.refresh_model(
        spark.read.parquet(ratings), FactorModel.load(spark, model), output, grid
    )


def recommend(
    spark: SparkSession, model: str, user: int, genre: str = "", history: bool = False
) -> DataFrame:
    """Show one user's five best movies of a genre, and if wished their ratings, from what train-recommender wrote."""
    request_df = frame_from_rows(
        spark, [(1, user, genre)], "request_id bigint, user_id bigint, genre string"
    )
    results_df = recommender.answer_requests(request_df, model, history)
    return results_df.drop("request_id").orderBy(results_df["score"].isNull(), "place")


def answer_requests(
    spark: SparkSession, model: str, requests: str, output: str, history: bool = False
) -> DataFrame:
    """Answer a Parquet table of requests from what train-recommender wrote."""
    return write_table(
        recommender.answer_requests(spark.read.parquet(requests), model, history),
        output,
    )


def serve_saved(
    spark: SparkSession,
    model: str,
    ratings: str,
    movies: str,
    requests: str,
    output: str,
) -> DataFrame:
    """Recommend five movies per Parquet request using any saved model, and include the user's current ratings."""
    tables = map(spark.read.parquet, (ratings, movies, requests))
    return recommender.serve_saved_model(
        FactorModel.load(spark, model), *tables, output
    )


def serve_requests(
    spark: SparkSession,
    ratings: str,
    movies: str,
    requests: str,
    output: str,
    grid: Grid = Grid(),
) -> DataFrame:
    """Tune a factor model on Parquet ratings, and recommend five movies per request in the requested genre."""
    return recommender.serve_requests(
        *map(spark.read.parquet, (ratings, movies, requests)), output, grid
    )


def find_topics(
    spark: SparkSession,
    files: str,
    output: str,
    k: int = topics.TOPIC_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Train a topic model with named topics on text files with one title per line."""
    return topics.discover_topics(
        read_titles(spark, files), output, k, SkipGramSettings(seed=seed)
    )


def label_texts(spark: SparkSession, files: str, model: str, output: str) -> DataFrame:
    """Assign a topic to each line of the text files using a model saved by find-topics."""
    return write_table(topics.label_texts(read_titles(spark, files), model), output)


def train_delay_tree(
    spark: SparkSession,
    files: str,
    output: str,
    impurity: str = "gini",
    depth: int = 3,
    bins: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Train a decision tree on flight files to predict delays, and report its test error."""
    delays.train_delay_model(
        read_lines(spark, files), output, TreeSettings(impurity, depth, bins), seed
    )
    return spark.read.parquet(f"{output}/report")


def predict_delays(
    spark: SparkSession, files: str, tree: str, output: str
) -> DataFrame:
    """Predict delays for flight files using a decision tree loaded from its node table."""
    model = Tree.from_table(spark.read.parquet(tree))
    return write_table(
        model.classify(parse_flights(read_lines(spark, files)).rows), output
    )


def fit_ridge(
    spark: SparkSession,
    rows: str,
    width: int,
    output: str,
    reg: float = 0.0,
    expected: str = "",
    strict: bool = False,
) -> DataFrame:
    """Fit ridge regression on a Parquet table of x and y, and check any comma-separated expected coefficients."""
    coefficients = [float(value) for value in expected.split(",") if value]
    return matrices.fit_regression(
        spark.read.parquet(rows), width, reg, output, coefficients, strict
    )


def gram_matrix(
    spark: SparkSession, rows: str, width: int, output: str, strict: bool = False
) -> DataFrame:
    """Compute the Gram matrix of a Parquet table whose rows are arrays x of the given width."""
    return matrices.multiply_columns(spark.read.parquet(rows), width, output, strict)


def reduce_matrix(
    spark: SparkSession, rows: str, width: int, k: int, output: str
) -> DataFrame:
    """Compute the top k principal directions of a Parquet table of arrays x, and project each row onto them."""
    return matrices.reduce_rows(spark.read.parquet(rows), width, k, output)


def query(
    spark: SparkSession, name: str, tables: str, output: str = "", state: str = ""
) -> DataFrame:
    """Run a registered query on a folder of standard tables. Streams and long fits resume from a state folder."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    if state and "state" not in inspect.signature(queries[name]).parameters:
        raise SystemExit(f"{name} keeps no state")
    result = (
        queries[name](spark, tables, state) if state else queries[name](spark, tables)
    )
    return write_table(result, output) if output else result


COMMANDS = (
    load_ratings,
    load_catalog,
    load_flights,
    watch_flights,
    train_recommender,
    refresh_recommender,
    recommend,
    answer_requests,
    serve_saved,
    serve_requests,
    find_topics,
    label_texts,
    train_delay_tree,
    predict_delays,
    fit_ridge,
    gram_matrix,
    reduce_matrix,
    query,
)


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    help_text = "default: %(default)r"
    for param in parameters:
        if param.default is param.empty:
            parser.add_argument(param.name, type=param.annotation)
        elif param.annotation is bool:
            parser.add_argument(f"--{param.name}", action="store_true")
        elif param.annotation is Grid:
            for name, values in param.default._asdict().items():
                parser.add_argument(
                    f"--{name}",
                    nargs="+",
                    type=type(values[0]),
                    default=values,
                    help=help_text,
                )
        else:
            parser.add_argument(
                f"--{param.name}",
                type=param.annotation,
                default=param.default,
                help=help_text,
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Sequence[Callable[..., DataFrame]] = COMMANDS,
) -> None:
    """Parse the arguments, run the selected command from `offered`, and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="ridgeloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in offered:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    arguments = vars(parser.parse_args(argv))
    if arguments.keys() >= set(Grid._fields):
        arguments["grid"] = Grid(*map(arguments.pop, Grid._fields))
    arguments.pop("command")(spark or build_session(), **arguments).show(truncate=60)
