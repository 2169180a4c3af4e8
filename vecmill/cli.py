"""Copy a table into a target that has a vector for each chosen text column, and report what the run did."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vecmill.functions.names import named, vector_column
from vecmill.functions.vectors import DIM
from vecmill.models import HashingModel, HostedModel, TextModel, WordWeightsModel
from vecmill.models.hosted import bearer_token_from_env
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.rules import CheckConstraint
from vecmill.plans.database_refresh import DatabaseTarget, Query, refresh_database_table
from vecmill.plans.refresh import RefreshReport, refresh_table
from vecmill.plans.target import Target
from vecmill.session import build_session
from vecmill.sources.database import Database, read_table
from vecmill.sources.error_log import ErrorLog, timestamped_job_name
from vecmill.sources.table import Table

TARGET_SUFFIX = "_test"


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage error if any are missing or invalid."""
    parser = argparse.ArgumentParser(prog="vecmill", description=__doc__)
    required = parser.add_argument_group("required")
    source = required.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--read_from_table",
        help="a table of the database or of Spark's catalog, or the path of Parquet data or of a stored table",
    )
    source.add_argument(
        "--read_from_query",
        help="SQL that the database evaluates; needs --query_columns",
    )
    required.add_argument(
        "--write_to_table_prefix",
        required=True,
        help="the target's name, before its suffix",
    )
    required.add_argument(
        "--error_path",
        required=True,
        help="refused rows go to a folder of the job below this",
    )
    required.add_argument(
        "--read_batch_size",
        required=True,
        type=_parse_positive_int,
        help="rows read at a time",
    )
    required.add_argument(
        "--write_batch_size",
        required=True,
        type=_parse_positive_int,
        help="rows per transaction or file",
    )

    target = parser.add_argument_group("target")
    target.add_argument(
        "--target_suffix", default=TARGET_SUFFIX, help="default: %(default)s"
    )
    target.add_argument(
        "--check",
        action="append",
        default=[],
        type=_parse_check,
        metavar="NAME=CONDITION",
        help="SQL that rows must pass",
    )
    location = target.add_mutually_exclusive_group()
    location.add_argument(
        "--target_folder",
        help="where the target's files go; default: Spark's warehouse folder",
    )
    location.add_argument(
        "--database",
        metavar="URL",
        help="postgresql://... or sqlite:PATH, holding both tables",
    )

    database = parser.add_argument_group("with --database")
    database.add_argument(
        "--query_columns",
        help='what the query returns, as "id long, ..."; the first one splits it',
    )
    database.add_argument(
        "--resume",
        metavar="JOB_NAME",
        help="finish this earlier run instead of starting a new one",
    )

    model = parser.add_argument_group(
        "model", "Without --model_weights or --model_url, texts are feature-hashed."
    )
    model.add_argument(
        "--columns",
        nargs="+",
        default=["col1", "col2"],
        help="the text columns; default: col1 col2",
    )
    model.add_argument(
        "--dim",
        type=_parse_positive_int,
        default=DIM,
        help="elements per vector; default: %(default)s",
    )
    model_type = model.add_mutually_exclusive_group()
    model_type.add_argument(
        "--model_weights",
        metavar="TABLE",
        help="a table or path with the columns token and weights",
    )
    model_type.add_argument("--model_url", help="the endpoint of a hosted model")
    model.add_argument("--model_name", help="the hosted model to ask for")
    model.add_argument(
        "--model_max_text_chars",
        type=_parse_positive_int,
        help="send longer texts in pieces; default: whole",
    )
    model.add_argument(
        "--model_token_variable",
        help="the executors' environment variable with the bearer token",
    )

    options = parser.parse_args(argv)
    if options.model_url and not options.model_name:
        parser.error("--model_url needs --model_name")
    if options.read_from_query and not options.query_columns:
        parser.error("--read_from_query needs --query_columns")
    if (options.read_from_query or options.resume) and not options.database:
        parser.error("--read_from_query and --resume need --database")
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the refresh and return a one-row summary with counts from the target table and error files."""
    name = options.write_to_table_prefix + options.target_suffix
    if name.casefold() == (options.read_from_table or "").casefold():
        raise ValueError(f"the target {name} is the source")
    errors = ErrorLog(
        spark, options.error_path, options.resume or timestamped_job_name("embed")
    )
    embedding = EmbeddingConfig(options.columns, _build_model(spark, options))
    if options.database:
        database = Database.from_url(options.database)
        target = DatabaseTarget(
            database, name, errors, options.check, options.write_batch_size
        )
        report = refresh_database_table(
            spark,
            _resolve_database_source(options),
            target,
            embedding,
            options.read_batch_size,
        )
        return _build_summary(
            name, report, read_table(spark, database, name).rows, errors, embedding
        )

    table = Table(
        spark,
        f"{options.target_folder or spark.conf.get('spark.sql.warehouse.dir')}/{name}",
    )
    target = Target(table, errors, options.check, options.write_batch_size)
    report = refresh_table(
        read_source(spark, options.read_from_table),
        target,
        embedding,
        options.read_batch_size,
    )
    table.share(name)
    return _build_summary(name, report, table.read(), errors, embedding)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Spark catalog table or, if ``source`` has a slash, the versioned table or Parquet data at that path."""
    if "/" not in source:
        return spark.table(source)
    table = Table(spark, source)
    return table.read() if table.current().number else spark.read.parquet(source)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print its report as JSON."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vecmill").setLevel(logging.INFO)
    print(json.dumps(run(build_session(), options).first().asDict()))


def _build_summary(
    name: str,
    report: RefreshReport,
    target_df: DataFrame,
    errors: ErrorLog,
    embedding: EmbeddingConfig,
) -> DataFrame:
    error_count_df = errors.read(StructType(target_df.schema.fields[:1])).agg(
        F.count("*")
    )
    vector_counts = {
        f"{column}_vectors": F.count(named(vector_column(column)))
        for column in embedding.columns
    }
    counts_df = target_df.agg(
        F.count("*").alias("rows_written"),
        *(count.alias(label) for label, count in vector_counts.items()),
    )
    return counts_df.select(
        lit(name).alias("target_table"),
        lit(report.job_name).alias("job_name"),
        lit(report.rows_read).cast("long").alias("rows_read"),
        "rows_written",
        error_count_df.scalar().alias("rows_rejected"),
        *map(named, vector_counts),
    )


def _resolve_database_source(options: argparse.Namespace) -> str | Query:
    if not options.read_from_query:
        return options.read_from_table
    schema = StructType.fromDDL(options.query_columns)
    return Query(options.read_from_query, schema, schema.names[0])


def _build_model(spark: SparkSession, options: argparse.Namespace) -> TextModel:
    if options.model_weights:
        return WordWeightsModel(read_source(spark, options.model_weights), options.dim)
    if options.model_url:
        headers = (
            bearer_token_from_env(options.model_token_variable)
            if options.model_token_variable
            else dict
        )
        return HostedModel(
            options.model_url,
            options.model_name,
            options.dim,
            headers,
            options.model_max_text_chars,
        )
    return HashingModel(options.dim)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, not {text!r}"
        )
    return int(text)


def _parse_check(text: str) -> CheckConstraint:
    name, _, condition = text.partition("=")
    if not name.isidentifier() or not condition:
        raise argparse.ArgumentTypeError(f"expected NAME=CONDITION, not {text!r}")
    return CheckConstraint(name, condition)
