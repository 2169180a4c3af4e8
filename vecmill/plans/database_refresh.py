"""Full refresh of a relational database table from another table or a query in the same database."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vecmill.arguments import require_positive
from vecmill.operators.embedding import EmbeddingConfig, with_vectors
from vecmill.operators.rows import repartition_for_parallelism
from vecmill.operators.rules import CheckConstraint, screen
from vecmill.plans.refresh import RefreshReport, require_embeddable
from vecmill.sources.database import Database, DatabaseLoad, read_query, read_table
from vecmill.sources.database.chunks import count_rows
from vecmill.sources.error_log import ErrorLog
from vecmill.sources.table import BATCH_SIZE

logger = logging.getLogger(__name__)

WAVE_ROWS = 2_000_000


@dataclass(frozen=True)
class DatabaseTarget:
    """A target table with its rejected-row log, database-enforced check constraints and commit batch size."""

    database: Database
    table: str
    errors: ErrorLog
    checks: Sequence[CheckConstraint] = ()
    batch_size: int = BATCH_SIZE


@dataclass(frozen=True)
class Query:
    """A user-supplied SQL query, its result schema, and the column used to split the read into chunks."""

    text: str
    schema: StructType
    split_column: str


def refresh_database_table(
    spark: SparkSession,
    source: str | Query,
    target: DatabaseTarget,
    embedding: EmbeddingConfig,
    read_batch_size: int = BATCH_SIZE,
    waves: int | None = None,
    max_waves: int | None = None,
) -> RefreshReport | None:
    """Drop and recreate the target, then load it with the rows of a table or query and their vectors.

    The target inherits a source table's key, constraints and indexes, and adds the check constraints and one vector
    column per text column. Rows the database rejects are written to error files with its error message.

    The source is staged once, then embedded and committed in ``waves`` (batches of two million rows by default).
    Each wave writes its error files before the next begins. A run that fails, or returns None after ``max_waves``,
    resumes when restarted under the same job name, without re-embedding rows that are already stored.
    """
    require_positive(batch_size=target.batch_size)
    database = target.database
    is_query = isinstance(source, Query)
    _require_separate_tables(source, target)
    require_embeddable(
        source.schema if is_query else database.schema(source), embedding
    )
    load = DatabaseLoad(spark, database, target.table, target.errors.job_name)
    arguments = [
        source.text if is_query else source,
        embedding.identity,
        [check.condition for check in target.checks],
    ]

    run_state = load.noted("run")
    if run_state and run_state["arguments"] != arguments:
        raise ValueError(
            f"the run {load.name} was started with another source or other arguments"
        )
    if not load.noted("created"):
        if is_query:
            scan = read_query(
                spark,
                database,
                source.text,
                source.schema,
                source.split_column,
                read_batch_size,
            )
        else:
            scan = read_table(spark, database, source, read_batch_size)
        logger.info("%s: the source has %d rows", load.name, scan.row_count)
        if not run_state:
            run_state = {
                "arguments": arguments,
                "rows": scan.row_count,
                "waves": waves or scan.row_count // WAVE_ROWS + 1,
            }
            load.note("run", run_state)
        load.stage(
            (
                repartition_for_parallelism(scan.rows)
                if run_state["rows"] <= WAVE_ROWS
                else scan.rows
            ),
            target.batch_size,
            run_state["waves"],
        )
        _recreate_target_table(source, target, embedding)
        load.note("created", True)

    pending_waves = [
        wave
        for wave in range(run_state["waves"])
        if load.noted(f"refused in {wave}") is None
    ]
    for wave in pending_waves[:max_waves]:
        embedded = with_vectors(
            repartition_for_parallelism(load.unstored_rows(wave)), embedding
        )
        rejected = load.insert(screen(embedded, embedding.vector_refusals()), wave)
        if count := rejected.count():
            target.errors.write(rejected, f"wave-{wave}")
        load.note(f"refused in {wave}", count)
    if pending_waves[:max_waves] != pending_waves:
        return None

    rejected_count = sum(
        load.noted(f"refused in {wave}") for wave in range(run_state["waves"])
    )
    written_count = count_rows(database.fetch, database.dialect.qualified(target.table))
    report = RefreshReport(load.name, run_state["rows"], written_count, rejected_count)
    report.verify()
    return report


def _require_separate_tables(source: str | Query, target: DatabaseTarget) -> None:
    if not isinstance(source, Query):
        target.database.require_apart(source, target.table)
    elif re.search(
        rf"(?i)(?<!\w){re.escape(target.database.dialect.locate(target.table)[1])}(?!\w)",
        source.text,
    ):
        raise ValueError(
            f"the query names the target {target.table}, which may be its source"
        )


def _recreate_target_table(
    source: str | Query, target: DatabaseTarget, embedding: EmbeddingConfig
) -> None:
    if isinstance(source, Query):
        schema = StructType([*source.schema, *embedding.vector_fields()])
        target.database.create_table(
            target.table, schema, checks=target.checks, replace=True
        )
    else:
        target.database.clone_table(
            source, target.table, embedding.vector_fields(), target.checks
        )
