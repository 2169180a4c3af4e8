"""Resumable full refresh with a checkpoint per step, for runs too long or expensive to restart from scratch."""

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from vecmill.arguments import require_positive
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.plans.refresh import embed_and_write, prepare_empty_target
from vecmill.plans.target import Target
from vecmill.sources.files import input_files
from vecmill.sources.table import Table
from vecmill.sources.versions import LoadId

_MIN_FILES_PER_STEP = 8


def refresh_in_steps(
    source: DataFrame,
    target: Target,
    embedding: EmbeddingConfig,
    steps: int = 16,
    max_steps: int | None = None,
) -> bool:
    """Start or resume the refresh identified by the target's job name. Return whether it is complete.

    ``source`` must be read from Parquet files. The files, the model and the other arguments must not change between
    attempts. Each step is committed to a per-run staging table, which acts as a durable checkpoint: a restart skips
    committed steps and never sees partial output from an interrupted one. The target is replaced once all steps are
    done. ``max_steps`` limits the steps per attempt, for example to stay within a model's daily quota.
    """
    require_positive(steps=steps)
    empty_version = prepare_empty_target(source, target.table, embedding)
    run_id = LoadId(target.errors.job_name)
    staging_table = Table(
        source.sparkSession, f"{target.table.path}/runs/{run_id.name}"
    )
    if staging_table.current().has(run_id) or target.table.current().has(run_id):
        return True

    files = input_files(source)
    conditions = [check.condition for check in target.checks]
    config_json = json.dumps(
        [files, steps, empty_version.schema.jsonValue(), conditions, embedding.identity]
    )
    config_hash = hashlib.sha256(config_json.encode()).hexdigest()
    committed_loads = staging_table.current().loads
    if committed_loads and config_hash not in committed_loads:
        raise ValueError(
            f"the run {run_id.name} was started with other source files or arguments"
        )

    remaining_steps = range(committed_loads.get(config_hash, -1) + 1, steps)
    for step in remaining_steps[:max_steps]:
        write_result = embed_and_write(
            source.filter(_step_index(len(files), steps) == step),
            target,
            embedding,
            f"step-{step}",
        )
        staging_table.publish(
            staging_table.current()
            .with_columns(empty_version.schema)
            .with_rows(write_result.accepted, LoadId(config_hash, step))
        )
    if remaining_steps[:max_steps] != remaining_steps:
        return False
    target.table.publish(empty_version.with_rows(staging_table.current().paths, run_id))
    # A later refresh resets the target's load history, so also record completion here to avoid republishing this run.
    staging_table.publish(staging_table.current().with_rows([], run_id))
    return True


def _step_index(file_count: int, steps: int) -> Column:
    """Assign each row to a step by hash. Given enough files, assign whole files so each step scans only its own."""
    split_by_file = file_count >= _MIN_FILES_PER_STEP * steps
    hash_columns = (
        ["_metadata.file_path"]
        if split_by_file
        else ["_metadata.file_path", "_metadata.row_index"]
    )
    return pmod(xxhash64(*hash_columns), lit(steps))
