"""Catalog views that expose one version of a stored table to SQL-only consumers."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from vecmill.functions.names import quoted
from vecmill.operators.keys import is_broadcastable
from vecmill.sources.versions import Version


def replace_view(spark: SparkSession, version: Version) -> None:
    """Create or replace ``version.view`` (``name`` or ``database.name``) as a view over that version's rows."""
    view_name = ".".join(map(quoted, version.view.split(".")))
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {_current_rows_sql(spark, version)}"
    )


def _current_rows_sql(spark: SparkSession, version: Version) -> str:
    columns = ", ".join(f"stored.{quoted(name)}" for name in version.schema.names)
    data_sql = _union_layers_sql(
        spark, [layer.paths for layer in version.layers], version.schema
    )
    if not version.hiding:
        return f"SELECT {columns} FROM {data_sql} stored"
    key = quoted(version.key)
    deletes_sql = _union_layers_sql(
        spark, [layer.hiding for layer in version.layers], version.key_schema
    )
    hint = "/*+ BROADCAST(replaced) */" if is_broadcastable(version.hiding_keys) else ""
    return f"""
        SELECT {hint} {columns} FROM {data_sql} stored
        LEFT ANTI JOIN (SELECT {key}, max(_layer) AS _layer FROM {deletes_sql} GROUP BY {key}) replaced
        ON stored.{key} <=> replaced.{key} AND stored._layer < replaced._layer
    """


def _union_layers_sql(
    spark: SparkSession, layer_paths: Sequence[Sequence[str]], schema: StructType
) -> str:
    """Build SQL that unions all layers, tagging rows with ``_layer``. Columns missing from older files are null."""

    def build_select(file_columns: Sequence[str], layer_index: int) -> str:
        exprs = (
            _cast_sql(
                quoted(field.name) if field.name in file_columns else "NULL", field
            )
            for field in schema
        )
        return f"SELECT {', '.join(exprs)}, {layer_index} AS _layer"

    selects = [f"{build_select([], 0)} WHERE false"]
    for layer_index, paths in enumerate(layer_paths):
        for pattern in _glob_patterns(paths):
            file_columns = spark.read.parquet(pattern, recursiveFileLookup=True).columns
            selects.append(
                f"{build_select(file_columns, layer_index)} FROM parquet.{quoted(pattern)} WITH (recursiveFileLookup = true)"
            )
    return f"({' UNION ALL '.join(selects)})"


def _cast_sql(expr: str, field: StructField) -> str:
    type_name = StructType().add("x", field.dataType).toDDL().removeprefix("x ")
    return f"CAST({expr} AS {type_name}) AS {quoted(field.name)}"


def _glob_patterns(paths: Sequence[str]) -> Iterator[str]:
    """Yield directory paths unchanged, and combine part files into one glob per parent directory."""
    files_by_dir = defaultdict(list)
    for path in paths:
        directory, _, name = path.rpartition("/")
        if name.startswith("part-"):
            files_by_dir[directory].append(name)
        else:
            yield path
    yield from (
        f"{directory}/{{{','.join(names)}}}"
        for directory, names in files_by_dir.items()
    )
