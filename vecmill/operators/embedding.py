"""Embed text columns: prepare model inputs, then mask and validate model outputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, when
from pyspark.sql.types import StringType, StructField, StructType

from vecmill.functions.names import model_column, named, quoted, vector_column
from vecmill.functions.text import MISSING_TEXTS, blank_safe, has_text, null_if_missing
from vecmill.functions.vectors import is_valid, vector_field
from vecmill.models import HashingModel, TextModel
from vecmill.operators.rows import unpivot_columns
from vecmill.operators.rules import REJECTION_COLUMN, invalid_vector_rejection, screen


@dataclass(frozen=True)
class EmbeddingConfig:
    """The text columns to embed, the model to use, and the values treated as missing text.

    ``max_rows`` limits the number of rows a task sends to the model per batch.
    """

    columns: Sequence[str]
    model: TextModel = field(default_factory=HashingModel)
    missing: Sequence[str] = MISSING_TEXTS
    max_rows: int | None = None

    def __post_init__(self):
        if (
            isinstance(self.columns, str)
            or not self.columns
            or len(set(self.columns)) < len(self.columns)
        ):
            raise ValueError(
                f"expected a list of different column names, not {self.columns!r}"
            )

    @property
    def dim(self) -> int:
        return self.model.dim

    @property
    def identity(self) -> list:
        """All settings that determine a row's vectors, as JSON-serialisable values."""
        return [list(self.columns), self.model.identity, sorted(self.missing)]

    def vector_fields(self) -> list[StructField]:
        """Return the vector fields required in the target schema, in the order of ``columns``."""
        return [vector_field(vector_column(name), self.dim) for name in self.columns]

    def has_text(self, name: str) -> Column:
        return has_text(named(name), self.missing)

    def text(self, name: str) -> Column:
        """Return the column's text, or null where it is missing."""
        return null_if_missing(named(name), self.missing)

    def is_sound(self, name: str) -> Column:
        """Return whether a stored row has both text and a valid vector for the column."""
        return self.has_text(name) & is_valid(named(vector_column(name)), self.dim)

    def vector_refusals(self) -> list[Column]:
        """Return the rejection rules for rows whose vectors the target cannot store."""
        return [
            invalid_vector_rejection(named(f.name), f.name, self.dim)
            for f in self.vector_fields()
        ]


def require_text_columns(schema: StructType, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` unless all ``columns`` exist and are string columns."""
    for name in columns:
        if name not in schema.names:
            raise ValueError(
                f"there is no column {name} among {', '.join(schema.names)}"
            )
        if not isinstance(schema[name].dataType, StringType):
            raise ValueError(
                f"column {name} holds {schema[name].dataType.simpleString()}, not text"
            )


def fill_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls and empty strings in text columns with a single space."""
    require_text_columns(df.schema, columns)
    return df.withColumns({name: blank_safe(named(name)) for name in columns})


def with_model_inputs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``c_embedding`` for each text column ``c``, holding a copy that is never null or empty."""
    require_text_columns(df.schema, columns)
    return df.withColumns(
        {model_column(name): blank_safe(named(name)) for name in columns}
    )


def with_model_outputs(df: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """Add ``c_embedding`` for each text column ``c``, holding the model output even where the text is missing."""
    inputs = {model_column(name): named(model_column(name)) for name in config.columns}
    return config.model.embed(
        with_model_inputs(df, config.columns), inputs, config.max_rows
    )


def with_vectors(df: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """Add ``c_embedding_vector`` for each text column ``c``, null where the text is missing.

    Equivalent to ``with_model_outputs`` followed by ``mask_missing``, but missing texts are never sent to the model.
    """
    require_text_columns(df.schema, config.columns)
    texts = {vector_column(name): config.text(name) for name in config.columns}
    return config.model.embed(df, texts, config.max_rows)


def embed_where(
    df: DataFrame, config: EmbeddingConfig, conditions: Mapping[str, Column]
) -> DataFrame:
    """Re-embed each text column where its condition is true. No other texts are sent to the model."""
    texts = {
        model_column(name): when(condition, named(name))
        for name, condition in conditions.items()
    }
    vectors = {
        old: coalesce(named(new), named(old))
        for new, old in stored_column_names(list(conditions)).items()
    }
    return (
        config.model.embed(df, texts, config.max_rows).withColumns(vectors).drop(*texts)
    )


def stored_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map model output column names to stored vector column names."""
    return {model_column(name): vector_column(name) for name in columns}


def mask_missing(outputs_df: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """Convert model outputs to stored vector columns, setting each to null where its source text is missing."""
    return outputs_df.withColumns(_masked_output_columns(config)).withColumnsRenamed(
        stored_column_names(config.columns)
    )


def validate_model_outputs(outputs_df: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """Like ``mask_missing``, but reject rows with an invalid vector for non-missing text and leave them unmasked."""
    masked = _masked_output_columns(config)
    validated_df = screen(
        outputs_df,
        [
            invalid_vector_rejection(vector, name, config.dim)
            for name, vector in masked.items()
        ],
    )
    vectors = {
        name: when(col(REJECTION_COLUMN).isNull(), vector).otherwise(named(name))
        for name, vector in masked.items()
    }
    return validated_df.withColumns(vectors).withColumnsRenamed(
        stored_column_names(config.columns)
    )


def to_sparse_outputs(
    outputs_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Explode the non-zero elements of the model outputs into ``source_column``, ``pos`` and ``component``."""
    vectors_df = unpivot_columns(
        outputs_df,
        columns,
        lambda name: {"vector": named(model_column(name))},
        keep=[key],
    )
    elements_df = vectors_df.select(
        quoted(key), "source_column", posexplode("vector").alias("pos", "component")
    )
    return elements_df.filter("component != 0")


def _masked_output_columns(config: EmbeddingConfig) -> dict[str, Column]:
    return {
        model_column(name): when(config.has_text(name), named(model_column(name)))
        for name in config.columns
    }
