"""Column naming. Text column ``c`` is sent to the model as ``c_embedding`` and stored as ``c_embedding_vector``."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def model_column(text_column: str) -> str:
    """Return the name of the column that holds the model input and, after inference, its output."""
    return f"{text_column}_embedding"


def vector_column(text_column: str) -> str:
    """Return the name of the column that stores the embedding vector."""
    return f"{text_column}_embedding_vector"
