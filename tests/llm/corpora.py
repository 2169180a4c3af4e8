"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score kept keep_id digest content salt fingerprint component_id text_hash identity row copies label language"
    " n_tokens n_words ids runs block verdict found is_training _salt a.b"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, alphabet: str = "etaoinshrdlu", vocabulary: int = 3000
) -> str:
    """Generate text by sampling a fixed random vocabulary over ``alphabet`` with Zipf-like word frequencies."""
    vocab_rng = random.Random(alphabet)
    sample_rng = random.Random(seed)
    words = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 9)))
        for _ in range(vocabulary)
    ]
    return " ".join(
        sample_rng.choices(
            words, [1 / (rank + 10) for rank in range(vocabulary)], k=num_words
        )
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank, long and non-ASCII text; duplicate rows; null, duplicate, extreme ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "One"),
        (904, "Two WORDS"),
        (905, "Ärger im İnneren, 数据 😀 nul\0byte  it's 42!"),
        (906, generate_text(906, 30_000)),
        (907, "x" * 5_000),
        (908, generate_text(908, 70)),
        (908, generate_text(908, 70)),
        (909, generate_text(909, 60)),
        (909, generate_text(910, 60)),
        (None, generate_text(911, 80)),
        (None, generate_text(912, 80)),
        (None, None),
        (-(2**63), generate_text(913, 20)),
        (2**63 - 1, generate_text(914, 20)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    df = spark.createDataFrame(rows, f"doc_id long, text string {extra_schema}")
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
