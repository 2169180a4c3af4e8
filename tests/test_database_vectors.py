"""Tests for vector serialization in database reads and writes."""

import numpy as np

from tests.helpers import create_df
from vecmill.sources.database import Database, copy_to_database, read_table


def test_vectors_round_trip_losslessly_as_compact_text(spark, tmp_path):
    random_vectors = (
        np.random.default_rng(0)
        .integers(0, 2**32, (300, 50), np.uint32)
        .view(np.float32)
        .tolist()
    )
    edge_cases = [
        [0.0, 0.5, -1.0],
        [-0.0, 0.0, 1e-45, 3.4028235e38, 16777216.0],
        [None, np.nan, np.inf, -np.inf],
        [],
        None,
    ]
    df = create_df(
        spark,
        "id long, vector array<float>",
        list(enumerate(edge_cases + random_vectors)),
    )
    database = Database.from_url(f"sqlite:{tmp_path}/test.db", max_connections=2)
    copy_to_database(df, database, "t")
    assert database.fetch("SELECT vector FROM t WHERE id = 0") == [("[0, 0.5, -1]",)]
    stored_df = read_table(spark, database, "t", schema=df.schema).rows
    assert repr(sorted(stored_df.collect())) == repr(sorted(df.collect()))
