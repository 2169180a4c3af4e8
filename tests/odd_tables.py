"""Small company-profile tables covering edge cases. All text, including the malformed values, is synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vecmill.queries.company_data import SCHEMAS

TEXTS = [
    "red widget",
    None,
    "",
    "None",
    "none",
    "None ",
    " ",
    "\t\r\n",
    "widget red",
    "red red widget",
    "café",
    "cafe\u0301",
    "a\u00a0b\x0bc\x0cd\u2028e",
    'quote " slash \\ nul \x00 line\nbreak',
    "\U0001f600 日本",
    "long " * 3000 + "end",
    "red widget",
]
JSON_TEXTS = [
    '{"summary": "red widget", "rating": 1.10}',
    None,
    "",
    ' {"b" : 1e2,"a":[ ],"b":2e-5}\n',
    '{"summary": "first", "summary": "last\\u00e9 \\ud83d\\ude00"}',
    '{"summary": "first", "summary": 5}',
    '{"summary": "None", "big": 123456789012345678901234567890, "x": NaN}',
    '{"summary": ["a"], "inner": {"summary": "deep"}}',
    '[{"summary": "listed"}]',
    "null",
    '"summary"',
    '{"summary": "a"} x',
    "{'summary': 'a'}",
    '{"summary": "cut',
]
# 02:30 on 2025-03-09 falls in the daylight saving time gap of the test session's time zone.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 1, 1),
    None,
    datetime(2023, 12, 31, 23, 59, 59, 999990),
]
IDS = [-(2**63), -5, 0, *range(1, 36), 2**53 + 1, 2**63 - 1]


def vector(seed: int, scale: float = 1.0) -> list[float]:
    """Generate a dense vector with L2 norm ``scale``. Seeds that are equal modulo 3 produce similar vectors."""
    values = (
        np.random.default_rng(seed % 3).normal(size=768)
        + np.random.default_rng(100 + seed).normal(size=768) / 2
    )
    return (scale * values / np.linalg.norm(values)).astype(np.float32).tolist()


VECTORS = [
    *(vector(seed) for seed in range(12)),
    vector(0),
    vector(0, scale=4),
    None,
    [],
    vector(1)[:767],
    [*vector(1), 0.5],
    [0.0] * 768,
    [-0.0] * 768,
    [*vector(2)[:767], math.nan],
    [None, *vector(2)[1:]],
    [-math.inf, *vector(2)[1:]],
]


def _pick_cyclic(values: list, index: int):
    return values[index % len(values)]


def _make_profile(index: int) -> dict:
    return {
        "id": _pick_cyclic(IDS, index),
        "tenant_id": _pick_cyclic([7, 7, None, 8, -1], index),
        "col1": _pick_cyclic(TEXTS, index),
        "col2": _pick_cyclic(TEXTS, 3 * index + index // 17),
        "category": _pick_cyclic(
            ["tools", "Tools", None, "", "tools", "food", "None"], index
        ),
        "employees": _pick_cyclic([3, None, 0, 2**31 - 1, 12, -1], index),
        "revenue": _pick_cyclic(
            [Decimal("999999999999.99"), None, Decimal("-0.01"), Decimal("0.00")], index
        ),
        "verified": _pick_cyclic([True, True, None, True, False], index),
        "founded": _pick_cyclic([date(1913, 6, 27), None, date(2024, 2, 29)], index),
        "tags": _pick_cyclic([["a", None], [], None, ["b", "a"]], index),
        "address": _pick_cyclic(
            [{"city": None, "postcode": None}, None, {"city": "", "postcode": "01"}],
            index,
        ),
        "attrs": _pick_cyclic(JSON_TEXTS, index),
        "updated_at": _pick_cyclic(TIMES, index),
    }


def _make_profile_with_answers(index: int, offset: int = 0) -> dict:
    embeddings = {
        "col1_embedding": _pick_cyclic(VECTORS, 5 * index + offset),
        "col2_embedding": _pick_cyclic(VECTORS, index + offset),
    }
    return _make_profile(index) | embeddings


def _target_rows() -> list[dict]:
    overrides = {
        4: {"col2": "edited"},
        5: {"tags": ["a", "b"]},
        6: {"address": None},
        7: {"id": 999},
        18: {"col1": None},
    }
    rows = []
    for index in [*range(30), 38, 39]:
        row = _make_profile_with_answers(index)
        row |= {"col1": "None" if row["col1"] is None else row["col1"]} | overrides.get(
            index, {}
        )
        rows.append(
            row
            | {
                f"{name}_embedding_vector": row[f"{name}_embedding"]
                for name in ("col1", "col2")
            }
        )
    return rows + [rows[0]] * 15 + [rows[14], rows[20]]


def _changes() -> list[dict]:
    changes = []
    for index in range(45):
        change_kind = _pick_cyclic(
            ["update", "insert", "delete", "upsert", "update"], index
        )
        row = {} if change_kind == "delete" else _make_profile(index)
        metadata = {
            "change_id": index * 37 % 101 - 20,
            "change_kind": change_kind,
            "changed_at": TIMES[1],
        }
        changes.append(
            row
            | metadata
            | {"id": 1 if index % 3 == 0 else _pick_cyclic(IDS, 20 + index % 16)}
        )
    return changes + changes[::4]


def _vector_texts() -> list[dict]:
    valid_json = json.dumps(vector(3))
    padding = ", 1" * 767
    texts = [
        valid_json,
        json.dumps(vector(4), separators=(",", ":")),
        f"\n [ 1E-5 ,\t-0, 3.4028235e+38, 1e-60{padding[9:]}]\r\n",
        None,
        *(
            "",
            "[]",
            valid_json[:-1],
            valid_json + " x",
            valid_json + "]",
            valid_json[:-1] + ",]",
            "{" + valid_json[1:-1] + "}",
            f"[1{padding}, 1]",
        ),
        *(
            f"[{first}{padding}]"
            for first in ("NaN", "Infinity", "null", "1e99", '"1"')
        ),
        *(f"[{first}{padding}]" for first in ("01", "+1", ".5", "1.", "1 1", "")),
    ]
    source_keys = [(1, "col2"), (1, "col2"), (2, "col1")]
    edge_case_keys = [
        (None, "col1"),
        (999, "col1"),
        (-5, "col1"),
        (3, "COL1"),
        (3, None),
    ]
    pairs = [
        *zip(texts, cycle(source_keys)),
        *((valid_json, source_key) for source_key in edge_case_keys),
    ]
    return [
        {"text_id": text_id, "id": row_id, "source_column": column, "vector_text": text}
        for text_id, (text, (row_id, column)) in enumerate(pairs)
    ]


def _error_files() -> list[dict]:
    def make_error_json(
        *records: object,
        message: str | None = "failed: SQLSTATE 23514, then SQLSTATE 40P01",
    ) -> str:
        return json.dumps({"error_message": message, "records": records}, default=str)

    valid_json = make_error_json(_make_profile_with_answers(30))
    texts = [
        *(
            make_error_json(_make_profile_with_answers(index, offset))
            for index in (0, 30, 31, 32, 33, 34, 35, 36, 37)
            for offset in (7, 0)
        ),
        *(
            make_error_json({"id": row_id}, message="SQLSTATE 235 and sqlstate 23505")
            for row_id in (None, "12", 1.5, 2**64, 500)
        ),
        make_error_json({}, message=None),
        make_error_json(
            {
                "id": 501,
                "employees": "many",
                "revenue": "much",
                "updated_at": "late",
                "col1_embedding": 5,
            }
        ),
        *(
            make_error_json(),
            make_error_json(None),
            make_error_json(5),
            make_error_json([{"id": 1}]),
            make_error_json({"id": 1}, {"id": 2}),
        ),
        *(
            None,
            "",
            "null",
            valid_json[:-1],
            valid_json + " x",
            f"[{valid_json}]",
            f"{valid_json},{valid_json}",
            valid_json.replace('"', "'"),
        ),
        *[valid_json] * 8,
    ]
    suffixes = [
        "-at-2025-03-09_02-30-00-000001.json",
        "-at-2025-03-09_02-59-59-999999.json",
        "-at-2025-02-03_04-05-06-000000.json",
        "-at-2025-02-30_04-05-06-000000.json",
        "-at-2025-02-03_04-05-06-000000-copy.json",
    ]
    directories = ["errors/job-a/", "errors/job-b/", "", "/", "errors/job-a/", "é/"]
    return [
        {
            "file_path": f"{_pick_cyclic(directories, index)}errors-{index}{_pick_cyclic(suffixes, index)}",
            "file_text": text,
        }
        for index, text in enumerate(texts)
    ]


EXPORT_LINES = [
    '{"id": 1, "col1": "red widget", "col2": "None", "employees": -3, "extra": [1]}',
    '[{"id": 2}, null, 5, [{"id": 3}], {}, {"id": 2}]',
    '{"id": "4", "col1": 123456789012345678901234567890, "col2": 1.5, "employees": 2147483648}',
    '{"id": 9223372036854775808, "col1": true, "col2": {"a": 1}, "employees": true}',
    '{"id": 5, "id": 6.0, "col1": "a", "col1": "b", "col2": "", "employees": -2147483648}',
    *("{}", "[]", "17", "null", None, "", '{"id": 7', '{"id": 8} x', "{'id': 9}"),
]


def write_odd_tables(output_dir: Path) -> str:
    """Write all edge-case tables to ``output_dir`` as Parquet and return the directory path."""
    source_rows = [_make_profile(index) for index in range(len(IDS))]
    staged_ids = [None, 1, 100, 100, 101, 102, 103]
    staged_rows = [
        _make_profile(index) | {"id": _pick_cyclic(staged_ids, index)}
        for index in range(24)
    ]
    model_outputs = [
        _make_profile_with_answers(index, offset)
        for offset in (0, 1)
        for index in range(24)
    ]
    model_outputs.append(_make_profile_with_answers(0) | {"id": None})
    sample_row = source_rows[0]
    all_null_row = dict.fromkeys(source_rows[0])
    elements = [
        (sample_row, None),
        (None, [sample_row, None, all_null_row, sample_row]),
        (all_null_row, [sample_row]),
        (None, []),
        (None, None),
    ]
    weights = {
        "red": vector(0),
        "widget": vector(1),
        "café": vector(2),
        "long": vector(3),
        "end": vector(4)[:5],
    }
    weights |= {"none": VECTORS[-1], "None": vector(5), "": vector(6)}
    tables = {
        "source_rows": source_rows,
        "staged_rows": staged_rows + [staged_rows[2]] * 12 + [staged_rows[5]] * 2,
        "target_rows": _target_rows(),
        "source_changes": _changes(),
        "model_outputs": [
            row | {"delivery_id": index * 11 % 53}
            for index, row in enumerate(model_outputs)
        ],
        "vector_texts": _vector_texts(),
        "error_files": _error_files(),
        "export_lines": [
            {"line_id": n, "file_name": "a.jsonl", "line_text": text}
            for n, text in enumerate(EXPORT_LINES)
        ],
        "row_lists": [
            {"element_id": n, "single_record": record, "records": records}
            for n, (record, records) in enumerate(elements)
        ],
        "model_weights": [
            {"token": token, "weights": values} for token, values in weights.items()
        ],
        "search_probes": [
            {
                "probe_id": n,
                "tenant_id": _pick_cyclic([7, 8, None, 9], n),
                "probe_text": _pick_cyclic(TEXTS, n),
                "probe_vector": probe_vector,
            }
            for n, probe_vector in enumerate(islice(VECTORS, 6, None))
        ],
        "documents": [
            {"doc_id": n, "text": text, "source": _pick_cyclic(TEXTS, n + 1)}
            for n, text in enumerate(TEXTS)
        ],
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet (empty if absent from ``tables``) and return the directory path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
