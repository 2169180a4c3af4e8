"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

PASSES_CHECK = "coalesce(employees, 0) >= 0"

ERROR_FILES = r"""(
    SELECT file_path, readable,
           string_split(file_path, '/')[-2] AS job_name,
           try_strptime(regexp_extract(file_path, '-at-(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d-\d{6})\.json$', 1),
                        '%Y-%m-%d_%H-%M-%S-%f') AS failed_at,
           CASE WHEN readable THEN document ->> 'error_message' END AS error_message,
           CASE WHEN readable THEN document -> '$.records[0]' END AS record,
           CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN try_cast(record ->> 'id' AS BIGINT) END AS id,
           CASE WHEN readable
                THEN coalesce(nullif(regexp_extract(error_message, 'SQLSTATE ([0-9A-Z]{5})', 1), ''), 'other')
                ELSE 'unreadable' END AS error_code
    FROM (SELECT file_path, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document,
                 coalesce(json_array_length(document, '$.records') = 1
                          AND json_type(document, '$.records[0]') = 'OBJECT', false) AS readable
          FROM error_files)
)"""


def has_text(text: str) -> str:
    return f"coalesce({text} NOT IN ('', 'None'), false)"


def is_valid(vector: str) -> str:
    return f"coalesce(len({vector}) = 768 AND len(list_filter({vector}, lambda x: isfinite(x))) = 768, false)"


def is_usable(vector: str) -> str:
    return f"({is_valid(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def is_storable(vector: str) -> str:
    return f"({vector} IS NULL OR {is_valid(vector)})"


def cosine(left: str, right: str) -> str:
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"


def union_text_columns(template: str) -> str:
    """Build SQL that unions ``template`` with ``{c}`` set to col1 and col2, tagging rows with ``source_column``."""
    selects = (
        f"SELECT '{name}' AS source_column, * FROM ({template.replace('{c}', name)})"
        for name in ("col1", "col2")
    )
    return f"({' UNION ALL '.join(selects)})"


def token_counts(texts_sql: str) -> str:
    """Build SQL for the token count ``n`` per hash bucket ``pos`` and distinct text, keyed by MD5 as ``text_key``."""
    return rf"""(
        SELECT text_key, (('0x' || md5(token)[:8])::BIGINT % 768)::INT AS pos, count(*) AS n
        FROM (SELECT text_key, unnest(CASE WHEN tokens = [] THEN [''] ELSE tokens END) AS token
              FROM (SELECT md5_number(text) AS text_key, regexp_extract_all(text, '[^ \t\r\n]+') AS tokens
                    FROM (SELECT DISTINCT * FROM ({texts_sql})) texts(text)))
        GROUP BY ALL
    )"""


def components(texts_sql: str) -> str:
    """Build SQL for the hashing model's non-zero vector entries as ``text_key``, ``pos`` and ``component``."""
    l2_norm = "sqrt(sum(n * n) OVER (PARTITION BY text_key))"
    return f"(SELECT text_key, pos, (n / {l2_norm})::FLOAT AS component FROM {token_counts(texts_sql)})"


def text_vectors(texts_sql: str) -> str:
    """Build SQL for the hashing model's ``embedding`` of each distinct, non-missing ``text_value`` in a query."""
    return f"""(
        SELECT text_value, list_transform(range(768), lambda i: coalesce(by_pos[i], 0))::FLOAT[] AS embedding
        FROM (SELECT DISTINCT * FROM ({texts_sql})) texts(text_value)
        JOIN (SELECT text_key, map_from_entries(list((pos::BIGINT, component))) AS by_pos
              FROM {components(texts_sql)} GROUP BY ALL) ON text_key = md5_number(text_value)
        WHERE {has_text("text_value")}
    )"""


def embedded(query: str, columns: tuple[str, ...] = ("col1", "col2")) -> str:
    """Build SQL that adds an embedding column to ``query`` for each of ``columns``."""
    vector_columns = ", ".join(
        f"v_{name}.embedding AS {name}_embedding_vector" for name in columns
    )
    joins = " ".join(
        f"LEFT JOIN vectors v_{name} ON v_{name}.text_value = given.{name}"
        for name in columns
    )
    texts_sql = f"SELECT unnest([{', '.join(columns)}]) FROM given"
    return f"(WITH given AS ({query}), vectors AS {text_vectors(texts_sql)} SELECT given.*, {vector_columns} FROM given {joins})"


VALIDATED_OUTPUTS = f"""(
    SELECT *, id IS NOT NULL AND {PASSES_CHECK} AND {is_storable("col1_embedding_vector")}
              AND {is_storable("col2_embedding_vector")} AS accepted
    FROM (SELECT *, CASE WHEN {has_text("col1")} THEN col1_embedding END AS col1_embedding_vector,
                    CASE WHEN {has_text("col2")} THEN col2_embedding END AS col2_embedding_vector
          FROM model_outputs)
)"""

LATEST_VALID_CHANGES = f"""(
    SELECT * FROM source_changes WHERE {PASSES_CHECK}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)"""

CHANGED_ROWS = embedded(
    f"SELECT id, col1, col2, employees, change_id FROM {LATEST_VALID_CHANGES} WHERE change_kind <> 'delete'"
)

_NUMBER_PATTERN = r"[ \t\r\n]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?[ \t\r\n]*"
PARSED_VECTOR_TEXTS = rf"""(
    SELECT text_id, id, source_column, vector_text, CASE WHEN {is_valid("numbers")} THEN numbers END AS embedding
    FROM (SELECT *, CASE WHEN regexp_full_match(vector_text, '[ \t\r\n]*\[{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*\][ \t\r\n]*')
                         THEN try_cast(regexp_extract_all(vector_text, '[-+.0-9eE]+') AS FLOAT[]) END AS numbers
          FROM vector_texts)
)"""
