"""DuckDB SQL that states what reading the feed's files gives. The tests compare the two."""

from tallyhouse.functions.sql import (
    DECIMAL_PATTERN,
    LANDING_OBJECTS,
    json_field_type,
    json_field_text,
)
from tallyhouse.schemas import DOUBLE, EXPORT_FIELDS, FEED_FIELDS, TEXT, FeedField


def _json_value_sql(field: FeedField) -> str:
    text = json_field_text(field.name)
    if field.kind == TEXT:
        return f"{text} AS {field.column}"
    kinds = "'integer', 'decimal'" if field.kind == DOUBLE else "'integer'"
    value = f"TRY_CAST({text} AS {field.kind.simpleString()})"
    return f"CASE WHEN {json_field_type(field.name)} IN ({kinds}) THEN {value} END AS {field.column}"


def _csv_value_sql(position: int, field: FeedField) -> str:
    cell = f"nullif(cells[{position}], '')"
    number = f"CASE WHEN regexp_full_match({cell}, '{DECIMAL_PATTERN}') THEN {cell}::DOUBLE END"
    whole = f"CASE WHEN {number} = trunc({number}) THEN TRY_CAST({number} AS INT) END"
    return f"{ {TEXT: cell, DOUBLE: number}.get(field.kind, whole) } AS {field.column}"


LANDING_RECORDS = f"""
SELECT file_name, {", ".join(map(_json_value_sql, FEED_FIELDS))} FROM {LANDING_OBJECTS}
"""

_CSV_CELLS = """(
    SELECT file_name, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM export_lines WHERE regexp_matches(line_text, '\\S')
)"""

EXPORT_CSV_SCAN = f"""
SELECT file_name, {", ".join(_csv_value_sql(n, field) for n, field in enumerate(EXPORT_FIELDS, 1))}
FROM {_CSV_CELLS} WHERE trim(cells[1], ' ') <> 'TransactionID'
"""
