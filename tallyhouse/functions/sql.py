"""DuckDB SQL for the shared expressions, from which the packages' ``sql`` modules are built.

Those modules state each query's result a second time, plainly and without regard for scale. The
tests compare the two; nothing in the jobs depends on them.
"""


def _strict_timestamp_sql(column: str, shape: str, pattern: str) -> str:
    time = f"try_strptime({column}, '{pattern}')"
    return f"CASE WHEN regexp_full_match({column}, '{shape}') AND year({time}) > 0 THEN {time} END"


TRANSACTION_TIME = _strict_timestamp_sql(
    "transaction_date", r"\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"
)
DELIVERY_TIME = _strict_timestamp_sql(
    "ingested_at", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"
)
AMOUNT = "CASE WHEN isfinite(transaction_amount) THEN transaction_amount ELSE 0 END"
DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

CALENDAR = """(
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS date
    FROM generate_series(DATE '2019-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
)"""

CALENDAR_COLUMNS = """
    date_key, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    dayname(date) AS day_name, (dayofweek(date) + 1)::INT AS day_of_week,
    weekofyear(date)::INT AS week_of_year, quarter(date)::INT AS quarter,
    isodow(date) > 5 AS is_weekend"""

# The non-blank landing lines; ``doc`` is null unless the line is one complete JSON object.
LANDING_OBJECTS = r"""(
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                           'NaN|Inf|,\s*[}\]]')
                   THEN line_text END::JSON AS doc
    FROM landing_lines WHERE regexp_matches(line_text, '\S')
)"""


def json_kind(value: str) -> str:
    """The kind of a JSON value, with numbers told apart by how they are written."""
    return rf"""CASE WHEN {value} IS NULL THEN 'missing'
        WHEN regexp_full_match(({value})::VARCHAR, '-?\d+') THEN 'integer'
        WHEN json_type({value}) = 'DOUBLE' THEN 'decimal'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type({value})) END"""


def json_field_type(name: str) -> str:
    """The kind of a top-level field of ``doc``."""
    return json_kind(f"json_extract(doc, '/{name}')")


def json_field_text(name: str) -> str:
    """A top-level field of ``doc`` as text."""
    return f"json_extract_string(doc, '/{name}')"
