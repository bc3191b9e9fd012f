"""Reference SQL for validating query results against a second engine (DuckDB).

Each package keeps its statements in its ``sql`` directory. They query the twelve bronze tables,
assume the default business dates, and build on the CTEs in ``entities/sql/definitions.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_NUMBER = r"""CASE WHEN regexp_full_match({0},
    '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
    THEN try_cast({0} AS DECIMAL(38, 18)) END"""
_QUOTIENT = """(sign({0}) * sign({1}) * ((abs(({0}) * 100)::HUGEINT * 2 * {scale}
    + abs(({1}) * 100)::HUGEINT) // nullif(abs(({1}) * 200)::HUGEINT, 0)))::DECIMAL(30, 0)"""

# Shared SQL macros, invoked in statements as @name[argument; argument].
_SQL_MACROS = {
    "integer": f"try_cast(round({_NUMBER}) AS BIGINT)",
    "money": f"try_cast(round({_NUMBER}, 2) AS DECIMAL(10, 2))",
    "date": r"""CASE WHEN regexp_full_match({0}, '\d\d-\d\d-\d\d\d\d') AND {0} NOT LIKE '%0000'
        THEN try_strptime({0}, '%d-%m-%Y')::DATE END""",
    "squash": r"trim(regexp_replace({0}, '[\s\v]+', ' ', 'g'), ' ')",
    "title": r"""array_to_string(list_transform(string_split(lower({0}), ''), lambda c, i:
        if(i = 1 OR regexp_matches(substr(lower({0}), i - 1, 1), '[\s\v!-&(-/:-<>-@\[-_{{-~]'),
        upper(c), c)), '')""",
    "placeholder": "trim({0}, ' ') IN ('', 'None', 'NA', 'N/A', 'null')",
    "digits": "regexp_replace({0}, '[^0-9]', '', 'g')",
    "run": "(1 + ({0} >= DATE '2024-01-01')::INT + ({0} >= DATE '2024-08-01')::INT)",
    "latest": "row_number() OVER (PARTITION BY {0} ORDER BY loaded_at DESC, row_id DESC) = 1",
    "in_force": "{0}.effective_start_date::DATE <= {1} AND {1} < {0}.effective_end_date::DATE",
    "amount": "coalesce({0}, 0)::DECIMAL(18, 2)",
    "count": "coalesce({0}, 0)::BIGINT",
    "tenths": f"({_QUOTIENT.replace('{scale}', '10')} * 0.1)::DECIMAL(18, 1)",
    "ratio": f"({_QUOTIENT.replace('{scale}', '100')} * 0.01)::DECIMAL(18, 2)",
    "percent": f"({_QUOTIENT.replace('{scale}', '10000')} * 0.01)::DECIMAL(18, 2)",
    "line_totals": """count(*) AS lines, count(*) FILTER (is_returned) AS returned,
        sum(qty)::BIGINT AS units, sum(total_transaction)::DECIMAL(18, 2) AS gross,
        sum(refund_amount)::DECIMAL(18, 2) AS refunds, sum(net_revenue)::DECIMAL(18, 2) AS net""",
    # Arguments: the rows deduplicated per load, the business key, the tracked columns.
    "versions": """WITH flagged AS (
            SELECT *, row({2}) IS DISTINCT FROM lag(row({2})) OVER w AS opens,
                lead(loaded_at, 1, TIMESTAMP '9999-12-31') OVER w AS effective_end_date
            FROM {0} WINDOW w AS (PARTITION BY {1} ORDER BY loaded_at)),
        dated AS (
            SELECT *, max(loaded_at) FILTER (opens) OVER (PARTITION BY {1} ORDER BY loaded_at)
                AS effective_start_date
            FROM flagged)
        SELECT *, year(effective_end_date) = 9999 AS is_current FROM dated
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {1}, effective_start_date)""",
}


def statement(package: str, name: str) -> str:
    """Render a package's ``sql/<name>.sql`` as a self-contained SELECT with macros expanded."""
    definitions = _read_sql("tillhouse.entities", "definitions")
    sql = f"WITH\n{definitions}\nSELECT * FROM (\n{_read_sql(package, name)})"
    return re.sub(
        r"@(\w+)\[([^\]]*)\]",
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split("; ")),
        sql,
    )


def list_statement_names(package: str) -> list[str]:
    """Return the sorted names of a package's SQL statements."""
    files = resources.files(package).joinpath("sql").iterdir()
    return sorted(file.name.removesuffix(".sql") for file in files)


def _read_sql(package: str, name: str) -> str:
    return (
        resources.files(package).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )
