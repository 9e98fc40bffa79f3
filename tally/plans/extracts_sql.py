"""Expected results as SQL (DuckDB dialect) for the extract checks."""

from tally.sources import tables


def _checks() -> str:
    parts = []
    for name, (required, key) in tables.REQUIRED.items():
        for column in required:
            parts.append(
                f"SELECT '{name}' AS table_name, 'required value missing' AS rule, '{column}' AS column_name, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS violations FROM {name}"
            )
        if key:
            parts.append(
                f"SELECT '{name}', 'identifier repeated', '{key}', "
                f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {name} GROUP BY {key} HAVING count(*) > 1)"
            )
    parts.append(
        "SELECT 'sales_order_line', 'copies differ', 'line_id', count(*) FROM "
        "(SELECT line_id FROM (SELECT DISTINCT * FROM sales_order_line) GROUP BY line_id HAVING count(*) > 1)"
    )
    return "\nUNION ALL\n".join(parts)


EXTRACT_CHECKS = _checks()
