"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements share no code with the Spark plans and are written for readability rather than scale.
The tests compare each query against its reference statement, if it has one.
"""

from importlib.resources import files

# Common table expressions that any statement may use.
_SHARED_SQL_NAME = "trade_relations"


def load_statements() -> dict[str, str]:
    """Load a self-contained statement for each query expressible in SQL, keyed by query name."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }
    shared_ctes = sql_by_name.pop(_SHARED_SQL_NAME)
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
