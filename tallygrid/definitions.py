"""Reference SQL definitions of the queries.

Each deterministic query has an accompanying ``.sql`` file that defines its result as simply as
possible, without optimizing for scale. The files use DuckDB's dialect and read the shop's tables by
name, so they document the queries and allow a second engine to validate the results.
"""

from importlib import resources


def _read_resource(path: str) -> str:
    return resources.files(__package__).joinpath(path).read_text(encoding="utf-8")


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs in ``shared_terms.sql``, such as ``sale`` and ``product``, to a query."""
    return f"{_read_resource('shared_terms.sql')}SELECT * FROM (\n{query})"


def load_sql_definition(name: str) -> str:
    """Load a SQL definition such as ``"audits/orphan_sales"``, including the shared CTEs."""
    return with_shared_ctes(_read_resource(f"{name}.sql"))
