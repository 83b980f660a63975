"""Reference DuckDB SQL for queries with fully specified results. Not designed to scale."""

from importlib import resources


def load_corpus_sql_definition(name: str) -> str:
    """Return the SQL statement in ``<name>.sql``, which queries the ``documents`` table."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
