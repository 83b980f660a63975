"""Output sinks. Each sink overwrites its contents atomically."""

from typing import Protocol

from pyspark.sql import DataFrame


class Target(Protocol):
    """An output table backed by files, the Spark catalog or a database."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. On failure, the table is unchanged."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
