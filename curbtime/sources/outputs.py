"""The output folder for a job's tables and reports."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from curbtime.sources import storage
from curbtime.sources.tables import read_table, write_table


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named job outputs.

    Rerunning the job overwrites those outputs and leaves other files in the folder untouched.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, prefix: str) -> Self:
        """Return the output folder at ``root``, defaulting to a new path in the shared folder."""
        return cls(
            spark,
            str(root).rstrip("/") if root else storage.new_shared_path(spark, prefix),
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> Self:
        """Return a subfolder for one stage of a larger job."""
        return type(self)(self.spark, self.path(name))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size and return a DataFrame over the written files.

        The format is CSV if the name ends in ``.csv``, otherwise Parquet.
        """
        write_table(df, self.path(name), replace=True)
        return read_table(self.spark, self.path(name), df.schema, multiline=True)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a small table as a single CSV file in the folder ``<name>.csv``."""
        write_table(df.coalesce(1), self.path(f"{name}.csv"), replace=True)

    def summary(self, name: str, content: dict[str, Any]) -> None:
        """Write a small summary to ``<name>.json``."""
        storage.write_json(self.spark, self.path(f"{name}.json"), content)

    def read_summary(self, name: str) -> dict[str, Any] | None:
        """Read the content written by ``summary``, or return ``None`` if there is none."""
        return storage.read_json(self.spark, self.path(f"{name}.json"))

    def revoke_summary(self, name: str) -> None:
        """Invalidate a summary before the outputs it describes are overwritten."""
        storage.invalidate_json(self.spark, self.path(f"{name}.json"))
