"""A Parquet table in parts that changes by exchanging whole parts.

Data files are written once and never touched again.  A version is a small file
that names, for each part, the folder with its rows; a change writes the parts it
touches to a new folder and then the next version.  Readers see the version
before or after a change, never a mixture, and a change that stops half-way
leaves the table as it was.  Folders of older versions stay where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetseg.session import file_names, move, path_exists, read_text_file, write_text_file


class PartedTable:
    """Rows of ``schema`` below ``path``, dealt to parts by a column ``part`` that isn't returned."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def version(self) -> int:
        """Number of the current version; 0 before the first change."""
        return max((int(name) for name in file_names(self.spark, f"{self.path}/versions")), default=0)

    def _described(self) -> dict:
        number = self.version()
        return json.loads(read_text_file(self.spark, f"{self.path}/versions/{number}")) if number else {"folders": {}, "batches": []}

    def folders(self) -> dict[int, str]:
        """Where the rows of each part lie."""
        return {int(part): f"{self.path}/data/{run}/part={part}" for part, run in self._described()["folders"].items()}

    def batches(self) -> list[str]:
        """Names of all batches that changes have taken in."""
        return self._described()["batches"]

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some parts; only their files are opened."""
        chosen = [folder for part, folder in self.folders().items() if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def exchange(self, rows: DataFrame, parts: Sequence[int], batches: Sequence[str] = ()) -> None:
        """Let ``rows(part, ...)`` take the place of all rows in ``parts``.

        One change at a time: one that finds its version taken by another raises
        ``FileExistsError`` and leaves no trace in the table.
        """
        number, described, run = self.version() + 1, self._described(), uuid.uuid4().hex
        folder = f"{self.path}/data/{run}"
        rows.select("part", *self.schema.names).write.partitionBy("part").parquet(folder)
        held = {name.removeprefix("part=") for name in file_names(self.spark, folder) if name.startswith("part=")}
        left = {part: old for part, old in described["folders"].items() if int(part) not in parts}
        text = json.dumps({"folders": left | dict.fromkeys(sorted(held), run), "batches": [*described["batches"], *batches]})
        writing, target = f"{self.path}/writing/{run}", f"{self.path}/versions/{number}"
        write_text_file(self.spark, writing, text)
        if path_exists(self.spark, target):
            raise FileExistsError(f"version {number} of {self.path} was written meanwhile")
        move(self.spark, writing, target)
