"""Tables that a stream updates part by part, without ever changing a written file.

Each batch writes new versions of the parts it touches (days, say) to a folder of its own, and
then one small list of these parts.  The list makes them valid.  A part's current rows are those
of the last batch that lists it.  A batch that is stopped or repeated writes the same folder
again and sees only earlier versions, so it can neither lose nor repeat rows.

Old versions stay until someone removes them; nothing reads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class VersionedTable:
    """A table under ``path`` in parts named by the text column ``part``, which its files leave out."""

    spark: SparkSession
    path: str
    part: str
    schema: T.StructType

    def versions(self, before: int | None = None) -> dict[str, int]:
        """The last batch (before a given one) of every part; one entry per part, not per row."""
        try:
            listed = self.spark.read.schema("part string, batch long").parquet(f"{self.path}/parts")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        listed = listed if before is None else listed.where(F.col("batch") < before)
        return {r["part"]: r["last"] for r in listed.groupBy("part").agg(F.max("batch").alias("last")).collect()}

    def read(self, parts: list[str] | None = None, before: int | None = None) -> DataFrame:
        """Current rows, of all parts or of some; only their files are opened."""
        known = self.versions(before)
        wanted = known if parts is None else [p for p in parts if p in known]
        paths = [f"{self.path}/rows/batch={known[p]}/{self.part}={p}" for p in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, parts: list[str], batch: int) -> None:
        """Replace ``parts`` by ``rows``, whose column ``part`` names the part of each row.

        The written files are balanced within each part, so a large part is many files.
        """
        (rows.select(*self.schema.fieldNames(), self.part).hint("rebalance", self.part)
         .write.mode("overwrite").partitionBy(self.part).parquet(f"{self.path}/rows/batch={batch}"))
        filled = {r[0] for r in self.spark.read.parquet(f"{self.path}/rows/batch={batch}").select(F.col(self.part).cast("string")).distinct().collect()} \
            if parts else set()
        listed = self.spark.createDataFrame([(p, batch) for p in parts if p in filled], "part string, batch long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/parts/of={batch}")
