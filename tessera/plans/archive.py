"""Deletes that can be undone: what leaves the day tables goes into an archive first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cells as C
from tessera.operators.layout import file_number
from tessera.plans.tables import FILES_PER_REGION, REGION_SPLITS
from tessera.session import fresh_dir, run_name
from tessera.sources.store import KEY_FILTERS, PartitionedStore, cell_schema
from tessera.sources.tables import read_table

PART = "day_file"
FILE_SCHEMA = T.StructType([T.StructField(PART, T.StringType()), *cell_schema().fields])
ARCHIVED = ["seq", *C.VERSION, "value", "req_id"]


class ArchivedTable:
    """Day tables whose every file is a partition of its own, so that a delete rewrites only files
    that hold deleted cells.

    splits and files_per_region set how many files a day has; a row's cells share one.
    """

    def __init__(self, spark: SparkSession, root: str, splits: list[str], files_per_region: int = FILES_PER_REGION):
        self.root = root
        self.cells = PartitionedStore(spark, f"{root}/cells", PART, FILE_SCHEMA, **KEY_FILTERS)
        self.splits = splits
        self.files_per_region = files_per_region

    def _placed(self, cells: DataFrame) -> DataFrame:
        number = file_number(F.col("row_key"), self.splits, self.files_per_region)
        return cells.withColumn(PART, F.concat_ws("/", "day", number))

    def add(self, cells: DataFrame) -> None:
        """Store cells; the files that they belong to are written anew."""
        placed = self._placed(cells)
        parts = [r[0] for r in placed.select(PART).distinct().collect()]
        self._rewrite(self.cells.read(parts).unionByName(placed, allowMissingColumns=True), parts)

    def _rewrite(self, cells: DataFrame, parts: list[str]) -> None:
        in_order = cells.repartition(PART).sortWithinPartitions(PART, *C.COLUMN[1:], F.col("ts").desc())
        self.cells.replace(in_order, parts)

    def delete(self, requests: DataFrame) -> DataFrame:
        """Move the cells that requests cover into a new archive, and return it.

        The archive is complete before a cell is deleted.  Stopped in between, the same delete can
        run again: it archives the same cells once more, and restoring either copy is enough.
        """
        path = f"{self.root}/archive/{run_name()}"
        marked = C.covering_request(self.cells.read(), requests)
        marked.where("req_id is not null").select(PART, *ARCHIVED).write.parquet(path)
        archive = self.cells.spark.read.parquet(path)
        parts = [r[0] for r in archive.select(PART).distinct().collect()]
        left = C.covering_request(self.cells.read(parts), requests).where("req_id is null")
        self._rewrite(left.drop("req_id"), parts)
        return archive.select(*ARCHIVED)

    def restore(self, archive: DataFrame) -> None:
        """Put archived cells back; those that are in the tables already stay as they are."""
        parts = [r[0] for r in self._placed(archive).select(PART).distinct().collect()]
        present = self.cells.read(parts).select("day", "row_key", "seq")
        self.add(archive.drop("req_id").join(present, ["day", "row_key", "seq"], "left_anti"))


def delete_with_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested cells from the stored day tables; the archive of exactly those cells."""
    table = ArchivedTable(spark, fresh_dir(spark, "delete_with_archive"), REGION_SPLITS)
    table.add(read_table(spark, folder, "gps_cells"))
    return table.delete(read_table(spark, folder, "delete_requests"))
