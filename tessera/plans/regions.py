"""Day tables kept by region, so that a compaction costs what changed since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cells as C
from tessera.operators.layout import region_of
from tessera.plans.tables import REGION_SPLITS
from tessera.plans.writes import COMPACT_VERSIONS
from tessera.session import fresh_dir
from tessera.sources.store import PartitionedStore, cell_schema
from tessera.sources.tables import read_table

PART = "day_region"
REGION_SCHEMA = T.StructType([T.StructField(PART, T.StringType()), T.StructField("region", T.IntegerType()), *cell_schema().fields])
_SORTED = [PART, "row_key", "family", "qualifier"]


class RegionTable:
    """Compacted cells and cells appended since, both with one partition per day and region."""

    def __init__(self, spark: SparkSession, root: str, splits: list[str]):
        self.compacted = PartitionedStore(spark, f"{root}/compacted", PART, REGION_SCHEMA)
        self.appended = PartitionedStore(spark, f"{root}/appended", PART, REGION_SCHEMA)
        self.splits = splits

    def append(self, cells: DataFrame) -> None:
        """Add cells without touching what is stored."""
        region = region_of(F.col("row_key"), self.splits)
        placed = cells.withColumn("region", region).withColumn(PART, F.concat_ws("/", "day", "region"))
        self.appended.append(placed.repartitionByRange(PART, "row_key"))

    def compact(self, max_versions: int = COMPACT_VERSIONS) -> list[str]:
        """Fold appended cells into their regions; returns the regions rewritten.

        Of equal versions an appended cell beats a compacted one, then the highest seq
        counts; each column keeps its newest max_versions.  Other regions keep their files.
        """
        seen = self.appended.files()
        regions = sorted(seen)
        if not regions:
            return []
        old = self.compacted.read(regions).withColumn("_new", F.lit(False))
        both = old.unionByName(self.appended.read(regions).withColumn("_new", F.lit(True)))
        kept = C.newest_versions(both, max_versions, order=F.struct("_new", "seq"))
        ordered = kept.repartitionByRange(PART, "row_key").sortWithinPartitions(*_SORTED, F.col("ts").desc())
        self.compacted.replace(ordered, regions)
        # Stopped before this line, the next run folds the same cells in again, to the same result.
        self.appended.replace(self.appended.spark.createDataFrame([], REGION_SCHEMA), regions, seen=seen)
        return regions


def compact_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the regions that late cells fell into; every cell after, and whether its region
    was rewritten."""
    table = RegionTable(spark, fresh_dir(spark, "compact_regions"), REGION_SPLITS)
    table.append(read_table(spark, folder, "gps_cells"))
    table.compact()
    table.append(read_table(spark, folder, "late_cells"))
    rewritten = F.col(PART).isin(table.compact())
    return table.compacted.read().select("day", "region", *C.VERSION[1:], "value", rewritten.alias("rewritten"))
