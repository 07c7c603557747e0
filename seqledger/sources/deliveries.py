"""A landing zone that stores each feed delivery in a numbered partition, ``FEED/delivery=N``.

Deliveries are visible only once complete and their numbers increase monotonically, so a reader can
use the number as a high-water mark. File modification times would not work: they are set when a
task writes the file, which may be long before the delivery completes. Each feed supports only one
writer at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from seqledger import files
from seqledger.sources.landing import exclude_landed_records
from seqledger.sources.schemas import SOURCE_SCHEMAS
from seqledger.storage.schema import Schema

_DELIVERY_PREFIX = "delivery="


class Deliveries:
    """Reads and writes the deliveries of all feeds under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def land(self, feed: str, records: DataFrame) -> None:
        """Write a new delivery, skipping changes that have already landed."""
        SOURCE_SCHEMAS[feed].require(records, feed)
        folder = f"{self.folder}/{feed}"
        if self.last(feed):
            records = exclude_landed_records(records, self.read(feed))
        existing_names = (
            files.list_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )
        writer = records.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("compression", files.COMPRESSION)
        writer.parquet(
            f"{folder}/{_DELIVERY_PREFIX}{max(_numbers(existing_names), default=0) + 1}"
        )

    def last(self, feed: str) -> int:
        """Return the feed's latest completed delivery number, or 0 if there is none."""
        return max(self._complete(feed), default=0)

    def read(self, feed: str, numbers: range | None = None) -> DataFrame:
        """Read completed deliveries with a ``delivery`` column, limited to ``numbers`` if given."""
        schema = SOURCE_SCHEMAS[feed] + Schema("delivery int")
        folder = f"{self.folder}/{feed}"
        selected = [
            number
            for number in self._complete(feed)
            if numbers is None or number in numbers
        ]
        if not selected:
            return schema.frame(self.spark)
        reader = self.spark.read.schema(schema.ddl).option("basePath", folder)
        return reader.parquet(
            *(
                files.escape_glob(f"{folder}/{_DELIVERY_PREFIX}{number}")
                for number in selected
            )
        )

    def _complete(self, feed: str) -> list[int]:
        return _numbers(
            files.list_completed_subdirs(self.spark, f"{self.folder}/{feed}")
        )


def _numbers(names: list[str]) -> list[int]:
    return [
        int(name.removeprefix(_DELIVERY_PREFIX))
        for name in names
        if name.startswith(_DELIVERY_PREFIX)
    ]
