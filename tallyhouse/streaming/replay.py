"""Replay stored feeds through the streaming pipelines in ingestion order.

Used to backfill new streaming tables. Rows are split by ingestion time into a few deliveries,
which are moved one at a time into a landing folder that the streams read from.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import null_safe_join, union_by_name
from tallyhouse.schemas import INGESTED_AT
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_lines import BYTES_PER_BATCH, NAMES_FOLDER, unpack_archive
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.partitioned import write_partitioned
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import drain

NUM_DELIVERIES = 3
_MIN_ROWS_PER_FILE = 15_000


class FileStreamReplay:
    """Manages a landing folder in the warehouse and its pending deliveries.

    A replay with the same `name` resumes where the last one stopped, so no row is replayed twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        deliveries: int = NUM_DELIVERIES,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ):
        self._spark = warehouse.spark
        self._deliveries = deliveries
        self._bytes_per_batch = bytes_per_batch
        self._folder = Folder(self._spark, warehouse.folder.path_of(f"replays/{name}"))

    def of_tables(self, *tables: DataFrame) -> list[DataFrame]:
        """Return one stream per table, all split at the same ingestion time boundaries."""
        delivery_col = self._delivery(
            union_by_name(df.select(INGESTED_AT) for df in tables)
        )

        def create_stream(table_index: int) -> DataFrame:
            df = tables[table_index]
            scheduled_df = df.withColumn("delivery", delivery_col)
            rows_per_file = self._rows_per_file(df)
            write = partial(
                write_partitioned,
                scheduled_df,
                "delivery",
                maxRecordsPerFile=rows_per_file,
            )
            landing_path = self._feed(f"table{table_index}", write)
            reader = self._spark.readStream.option(
                "maxBytesPerTrigger", self._bytes_per_batch
            )
            return reader.schema(df.schema).parquet(
                landing_path, recursiveFileLookup=True
            )

        return map_concurrently(self._spark, create_stream, range(len(tables)))

    def of_files(self, archive_df: DataFrame) -> str:
        """Stage an archive's CSV files and return the landing path. No file spans deliveries."""
        files_df = archive_df.groupBy("file_name").agg(
            F.min("landed_at").alias(INGESTED_AT)
        )
        schedule_df = files_df.select(
            "file_name", self._delivery(files_df).alias("delivery")
        )
        lines_df = null_safe_join(archive_df, schedule_df, ["file_name"])
        landing_path = self._feed(
            "files", lambda path: unpack_archive(lines_df, path, ["delivery"])
        )
        if self._folder.has(names_path := f"files/waiting/{NAMES_FOLDER}"):
            self._folder.move(names_path, f"files/landed/{NAMES_FOLDER}")
        return landing_path

    def run(self, *writers: DataStreamWriter) -> None:
        """Land the deliveries in order, running the streams after each until they catch up."""
        for delivery_index in range(self._deliveries):
            for feed in self._folder.names():
                if self._folder.has(
                    pending_path := f"{feed}/waiting/delivery={delivery_index}"
                ):
                    self._folder.move(pending_path, f"{feed}/landed/{delivery_index}")
            drain(*writers)

    def _feed(self, feed: str, write_deliveries: Callable[[str], None]) -> str:
        """Return a feed's landing path, staging its deliveries atomically on first use."""
        if not self._folder.has(feed):
            staging_path = f"unfinished/{uuid.uuid4().hex}"
            write_deliveries(self._folder.path_of(f"{staging_path}/waiting"))
            # This empty file triggers a batch even for an empty feed, so its tables get created.
            self._folder.create_text(f"{staging_path}/landed/opened", "")
            self._folder.move(staging_path, feed)
        return self._folder.path_of(f"{feed}/landed")

    def _rows_per_file(self, df: DataFrame) -> int:
        """Return a row limit that lets each delivery use all cores, even for a single-file table."""
        target_file_count = (
            self._deliveries * self._spark.sparkContext.defaultParallelism
        )
        return max(df.count() // target_file_count, _MIN_ROWS_PER_FILE)

    def _delivery(self, df: DataFrame) -> Column:
        """Return each row's delivery index, bucketing ingestion time into equal intervals."""
        min_time, max_time = df.agg(F.min(INGESTED_AT), F.max(INGESTED_AT)).first()
        delivery_col = lit(0)
        for index in range(1, self._deliveries if min_time else 1):
            cutoff = min_time + (max_time - min_time) * index / self._deliveries
            delivery_col = when(
                col(INGESTED_AT) > timestamp_literal(cutoff), index
            ).otherwise(delivery_col)
        return delivery_col
