"""A streaming file source that tests can append rows to."""

import os
import uuid

import pyarrow.parquet as pq

from meterloom.sources.catalog import SCHEMAS
from meterloom.streaming.tables import read_feed
from tests.support import make_arrow_table


class Feed:
    def __init__(self, spark, folder, table, files_per_batch=1000):
        self.folder = folder / table
        self.schema = SCHEMAS[table]
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table, files_per_batch)

    def deliver(self, *rows) -> None:
        staging_path = self.folder / "_unfinished"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        # Spark's file source processes files in order of modification time.
        os.utime(staging_path, (0, len(list(self.folder.iterdir()))))
        staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")
