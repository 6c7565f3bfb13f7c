"""Incrementally load dumps into a table in arrival order, tracking progress with load markers."""

import math
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Row
from pyspark.sql.functions import col, unix_micros

from mastbook.sources.dumps import Dumps
from mastbook.storage.files import make_folder, list_names

LOAD_MARKERS_DIR = "_loaded"


def load_pending(
    dumps: Dumps,
    folder: str,
    process_batch: Callable[[Dumps], None],
    loads: int = 1,
    reload_dates: Collection[date] = (),
) -> None:
    """Process the primary dumps not yet loaded into ``folder``, in up to ``loads`` batches.

    Each completed batch writes one marker per dump, named after its date, arrival time and size, so
    pending dumps can be found without opening them. A dump that has since grown or been redelivered
    no longer matches its marker and is reloaded, as are the dumps for ``reload_dates``.
    ``process_batch`` must overwrite existing data for a dump's date, so that retrying an
    interrupted batch is idempotent.
    """
    spark = dumps.files.sparkSession
    primary = dumps.primary()
    # Safe to collect: there is one primary dump per technology and date, whatever the network size.
    files = primary.files.withColumn("arrival", unix_micros("modified_at")).collect()
    file_sizes = dumps.source.dump_sizes(primary.file_ids)

    def get_marker(file: Row) -> str:
        return f"{file.tech}_{file.dump_date}_{file.arrival}_{file_sizes[file.file_id]}"

    markers = set(list_names(spark, f"{folder}/{LOAD_MARKERS_DIR}"))
    pending = [
        file
        for file in files
        if get_marker(file) not in markers or file.dump_date in reload_dates
    ]
    pending.sort(key=lambda file: (file.modified_at, file.file_id))
    batch_size = max(1, math.ceil(len(pending) / loads))
    for start in range(0, len(pending), batch_size):
        batch = pending[start : start + batch_size]
        process_batch(
            dumps.where(col("file_id").isin([file.file_id for file in batch]))
        )
        for file in batch:
            make_folder(spark, f"{folder}/{LOAD_MARKERS_DIR}/{get_marker(file)}")
