"""Writes deliveries in the feed's own file formats, the counterpart of
:class:`paddock.sources.deliveries.FeedFolders`, for partners and archives that take files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.deliveries import FEED_FILES, FeedFolders

#: Rows of one JSON document that spans lines.  Readers keep such a document in memory.
ROWS_PER_DOCUMENT = 100_000


def write_feed(lines: DataFrame, feed: FeedFolders, dataset: str, file_date: str,
               null_fields: bool = False, rows_per_document: int = ROWS_PER_DOCUMENT,
               compression: str = "none") -> None:
    """Writes one delivery's lines of a dataset into the folder of its date.

    ``null_fields`` keeps JSON fields without a value, which are left out otherwise.  Files are
    plain unless a ``compression`` such as gzip is named; :class:`FeedFolders` reads either.
    """
    spec, path = FEED_FILES[dataset], feed.path(dataset, file_date)
    keep = {"ignoreNullFields": str(not null_fields).lower()}
    if not spec.multi_line:
        (lines.write.mode("overwrite").format(spec.fmt)
         .options(**spec.writing, **keep, compression=compression).save(path))
        return
    documents = -(-lines.count() // rows_per_document) or 1
    row = F.struct(*[F.col(f"`{c}`") for c in lines.columns])
    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(documents))
    (lines.select(number.alias("document"), row.alias("row"))
     .groupBy("document").agg(F.collect_list("row").alias("rows"))
     .select(F.to_json("rows", {"pretty": "true", **keep}))
     .write.mode("overwrite").option("maxRecordsPerFile", 1).text(path, compression=compression))
