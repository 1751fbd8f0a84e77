"""The stored library: books and annotations as numbered Parquet snapshots.

Layout under a library root::

    snapshot=<n>/books/bucket=<b>/        written first
    snapshot=<n>/annotations/bucket=<b>/  written last
    snapshot=<n>/buckets/                 which snapshot holds each bucket's rows
    snapshot=<n>/rejects/, snapshot=<n>/report/, snapshot=<n>/book_map/
    _commits/                  append-only log; a snapshot exists once logged

Both tables are dealt into buckets by book. A load writes the buckets of the books it
touches; for all others the snapshot points to the earlier one that wrote them last.

A snapshot is committed by appending one row to ``_commits`` after both tables
are complete, so a partly written snapshot is never read. A new snapshot always
gets a number above every committed one; the snapshot being read is never
overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginalia import schemas
from marginalia.functions.location import (
    location_json,
    location_json_problem,
    parse_location,
)
from marginalia.session import COMPRESSION

COMMITS = T.StructType(
    [
        T.StructField("snapshot", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("last_file_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


BUCKETS = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("snapshot", T.LongType()),
    ]
)
#: Buckets of a library. A library keeps the number it was written with, so this must not change.
BUCKET_COUNT = 64
#: The tables in buckets, and the column that names the book.
_BOOK_ID = {"books": "id", "annotations": "book_id"}


def bucket_of(book_id: str) -> Column:
    """The bucket of a book's rows; rows without a book are in bucket 0."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(book_id).cast("long")), F.lit(BUCKET_COUNT)), F.lit(0)).cast("int").alias("bucket")


class UnreadableLocation(ValueError):
    """A stored location is neither empty nor a JSON object of integer members."""


@dataclass(frozen=True)
class Library:
    books: DataFrame  # id, isbn, name, authors ('' for NULL)
    annotations: DataFrame  # id, book_id, text, location struct, ts, origin, type
    snapshot: Snapshot | None = None  # where the tables are stored, if a store has them


@dataclass(frozen=True)
class Snapshot:
    store: LibraryStore
    number: int

    def split_annotations(self, buckets: list[int]) -> tuple[DataFrame, DataFrame]:
        """The stored annotations in ``buckets`` and all others; reading one part reads no file of the other."""
        others = [b for b in range(BUCKET_COUNT) if b not in buckets]
        return tuple(parse_annotations(self.store.read_table(self.number, "annotations", part), check=False) for part in (buckets, others))


def empty_library(spark: SparkSession) -> Library:
    books = spark.createDataFrame([], schemas.BOOKS)
    ann = spark.createDataFrame([], schemas.ANNOTATIONS_STORED)
    return Library(books=books, annotations=parse_annotations(ann, check=False))


def normalize_books(books: DataFrame) -> DataFrame:
    return books.select(
        F.col("id").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("isbn", "name", "authors")],
    )


def parse_annotations(stored: DataFrame, *, check: bool = True) -> DataFrame:
    """Stored annotations with location read back into a struct; NULL text columns as ''.

    With ``check``, a location that is not '', '{}' or a JSON object whose known
    members are integers stops the job with an error naming the row's id.
    """
    if check:
        bad = (
            stored.select("id", location_json_problem(F.col("location")).alias("problem"))
            .where(F.col("problem").isNotNull())
            .orderBy("id")
            .limit(1)
            .collect()
        )
        if bad:
            raise UnreadableLocation(f"annotation {bad[0]['id']}: unreadable location ({bad[0]['problem']})")
    return stored.select(
        F.col("id").cast("long"),
        F.col("book_id").cast("long"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        parse_location(F.col("location")).alias("location"),
        F.col("ts").cast("timestamp"),
        F.coalesce(F.col("origin"), F.lit("")).alias("origin"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
    )


def annotations_for_storage(annotations: DataFrame) -> DataFrame:
    """Annotations as written: canonical JSON location, NULL text columns as ''."""
    return annotations.select(
        "id",
        "book_id",
        F.coalesce("text", F.lit("")).alias("text"),
        location_json(F.col("location")).alias("location"),
        "ts",
        F.coalesce("origin", F.lit("")).alias("origin"),
        F.coalesce("type", F.lit("")).alias("type"),
    )


class LibraryStore:
    """Numbered snapshots of a library under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, snapshot: int, table: str) -> str:
        return f"{self.root}/snapshot={snapshot}/{table}"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log must not pass for an empty library
            return self.spark.createDataFrame([], COMMITS)

    def latest(self) -> dict | None:
        row = self.commits().orderBy(F.col("snapshot").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def has_label(self, label: str) -> bool:
        return self.commits().where(F.col("label") == label).limit(1).count() > 0

    def bucket_places(self, snapshot: int | None) -> dict[tuple[str, int], int]:
        """The snapshot that holds each table's bucket, as seen from ``snapshot``; buckets without rows are left out."""
        if snapshot is None:
            return {}
        rows = self.spark.read.schema(BUCKETS).parquet(self._path(snapshot, "buckets")).collect()
        return {(row["table"], row["bucket"]): row["snapshot"] for row in rows}

    def read_table(self, snapshot: int, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as of a snapshot; only the given ``buckets`` of it, if any are named."""
        if table not in _BOOK_ID:
            return self.spark.read.parquet(self._path(snapshot, table))
        paths = [
            f"{self._path(place, table)}/bucket={bucket}"
            for (name, bucket), place in sorted(self.bucket_places(snapshot).items())
            if name == table and (buckets is None or bucket in buckets)
        ]
        schema = schemas.BOOKS if table == "books" else schemas.ANNOTATIONS_STORED
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> Library:
        """The newest committed snapshot, or an empty library when there is none.

        Locations are not checked again, as ``write`` has put them into their canonical form.
        """
        last = self.latest()
        if last is None:
            return empty_library(self.spark)
        n = last["snapshot"]
        books = normalize_books(self.read_table(n, "books"))
        ann = self.read_table(n, "annotations")
        return Library(books=books, annotations=parse_annotations(ann, check=False), snapshot=Snapshot(self, n))

    def _write_buckets(self, snapshot: int, table: str, rows: DataFrame, buckets: list[int] | None) -> list[tuple[str, int, int]]:
        """Write a table's rows, or those in ``buckets``; returns where the buckets that have rows are."""
        rows = rows.withColumn("bucket", bucket_of(_BOOK_ID[table]))
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        path = self._path(snapshot, table)
        # One file for each bucket, or several for a very large one.
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path, compression=COMPRESSION)
        written = self.spark.read.schema(T.StructType([*rows.drop("bucket").schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
        return [(table, row["bucket"], snapshot) for row in written.select("bucket").distinct().collect()]

    def write(
        self,
        library: Library,
        *,
        label: str,
        last_file_id: int | None,
        rejects: DataFrame | None = None,
        report: DataFrame | None = None,
        book_map: DataFrame | None = None,
        buckets: list[int] | None = None,
    ) -> int:
        """Write a new snapshot (books first, annotations last) and commit it.

        With ``buckets``, only rows in these are written (``library`` need not have others), and
        the rest of the newest snapshot stays as it is.
        ``book_map`` tells what became of the books of a merge: old_book_id, book_id.
        """
        last = self.latest()
        n = (last["snapshot"] if last else 0) + 1
        places = {} if buckets is None else {key: place for key, place in self.bucket_places(last and last["snapshot"]).items() if key[1] not in buckets}
        written = self._write_buckets(n, "books", library.books, buckets)
        for name, table in (("rejects", rejects), ("report", report), ("book_map", book_map)):
            if table is not None:
                table.write.mode("overwrite").parquet(self._path(n, name), compression=COMPRESSION)
        written += self._write_buckets(n, "annotations", annotations_for_storage(library.annotations), buckets)
        rows = [(*key, place) for key, place in places.items()] + written
        self.spark.createDataFrame(rows, BUCKETS).coalesce(1).write.mode("overwrite").parquet(self._path(n, "buckets"))
        self.spark.createDataFrame(
            [(n, label, last_file_id, datetime.now(timezone.utc).replace(tzinfo=None))], COMMITS
        ).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return n
