"""What the devices and web exports of a load contributed to the library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginalia.operators.annotations import KEY, with_text_id


def library_by_device(files: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per device: its files, its annotations, those no other device has, and those it had first.

    ``mentions`` have book_id and text (or its id), the key of their annotation. Files without a device
    count as one device.
    """
    held = with_text_id(mentions).join(files.select("file_id", "device"), "file_id").groupBy(*KEY, "device").agg(
        F.min(F.struct("file_id", "rec_seq")).alias("first")
    )
    keys = held.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_devices"), F.min(F.struct("first", "device")).alias("earliest")
    )

    def counts(df: DataFrame, device: Column, **numbers: Column) -> DataFrame:
        names = ("n_files", "n_annotations", "n_exclusive", "n_first")
        return df.groupBy(device.alias("device")).agg(*(numbers.get(n, F.lit(0)).cast("long").alias(n) for n in names))

    one = F.count(F.lit(1))
    parts = (
        counts(files, F.col("device"), n_files=one)
        .unionByName(counts(held, F.col("device"), n_annotations=one))
        # The only device of an annotation is also its first.
        .unionByName(counts(keys, F.col("earliest.device"), n_first=one, n_exclusive=F.count_if(F.col("n_devices") == 1)))
    )
    return parts.groupBy("device").agg(*(F.sum(n).alias(n) for n in parts.columns[1:]))


def popular_passages(files: DataFrame, mentions: DataFrame) -> DataFrame:
    """Stretches of a book's locations that the same number of devices highlighted, two at least.

    ``mentions`` are highlights with book_id and a first location. Rows are reduced to one for
    each first location before any window, so a window holds no more rows than a book has
    locations, however many files repeat them.
    """
    start, end = F.col("location.locationStart"), F.col("location.locationEnd")
    spans = (
        mentions.where(start.isNotNull())
        .join(files.select("file_id", "device"), "file_id")
        .groupBy("book_id", "device", start.alias("first"))
        .agg(F.max(F.greatest(start, end)).alias("last"))
    )
    # Cut from each span what earlier spans of the device cover, so that it counts once at a location.
    earlier = Window.partitionBy("book_id", "device").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    own = spans.withColumn("first", F.greatest("first", F.max("last").over(earlier) + 1)).where("first <= last")
    changes = (
        own.select("book_id", F.explode(F.array(
            F.struct(F.col("first").alias("at"), F.lit(1).alias("change")),
            F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")),
        )).alias("c"))
        .groupBy("book_id", "c.at")
        .agg(F.sum("c.change").alias("change"))
        .where("change != 0")
    )
    by_place = Window.partitionBy("book_id").orderBy("at")
    return (
        changes.select(
            "book_id", F.col("at").alias("location_start"), (F.lead("at").over(by_place) - 1).alias("location_end"),
            F.sum("change").over(by_place.rowsBetween(Window.unboundedPreceding, 0)).alias("n_devices"),
        )
        .where("n_devices >= 2")
    )


def personal_notes(records: DataFrame, mentions: DataFrame, merged: DataFrame) -> DataFrame:
    """The distinct personal notes of each annotation, with the number of records that carry them.

    ``records`` are web export records with their fields, the note being the last one;
    ``mentions`` tell the annotation key of the valid ones, ``merged`` the id of each key.
    """
    notes = records.select("file_id", "rec_seq", F.try_element_at("fields", F.lit(-1)).alias("note")).where("note != ''")
    return (
        notes.join(mentions.select("file_id", "rec_seq", "book_id", "text"), ["file_id", "rec_seq"])
        .join(merged.select("book_id", "text", F.col("id").alias("annotation_id")), ["book_id", "text"])
        .groupBy("annotation_id", "book_id", "note")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
