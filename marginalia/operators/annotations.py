"""Annotation merge: one row per (book_id, exact text), fields chosen by arrival order.

Over a key's rows in load order (its stored row first):

* location: the first of the final run of non-empty locations; empty when the last
  row's location is empty (a kept location beats a new one, an empty one erases it);
* ts: the last value outside Unix second 0, else the last value;
* origin, type: the last value that is not '', else '';
* id: the stored id, else a new id in order of the key's first mention.

Everything is a partial aggregate over the key, so a very frequent key is reduced before it
moves. Only keys whose location was erased and came back need a second pass, as the first
location after the last empty one is known only then.

Texts are matched by the first half of their SHA-256 (``text_id``). A load moves ids and short fields only, and
adds each annotation's text once at the end, for those who read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginalia.functions.location import empty_location, location_is_empty, normalize_location
from marginalia.operators.numbering import dense_number
from marginalia.session import materialize

KEY = ["book_id", "text_id"]
_STORED_SEQ = -1


def text_id(text: str) -> Column:
    """Stands for the exact text of a column wherever rows are matched or grouped."""
    return F.unhex(F.left(F.sha2(F.col(text), 256), F.lit(32))).alias("text_id")


def with_text_id(rows: DataFrame) -> DataFrame:
    """``rows`` with the id of their text, which those without a text must have."""
    return rows if "text_id" in rows.columns else rows.withColumn("text_id", text_id("text"))


def _seq() -> Column:
    return F.struct(F.col("file_id"), F.col("rec_seq"))


def _ts_is_zero(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return (micros >= 0) & (micros < 1_000_000)


def stored_participants(stored: DataFrame) -> DataFrame:
    """Stored rows that take part in merging: the lowest id of each (book_id, text)."""
    return stored.groupBy(*KEY).agg(F.min_by(F.struct("*"), "id").alias("r")).select("r.*")


def merge_rows(mentions: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows to merge: mentions (file_id, rec_seq, book_id, text, location, ts, origin,
    type) and the stored participants with file_id = rec_seq = -1 so that they sort first.

    The mentions may have a ``text_id`` instead of their text; then the rows have no text either."""
    mentions = with_text_id(mentions)
    key = [*KEY, *(c for c in mentions.columns if c == "text")]
    cols = ["file_id", "rec_seq", "stored_id", *key, "location", "ts", "origin", "type"]
    rows = mentions.select(
        "file_id", "rec_seq", F.lit(None).cast("long").alias("stored_id"), *key,
        normalize_location(F.col("location")).alias("location"), "ts", "origin", "type",
    )
    if stored is not None:
        st = stored_participants(with_text_id(stored).select("id", *key, "location", "ts", "origin", "type")).select(
            F.lit(_STORED_SEQ).cast("long").alias("file_id"),
            F.lit(_STORED_SEQ).cast("long").alias("rec_seq"),
            F.col("id").alias("stored_id"),
            *key,
            normalize_location(F.col("location")).alias("location"),
            "ts",
            F.coalesce("origin", F.lit("")).alias("origin"),
            F.coalesce("type", F.lit("")).alias("type"),
        )
        rows = rows.unionByName(st)
    return rows.select(*cols)


def collapse(rows: DataFrame) -> DataFrame:
    """Merge rows per (book_id, text); see the module notes for the field rules. Stored keys without a mention are left out."""
    seq = _seq()
    is_mention = F.col("file_id") != _STORED_SEQ
    empty = location_is_empty(F.col("location"))
    text = [c for c in rows.columns if c == "text"]
    keyed = rows.groupBy(*KEY).agg(
        *(F.first(c).alias(c) for c in text),
        F.max("stored_id").alias("stored_id"),
        F.max(F.when(empty, seq)).alias("last_empty"),
        F.max(F.when(empty & is_mention, seq)).alias("last_empty_mention"),
        F.max(F.when(~empty, seq)).alias("last_located"),
        F.min_by("location", F.when(~empty, seq)).alias("first_location"),
        F.max_by("ts", F.when(F.col("ts").isNotNull() & ~_ts_is_zero(F.col("ts")), seq)).alias("ts_kept"),
        F.max_by("ts", seq).alias("ts_last"),
        F.max("ts").alias("latest_ts"),
        F.max_by("origin", F.when(F.col("origin") != "", seq)).alias("origin"),
        F.max_by("type", F.when(F.col("type") != "", seq)).alias("type"),
        F.min(F.when(is_mention, seq)).alias("first_seq"),
        F.count_if(is_mention).alias("n_mentions"),
        F.max_by("location", F.when(~is_mention, seq)).alias("stored_location"),
    ).where("n_mentions > 0").transform(materialize, "merged")
    # The location: the first one after the last empty row, per key.
    came_back = materialize(keyed.where("last_located > last_empty").select(*KEY, "last_empty"), "came_back")
    first_after = (
        rows.where(~empty).select(*KEY, "file_id", "rec_seq", "location")
        .join(came_back, KEY)
        .where(_seq() > F.col("last_empty"))
        .groupBy(*KEY)
        .agg(F.min_by("location", _seq()).alias("later_location"))
    )
    merged = keyed.join(first_after, KEY, "left").withColumn(
        "kept_location", F.when(F.col("last_empty").isNull(), F.col("first_location")).otherwise(F.col("later_location"))
    )
    return merged.select(
        *KEY,
        *text,
        "stored_id",
        F.coalesce(F.col("kept_location"), empty_location()).alias("location"),
        F.coalesce("ts_kept", "ts_last").alias("ts"),
        F.coalesce("origin", F.lit("")).alias("origin"),
        F.coalesce("type", F.lit("")).alias("type"),
        F.col("first_seq.file_id").alias("first_file_id"),
        F.col("first_seq.rec_seq").alias("first_rec_seq"),
        F.col("n_mentions").cast("long").alias("n_mentions"),
        "latest_ts",
        "stored_location",
        F.col("last_empty_mention.file_id").alias("last_empty_file_id"),
        F.col("last_empty_mention.rec_seq").alias("last_empty_rec_seq"),
    )


def assign_new_ids(merged: DataFrame, top_id: int) -> DataFrame:
    """Give keys without a stored id dense new ids above ``top_id`` by first mention."""
    new = merged.where(F.col("stored_id").isNull())
    numbered = dense_number(
        new.select(*KEY, F.col("first_file_id").alias("file_id"), F.col("first_rec_seq").alias("rec_seq")),
        out="new_id",
        order_by=["file_id", "rec_seq"],
        start=top_id + 1,
    ).select(*KEY, "new_id")
    return merged.join(numbered, KEY, "left").withColumn("id", F.coalesce("stored_id", "new_id")).drop("new_id")


def texts_of_first_mentions(new: DataFrame, texts: DataFrame) -> DataFrame:
    """first_file_id, first_rec_seq, text: of all ``texts`` (file_id, rec_seq, text) those that the keys of ``new`` start with.

    The first mentions are marked in bitmaps, one bit for each record of a file. These are small
    enough to go to every task, so the texts of other mentions stay where they are.
    """
    block, place = F.bitmap_bucket_number("rec_seq").alias("block"), F.bitmap_bit_position("rec_seq")
    firsts = new.select(F.col("first_file_id").alias("file_id"), F.col("first_rec_seq").alias("rec_seq"))
    marks = firsts.groupBy("file_id", block).agg(F.bitmap_construct_agg(place).alias("marks")).transform(materialize, "marks", rows=0)
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("block", block).join(marks, ["file_id", "block"]).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return found.select(F.col("file_id").alias("first_file_id"), F.col("rec_seq").alias("first_rec_seq"), "text")


def merge_keys(mentions: DataFrame, stored: DataFrame, all_stored: DataFrame | None = None) -> DataFrame:
    """One row per key that the mentions (see :func:`merge_rows`) touch, with its id; without a text if they have none.

    ``stored`` may be the part of ``all_stored`` that has all annotations of the mentioned books.
    """
    top = (stored if all_stored is None else all_stored).agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    return assign_new_ids(collapse(merge_rows(mentions, stored)), top).transform(materialize)


def upsert(mentions: DataFrame, stored: DataFrame, texts: DataFrame | None = None,
           merged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge mentions (see :func:`merge_rows`) into the stored annotations.

    Returns one row per touched key with its id and text, and the annotation table after the merge.
    ``texts`` (file_id, rec_seq, text; one row for each mention) has the texts if ``mentions`` have a ``text_id`` only;
    stored annotations need none. ``merged`` has the touched keys, if :func:`merge_keys` has found them already.
    """
    merged = merge_keys(mentions, stored) if merged is None else merged
    # Stored annotations keep their text, so only new ones need that of their first mention. These are
    # written apart: a load that brings few of them can then leave the texts of all mentions where they are.
    new = merged.where(F.col("stored_id").isNull()).transform(materialize, "new")
    known = merged.where(F.col("stored_id").isNotNull())
    fields = ["location", "ts", "origin", "type"]
    changed = known.select("id", F.struct(*KEY, *fields).alias("changed"))
    rows = with_text_id(stored).join(changed, "id", "left")
    # Should an id be stored twice, a changed annotation still gives one row.
    own = F.struct(*KEY) == F.struct(*(F.col(f"changed.{c}") for c in KEY))
    place = F.row_number().over(Window.partitionBy("id", *(F.col(f"changed.{c}") for c in KEY)).orderBy(own.desc()))
    kept = rows.withColumn("place", place).where(F.col("changed").isNull() | (F.col("place") == 1)).select(
        "id", "book_id", "text", *(F.when(F.col("changed").isNotNull(), F.col(f"changed.{c}")).otherwise(F.col(c)).alias(c) for c in fields)
    )
    if texts is not None:
        new = new.join(texts_of_first_mentions(new, texts), ["first_file_id", "first_rec_seq"])
        stored_texts = with_text_id(stored.select("id", "book_id", "text")).dropDuplicates(["id", *KEY])
        merged = known.join(stored_texts, ["id", *KEY]).unionByName(new)
    return merged, kept.unionByName(new.select("id", "book_id", "text", *fields))


def merge_repeats(annotations: DataFrame) -> DataFrame:
    """One annotation per (book_id, text_id): the lowest id, with the other fields merged in ascending id.

    book_id must not be NULL. A NULL time gives way to any real one, like one in Unix second 0. Texts
    are neither needed nor returned.
    """
    rows = annotations.select(
        F.lit(0).cast("long").alias("file_id"), F.col("id").alias("rec_seq"), F.lit(None).cast("long").alias("stored_id"),
        *KEY, normalize_location(F.col("location")).alias("location"), "ts", "origin", "type",
    )
    return collapse(rows).select(F.col("first_rec_seq").alias("id"), *KEY, "location", "ts", "origin", "type")


def mention_existed(mentions: DataFrame, merged: DataFrame) -> DataFrame:
    """file_id, rec_seq, book_id, existed: whether the key was stored or seen earlier in the load."""
    firsts = merged.select(*KEY, "stored_id", "first_file_id", "first_rec_seq")
    return with_text_id(mentions).select("file_id", "rec_seq", *KEY).join(firsts, KEY).select(
        "file_id",
        "rec_seq",
        "book_id",
        (
            F.col("stored_id").isNotNull()
            | (F.struct("file_id", "rec_seq") > F.struct(F.col("first_file_id"), F.col("first_rec_seq")))
        ).alias("existed"),
    )
