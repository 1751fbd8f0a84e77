"""Merging books and libraries that were built apart, and reading notes in their place."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.operators import annotations as ann
from marginalia.operators.analysis import fold_name
from marginalia.operators.books import resolve_books
from marginalia.operators.numbering import number_sorted
from marginalia.session import materialize
from marginalia.sources.library import Library


@dataclass(frozen=True)
class MergedLibrary:
    library: Library
    book_map: DataFrame  # old_book_id, book_id: what became of each merged book
    set_aside: DataFrame | None = None  # annotations of no known book, not merged


def _folded(books: DataFrame) -> DataFrame:
    """Books with a name, and the name's form without case, Unicode form and extra white space."""
    folded = books.select("id", "isbn", "name", "authors", fold_name(F.col("name")).alias("folded"))
    return folded.where(F.col("folded") != "").transform(materialize)


def book_merge_candidates(library: Library) -> DataFrame:
    """Pairs of books with one folded name whose ISBNs do not contradict each other, ranked by shared texts.

    Books with one ISBN meet in a join on it, and books without one meet the others of their
    name, so two books whose ISBNs differ are never compared.
    """
    books = _folded(library.books)
    a = books.select("folded", "isbn", F.col("id").alias("book_a"))
    b = books.select("folded", "isbn", F.col("id").alias("book_b"))
    same = a.join(b, ["folded", "isbn"]).where("book_a < book_b").select("book_a", "book_b")
    one_blank = a.where("isbn = ''").drop("isbn").join(b.where("isbn != ''").drop("isbn"), "folded").select(
        F.least("book_a", "book_b").alias("book_a"), F.greatest("book_a", "book_b").alias("book_b")
    )
    pairs = same.unionByName(one_blank).transform(materialize)
    texts = library.annotations.where("text != ''").select("book_id", "text").distinct()
    shared = (
        pairs.join(texts.select(F.col("book_id").alias("book_a"), "text"), "book_a")
        .join(texts.select(F.col("book_id").alias("book_b"), "text"), ["book_b", "text"], "left_semi")
        .groupBy("book_a", "book_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = books.select("id", "name")
    scored = (
        pairs.join(shared, ["book_a", "book_b"], "left")
        .join(names.select(F.col("id").alias("book_a"), F.col("name").alias("name_a")), "book_a")
        .join(names.select(F.col("id").alias("book_b"), F.col("name").alias("name_b")), "book_b")
        .withColumn("shared_texts", F.coalesce("n", F.lit(0).cast("long")))
    )
    ranked = number_sorted(scored, out="rank", order_by=[F.desc("shared_texts"), "book_a", "book_b"])
    return ranked.select("rank", "book_a", "book_b", "name_a", "name_b", "shared_texts")


def merge_duplicate_books(library: Library) -> MergedLibrary:
    """Make one book of all that merge candidates link, and one annotation of each text in a book.

    A book without an ISBN links all books of its folded name; where there is none, books of
    one name and ISBN belong together. So groups need no search along pairs. The lowest id
    stays, with the first value that is not '' of each field. Annotations of no known book stay.
    """
    named = _folded(library.books)
    blank = named.groupBy("folded").agg(F.max(F.col("isbn") == "").alias("any_blank"))
    group = ["folded", "group_isbn"]
    grouped = named.join(blank, "folded").withColumn("group_isbn", F.when(~F.col("any_blank"), F.col("isbn")).otherwise(""))
    merged = grouped.groupBy(*group).agg(
        F.min("id").alias("book_id"),
        *(F.coalesce(F.min_by(c, F.when(F.col(c) != "", F.col("id"))), F.lit("")).alias(c) for c in ("isbn", "name", "authors")),
    ).transform(materialize)
    nameless = library.books.join(named.select("id"), "id", "left_anti")
    books = merged.select(F.col("book_id").alias("id"), "isbn", "name", "authors").unionByName(nameless.select("id", "isbn", "name", "authors"))
    book_map = grouped.select("id", *group).join(merged.select(*group, "book_id"), group).select(
        F.col("id").alias("old_book_id"), "book_id"
    ).unionByName(nameless.select(F.col("id").alias("old_book_id"), F.col("id").alias("book_id"))).transform(materialize)

    notes = ann.with_text_id(library.annotations)
    # The few books that annotations name but the library lacks are stored, so that no text moves to tell them apart.
    unknown = notes.select("book_id").distinct().join(book_map.select(F.col("old_book_id").alias("book_id")), "book_id", "left_anti")
    unknown = unknown.withColumnRenamed("book_id", "unknown_id").transform(materialize, "unknown", rows=0)
    orphans = notes.join(unknown, F.col("book_id").eqNullSafe(F.col("unknown_id")), "left_semi").drop("text_id")
    short = notes.drop("text").withColumnRenamed("book_id", "old_book_id")
    merged_notes = ann.merge_repeats(short.join(book_map, "old_book_id"))
    # An annotation keeps the text of its lowest id: texts move once, to the rows that stay.
    texts = notes.select("id", "text_id", "text").dropDuplicates(["id", "text_id"])
    annotations = merged_notes.join(texts, ["id", "text_id"]).drop("text_id").unionByName(orphans)
    return MergedLibrary(Library(books=books, annotations=annotations), book_map.where("old_book_id != book_id"))


def merge_libraries(stored: Library, other: Library) -> MergedLibrary:
    """Merge another library into the stored one, as if its rows were mentions that arrive in the order of their ids.

    Each book is resolved for itself, so it stands for a file of its own. Annotations whose
    book the other library lacks are set aside.
    """
    described = other.books.select(F.col("id").alias("file_id"), F.lit(1).cast("long").alias("rec_seq"), "isbn", "name", "authors")
    resolution = resolve_books(described, stored.books)
    book_map = resolution.book_map.select(F.col("file_id").alias("old_book_id"), "book_id").transform(materialize)
    notes = other.annotations.withColumnRenamed("book_id", "old_book_id")
    arriving = notes.join(book_map, "old_book_id").withColumn("file_id", F.lit(0).cast("long")).withColumn("rec_seq", F.col("id"))
    _, annotations = ann.upsert(arriving, stored.annotations)
    set_aside = other.annotations.join(book_map.select(F.col("old_book_id").alias("book_id")), "book_id", "left_anti")
    return MergedLibrary(Library(books=resolution.books, annotations=annotations), book_map, set_aside)


def highlights_with_notes(annotations: DataFrame) -> DataFrame:
    """Each note with every highlight of its book whose locations cover it, or with NULL if none does.

    A highlight is kept under the one or two blocks of locations that hold it, blocks being a
    power of two at least as long as the highlight. A note looks up its own block of each size
    that its book has, so notes and highlights far apart in a book never meet.
    """
    at, end = F.col("location.locationStart"), F.col("location.locationEnd")
    notes = annotations.where("type = 'note'").select(F.col("id").alias("note_id"), "book_id", F.col("text").alias("note"), at.alias("at"))
    spans = (
        annotations.where("type = 'highlight'")
        .select(F.col("id").alias("highlight_id"), "book_id", at.alias("first"), F.coalesce(end, at).alias("last"))
        .where("first <= last")
        .withColumn("size", F.length(F.bin(F.col("last") - F.col("first"))))
    )
    blocks = spans.withColumn("block", F.explode(F.expr("sequence(shiftright(first, size), shiftright(last, size))")))
    sizes = spans.select("book_id", "size").distinct()
    probes = notes.select("note_id", "book_id", "at").join(sizes, "book_id").withColumn("block", F.expr("shiftright(at, size)"))
    covered = probes.join(blocks, ["book_id", "size", "block"]).where("at between first and last").select("note_id", "highlight_id")
    texts = annotations.select(F.col("id").alias("highlight_id"), F.col("text").alias("highlight"))
    return notes.join(covered.join(texts, "highlight_id"), "note_id", "left").select("note_id", "highlight_id", "book_id", "note", "highlight")
