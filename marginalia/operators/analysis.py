"""Reports over mentions and libraries: duplicates, overlaps, variants and summaries."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marginalia.functions.location import location_json, location_json_extra_members, location_json_problem
from marginalia.functions.text import nfc
from marginalia.operators.numbering import running_aggregate
from marginalia.session import materialize

_NON_ASCII = r"[^\x00-\x7F]"


def with_nfc(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the NFC form of a string column; only non-ASCII values go through Python."""
    ascii_rows = df.where(~F.coalesce(F.col(column).rlike(_NON_ASCII), F.lit(False))).withColumn(out, F.col(column))
    other = df.where(F.coalesce(F.col(column).rlike(_NON_ASCII), F.lit(False))).withColumn(out, nfc(F.col(column)))
    return ascii_rows.unionByName(other)


@pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """NFC, full Unicode lower case, trimmed, inner white space runs made one space."""

    def fold(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).lower().split())

    return values.map(fold)


# ---- files -------------------------------------------------------------------


def late_arriving_files(files: DataFrame) -> DataFrame:
    """Files whose modified_at is earlier than that of some file listed before them."""
    dated = files.where(F.col("modified_at").isNotNull()).withColumn("_micros", F.unix_micros("modified_at"))
    scanned = running_aggregate(dated, "_micros", out="_before", order_by=["file_id"], how="max", inclusive=False)
    return scanned.where(F.col("_micros") < F.col("_before")).select(
        "file_id", "path", "modified_at", F.timestamp_micros("_before").alias("latest_before")
    )


def _fingerprint(*cols: Column) -> tuple[Column, Column]:
    # The leading value changes the state in which the second hash reads the columns.
    return F.xxhash64(*cols), F.xxhash64(F.lit("second"), *cols)


def fingerprint(text: str) -> Column:
    """128 bits that stand for the exact text of a column, NULL included."""
    return F.struct(*_fingerprint(F.col(text))).alias(text)


def repeated_export_files(files: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """'identical' and 'extends' relations between export files of one kind.

    ``lines`` are all lines with a dense per-file ``line_rank``; ``records`` are
    the framed records (file_id, rec_seq from 1, and raw: all that tells records apart). Both may have a
    :func:`fingerprint` in place of their text. Texts and record prefixes
    are compared by 128-bit order-sensitive fingerprints, so no pairs of files
    are formed except those that match.
    """
    kinds = files.select("file_id", "kind", "path")
    h1, h2 = _fingerprint(F.col("line_rank"), F.col("line"))
    texts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(h1).alias("f1"), F.bit_xor(h2).alias("f2")
    ).join(kinds, "file_id").transform(materialize, "texts")
    w = Window.partitionBy("kind", "n", "f1", "f2").orderBy("file_id")
    identical = texts.select(
        "file_id", F.lit("identical").alias("relation"), F.lag("file_id").over(w).alias("earlier_file_id")
    ).where(F.col("earlier_file_id").isNotNull())

    r1, r2 = _fingerprint(F.col("rec_seq"), F.col("raw"))
    recs = records.select("file_id", "rec_seq", r1.alias("h1"), r2.alias("h2")).transform(materialize, "records")
    recs = running_aggregate(recs, "h1", out="p1", order_by=["rec_seq"], partition_by=["file_id"], how="bit_xor")
    recs = running_aggregate(recs, "h2", out="p2", order_by=["rec_seq"], partition_by=["file_id"], how="bit_xor")
    counts = recs.groupBy("file_id").agg(F.max("rec_seq").alias("n_rec"))
    # Files with lines but no records have the empty prefix, which every file with
    # records begins with.
    with_lines = texts.select("file_id").join(counts, "file_id", "left").select(
        "file_id", F.coalesce("n_rec", F.lit(0)).alias("n_rec")
    )
    empty_prefix = with_lines.select(
        "file_id", F.lit(0).cast("long").alias("rec_seq"), F.lit(0).cast("long").alias("p1"),
        F.lit(0).cast("long").alias("p2"), "n_rec",
    )
    recs = recs.join(counts, "file_id").select("file_id", "rec_seq", "p1", "p2", "n_rec").unionByName(empty_prefix)
    recs = recs.join(kinds, "file_id")
    whole = recs.where(F.col("rec_seq") == F.col("n_rec")).select(
        F.col("file_id").alias("earlier_file_id"), "kind", "path", F.col("n_rec").alias("rec_seq"), "p1", "p2"
    )
    prefixes = recs.where(F.col("rec_seq") < F.col("n_rec")).select("file_id", "kind", "path", "rec_seq", "p1", "p2")
    extends = (
        prefixes.join(whole, ["kind", "path", "rec_seq", "p1", "p2"])
        .where(F.col("earlier_file_id") < F.col("file_id"))
        .groupBy("file_id")
        .agg(F.max("earlier_file_id").alias("earlier_file_id"))
        .select("file_id", F.lit("extends").alias("relation"), "earlier_file_id")
    )
    return identical.unionByName(extends)


# ---- mentions ------------------------------------------------------------------


def cross_file_duplicates(mentions_with_books: DataFrame) -> DataFrame:
    """(book_id, text) keys whose mentions come from two or more files."""
    # The set of file ids gives the distinct count too, so one partial aggregate does.
    return (
        mentions_with_books.groupBy("book_id", "text")
        .agg(F.count(F.lit(1)).alias("n_mentions"), F.array_sort(F.collect_set("file_id")).alias("file_ids"))
        .select("book_id", "text", F.size("file_ids").cast("long").alias("n_files"), "n_mentions", "file_ids")
        .where(F.col("n_files") >= 2)
    )


def export_overlap_pairs(mentions_with_books: DataFrame) -> DataFrame:
    """Pairs of files and the number of distinct (book_id, text) keys both hold.

    Keys are first grouped by the exact set of files holding them, so pairs are
    formed once per distinct file set rather than once per key.
    """
    sets = (
        mentions_with_books.groupBy("book_id", "text")
        .agg(F.array_sort(F.collect_set("file_id")).alias("files"))
        .where(F.size("files") >= 2)
        .groupBy("files")
        .agg(F.count(F.lit(1)).alias("n_keys"))
    )
    # One file of each pair, then the other: no row ever holds all pairs of a set.
    pairs = sets.select("files", "n_keys", F.explode("files").alias("file_a")).select(
        "file_a", F.explode(F.filter("files", lambda f: f > F.col("file_a"))).alias("file_b"), "n_keys"
    )
    return pairs.groupBy("file_a", "file_b").agg(F.sum("n_keys").cast("long").alias("shared_keys"))


def isbn_name_conflicts(mentions: DataFrame, books: DataFrame) -> DataFrame:
    keys = mentions.select("isbn", "name").unionByName(books.select("isbn", "name")).where(F.col("isbn") != "")
    return (
        keys.distinct()
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def book_name_variants(mentions: DataFrame, books: DataFrame) -> DataFrame:
    names = (
        mentions.select("name")
        .unionByName(books.select("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    folded = names.withColumn("folded", fold_name(F.col("name")))
    return (
        folded.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("name")).alias("variants"))
        .where(F.col("n_variants") >= 2)
    )


def duplicate_book_names(books: DataFrame) -> DataFrame:
    return (
        books.select(F.coalesce("name", F.lit("")).alias("name"), "id")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_books"),
            F.min("id").alias("lowest_id"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_books") >= 2)
    )


def approx_distinct_annotations(mentions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct (name, text) pairs per file and overall (file_id NULL)."""
    # One scan: the rollup's grand total is the row with file_id NULL.
    key = F.xxhash64("name", "text")
    return mentions.rollup("file_id").agg(F.approx_count_distinct(key, rsd).cast("double").alias("est_distinct"))


def hot_book_names(mentions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names carrying at least ``min_share`` of all mentions, with their counts."""
    total = mentions.count()
    counts = mentions.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "name", F.col("n").cast("double").alias("est_mentions")
    )


# ---- libraries -----------------------------------------------------------------


def book_annotation_stats(books: DataFrame, annotations: DataFrame) -> DataFrame:
    # One row for each origin of a book first, so that no set of origins is ever gathered.
    by_origin = annotations.groupBy("book_id", F.nullif("origin", F.lit("")).alias("origin")).agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.count_if(F.col("type") == "highlight").alias("n_highlights"),
        F.count_if(F.col("type") == "note").alias("n_notes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    stats = by_origin.groupBy("book_id").agg(
        *(F.sum(c).alias(c) for c in ("n_annotations", "n_highlights", "n_notes")),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("origin").alias("n_origins"),
    )
    return books.select(F.col("id").alias("book_id")).join(stats, "book_id", "left").select(
        "book_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_annotations", "n_highlights", "n_notes")],
        "first_ts",
        "last_ts",
        F.coalesce("n_origins", F.lit(0)).cast("long").alias("n_origins"),
    )


def reading_activity_by_month(annotations: DataFrame) -> DataFrame:
    return (
        annotations.where(F.col("ts").isNotNull())
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month"), "type")
        .agg(F.count(F.lit(1)).alias("n_annotations"))
    )


def top_books(books: DataFrame, annotations: DataFrame, k: int = 20) -> DataFrame:
    counts = annotations.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_annotations")).join(
        books.select(F.col("id").alias("book_id"), "name"), "book_id"
    )
    top = counts.orderBy(F.col("n_annotations").desc(), F.col("book_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_annotations").desc(), F.col("book_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "book_id", "name", "n_annotations")


def annotations_per_origin(annotations: DataFrame) -> DataFrame:
    return annotations.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_annotations"), F.count_distinct("book_id").alias("n_books")
    )


def books_without_isbn(books: DataFrame, annotations: DataFrame) -> DataFrame:
    counts = annotations.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        books.where(F.col("isbn") == "")
        .join(counts.withColumnRenamed("book_id", "id"), "id", "left")
        .select("id", "name", "authors", F.coalesce("n", F.lit(0)).cast("long").alias("n_annotations"))
    )


def text_variant_collisions(annotations: DataFrame) -> DataFrame:
    base = annotations.select("id", "book_id", F.replace(F.col("text"), F.lit("\r\n"), F.lit("\n")).alias("t"))
    normal = with_nfc(base, "t", "t_nfc").withColumn(
        "normal_text", F.regexp_replace(F.regexp_replace("t_nfc", r"(?U)\A\s+|\s+\z", ""), r"(?U)\s+", " ")
    )
    return (
        normal.groupBy("book_id", "normal_text")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_variants") >= 2)
    )


#: The longest stretch of a text that one mark stands for, and the characters hashed together at once.
_LONGEST_SPAN, _CHARS_AT_ONCE = 128, 1 << 20


def _least_hashes(codes: np.ndarray, span: int) -> np.ndarray:
    """For each stretch of ``span`` characters, the least hash of the substrings of half its length (8 at least) in it."""
    gram = max(min(span, 8), span // 2)
    found, size, factor = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1, 0xD6E8FEB86659FD93
    while size < gram:
        found = found[:-size] * np.uint64(factor) + found[size:]
        size, factor = 2 * size, factor * factor % 2**64
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    seen, window = 1, span - gram + 1
    while seen < window:
        step = min(seen, window - seen)
        found, seen = np.minimum(found[:-step], found[step:]), seen + step
    return found


def _text_marks(batches):
    """The marks of texts (id, book_id, text, len, span, spans) for each of ``spans`` they are long enough for: id, len, own, mark."""
    for batch in batches:
        for _, rows in batch.groupby(batch["len"].cumsum() // _CHARS_AT_ONCE):
            for span in sorted({s for spans in rows["spans"] for s in spans}):
                texts = rows[(rows["len"] >= span) & rows["spans"].map(lambda spans: span in spans)]
                if texts.empty:
                    continue
                codes = np.frombuffer("".join(texts["text"]).encode("utf-32-le"), np.uint32).astype(np.uint64)
                row = np.repeat(np.arange(len(texts)), texts["len"])
                whole = row[: len(row) - span + 1] == row[span - 1 :]  # not across the end of a text
                row, least = row[: len(whole)][whole], _least_hashes(codes, span)[whole]
                new = np.append(True, (row[1:] != row[:-1]) | (least[1:] != least[:-1]))
                row, least = row[new], least[new]
                place = texts["book_id"].to_numpy(np.int64).astype(np.uint64)[row] * np.uint64(256) + np.uint64(span)
                yield pd.DataFrame({
                    "id": texts["id"].to_numpy()[row], "len": texts["len"].to_numpy()[row], "own": texts["span"].to_numpy()[row] == span,
                    "mark": (least ^ (place * np.uint64(0x9E3779B97F4A7C15))).view(np.int64),
                }).drop_duplicates()


def superseded_highlights(annotations: DataFrame) -> DataFrame:
    """Pairs (short, long) of highlights in one book where short is a proper substring.

    Each text is marked by the least hash in every stretch of ``span`` characters, the largest
    power of two that it is long enough for. A text that contains it has the same stretches,
    and so all its marks. Longer texts are marked for the spans of their book, each
    short one is looked up by the rarest of its marks, and pairs are checked with ``instr``.
    Neighbouring stretches mostly share their least hash, so marks are far fewer than characters.
    """
    spans = [1 << k for k in range(_LONGEST_SPAN.bit_length())]
    h = annotations.where((F.col("type") == "highlight") & (F.col("text") != "") & F.col("book_id").isNotNull()).select(
        "id", "book_id", "text", F.length("text").alias("len"),
        F.greatest(*(F.when(F.length("text") >= s, s) for s in spans)).alias("span"),
    )
    of_book = materialize(h.groupBy("book_id").agg(F.collect_set("span").alias("spans")), "spans")
    marks = h.join(of_book, "book_id").mapInPandas(_text_marks, "id long, len int, own boolean, mark long").transform(materialize)
    held = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    # A text with a mark that no other text has is contained in none.
    probes = (
        marks.where("own").join(held, "mark")
        .groupBy("id")
        .agg(F.min(F.struct("n", "mark")).alias("rarest"), F.first("len").alias("short_len"))
        .where("rarest.n > 1")
        .select(F.col("id").alias("short_id"), "short_len", F.col("rarest.mark").alias("mark"))
    )
    cand = probes.join(marks.select("mark", F.col("id").alias("long_id"), "len"), "mark").where("len > short_len").select("short_id", "long_id").distinct()
    shorts = h.select(F.col("id").alias("short_id"), "book_id", F.col("text").alias("short_text"))
    longs = h.select(F.col("id").alias("long_id"), F.col("book_id").alias("long_book_id"), F.col("text").alias("long_text"))
    return (
        cand.join(shorts, "short_id")
        .join(longs, "long_id")
        .where((F.col("book_id") == F.col("long_book_id")) & (F.instr("long_text", F.col("short_text")) > 0))
        .select("book_id", "short_id", "long_id")
    )


def _shingles(words: str) -> Column:
    """The distinct runs of three words of an array with three or more."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        )
    )


def near_duplicate_highlights(annotations: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """All pairs of highlights in one book whose sets of 3-word shingles have a Jaccard index of ``min_similarity`` or more.

    The shingles of each text are put in order from rare to common in its book. Two texts
    that are similar enough share one of the first few, so only these are joined, with
    bounds from the sizes and places; the index is then computed for each pair found.
    """
    words = F.split(F.lower(F.regexp_replace("text", r"(?U)\A\s+|\s+\z", "")), r"(?U)\s+")
    h = annotations.where(F.col("type") == "highlight").select("id", "book_id", F.filter(words, lambda x: x != "").alias("w"))
    # Shingles take three times the room of the words, so they are made where they are needed and never move.
    docs = h.where(F.size("w") >= 3).transform(materialize)

    keys = docs.select("id", "book_id", _shingles("w").alias("sh")).select(
        "id", "book_id", F.size("sh").alias("n"), F.explode(F.transform("sh", lambda s: F.xxhash64(s))).alias("key")
    )
    held = F.count(F.lit(1)).over(Window.partitionBy("book_id", "key"))
    ordered = keys.withColumn("held", held).where("held > 1").groupBy("book_id", "id", "n").agg(F.array_sort(F.collect_list(F.struct("held", "key"))).alias("shared"))
    # ``rest``: the shared shingles from this one on, which bounds what a pair that first meets here has in common.
    first = (
        ordered.select("book_id", "id", "n", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("at", "x"))
        .select("book_id", "id", "n", "x.key", (F.col("n_shared") - F.col("at")).alias("rest"))
        .where(F.col("rest") >= min_similarity * F.col("n") - 1e-9)
        .transform(materialize)
    )
    a = first.select("book_id", "key", F.col("id").alias("id_a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"))
    b = first.select("book_id", "key", F.col("id").alias("id_b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"))
    need = min_similarity / (1 + min_similarity) * (F.col("n_a") + F.col("n_b")) - 1e-9
    pairs = a.join(b, ["book_id", "key"]).where((F.col("id_a") < F.col("id_b")) & (F.least("rest_a", "rest_b") >= need)).select("book_id", "id_a", "id_b").distinct()

    common = F.size(F.array_intersect("sa", "sb"))
    scored = pairs.join(docs.select(F.col("id").alias("id_a"), F.col("w").alias("wa")), "id_a").join(
        docs.select(F.col("id").alias("id_b"), F.col("w").alias("wb")), "id_b"
    ).select("book_id", "id_a", "id_b", _shingles("wa").alias("sa"), _shingles("wb").alias("sb"))
    similarity = (common / (F.size("sa") + F.size("sb") - common)).cast("double")
    return scored.select("book_id", "id_a", "id_b", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


def _any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def validate_library(books_raw: DataFrame, annotations_raw: DataFrame) -> DataFrame:
    """Integrity violations of stored tables: table_name, id, rule."""
    ann = annotations_raw
    ids = books_raw.select(F.col("id").alias("book_id")).distinct()
    orphans = ann.join(ids, "book_id", "left_anti").select("id")
    firsts = ann.groupBy("book_id", "text").agg(F.min("id").alias("first_id"))
    repeated = ann.join(firsts, [ann["book_id"].eqNullSafe(firsts["book_id"]), ann["text"].eqNullSafe(firsts["text"])]).where(
        F.col("id") > F.col("first_id")
    ).select("id")
    loc = F.col("location")
    bad_loc = ann.where(
        loc.isNotNull() & (location_json_problem(loc).isNotNull() | location_json_extra_members(loc))
    ).select("id")
    bad_type = ann.where(F.col("type").isNotNull() & ~F.col("type").isin("note", "highlight")).select("id")
    ann_nulls = ann.where(_any_null("book_id", "text", "location", "ts", "origin", "type")).select("id")
    book_nulls = books_raw.where(_any_null("isbn", "name", "authors")).select("id")

    def tag(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule"))

    a = "library_annotations"
    return (
        tag(orphans, a, "orphan_book")
        .unionByName(tag(repeated, a, "repeated_key"))
        .unionByName(tag(bad_loc, a, "bad_location"))
        .unionByName(tag(bad_type, a, "bad_type"))
        .unionByName(tag(ann_nulls, a, "null_value"))
        .unionByName(tag(book_nulls, "library_books", "null_value"))
    )


def load_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two annotation tables (location as JSON): id, change, changed_columns."""
    cols = ["book_id", "text", "location", "ts", "origin", "type"]
    b = before.select("id", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_before"))
    a = after.select("id", *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_after"))
    j = b.join(a, "id", "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    in_before = F.col("_before").isNotNull()
    return j.select(
        "id",
        F.when(~in_before & F.col("_after").isNotNull(), "inserted")
        .when(F.size(diffs) > 0, "updated")
        .otherwise("unchanged")
        .alias("change"),
        F.when(~in_before & F.col("_after").isNotNull(), F.array().cast("array<string>")).otherwise(diffs).alias(
            "changed_columns"
        ),
    )


def canonical_annotations(annotations: DataFrame) -> DataFrame:
    """Annotation table with location as canonical JSON and NULL text as ''."""
    return annotations.select(
        "id",
        "book_id",
        F.coalesce("text", F.lit("")).alias("text"),
        location_json(F.col("location")).alias("location"),
        "ts",
        F.coalesce("origin", F.lit("")).alias("origin"),
        F.coalesce("type", F.lit("")).alias("type"),
    )
