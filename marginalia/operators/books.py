"""Book identity: catalogue matching and arrival-order resolution of a load.

Resolution is sequential by nature: a mention is matched by ISBN, else by name,
and a hit overwrites the book's keys, so later mentions can see a renamed book.
Two mentions can only interact if a chain of shared names and ISBNs links them,
so the work is split by link component:

* simple components (one name, at most one ISBN, at most one stored book) always
  resolve to a single book; its final ISBN and authors follow from a few
  aggregates over the component's mentions and per-file first occurrences;
* other components are replayed in arrival order, streamed through one task per
  component (memory holds its books, not its mentions), or resolved in rounds of
  joins over all tasks if they have very many mentions (see ``rounds``).

Per-file caches decide which repeated mentions are skipped; both paths apply them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.operators.components import book_key_links, connected_components, name_node
from marginalia.operators.numbering import number_sorted, running_aggregate, running_last
from marginalia.operators.replay import NOT_SET, REPLAY_SCHEMA, _NEW_BASE, replay_partitions
from marginalia.operators.rounds import resolve_in_rounds
from marginalia.session import materialize

#: Mentions of one component that a single task may replay.
SERIAL_MENTIONS = 1_000_000


@dataclass(frozen=True)
class BookResolution:
    books: DataFrame  # id, isbn, name, authors: the final book table
    book_map: DataFrame  # file_id, rec_seq, book_id: the book each mention resolved to
    changes: DataFrame  # book_id, file_id, rec_seq, field, old_value, new_value
    created: DataFrame  # id, file_id, rec_seq: books the load created


def _seq() -> Column:
    return F.struct(F.col("file_id"), F.col("rec_seq"))


def distinct_book_mentions(mentions: DataFrame) -> DataFrame:
    """One row per (file_id, isbn, name): count, first mention and authors seen."""
    seq = _seq()
    return mentions.groupBy("file_id", "isbn", "name").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.min("rec_seq").alias("first_rec_seq"),
        F.min_by("authors", "rec_seq").alias("first_authors"),
        F.coalesce(F.max_by("authors", F.when(F.col("authors") != "", seq)), F.lit("")).alias("last_authors"),
    )


def match_books(mentions: DataFrame, books: DataFrame) -> DataFrame:
    """Match mentions against a fixed catalogue: by ISBN when given, else by exact name."""
    by_isbn = books.where(F.col("isbn") != "").groupBy("isbn").agg(F.min("id").alias("isbn_hit"))
    by_name = books.groupBy("name").agg(F.min("id").alias("name_hit"))
    m = mentions.select("file_id", "rec_seq", "isbn", "name")
    joined = m.join(by_isbn, "isbn", "left").join(by_name, "name", "left")
    isbn_hit = F.when(F.col("isbn") != "", F.col("isbn_hit"))
    return joined.select(
        "file_id",
        "rec_seq",
        F.coalesce(isbn_hit, F.col("name_hit")).alias("book_id"),
        F.when(isbn_hit.isNotNull(), "isbn").when(F.col("name_hit").isNotNull(), "name").otherwise("none").alias(
            "matched_on"
        ),
    )


def link_components(mentions: DataFrame, books: DataFrame) -> DataFrame:
    """node_kind, node_value, component, component_size for every book-key node."""
    keys = mentions.select("isbn", "name").unionByName(books.select("isbn", "name"))
    nodes, edges = book_key_links(keys)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.split_part(F.col("node"), F.lit(":"), F.lit(1)).alias("node_kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("node_value"),
        "component",
        "component_size",
    )


def component_summary(mentions: DataFrame, books: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per component: n_names, n_isbns, n_stored_books, n_mentions."""
    named = nodes.select(
        "component",
        F.concat(F.col("node_kind"), F.lit(":"), F.col("node_value")).alias("node"),
        "node_kind",
    )
    counts = named.groupBy("component").agg(
        F.count_if(F.col("node_kind") == "name").alias("n_names"),
        F.count_if(F.col("node_kind") == "isbn").alias("n_isbns"),
    )
    comp_of = named.select("node", "component")
    stored = books.select(name_node(F.col("name")).alias("node")).join(comp_of, "node").groupBy(
        "component"
    ).agg(F.count(F.lit(1)).alias("n_stored_books"))
    ment = mentions.select(name_node(F.col("name")).alias("node")).join(comp_of, "node").groupBy(
        "component"
    ).agg(F.count(F.lit(1)).alias("n_mentions"))
    return (
        counts.join(stored, "component", "left")
        .join(ment, "component", "left")
        .select(
            "component",
            "n_names",
            "n_isbns",
            F.coalesce("n_stored_books", F.lit(0)).cast("long").alias("n_stored_books"),
            F.coalesce("n_mentions", F.lit(0)).cast("long").alias("n_mentions"),
        )
    )


def _simple_resolution(m: DataFrame, s: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve simple components: m mentions (with component), s stored books (with component).

    Returns per-component books (component, stored_id, isbn, name, authors,
    created_file_id, created_rec_seq), mention flags (component, file_id, rec_seq,
    isbn, authors, miss) and stored rows.
    """
    seq = _seq()
    no_isbn = F.col("isbn") == ""
    comp = m.groupBy("component").agg(
        F.min(F.when(~no_isbn, seq)).alias("t_isbn_mention"),
        F.min(seq).alias("first_seq"),
        F.max("isbn").alias("mention_isbn"),
        F.first("name").alias("name"),
    )
    comp = comp.join(s.select("component", "id", F.col("isbn").alias("s_isbn"), F.col("authors").alias("s_authors")),
                     "component", "left")
    # The first moment the book carries an ISBN: already stored with one, or the
    # first mention bringing one.
    comp = comp.withColumn(
        "t_isbn",
        F.when(F.coalesce(F.col("s_isbn"), F.lit("")) != "", F.struct(F.lit(-1).cast("long").alias("file_id"),
                                                                       F.lit(-1).cast("long").alias("rec_seq")))
        .otherwise(F.col("t_isbn_mention")),
    )
    per_file = m.groupBy("component", "file_id").agg(
        F.min(F.when(no_isbn, F.col("rec_seq"))).alias("e_first"),
        F.min(F.when(~no_isbn, F.col("rec_seq"))).alias("i_first"),
    )
    flags = m.join(per_file, ["component", "file_id"]).join(comp.select("component", "t_isbn"), "component")
    e_seq = F.struct(F.col("file_id"), F.col("e_first"))
    after_isbn = F.col("t_isbn").isNotNull() & (e_seq > F.col("t_isbn"))
    miss = F.when(
        no_isbn, (F.col("rec_seq") == F.col("e_first")) | after_isbn
    ).otherwise(
        (F.col("rec_seq") == F.col("i_first"))
        & ~(F.col("e_first").isNotNull() & after_isbn & (F.col("e_first") < F.col("i_first")))
    )
    flags = flags.select("component", "file_id", "rec_seq", "isbn", "authors", miss.alias("miss"))
    authors = flags.where(F.col("miss") & (F.col("authors") != "")).groupBy("component").agg(
        F.max_by("authors", F.struct("file_id", "rec_seq")).alias("last_authors")
    )
    books = comp.join(authors, "component", "left").select(
        "component",
        F.col("id").alias("stored_id"),
        F.when(F.coalesce(F.col("s_isbn"), F.lit("")) != "", F.col("s_isbn")).otherwise(F.col("mention_isbn")).alias(
            "isbn"
        ),
        "name",
        F.coalesce(F.col("last_authors"), F.col("s_authors"), F.lit("")).alias("authors"),
        F.when(F.col("id").isNull(), F.col("first_seq.file_id")).alias("created_file_id"),
        F.when(F.col("id").isNull(), F.col("first_seq.rec_seq")).alias("created_rec_seq"),
        "t_isbn_mention",
        F.col("s_isbn"),
        F.col("s_authors"),
    )
    return books, flags, comp


def _simple_changes(books: DataFrame, flags: DataFrame) -> DataFrame:
    """Field changes made by hits in simple components (book_ref, file_id, rec_seq, ...)."""
    ev = flags.where(F.col("miss")).join(
        books.select("component", "book_ref", "created_file_id", "created_rec_seq", "s_authors"), "component"
    )
    # The creating mention is an insert, not a hit.
    is_creation = F.col("created_file_id").isNotNull() & (F.col("file_id") == F.col("created_file_id")) & (
        F.col("rec_seq") == F.col("created_rec_seq")
    )
    ev = ev.withColumn("is_creation", is_creation)
    # Authors before and after each event: the latest non-empty value so far, as a
    # two-level running maximum over (file_id, rec_seq, authors) per component.
    mark = F.when(F.col("authors") != "", F.struct("file_id", "rec_seq", "authors"))
    ev = running_aggregate(ev, mark, out="_upto", order_by=["file_id", "rec_seq"], partition_by=["component"],
                           how="max")
    ev = running_aggregate(ev, mark, out="_before", order_by=["file_id", "rec_seq"], partition_by=["component"],
                           how="max", inclusive=False)
    ev = ev.withColumn("after", F.coalesce(F.col("_upto.authors"), F.col("s_authors"), F.lit(""))).withColumn(
        "before", F.coalesce(F.col("_before.authors"), F.col("s_authors"), F.lit(""))
    )
    authors_changes = ev.where(~F.col("is_creation") & (F.col("before") != F.col("after"))).select(
        "book_ref", "file_id", "rec_seq", F.lit("authors").alias("field"),
        F.col("before").alias("old_value"), F.col("after").alias("new_value"),
    )
    isbn_changes = books.where(
        F.col("t_isbn_mention").isNotNull()
        & (F.coalesce(F.col("s_isbn"), F.lit("")) == "")
        & ~(F.col("created_file_id").isNotNull()
            & (F.struct(F.col("created_file_id"), F.col("created_rec_seq")) == F.col("t_isbn_mention")))
    ).select(
        "book_ref",
        F.col("t_isbn_mention.file_id").alias("file_id"),
        F.col("t_isbn_mention.rec_seq").alias("rec_seq"),
        F.lit("isbn").alias("field"),
        F.lit("").alias("old_value"),
        F.col("isbn").alias("new_value"),
    )
    return authors_changes.unionByName(isbn_changes)


def _resolve_ambiguous(mentions: DataFrame, stored: DataFrame) -> DataFrame:
    """Resolve components where order matters (REPLAY_SCHEMA): large ones in rounds over all tasks, others in one task each."""
    counts = mentions.groupBy("component").count()
    large = materialize(counts.where(F.col("count") > SERIAL_MENTIONS).select("component"), "large", rows=0)
    done = None
    if not large.isEmpty():
        done = materialize(resolve_in_rounds(*(rows.join(large, "component", "left_semi") for rows in (mentions, stored))), "resolved")
        settled = done.select("component").distinct()
        mentions, stored = (rows.join(settled, "component", "left_anti") for rows in (mentions, stored))
    not_set = F.lit(NOT_SET).cast("long")
    rows = mentions.select("component", F.lit(False).alias("is_stored"), not_set.alias("id"), "file_id", "rec_seq", "isbn", "name", "authors").unionByName(
        stored.select("component", F.lit(True).alias("is_stored"), "id", not_set.alias("file_id"), not_set.alias("rec_seq"), "isbn", "name", "authors")
    )
    # Streamed per partition in component order, stored books first, then load order.
    replayed = (
        rows.repartition("component")
        .sortWithinPartitions("component", F.col("is_stored").desc(), "file_id", "rec_seq")
        .mapInPandas(replay_partitions, REPLAY_SCHEMA)
        .transform(materialize)
    )
    return replayed if done is None else replayed.unionByName(done)


def _without_repeats(mentions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set aside the mentions (with component) that repeat an earlier one of their file and change no book.

    Returns the mentions to resolve, and two kinds of repeats:

    * those with both an ISBN and a name always hit their file's cache (see ``_cached_books``);
    * while no mention of a file brings an ISBN to the component, its books keep their names there, so all
      mentions of a name reach the book of the first one (``head_rec_seq``). They can only change its authors,
      which a repeat of the same authors does not.
    """
    keys = ["component", "file_id", "isbn", "name"]
    given = F.when(F.col("authors") != "", F.col("authors"))
    heads = mentions.groupBy(*keys).agg(
        F.min("rec_seq").alias("head_rec_seq"),
        F.min(F.when(given.isNotNull(), F.col("rec_seq"))).alias("authors_rec_seq"),
        F.coalesce(F.min(given) == F.max(given), F.lit(True)).alias("same_authors"),
    ).transform(materialize, "heads")
    without_isbn = heads.groupBy("component", "file_id").agg((F.max("isbn") == "").alias("without_isbn"))
    rows = mentions.select(*keys, "rec_seq", "authors").join(heads.join(without_isbn, ["component", "file_id"]), keys)
    later = F.col("rec_seq") > F.col("head_rec_seq")
    rows = rows.select(
        *keys, "rec_seq", "authors", "head_rec_seq",
        F.when(later & (F.col("isbn") != "") & (F.col("name") != ""), "cached")
        .when(later & F.col("without_isbn") & F.col("same_authors") & ~F.col("rec_seq").eqNullSafe(F.col("authors_rec_seq")), "alike")
        .otherwise("new").alias("repeats"),
    ).transform(materialize, "ambiguous")
    return (
        rows.where("repeats = 'new'").select(*keys, "rec_seq", "authors"),
        rows.where("repeats = 'cached'").select(*keys, "rec_seq"),
        rows.where("repeats = 'alike'").select("component", "file_id", "rec_seq", "head_rec_seq"),
    )


def _cached_books(repeats: DataFrame, log: DataFrame) -> DataFrame:
    """component, file_id, rec_seq, book_ref: the book that a file's cache holds for each repeated mention when it arrives.

    ``log`` has what resolution wrote to the caches: a later entry for an ISBN and name replaces an earlier one.
    """
    keys = ["component", "file_id", "isbn", "name"]
    rows = repeats.select(*keys, "rec_seq", F.lit(None).cast("long").alias("written")).unionByName(
        log.select(*keys, "rec_seq", F.col("book_ref").alias("written"))
    )
    found = running_last(rows, {"book_ref": F.col("written")}, order_by="rec_seq", partition_by=keys)
    return found.where(F.col("written").isNull()).select("component", "file_id", "rec_seq", "book_ref")


def resolve_books(mentions: DataFrame, stored: DataFrame, *, with_changes: bool = False) -> BookResolution:
    """Resolve the books of a load onto the stored catalogue, in arrival order.

    ``mentions`` needs file_id, rec_seq, isbn, name, authors; ``stored`` needs
    id, isbn, name, authors ('' for unknown). New books get ids above the stored
    maximum, in order of the mention that created them.
    """
    spark = mentions.sparkSession
    m = mentions.select("file_id", "rec_seq", "isbn", "name", "authors")
    s = stored.select("id", "isbn", "name", "authors")
    keys = m.select("isbn", "name").unionByName(s.select("isbn", "name"))
    nodes, edges = book_key_links(keys)
    labels = connected_components(nodes, edges)
    comp_of = labels.select("node", "component")

    m = m.join(comp_of, name_node(m["name"]) == comp_of["node"]).drop("node")
    s = s.join(comp_of, name_node(s["name"]) == comp_of["node"]).drop("node")
    kinds = labels.groupBy("component").agg(
        F.count_if(F.col("node").startswith("name:")).alias("n_names"),
        F.count_if(F.col("node").startswith("isbn:")).alias("n_isbns"),
    )
    n_stored = s.groupBy("component").agg(F.count(F.lit(1)).alias("n_stored"))
    has_mentions = m.select("component").distinct().withColumn("has_mentions", F.lit(True))
    comps = (
        kinds.join(n_stored, "component", "left")
        .join(has_mentions, "component", "left")
        .select(
            "component",
            ((F.col("n_names") == 1) & (F.col("n_isbns") <= 1) & (F.coalesce("n_stored", F.lit(0)) <= 1)).alias(
                "simple"
            ),
            F.coalesce("has_mentions", F.lit(False)).alias("has_mentions"),
        )
        .transform(materialize)
    )
    # Written once with the components, as each step below reads it; names and authors repeat and take little room.
    m = m.join(comps, "component").transform(materialize, "of_components")
    s = s.join(comps, "component")

    # Simple components.
    sm = m.where("simple")
    ss = s.where(F.col("simple") & F.col("has_mentions"))
    simple_books, simple_flags, _ = _simple_resolution(sm, ss)
    simple_books = simple_books.transform(materialize)
    simple_map = sm.join(simple_books.select("component", "stored_id", "created_file_id", "created_rec_seq"),
                         "component").select("file_id", "rec_seq", "stored_id", "created_file_id", "created_rec_seq")

    # Other components. Most mentions only repeat an earlier one of their file; they are set aside.
    ast = s.where(~F.col("simple") & F.col("has_mentions")).select("component", "id", "isbn", "name", "authors")
    am, cached, alike = _without_repeats(m.where(~F.col("simple")))
    replayed = _resolve_ambiguous(am, ast)
    rp_books = replayed.where(F.col("kind") == "book")
    rp_mentions = replayed.where(F.col("kind") == "mention")
    heads = rp_mentions.select("component", "file_id", F.col("rec_seq").alias("head_rec_seq"), "book_ref")
    rp_map = (
        rp_mentions.select("component", "file_id", "rec_seq", "book_ref")
        .unionByName(_cached_books(cached, rp_mentions.where(F.col("isbn").isNotNull())))
        .unionByName(alike.join(heads, ["component", "file_id", "head_rec_seq"]).select("component", "file_id", "rec_seq", "book_ref"))
    )

    # Number the books the load created, in order of their creating mention.
    created = simple_books.where(F.col("stored_id").isNull()).select(
        F.col("created_file_id").alias("file_id"), F.col("created_rec_seq").alias("rec_seq"),
    ).unionByName(
        rp_books.where(F.col("book_ref") >= F.lit(_NEW_BASE)).select("file_id", "rec_seq")
    )
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    created = number_sorted(created, out="id", order_by=["file_id", "rec_seq"], start=top + 1)

    # Final ids.
    simple_final = simple_books.join(
        created.select(F.col("file_id").alias("created_file_id"), F.col("rec_seq").alias("created_rec_seq"),
                       F.col("id").alias("new_id")),
        ["created_file_id", "created_rec_seq"], "left",
    ).withColumn("book_id", F.coalesce("stored_id", "new_id"))
    # A new book is known by the mention that created it.
    rp_ids = rp_books.join(created.select("file_id", "rec_seq", F.col("id").alias("new_id")),
                           ["file_id", "rec_seq"], "left").withColumn(
        "book_id", F.when(F.col("book_ref") >= F.lit(_NEW_BASE), F.col("new_id")).otherwise(F.col("book_ref"))
    )
    untouched = stored.join(
        s.where(F.col("has_mentions")).select("id"), "id", "left_anti"
    ).select("id", "isbn", "name", "authors")
    books = (
        simple_final.select(F.col("book_id").alias("id"), "isbn", "name", "authors")
        .unionByName(rp_ids.select(F.col("book_id").alias("id"), "isbn", "name", "authors"))
        .unionByName(untouched)
    )
    # A simple component has exactly one book: its stored one or the one it created.
    simple_ids = simple_map.join(
        created.select(F.col("file_id").alias("created_file_id"), F.col("rec_seq").alias("created_rec_seq"),
                       F.col("id").alias("new_id")),
        ["created_file_id", "created_rec_seq"], "left",
    ).select("file_id", "rec_seq", F.coalesce("stored_id", "new_id").alias("book_id"))
    replay_ids = rp_map.join(rp_ids.select("component", "book_ref", "book_id"), ["component", "book_ref"]).select(
        "file_id", "rec_seq", "book_id"
    )
    book_map = simple_ids.unionByName(replay_ids)

    if with_changes:
        sb = simple_final.withColumn("book_ref", F.col("book_id"))
        simple_changes = _simple_changes(sb, simple_flags).withColumnRenamed("book_ref", "book_id")
        rp_changes = replayed.where(F.col("kind") == "change").join(
            rp_ids.select("component", "book_ref", "book_id"), ["component", "book_ref"]
        ).select("book_id", "file_id", "rec_seq", "field", "old_value", "new_value")
        changes = simple_changes.unionByName(rp_changes)
    else:
        changes = spark.createDataFrame(
            [], "book_id long, file_id long, rec_seq long, field string, old_value string, new_value string"
        )
    return BookResolution(
        books=books,
        book_map=book_map,
        changes=changes,
        created=created.select("id", "file_id", "rec_seq"),
    )
