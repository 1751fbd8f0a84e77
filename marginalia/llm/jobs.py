"""One job for each text operator: it reads whole tables from a folder and returns one row per input row or query."""

from __future__ import annotations

import hashlib
import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm import contamination, exact_search, line_repeats, main_text, near_duplicates, packing, personal_data, phrases, pieces, quality, token_files, url_rules
from marginalia.llm.columns import prepare
from marginalia.session import scratch_path

WORD_TOKENIZER, PIECE_MODEL, END_ID = "word_bpe_49k.json", "piece_bpe_32k.model", 1
#: Tokens of a training sequence.
SEQUENCE_IDS = 4096
#: Hosts and paths of the standing rules.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _checksum(ids) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as files of token ids, read them back, and tell each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_read(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER, tokenizers), END_ID, path)
    return token_files.read_token_files(spark, path, _checksum, "ids_crc32 bigint")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    found = contamination.find_passages(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", contamination.hit_words().alias("n_hit"), F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the standing rules allow each page's URL, and the rule that decides."""
    rules = prepare(spark).createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = exact_search.whole_vectors(_read(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return exact_search.nearest(vectors, vectors.where(F.col("id") % 50 == 0))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents").select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spans = personal_data.spans_text(F.array_sort(F.concat("sure", "added")))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(personal_data.spans_text(F.col("sure")), 256).alias("base_sha256"), spans.alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return near_duplicates.near_duplicate_groups(_read(spark, folder, "documents").select("doc_id", "text"))


def is_held_out(doc_id: str = "doc_id"):
    """A third of all documents, of which no label is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels outside the held-out third."""
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(_read(spark, folder, "documents").select("doc_id", "text"), labels, ~is_held_out())
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _digests(encoder, ids):
    ids = [x.tolist() for x in ids]
    listed = (" ".join(map(encoder.numerals.__getitem__, x)) for x in ids)
    return [
        {"n_tokens": len(x), "ids_sha256": hashlib.sha256(n.encode()).hexdigest(), "decoded_sha256": hashlib.sha256(t.encode()).hexdigest()}
        for x, n, t in zip(ids, listed, encoder.decode(ids), strict=True)
    ]


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them, with digests of both."""
    encoded = pieces.encode_pieces(
        _read(spark, folder, "documents").select("doc_id", "text"), _tokenizer(PIECE_MODEL, tokenizers), _digests, "found",
        "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>",
    )
    return encoded.select("doc_id", "found.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document or line has already."""
    return line_repeats.remove_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract one another most, best first."""
    return phrases.find_collocations(_read(spark, folder, "documents").select("lang", "text"))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document goes when all are packed into training sequences."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    found = packing.cut_pieces(documents, _tokenizer(WORD_TOKENIZER, tokenizers), END_ID, SEQUENCE_IDS, _checksum, "ids_crc32 bigint")
    return packing.pack_pieces(found, SEQUENCE_IDS)
