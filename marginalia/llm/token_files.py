"""Write a corpus as files of compressed token ids, and read them.

The files are Parquet tables of frames in the order of doc_id; see ``id_coder`` for what a
frame holds. Each frame can be decoded without the others.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from marginalia.llm.id_coder import decode_frame, encode_frame

#: A frame ends with the document that fills it up to so many ids.
FRAME_IDS = 1_000_000
#: Words of which a Python worker remembers the ids.
REMEMBERED = 800_000
#: What often follows a word without a space.
_AFTER_WORDS = ".,;:!?"


class WordIds:
    """Token ids of texts as bytes (little-endian, 32 bits each), by a tokenizer that never joins words across spaces.

    Words are encoded once and remembered. Spaces and line feeds are cut at, all other
    white space is left to the tokenizer. New words go to the tokenizer as one text if it
    marks the last token of each word, since that is much faster than one by one.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words; what follows a word of letters is encoded apart, as the tokenizer cuts there too."""
        cut = {word: word.rstrip(_AFTER_WORDS) for word in new}
        cut = {word: stem if stem.isalpha() else word for word, stem in cut.items()}
        parts = {*cut.values(), *(word[len(stem) :] for word, stem in cut.items())} - self.known.keys()
        letters = [part for part in parts if part.isalpha()] if self.ends_word.any() else []
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(letters):
                self.known.update((part, ids[a:b].tobytes()) for part, a, b in zip(letters, [0, *ends], ends))
                parts.difference_update(letters)
        parts = list(parts)
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, "<u4").tobytes()
        self.known.update((word, self.known[stem] + self.known[word[len(stem) :]]) for word, stem in cut.items() if stem != word)


_words: dict[str, WordIds] = {}


def word_ids(tokenizer: str) -> WordIds:
    """The encoder of this Python worker for a tokenizer's JSON text; it serves all tasks that the worker runs."""
    if tokenizer not in _words:
        _words.clear()
        _words[tokenizer] = WordIds(tokenizer)
    return _words[tokenizer]


def write_token_files(documents: DataFrame, tokenizer_file: str | Path, end_id: int, path: str) -> None:
    """Write the ids of all documents with ``end_id`` after each, in ascending doc_id order, to the new folder ``path``.

    Null and empty texts have the end id only. The tokenizer file is read here and sent to the tasks.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words, part = word_ids(tokenizer.value), TaskContext.get().partitionId()
        doc_ids, ids, size, before = [], [], 0, 0

        def frame():
            all_ids = np.frombuffer(b"".join(ids), "<u4")
            columns = [part], [before], [len(all_ids)], [encode_frame(np.array(doc_ids, "<i8"), np.array([len(x) // 4 for x in ids]), all_ids)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "before", "n_tokens", "frame"])

        for batch in batches:
            for doc, found in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc)
                ids.append(found + end)
                size += len(ids[-1]) // 4
                if size >= FRAME_IDS:
                    yield frame()
                    before += size
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield frame()

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run, "part bigint, before bigint, n_tokens bigint, frame binary").write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, describe=None, kind: str = "ids array<bigint>") -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, and the ids of each document.

    ``describe`` may map a document's ids (a numpy array) to another value than their list;
    ``kind`` is then that column's name and type. A damaged block fails the read.
    """
    frames = spark.read.parquet(path)
    totals = dict(frames.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row for each task that wrote
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part] = total
        total += totals[part]
    starts = spark.sparkContext.broadcast(starts)
    name, type_ = kind.split(" ", 1)
    arrow = to_arrow_type(_parse_datatype_string(type_))

    def run(batches):
        for batch in batches:
            for part, before, frame in zip(*(batch.column(c) for c in ("part", "before", "frame")), strict=True):
                doc_ids, lengths, ids = decode_frame(frame.as_py())
                ends = np.cumsum(lengths.astype(np.int64))
                of_document = [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                values = [describe(x) if describe else x for x in of_document]
                first = starts.value[part.as_py()] + before.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(first + ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(values, arrow)],
                    names=["doc_id", "start", "n_tokens", name],
                )

    return frames.select("part", "before", "frame").mapInArrow(run, f"doc_id bigint, start bigint, n_tokens bigint, {kind}")
