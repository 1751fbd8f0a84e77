"""Packed sequences must hold all ids, without gaps, in few sequences. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginalia.llm import packing


def random_histogram(rnd, size):
    longest = rnd.choice([3, size // 3, size])
    return dict(Counter(rnd.choice([size, rnd.randint(1, longest), rnd.randint(1, longest)]) for _ in range(rnd.choice([0, 1, 30, 800]))))


@pytest.mark.parametrize("size", [10, 100, 700])
def test_plans_place_all_pieces_once_without_gaps(size):
    rnd = random.Random(size)
    for _ in range(15):
        histogram = random_histogram(rnd, size)
        plan, number, rows = packing.Plan(histogram, size), 0, defaultdict(list)
        lengths = [length for length in sorted(histogram) for _ in range(histogram[length])]
        for (first, sequence, each, offset, length), end in zip(plan.runs, [*(r[0] for r in plan.runs[1:]), len(lengths)]):
            assert first == number and lengths[first:end] == [length] * (end - first)
            for k in range(end - first):
                rows[sequence + k // each].append((offset + k % each * length, length))
            number = end
        assert number == len(lengths) and rows.keys() == set(range(plan.sequences))
        for places in rows.values():
            ends = np.cumsum([0, *(length for _, length in sorted(places))])
            assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= size


def test_plans_need_hardly_more_sequences_than_all_ids_fill():
    rnd = random.Random(2)
    for longest in (4096, 2000, 300):
        histogram = Counter(min(4096, 1 + int(rnd.expovariate(3 / longest))) for _ in range(5000))
        least = -(-sum(length * n for length, n in histogram.items()) // 4096)
        assert packing.Plan(histogram, 4096).sequences <= least * 1.005 + 1


def test_least_squares_beats_any_step_from_its_result():
    rng = np.random.default_rng(1)
    for _ in range(20):
        columns, wanted = rng.integers(0, 3, (8, 15)).astype(float), rng.integers(0, 50, 8).astype(float)
        x = packing.least_squares(columns, wanted)
        slope = columns.T @ (wanted - columns @ x)
        assert (x >= 0).all() and (slope <= 1e-4).all() and (abs(slope[x > 0]) <= 1e-4).all()


def test_packed_sequences_hold_the_ids_of_all_documents(spark):
    from tokenizers import Tokenizer

    path, rnd = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(4)
    words = ["Hello", "it's", "wörld,", "12", "end.)", "a\tb", "\n", "ÉÉ!"]
    texts = [None, "", *(" ".join(rnd.choices(words, k=rnd.choice([3, 30, 90]))) for _ in range(60))]
    rows = [(i, text, 5, "x") for i, text in enumerate(texts)] + [(3, texts[3], 5, "x")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, offset int, length string")
    packed = packing.pack_pieces(packing.cut_pieces(documents, path, 1, 64), 64).persist()
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc, k, at, len(ids[at : at + 64]), ids[at : at + 64]) for k, at in enumerate(range(0, len(ids), 64))]
    pieces = packed.collect()
    assert sorted(tuple(p)[:5] for p in pieces) == sorted(expected)
    whole = {r["sequence_id"]: r["ids"] for r in packing.join_pieces(packed).collect()}
    assert all(whole[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]] == p["ids"] for p in pieces)
    assert sum(map(len, whole.values())) == sum(p["length"] for p in pieces)
    assert not packing.pack_pieces(packed.where(F.lit(False)), 64).collect()
