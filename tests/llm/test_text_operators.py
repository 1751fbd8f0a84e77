"""Each text operator against a plain version or a round trip, with odd rows. All texts here are made up for the tests."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marginalia.llm import contamination, exact_search, id_coder, line_repeats, main_text, near_duplicates, personal_data, pieces, quality, token_files, url_rules
from marginalia.llm.columns import prepare
from marginalia.llm.words import words_of
from marginalia.session import scratch_path

WORDS = [f"w{i}" for i in range(2000)]


def text(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def table(spark):
    def make(*texts):
        return prepare(spark).createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")

    return make


def test_token_files_give_back_all_ids(spark, table):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello  world", None, "", text(3000, 1), "É\x1cé \n\t ok", "Hello  world"]
    folder = scratch_path(spark, "ids")
    token_files.write_token_files(table(*texts), path, 1, folder)
    got = sorted(map(tuple, token_files.read_token_files(spark, folder).collect()))
    expected, at = [], 0
    for i, t in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1]
        expected.append((i, at, len(ids), ids))
        at += len(ids)
    assert got == expected


def test_damaged_block_is_noticed():
    frame = id_coder.encode_frame(np.array([1]), np.array([3000]), np.arange(3000) % 700)
    assert (id_coder.decode_frame(frame)[2] == np.arange(3000) % 700).all()
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_frame(frame[:-9] + bytes([frame[-9] ^ 1]) + frame[-8:])


@pytest.mark.parametrize("count", [0, 3000])
def test_damage_before_the_blocks_is_noticed(count):
    frame = id_coder.encode_frame(np.array([1]), np.array([count]), np.arange(count) % 700)
    assert len(id_coder.decode_frame(frame)[2]) == count
    front = id_coder.CHECKSUM.size + id_coder.HEADER.size + 12 + (8 * (700 + 3) if count else 0)
    for i in range(front):
        with pytest.raises(ValueError):
            id_coder.decode_frame(frame[:i] + bytes([frame[i] ^ 4]) + frame[i + 1 :])


def test_passages_match_a_search_for_every_window():
    rnd = random.Random(3)
    for _ in range(300):
        items = [(str(i), [b"abc"[k : k + 1] for k in rnd.choices(range(3), k=rnd.randint(0, 9))]) for i in range(4)]
        words = [b"abcd"[k : k + 1] for k in rnd.choices(range(4), k=30)]
        hit, found = set(), set()
        for name, item in items:
            n = min(5, len(item))
            windows = [item[k : k + n] for k in range(len(item) - n + 1)] if n else []
            for at in range(len(words) - n + 1):
                if words[at : at + n] in windows:
                    hit |= set(range(at, at + n))
                    found.add(name)
        spans, names = contamination.ItemAutomaton(items, window=5).match(words)
        assert ({i for a, b in spans for i in range(a, b)}, names) == (hit, found)


def test_contaminated_documents_go_and_long_passages_are_cut(spark, table):
    item = text(20, 5)
    docs = table(item, f"{text(600, 6)}\n{item}. {text(5, 7)}", None, "", "clean")
    benchmark = spark.createDataFrame([(1, item), (None, item), (2, None), (3, "")], "item_id bigint, text string")
    assert {r.doc_id for r in contamination.remove_passages(docs, benchmark).collect()} == {1, 2, 3, 4}
    cut = {r.doc_id: r.text for r in contamination.remove_passages(docs, benchmark, longest=13).collect()}
    assert cut[1] == f"{text(600, 6)}\n. {text(5, 7)}" and cut[2] is None


def test_main_text_keeps_the_article_only():
    page = """<html><title>T</title><body><div class="cookie notice">We use cookies on this site, all of them.</div><nav><a href=x>Home</a></nav>
    <div><h1>A   title</h1><p>First &amp; long enough paragraph of the article, with <b>markup</b> in it.<p>No.</div>
    <aside>Other things to read</aside><div id="comments"><p>I liked this article a lot, thank you very much for it!</p></div><script>var a = "<p>";</script>"""
    assert main_text.main_text(page) == "A title\nFirst & long enough paragraph of the article, with markup in it.\nNo."
    assert main_text.main_text(None) == main_text.main_text("<p> </p>") == main_text.main_text("<!-- open") == ""


def test_short_lines_after_an_insert_stay():
    long, insert = "A paragraph of the article that is long enough to be found.", "<p>Buy this.</p>" * 4
    page = f'<article><p>{long}</p><div class="ad">{insert}</div><h2>Last</h2><p>The end.</p></article>'
    assert main_text.main_text(page) == f"{long}\nLast\nThe end."


def test_page_wrappers_do_not_hide_the_article():
    article = "<h1>A title</h1><p>A paragraph of the article that is long enough to be found.</p>"
    expected = "A title\nA paragraph of the article that is long enough to be found."
    for wrapper in ("site has-sidebar", "no-sidebar", "widget"):
        for inner in (article, f"<article>{article}</article>"):
            assert main_text.main_text(f'<body><div class="{wrapper}">{inner}<div class="related"><article>Another title</article></div></div>') == expected
    more = "Other text of the page that is longer than the article. " * 9
    assert main_text.main_text(f'<div class="banner"><article>{article}</article></div><div>{more}</div>') == f"{expected}\n{more.strip()}"


def test_url_rules_follow_hosts_and_paths(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.com/x/1", "http://w.a.com/x/1?q", "http://v.a.com/x/", "http://ba.com/x/", "http://a.com", "a.com/x/", None, "http://a.com/y#://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = [(r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("a.com/x/", "block"), ("w.a.com/x/", "allow"), ("a.com/x/", "block"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow")]


def test_search_equals_all_products(spark):
    random_ = np.random.default_rng(1)
    rows = [(i, random_.normal(size=8).round(1).tolist()) for i in range(300)] + [(i, [1.0] * 8) for i in range(300, 320)]
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    vectors = exact_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, v array<double>"), "vec_id", "v", 256)
    got = {tuple(r) for r in exact_search.nearest(vectors, vectors.where("id % 20 = 0")).collect()}
    whole = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    scores = whole @ whole.T
    assert got == {(q, r + 1, int(i), int(scores[q, i])) for q in range(0, 320, 20) for r, i in enumerate([i for i in np.lexsort((range(320), -scores[q])) if i != q][:5])}


def test_personal_data_is_found_once(table):
    docs = table("é a@b.co, 1.2.3.4 and 300.1.1.1; 4111 1111 1111 1111, +1 (524) 555-7373", None, "", "mail: joe (at) host (dot) com", "9" * 50_000 + "a" * 50_000)
    got = {r.doc_id: (personal(r.sure), personal(r.added)) for r in personal_data.find_personal_data(docs).collect()}
    assert got[0] == (["email:2:8", "ip:10:17", "card:33:52", "phone:54:71"], [])
    assert got[1] == got[2] == got[4] == ([], []) and got[3] == ([], ["email:6:29"])


def personal(spans):
    return [f"{s.kind}:{s.start}:{s.end}" for s in spans]


def test_near_duplicates_are_grouped(table):
    base, rnd = text(300, 9).split(), random.Random(4)
    near = [" ".join(w if i != k else "new" for i, w in enumerate(base)) for k in rnd.sample(range(300), 6)]
    docs = table(" ".join(base), text(300, 10), *near, " ".join(base).upper(), None, None, "", "", "!", "one two", "one two")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: 0 if i == 0 or 2 <= i <= 8 else {12: 11, 15: 14}.get(i, i) for i in range(16)}


def test_copies_are_linked_through_an_original_in_their_middle(table):
    base, rnd = text(400, 21).split(), random.Random(22)
    copies = []
    for _ in range(120):
        copy = list(base)
        for k in rnd.sample(range(0, 400, 5), 8):
            copy[k + 2] = f"new{rnd.random()}"
        copies.append(" ".join(copy))
    docs = table(*copies[:60], " ".join(base), *copies[60:])
    assert {r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}


def test_no_possible_link_of_a_bucket_is_left_out(spark):
    rnd = np.random.default_rng(7)
    template, found = rnd.integers(0, 2**32, 300), []
    for i in range(60):
        own = rnd.integers(0, 2**32, 30 + i)
        other = np.where(np.arange(len(own)) % rnd.integers(2, 9) == 1, i % 5, own)
        found += [np.concatenate([template, own]).astype(np.uint32), np.concatenate([template, other]).astype(np.uint32)]
    shingled = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(found)], "doc bigint, shingles binary")
    members = spark.createDataFrame([(1, i, i // 3) for i in range(120)], "key bigint, doc bigint, group bigint")
    got = {tuple(r) for r in near_duplicates._possible_links(members, shingled).collect()}
    pairs = {(i, j) for j in range(120) for i in range(j) if i // 3 != j // 3}
    assert got <= pairs and {(i, j) for i, j in pairs if near_duplicates.similar(found[i], found[j])} <= got


def test_groups_equal_a_comparison_of_all_pairs(table):
    """Texts of many lengths that quote one passage: some are copies of an original with changes, most are not."""
    rnd, passage, texts = random.Random(31), text(120, 32).split(), []
    for i in range(40):
        own = text(rnd.choice([5, 12, 20, 28, 200]), 100 + i).split()
        texts.append([*own, *passage])
        for _ in range(i % 4):
            copy = list(texts[-1])
            for k in rnd.sample(range(len(copy)), rnd.choice([1, 2, 3])):
                copy[k] = f"new{rnd.randrange(10**9)}"
            texts.append(copy[rnd.randrange(8) :])
    rnd.shuffle(texts)
    found = [near_duplicates.shingles([w.encode() for w in x]).astype(np.uint32) for x in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if group[i] != group[j] and near_duplicates.similar(found[i], found[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(*map(" ".join, texts))).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < len(texts)


def test_banded_alignment_equals_the_longest_common_subsequence():
    rnd = np.random.default_rng(2)
    for _ in range(200):
        a, b = rnd.integers(0, 4, rnd.integers(1, 25)), rnd.integers(0, 4, rnd.integers(1, 25))
        table_ = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table_[i + 1, j + 1] = table_[i, j] + 1 if x == y else max(table_[i, j + 1], table_[i + 1, j])
        assert near_duplicates.aligned(a, b, 30) == table_[-1, -1]


def test_quality_is_learned(table, spark):
    docs = table(*(text(80, i) if i % 3 else "###".join(text(80, i).split()) for i in range(300)), None, "")
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 != 0).cast("int").alias("label"))
    scores = dict(quality.score_quality(docs, labels, F.col("doc_id") < 200).select("doc_id", "score").collect())
    assert len(scores) == 302 and all((scores[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300)) and 0 <= scores[300] == scores[301] <= 1


def test_words_merged_together_equal_words_merged_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rnd = random.Random(5)
    words = [pieces.SPACE + "".join(rnd.choices("aeinrst\nA.é", k=rnd.randint(1, 20))) for _ in range(3000)]
    ids, sizes = encoder.merge_together(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [encoder.merge(word) for word in words]


def test_pieces_equal_the_library(table):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world ", " ▁a▁ \n\n b", "日本 ﬁ \0 <s> <0x0A>", "", None, "   ", text(500, 1), "x" * 3000]
    got = pieces.decode_pieces(pieces.encode_pieces(table(*texts), path), path, into="back").orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r.ids for r in got] == [library.encode(t or "", add_eos=True) for t in texts]
    assert [r.back for r in got] == [library.decode(r.ids) for r in got]


def test_repeated_lines_go(table):
    line = text(12, 1)
    words = line.split()
    docs = table(f"{line}\nfirst of all\n\nok", " ".join([*words[:5], "other", *words[6:]]) + "\nnew line here", " ".join(words[1:]), f"First, of all!\nok\n{text(12, 2)}", None, "", f"{line}\nok")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_repeats.remove_repeated_lines(docs).collect()}
    assert got == {0: (f"{line}\nfirst of all\n\nok", 0), 1: ("new line here", 1), 2: ("", 1), 3: (f"ok\n{text(12, 2)}", 1), 4: (None, 0), 5: ("", 0), 6: ("ok", 1)}


def test_texts_with_one_doc_id_lose_no_unique_line(spark):
    line, short = text(20, 41), "short"
    near = " ".join(["new", *line.split()[1:]])
    rows = [(1, line), (2, f"{text(12, 42)}\n{near}"), (2, text(15, 43)), (2, f"{text(12, 44)}\n{short}"), (3, text(9, 45)), (3, text(9, 45))]
    cut = line_repeats.remove_repeated_lines(prepare(spark).createDataFrame(rows, "doc_id long, text string"))
    expected = [(d, t.removesuffix(f"\n{near}")) for d, t in rows]
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted(expected)


def test_long_lines_without_spaces_repeat_too(table):
    footer, own = "版权所有，未经许可不得转载。", "今天的天气很好，我们去公园散步。"
    docs = table(f"{footer}\n目录", f"{own}\n{footer}\n目录", f"{'=' * 30}\nheading", f"{'-' * 30}\n{'=' * 30}\nheading")
    assert {r.doc_id: r.line_nos for r in line_repeats.repeated_lines(docs).collect()} == {1: [1], 3: [1]}


def test_documents_go_only_if_no_text_is_left(spark, table):
    line = text(12, 1)
    docs = table(line, f"{line}\nunique", f"{line}\n \n\u3000", "").withColumn("n_chars", F.length("text").cast("bigint"))
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(0, line, len(line)), (1, "unique", 6), (3, "", 0)}


def test_operators_take_empty_tables(spark, table):
    none = table().where("false")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(none).isEmpty() and line_repeats.remove_repeated_lines(none).isEmpty()
    assert contamination.remove_passages(none, benchmark).isEmpty() and personal_data.find_personal_data(none).isEmpty()
    assert quality.score_quality(none, none.select("doc_id", F.lit(1).alias("label"))).isEmpty()
    vectors = spark.createDataFrame([], "id bigint, vector array<bigint>")
    assert exact_search.nearest(vectors, vectors).isEmpty() and words_of(None) == []


def test_pipeline_keeps_a_part_of_the_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    kept = corpus_pipeline.run(spark, folder)
    all_ = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < kept.count() < all_.count() and kept.join(all_, "doc_id", "left_anti").isEmpty()


def test_repeated_lines_equal_a_comparison_of_all_lines(table):
    dice = random.Random(5)
    lines = [[dice.choice("abcd") for _ in range(dice.randint(2, 14))] for _ in range(60)]
    for line in list(lines):
        for _ in range(2):
            edited, at = list(line), dice.randrange(len(line))
            edited[at : at + dice.randint(0, 1)] = dice.choice(([], ["x"], ["a"], ["x", "y"]))
            lines.append(edited)
    dice.shuffle(lines)

    def one_edit(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(short, long, strict=True)) <= 1
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    def repeats(i):
        line = lines[i]
        if len(line) < 3:
            return False
        return any(e == line or (min(len(e), len(line)) >= 10 and one_edit(e, line)) for e in lines[:i])

    texts = ["\n".join(" ".join(x) for x in lines[i : i + 9]) for i in range(0, len(lines), 9)]
    found = line_repeats.repeated_lines(table(*texts)).collect()
    assert {9 * r.doc_id + i for r in found for i in r.line_nos} == {i for i in range(len(lines)) if repeats(i)}
