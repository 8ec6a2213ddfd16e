"""Corpus operators on small built rows. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlake.llm import contamination, languages, mixing, near_duplicates, pages, quality, repeated_lines, repeated_strings, token_files, toxicity
from reviewlake.llm.common import hashed_sample, with_ids

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def sentence(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd and repeated rows, and a column whose name the operators also use."""
    base, passage = sentence(1, 200), sentence(2, 60)
    near = " ".join(w if i != 50 else "changed" for i, w in enumerate(base.split()))
    texts = [base, base, near, None, "", "\n \n", "é" * 90, f"{sentence(3, 40)}\n{passage}", f"{sentence(4, 40)}\n{passage}\n", "x " * 5000, "one two"]
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[10]], SCHEMA).repartition(3).cache()


def test_repeated_strings_match_brute_force(spark, docs):
    seen, want = set(), {}
    for doc_id, text in sorted({(r.doc_id, r.text or "") for r in docs.collect()}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[doc_id] = (len(data), sum(gone), hashlib.sha256(bytes(c for c, g in zip(data, gone, strict=True) if not g)).hexdigest())
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want


def test_multikey_order_sorts_by_all_keys():
    keys = [np.random.default_rng(i).integers(0, 4, 500) for i in range(3)]
    assert (repeated_strings.multikey_order(keys) >= 0).all()
    ordered = [tuple(k[i] for k in keys) for i in repeated_strings.multikey_order(keys)]
    assert ordered == sorted(ordered)


def test_later_copy_of_a_line_run_is_removed(docs):
    gone = {(r.doc_id, r.line) for r in repeated_lines.repeated_line_runs(docs).collect()}
    assert gone == {(1, 0), (8, 1)}


def test_near_duplicates_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {i: 0 if i < 3 else i for i in range(11)}


def test_rows_are_found_by_id(spark):
    docs = spark.range(20_000).select((F.col("id") * 7 - 50).alias("doc_id"), F.lit("x").alias("text"))
    odd = spark.createDataFrame([(6, "again"), (None, "none")], "doc_id long, text string")
    ids = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"))
    found = [r.doc_id for r in with_ids(docs.unionByName(odd), ids).collect()]
    assert sorted(found) == sorted([i for i in range(-50, 3000, 7) if i >= 0 and i % 3 == 0] + [6])


def test_drifting_edits_match_brute_force_classes(spark):
    """Each text edits some words of an earlier one, so links join texts far from a bucket's ends."""
    r, texts = random.Random(5), [sentence(50, 120).split()]
    for i in range(1, 150):
        edited = list(texts[r.randrange(max(0, i - 12), i)])
        for place in r.sample(range(120), r.choice([1, 2, 6])):
            edited[place] = f"edit{i}x{place}"
        texts.append(edited)
    ids = r.sample(range(1000), len(texts))
    rows = [(i, " ".join(t)) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    discount = near_duplicates.rarity(docs)
    want = {i: i for i in ids}
    for n, (i, a) in enumerate(rows):
        for j, b in rows[:n]:
            if want[i] != want[j] and near_duplicates.similarity(a, b, discount) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = {k: low if v == high else v for k, v in want.items()}
    assert {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()} == want


def test_near_copies_in_a_large_group_of_similar_texts_are_found(spark):
    """All texts share most of their words, but only texts 2k and 2k + 1 for k < 20 are similar enough."""
    shared, rows = sentence(60, 124), []
    for i in range(1200):
        both = sentence(1000 + i // 2, 10) if i < 40 else sentence(3000 + i, 10)
        rows.append((i, f"{shared} {both} {sentence(5000 + i, 9)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {i: i - i % 2 if i < 40 else i for i in range(1200)}


def test_benchmark_item_is_found_inside_a_document(spark, docs):
    items = spark.createDataFrame([(7, sentence(2, 60).upper()), (8, sentence(99, 30)), (9, None), (10, "one two")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, items).collect()} == {(7, 7), (8, 7)}


def test_items_of_few_words_are_found_in_every_document():
    items = [sentence(20000 + i, 5 + i % 4) for i in range(2000)]
    index = contamination.ItemIndex(list(range(2000)), items)
    texts = [f"{sentence(100 + i, 30)} {item} {sentence(9000 + i, 30)}" for i, item in enumerate(items)]
    assert [(t, i) for t, i, _, _ in index.search(texts, 0.8)] == [(i, i) for i in range(2000)]


def test_quality_counts_and_verdict(docs):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert (rows[9].n_words, rows[9].n_repeat_words, rows[9].base_failed) == (5000, 5000, True)
    assert rows[3].n_words == 0 and rows[3].base_failed and not rows[3].kept
    assert rows[0].kept and rows[0].n_repeat_words == 0


def test_quality_counts_match_brute_force(docs):
    for doc_id, text, n_words, chars, symbols, dup_lines, repeats in (
        docs.join(quality.judge(docs).dropDuplicates(["doc_id"]).drop("lang", "source"), "doc_id")
        .select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    ):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (n_words, chars, symbols, dup_lines, repeats) == want, doc_id


def test_sources_with_different_habits_get_different_limits(spark):
    """Many words of the one source end in a sign, few of the other; a text with many signs fits only the first."""
    def marked(seed: int, n: int, signs: int) -> str:
        return sentence(seed, n).replace(" ", "# ", signs)

    rows = [(i, marked(i, 100 + i % 40, 60 + i % 20 if i % 2 else i % 3), "en", "notes" if i % 2 else "books", "x") for i in range(600)]
    rows += [(i, marked(i, 120, 70), "en", source, "x") for i, source in ((1000, "notes"), (1001, "books"))]
    # A large group of copies must not narrow what is usual.
    rows += [(2000 + i, rows[0][1], "en", "books", "x") for i in range(2000)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (kept.pop(1000), kept.pop(1001)) == (True, False)
    assert all(kept.values())


def test_equal_rows_divide_what_the_mix_takes(spark):
    rows = [(7, "a b c d", "en", "s", "x")] * 2 + [(None, "e f g", "en", "s", "x"), (8, "a b c d", "en", "t", "x")]
    taken = mixing.taken_words(*mixing.mix(spark.createDataFrame(rows, SCHEMA), block_words=2)).collect()
    assert len(taken) == 4
    assert abs(sum(r.taken for r in taken) - sum({r.source: r.target for r in taken}.values())) <= 1
    assert all(r.taken <= 2 * r["size"] for r in taken)
    assert next(r.taken for r in taken if r.doc_id is None) > 0


def test_large_ids_survive_next_to_a_missing_id(spark, scratch):
    big, shared = 2**60 + 1, sentence(5, 60)
    docs = spark.createDataFrame([(big, shared, "", "", ""), (None, shared, "", "", ""), (big + 1, shared, "", "", "")], SCHEMA).coalesce(1)
    left = {r.doc_id: r.n_removed for r in repeated_strings.remove_repeated_strings(docs).collect()}
    assert left == {None: 0, big: 0, big + 1: len(shared)}
    if "TOKENIZER_DIR" in os.environ:
        file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        token_files.write_token_file(docs, f"{scratch}/large_ids", file)
        ids = token_files.read_token_file(spark, f"{scratch}/large_ids").orderBy("start").select("doc_id").collect()
        assert [r.doc_id for r in ids] == [None, big, big + 1]
        assert {r.doc_id for r in token_files.read_texts(spark, f"{scratch}/large_ids", file).collect()} == {None, big, big + 1}


def test_sample_takes_the_lowest_hashes_of_each_group(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "most").alias("lang"))
    got = hashed_sample(rows, "lang", 50, 1).groupBy("lang").agg(F.count("*").alias("n"), F.max(F.xxhash64("doc_id", F.lit(1))).alias("last"))
    for lang, n, last in got.collect():
        below = rows.where(F.col("lang").eqNullSafe(F.lit(lang)) & (F.xxhash64("doc_id", F.lit(1)) <= last)).count()
        assert n == below == 50


def test_mix_reaches_targets_and_reruns_agree(docs):
    known, pieces = mixing.mix(docs, block_words=16)
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    sizes = {r.doc_id: r for r in known.collect()}
    total = sum(r["size"] for r in known.collect())
    assert abs(sum(taken.values()) - 1.5 * total) < 3
    # Document 10 is stored twice.
    assert all(n <= 2 * sizes[i]["size"] * (1 + (i == 10)) for i, n in taken.items())
    again = mixing.mix(docs, block_words=16)[1].groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()
    assert {r.doc_id: r.n for r in again} == taken
    once = docs.distinct()
    mixed = mixing.mixed_documents(once, block_words=16)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(F.size(mixing.word_list(F.col("text"))))).first()[0]
    assert words == mixing.mix(once, block_words=16)[1].agg(F.sum("n_words")).first()[0]


def test_elias_fano_round_trip():
    for values in ([], [0], [5, 5, 5], np.cumsum(np.random.default_rng(1).integers(0, 9000, 3000))):
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values)).to_bytes())
        assert coded.values().tolist() == list(values)
        assert [coded.select(i) for i in range(len(values))] == list(values)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_file_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_file(docs, f"{scratch}/tokens", file, block_ids=300)
    tokenizer, start = Tokenizer.from_file(file), 0
    got = sorted(token_files.read_token_file(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    for row, (doc_id, text) in zip(got, sorted((r.doc_id, r.text or "") for r in docs.collect()), strict=True):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_languages_and_toxicity_learn_from_examples():
    english, german = ["the house and the garden %d" % i for i in range(40)], ["das haus und der garten %d" % i for i in range(40)]
    model = languages.train(english + german, ["en"] * 40 + ["de"] * 40)
    found = model.predict(pd.Series(["the garden", "der garten und das", None, "123 !", "5 ½ 12²"]))
    assert list(found["lang_pred"]) == ["en", "de", "und", "und", "und"]
    vocabulary = sentence(1, 300).split()

    def plain(seed: int, n: int) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=n))

    clean = [plain(i, 60) for i in range(200)]
    rude = [f"{plain(i + 500, 30)} you horrible blockhead {plain(i + 900, 20)}" for i in range(100)]
    judge = toxicity.train(clean + rude, np.array([False] * 200 + [True] * 100))
    assert judge.score(f"{plain(7000, 40)} horrible blockheed") > 10 * judge.score(plain(7001, 40))
    assert judge.score(None) == judge.score("") < 0.5


def test_page_text_keeps_the_article_only():
    def page(i: int) -> str:
        article = "".join(f"<p>{sentence(i * 9 + k, 30)}.</p>" for k in range(4))
        return f"<body><nav><li><a>Home</a></li></nav><article><h1>A &amp;  title</h1>{article}</article><footer>Imprint</footer><script>x='<p>'</script>"

    model = pages.train([page(i) for i in range(30)])
    blocks = pages.blocks_of(page(77))
    kept = [b.text for b, keep in zip(blocks, model.article([blocks])[0], strict=True) if keep]
    assert kept == ["A & title", *[f"{sentence(77 * 9 + k, 30)}." for k in range(4)]]
    assert pages.blocks_of(None) == [] and len(model.article([[]])[0]) == 0


def test_very_long_pages_take_bounded_memory():
    model = pages.BlockLabeller.new()
    long = pages.blocks_of("<table>" + "<tr><td>cell of a table</td></tr>" * 10_000 + "</table>")
    short = pages.blocks_of("<div class=menu>Home</div><p>One sentence.</p>")
    tracemalloc.start()
    chosen = model.article([short] * 63 + [long])
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert [len(c) for c in chosen] == [2] * 63 + [10_000]
    assert (chosen[0] == model.article([short])[0]).all()
    # Elements that are never closed add one name, however deep they lie.
    assert {b.path for b in pages.blocks_of("<div>text" * 10_000)} == {("div",)}


def test_elements_without_an_end_tag_hide_no_other_text():
    def texts(html: str) -> list[str]:
        return [b.text for b in pages.blocks_of(html)]

    assert texts("<html><head><title>T</title><style>p {}</style><body><p>One.</p><p>Two.</p>") == ["One.", "Two."]
    assert texts("<body><button>Buy<h1>One</h1><div><select><option>a</div><p>Two.</p><noscript>b<p>Three.</p></body>") == ["One", "Two.", "Three."]
    assert texts("<body><button><div>Buy</div></button><p>One.</p><button>Share</button></body>") == ["One."]


def test_corpus_keeps_documents_without_id_or_label(spark, scratch):
    leak = sentence(70, 30)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {"a": (1, sentence(71, 40)), "b": (None, sentence(72, 40)), "c": (None, sentence(73, 40)), "leak": (None, f"{sentence(74, 9)} {leak}"), "none": (2, None), "digits": (3, "1 2")}
    docs = spark.createDataFrame([(i, t, None, name, "x") for name, (i, t) in texts.items()], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert sorted(r.source for r in docs.collect()) == ["a", "b", "c"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    frames = [
        repeated_strings.remove_repeated_strings(empty), repeated_lines.repeated_line_runs(empty), near_duplicates.near_duplicate_classes(empty),
        contamination.contaminated(empty, items), quality.judge(empty), mixing.mixed_documents(empty),
        empty.select(languages.language_of(F.col("text"), languages.fit_languages(empty))),
        empty.select(toxicity.toxicity_of(F.col("text"), toxicity.fit_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")))),
    ]
    assert all(f.count() == 0 for f in frames)
