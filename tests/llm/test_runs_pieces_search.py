"""Periodic word runs, piece encoding and ranked search against plain versions. All texts are made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import jobs, piece_codec, search, word_runs

DOCS = "doc_id long, text string, ids string, score string"


def runs_by_comparing_all_lags(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            same = i + lag < len(words) and words[i] == words[i + lag]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + lag - start >= max(6, 4 * lag):
                    found.setdefault((start, i + lag), lag)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_text(r: random.Random) -> str:
    words = [f"w{r.randrange(r.choice([1, 2, 3, 5000]))}" for _ in range(r.choice([0, 5, 6, 8, 40, 300, 900]))]
    for _ in range(r.randrange(3) if words else 0):
        a = r.randrange(len(words))
        period = r.randint(1, max(1, (len(words) - a) // 4))
        for i in range(a, r.randint(a, len(words))):
            words[i] = words[a + (i - a) % period]
    return "".join(w + r.choice([" ", "  ", "\n", "\t"]) for w in words)


def test_word_runs_match_a_comparison_at_every_lag(spark):
    r = random.Random(5)
    texts = [periodic_text(r) for _ in range(150)] + [None, "", " \n ", "é " * 6, "a b " * 4, "a b a b a b a", "x " * 30_000]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], DOCS).repartition(3)
    got = docs.select("doc_id", word_runs.word_runs(F.col("text")).alias("w")).select("doc_id", "w.*").collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        want = runs_by_comparing_all_lags(words) if len(words) < 10_000 else [(0, 30_000, 1)]
        assert sorted(map(tuple, row.runs)) == want
        assert row.collapsed == collapsed(words, want)


def test_report_names_the_longest_run_and_none_where_there_is_none(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d", "", ""), (2, "a b", "", ""), (3, None, "", "")], DOCS)
    rows = {r.doc_id: r for r in jobs.report_word_runs(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 6, 8, 2, 4000)
    assert [rows[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert rows[3].collapsed_sha256 == rows[3].runs_sha256 == rows[2].runs_sha256
    assert jobs.report_word_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model_file())


def test_pieces_match_the_sentencepiece_library(spark, library):
    r = random.Random(7)
    letters = " ▁abcdeéthin.,\n1😀가各"
    texts = ["".join(r.choice(letters) for _ in range(r.randint(1, 80))) for _ in range(2000)]
    texts += [None, "", " ", " " * 70, " a  b   ", "<0x41><s>", "\0a\t", "x" * 20_000, "the cat " * 5_000, "ﬁ ½ 漢字 12345"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], DOCS).repartition(3)
    encoded = docs.select("doc_id", "text", piece_codec.piece_ids(F.col("text"), jobs.piece_model_file()).alias("found"))
    got = encoded.withColumn("decoded", piece_codec.text_of_pieces(F.col("found"), jobs.piece_model_file())).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        want = library.encode(row.text or "")
        assert row.found == want
        assert row.decoded == library.decode(want)


def test_any_ids_decode_as_in_the_library(library):
    codec, r = piece_codec.PieceCodec(jobs.piece_model_file()), random.Random(8)
    for _ in range(5000):
        ids = [r.choice([0, 1, 2, r.randrange(3, 259), r.randrange(131, 259), r.randrange(259, 32000), 259]) for _ in range(r.randint(0, 8))]
        assert codec.decode(ids) == library.decode(ids)


def test_a_model_of_another_type_is_refused(scratch):
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(jobs.piece_model_file(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    path = os.path.join(scratch, "unigram.model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    with pytest.raises(ValueError, match="merge-type"):
        piece_codec.PieceCodec(path)


def ranked_by_scoring_all(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def terms(text):
        return Counter(t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    held = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            slowed = 8 * (25 + 75 * c.total() * n_docs // n_terms)
            weigh = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text) if t in c}
            score = sum(n * weigh[t] * (10**9 * c[t] // (1000 * c[t] + slowed)) for t, n in terms(text).items() if t in c)
            scores.append((-score, doc_id))
        best = sorted((s, -math.inf if d is None else d) for s, d in scores if s < 0)[:k]
        out += [(item_id, rank, None if d == -math.inf else d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(out, key=lambda x: x[:2])


@pytest.mark.parametrize(("segment_terms", "limits"), [(search.SEGMENT_TERMS, {}), (3000, {"at_once": 7, "stretch": 16})])
def test_search_matches_scoring_all_documents(spark, segment_terms, limits):
    """Once more with many small segments, stretches and groups of queries, in which lists are skipped."""
    r = random.Random(9)

    def text(n):
        return " ".join(r.choice(["É{}", "w{}", "W{},", "x-{}"]).format(int(r.paretovariate(0.7)) % 500) for _ in range(n))

    texts = [text(r.choice([1, 3, 20, 60])) for _ in range(900)] + [None, "", "--", text(5000)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[1]), (3, texts[3])]
    items = [(i, text(r.choice([1, 5, 30]))) for i in range(20)] + [(20, None), (21, "unheard"), (22, text(3) * 3)]
    index = search.index_documents(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(2), segment_terms)
    got = search.search(index, spark.createDataFrame(items, "item_id int, text string"), k=5, **limits)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=lambda x: x[:2]) == ranked_by_scoring_all(docs, items, 5)


def test_search_over_nothing_finds_nothing(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    index = search.index_documents(docs)
    assert search.search(index, items).count() == 0
    assert search.search(index, items.limit(0)).count() == 0


def test_large_index_segments_are_not_held_together(spark):
    docs = spark.range(4, numPartitions=1).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(1, 200000), i -> hex(id * 200000 + i)), ' ')").alias("text"))
    index = search.index_documents(docs, segment_terms=1)
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in index.inputFiles()]
    assert [m.row_group(n).num_rows for m in files for n in range(m.num_row_groups)] == [1, 1, 1, 1]
