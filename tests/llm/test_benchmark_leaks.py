"""Leaks of benchmark items against a plain search, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F
from starmart.llm import benchmark_leaks

WINDOW = 10
SCHEMA = "doc_id long, text string, leaks string, n_words int, items int"


def words_of(text):
    return [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]


def plain_leaks(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(len(own), WINDOW)
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


@pytest.fixture(scope="module")
def items():
    random.seed(11)
    made = [(i, " ".join(random.choices("ab", k=random.choice([3, 9, 10, 11, 14, 60])))) for i in range(25)]
    return made + [(30, None), (31, " .,! "), (None, "Été au bord d’un LAC"), (3, made[4][1]), (32, "b a b a b a b a b a b a b a b b b b"),
                   (33, "b a b a b a b a b a b a b a b b b b")]


@pytest.fixture(scope="module")
def docs(spark, items):
    random.seed(12)
    texts = [None, "", "?!", items[5][1], "x-" + (items[6][1] or "").upper().replace(" ", "\n, ") + "-y", "ÉTÉ; Été au BORD d’un lac! fin",
             *(" ".join(random.choices("aabbbcd", k=random.choice([5, 50, 900]))) for _ in range(60))]
    rows = [(i, text, "l", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5] + [(None, texts[3], None, None, None)], SCHEMA).repartition(3).persist()


@pytest.mark.parametrize("block", [benchmark_leaks.BLOCK_WORDS, 40])
def test_leaks_equal_a_plain_search(spark, docs, items, block, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_WORDS", block)
    chosen = items if block > 40 else items[-9:]
    benchmark = spark.createDataFrame(chosen, "item_id long, text string").repartition(2)
    found = benchmark_leaks.mark_leaks(docs, benchmark, WINDOW).withColumn("n_hit", benchmark_leaks.leaked_words(F.col("leaks.spans")))
    rows = found.collect()
    assert len(rows) == docs.count() and found.columns == [*docs.columns, "n_hit"]
    for row in rows:
        size, hit, sources = plain_leaks(row.text, chosen)
        covered = [i for span in row.leaks.spans for i in range(span.start, span.end)]
        assert (row.leaks.n_words, covered, row.leaks["items"], row.n_hit) == (size, sorted(hit), sources, len(hit))


def test_passages_are_cut_and_leaked_texts_go(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    clean = " ".join(f"other{i}" for i in range(30))
    table = spark.createDataFrame([(1, f"{clean}. ({passage.upper()}) Fin.", "k"), (2, passage + " end", "k"), (3, clean, "k"), (4, None, "k")],
                                  "doc_id long, text string, share string")
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    kept = {row.doc_id: row.text for row in benchmark_leaks.remove_leaks(table, benchmark).collect()}
    assert kept == {1: f"{clean}. () Fin.", 3: clean, 4: None}
    none = benchmark_leaks.remove_leaks(table, benchmark.where("false"))
    assert none.columns == table.columns and none.count() == 4
    assert benchmark_leaks.mark_leaks(table.where("false"), benchmark).count() == 0
