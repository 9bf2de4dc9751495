"""Divergences of sources against plain integer arithmetic, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from starmart.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, word string, n int, rank string, value int"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(ASCII_LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang, docs in in_docs.items():
        kept = sorted(t for t, n in docs.items() if n >= min_docs)
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())

        def share(source):
            total = sum(groups[source][t] for t in kept)
            return {t: 1 + 1000000000 * (groups[source][t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {source: share(source) for source in groups}
        add = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])
        for source in groups.keys() - {None}:
            pairs = [(sum(add(source, other, t) for t in kept), other) for other in groups if other not in (None, source)]
            terms = [(add(source, None, t), t) for t in kept if groups[source][t] and p[source][t] > p[None][t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:last]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_audit_equals_whole_number_arithmetic(spark, monkeypatch):
    random.seed(21)
    words = ["Tree", "tree", "ÉTÉ", "été", "日本", "🙂", "a1b", "x_y", "it's", *(f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz")]
    rows = [(i, " ".join(random.choices(words[i % 5:], k=random.choice([0, 1, 40]))), random.choice(["en", "de", None]),
             random.choice(["s0", "s0", "s1", "é", "", None]), "w", 1, "r", 2) for i in range(400)]
    rows += [(400, None, "en", "silent", *rows[0][4:]), (401, "alone alone", "xx", "one", *rows[0][4:]), (402, "12 ?!", "xx", "two", *rows[0][4:]),
             (None, "tree " * 5000, "en", "s0", *rows[0][4:]), rows[3], rows[3]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4).persist()
    expected = plain_audit(rows, 10, 10)
    assert sorted(map(tuple, source_divergence.audit_sources(table).collect())) == expected
    # Small bounds: tasks pass counts on early, and matrices have few words.
    monkeypatch.setattr(source_divergence, "_HELD", 20)
    monkeypatch.setattr(source_divergence, "_CELLS", 30)
    assert sorted(map(tuple, source_divergence.audit_sources(table).collect())) == expected
    assert source_divergence.audit_sources(table.where("false")).count() == 0


def test_shares_are_exact_for_very_many_words():
    counts, total = np.array([0, 7, 3 * 10**14, 10**15]), 10**15 + 12345
    assert source_divergence.shares(counts, total, 1000).tolist() == [
        1 + 10**9 * (n + 2) // (total + 2000) for n in counts.tolist()]
