"""The Merkle manifest against a plain tree, on made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from starmart.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, digest string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def build(digests):
    """The levels of a tree, from its leaves to a single digest."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def fold(levels, place, digest):
    """The siblings of a leaf from the bottom up, and the root that ``digest`` in its place gives."""
    beside = []
    for level in levels[:-1]:
        start = place - place % 16
        left, right = level[start:place], level[place + 1:start + 16]
        beside += [*left, *right]
        digest, place = sha(*left, digest, *right), place // 16
    return beside, digest


def plain_proofs(rows, received):
    nulls_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((nulls_first(row[0]), leaf(row, row[4]), leaf(row, received(row)), row[0]))
    names = sorted(by_source, key=nulls_first)
    trees = {name: build([own for _, own, *_ in sorted(by_source[name])]) for name in names}
    top = build([trees[name][-1][0] for name in names])
    out = Counter()
    for number, name in enumerate(names):
        for place, (_, own, changed, doc_id) in enumerate(sorted(by_source[name])):
            beside, subroot = fold(trees[name], place, changed)
            more, root = fold(top, number, subroot)
            out[doc_id, own, trees[name][-1][0], top[-1][0], sha(*beside, *more), root, root == top[-1][0]] += 1
    return out


def received(row):
    return row[4] and row[4].replace("A", "a") if (row[0] or 0) % 5 == 0 else row[4]


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_proofs_equal_a_plain_tree(spark, sources, tmp_path):
    random.seed(sources)
    names = [None, "é", "z", "", *(f"s{i}" for i in range(sources))][-sources:] if sources < 4 else [None, "é", "", *(f"s{i}" for i in range(37))]
    rows = [(i, names[0] if i % 3 else random.choice(names), random.choice(["en", None]), random.choice([None, 5]),
             random.choice([None, "", "A a", "Été Ab", "x" * 50_000]), 1, "d", "r") for i in range(900)]
    rows += [(None, names[0], None, None, "Ab", 1, "d", "r"), rows[5], rows[5], (7, names[0], "fr", 1, "second text A", 1, "d", "r"),
             (1000, "alone", "fr", 1, "one leaf only", 1, "d", "r")][:5 if sources > 1 else 4]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    changed = F.when(F.coalesce("doc_id", F.lit(0)) % 5 == 0, F.translate("text", "A", "a")).otherwise(F.col("text"))
    found = manifest.prove_copy(table, changed, f"{tmp_path}/manifest").collect()
    assert Counter(map(tuple, found)) == plain_proofs(rows, received)


def test_manifest_of_one_document_and_of_none(spark, tmp_path):
    row = (3, "s", "en", 1, "text", 1, "d", "r")
    table = spark.createDataFrame([row], SCHEMA)
    only = manifest.prove_copy(table, F.col("text"), f"{tmp_path}/one").collect()
    assert [tuple(r) for r in only] == [(3, *[leaf(row, "text")] * 3, sha(), leaf(row, "text"), True)]
    assert manifest.prove_copy(table.where("false"), F.col("text"), f"{tmp_path}/none").count() == 0
