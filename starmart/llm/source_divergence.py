"""How the vocabulary of each source differs from the others of its language.

Words are counted by an Arrow pipeline in every task: texts are lower-cased and
split, words become dictionary codes, and a hash group-by counts the codes.
Only these partial counts are shuffled.  Merged counts lie one row to a word;
blocks of rows become matrices of words and sources, from which each task sums
up its part of all divergences.

A word's share in a source is smoothed: p = 1 + floor(SCALE * (n + 2) / (N + 2 V))
for n occurrences among N in all and V words in the vocabulary.  The divergence
of p and q is the sum of floor((p - q)^2 / (p + q)) over the vocabulary, a
triangular discrimination in whole numbers, so results never depend on the
order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import slices

SCALE = 1_000_000_000
# Words are runs of letters A-Z and characters beyond ASCII; all else parts them.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Counts that a task holds before it passes them on.
_HELD = 1 << 20
# Cells of a matrix of words and sources.
_CELLS = 1 << 21

_COUNTS = "lang string, source string, word string, n long, docs long"
_KEYS = ["lang", "source", "word"]


def _grouped(counts: pa.Table) -> pa.Table:
    merged = counts.group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*_KEYS, "n", "docs"])


def count_words(batch: pa.RecordBatch) -> pa.Table:
    """How often each word occurs for each (lang, source) of ``batch``, and in
    how many texts.  Every pair also has a row for the empty word, with zeros."""
    words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), SEPARATORS)
    group = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
    keys = pa.table({"lang": batch["lang"], "source": batch["source"]}).group_by(
        ["lang", "source"], use_threads=False).aggregate([])
    coded = pc.list_flatten(words).dictionary_encode()
    each = pa.table({"text": pc.list_parent_indices(words), "code": coded.indices})
    in_text = each.group_by(["text", "code"], use_threads=False).aggregate([([], "count_all")])
    pairs = group.take(in_text["text"].combine_chunks())
    counts = pa.table({"lang": pairs.field("lang"), "source": pairs.field("source"),
                       "word": coded.dictionary.take(in_text["code"].combine_chunks()),
                       "n": in_text["count_all"], "docs": pa.repeat(pa.scalar(1, pa.int64()), len(in_text))})
    # Splitting leaves empty words at the ends of texts.
    counts = counts.filter(pc.not_equal(counts["word"], ""))
    none = pa.repeat(pa.scalar(0, pa.int64()), len(keys))
    marks = pa.table({"lang": keys["lang"], "source": keys["source"], "word": pa.repeat("", len(keys)), "n": none, "docs": none})
    return pa.concat_tables([counts, marks])


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's texts, merged as far as memory allows."""
    held, fresh = None, []
    for batch in batches:
        for part in slices(batch, 1 << 23):
            fresh.append(_grouped(count_words(part)))
            if sum(map(len, fresh)) >= _HELD // 2:
                held, fresh = _grouped(pa.concat_tables([held, *fresh] if held else fresh)), []
                if len(held) >= _HELD:
                    yield from held.to_batches()
                    held = None
    if held or fresh:
        yield from _grouped(pa.concat_tables([held, *fresh] if held else fresh)).to_batches()


def shares(counts: np.ndarray, total: np.ndarray | int, words: int) -> np.ndarray:
    """The smoothed shares of ``counts``, exactly: a long division in three
    steps of a thousand each stays within 64 bits up to 9 * 10^15 words."""
    divisor = np.asarray(total, np.int64) + 2 * words
    out, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // divisor
        rest %= divisor
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each word adds to the divergence of the shares ``p`` and ``q``."""
    return (p - q) ** 2 // (p + q)


def _results(lang: str, source, part: str, item, value) -> pa.RecordBatch:
    n = len(value)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, n), pa.array(source, pa.string()), pa.repeat(part, n), pa.array(item, pa.string()),
         pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their words.

    ``docs`` has text, lang and source; NULL reads as an empty text or name.  A
    language's vocabulary is the words in at least ``min_docs`` of its texts.
    Returns lang, source, part, item, value and rank (from 1 for each source and
    part, by falling value, then by item):

    * part ``pair``: the divergence from each other source of the language, zero
      where the vocabulary is empty;
    * part ``term``: the ``top`` words that the source has a larger share of than
      the whole language, with what each adds to the divergence from it.

    The names of all sources and their word totals go to every task.  The result
    has a row for each two of them, so they are always few beside it.  The
    session needs a checkpoint directory.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks send each count once, so one shuffle by word serves both groupings.
    counted = (texts.mapInArrow(partial_counts, _COUNTS).repartition("lang", "word").groupBy(*_KEYS)
               .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    words = (counted.groupBy("lang", "word")
             .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
             .where((F.col("docs") >= min_docs) | (F.col("word") == "")).drop("docs").checkpoint(eager=True))
    # The empty word lists all sources, also those without any other.
    totals: dict[str, dict[str, int]] = {}
    by_source = words.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    for row in by_source.orderBy("lang", "source").collect():
        totals.setdefault(row["lang"], {})[row["source"]] = row["n"]
    vocabulary = words.where("word != ''")
    sizes = {row["lang"]: row["count"] for row in vocabulary.groupBy("lang").count().collect()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                names, total = list(totals[lang]), np.array(list(totals[lang].values()))
                pairs = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                step = max(1, _CELLS // len(names))
                for start in range(0, len(rows), step):
                    block = rows.slice(start, step)
                    found = pc.list_flatten(block["counts"])
                    counts = np.zeros((len(names), len(block)), np.int64)
                    counts[pc.index_in(found.field("source"), pa.array(names, pa.string())).to_numpy(zero_copy_only=False),
                           pc.list_parent_indices(block["counts"]).to_numpy()] = found.field("n").to_numpy()
                    own = shares(counts, total[:, None], sizes[lang])
                    whole = shares(counts.sum(axis=0), total.sum(), sizes[lang])
                    for i in range(len(names)):
                        pairs[i, i + 1:] += divergence(own[i], own[i + 1:]).sum(axis=1)
                        usual = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
                        term, value = block["word"].take(pa.array(usual)), divergence(own[i], whole)[usual]
                        # Equal values go by word, as in the final ranking.
                        best = pc.sort_indices(pa.table({"value": value, "term": term}),
                                               [("value", "descending"), ("term", "ascending")])[:top]
                        yield _results(lang, [names[i]] * len(best), "term", term.take(best), value[best.to_numpy()])
        for lang, pairs in sums.items():
            names = np.array(list(totals[lang]), object)
            for name, of_source in zip(names, pairs + pairs.T):
                others = names != name
                yield _results(lang, [name] * others.sum(), "pair", names[others], of_source[others])

    parts = vocabulary.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    # Where a language has no vocabulary, its pairs still have a zero.
    groups = words.where("word = ''").select("lang", F.col("counts.source").alias("sources"))
    zeros = (groups.select("lang", "sources", F.explode("sources").alias("source"))
             .select("lang", "source", F.lit("pair").alias("part"), F.explode("sources").alias("item"),
                     F.lit(0).cast("long").alias("value")).where("source != item"))
    both = parts.unionByName(zeros)
    summed = both.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))
