"""Quality rules that clean a text line by line before judging it.

Lines that fail a punctuation, navigation or boilerplate rule are removed; a
document that loses too much of its text this way is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import WORD, slices

SYMBOLS = "#*$%&|<>"

# Marks that running prose hardly uses: symbols and repeated ! or ?.
_NOISE = re.compile(r"[#*$%&|<>]+|[!?]{2,}")
# Signs that part the entries of menus and breadcrumbs.
_SEPARATORS = {"|", "»", "›", ">", "·", "•", "/", "::"}
_SENTENCE_END = re.compile(r"[.!?…。！？:;][\"'”’)\]]*\s*$")
_BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|this work is licensed|terms of (?:use|service)"
    r"|privacy policy|cookie|subscribe to|sign up for|click here|read more|share this|enable javascript"
    r"|lorem ipsum", re.IGNORECASE)

# The largest share of noisy words in a line, and the words up to which a line
# without any sentence end counts as a menu entry or a boilerplate notice.
MAX_NOISE, MENU_WORDS, NOTICE_WORDS = 0.3, 3, 25
# A document is rejected when more than this share of its word characters goes.
MAX_LOSS = 0.5

_RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
           " cleaned string, lost double, base_failed boolean, kept boolean")


def failed_rule(line: str) -> str | None:
    """The first rule that ``line`` fails, or None; lines without words pass."""
    words = WORD.findall(line)
    if not words:
        return None
    if sum(w in _SEPARATORS for w in words) >= max(2, MAX_NOISE * len(words)):
        return "navigation"
    if len(_NOISE.findall(line)) > MAX_NOISE * len(words):
        return "punctuation"
    if len(words) <= NOTICE_WORDS and _BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) <= MENU_WORDS and not _SENTENCE_END.search(line):
        return "navigation"
    return None


def repeated_words(words: list[str], window: int = 3) -> int:
    """How many words lie in a window of consecutive words that the text has
    at least twice, first occurrences included."""
    if len(words) <= window:
        return 0
    codes: dict[str, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    runs = ids
    for i in range(1, window):
        # Renumbered after each word, so a code never exceeds words times words.
        runs = np.unique(runs[:-1] * len(codes) + ids[i:], return_inverse=True)[1]
    twice = (np.bincount(runs) > 1)[runs]
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:len(twice) + i] |= twice
    return int(covered.sum())


def assess(text: str | None) -> tuple:
    """Counts, cleaned text and verdicts of one text, in the order of the
    fields that ``line_first_rules`` lists."""
    text = text or ""
    words = WORD.findall(text)
    size = sum(map(len, words))
    seen, duplicates, keep, lost = set(), 0, [], 0
    for line in text.split("\n"):
        if failed_rule(line):
            lost += sum(map(len, WORD.findall(line)))
        else:
            keep.append(line)
        if line in seen:
            duplicates += 1
        elif WORD.search(line):
            seen.add(line)
    repeats = repeated_words(words)
    base_failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    share = lost / size if size else 0.0
    return (len(words), size, sum(map(text.count, SYMBOLS)), duplicates, repeats,
            "\n".join(keep), share, base_failed, not base_failed and share <= MAX_LOSS)


def line_first_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``rules`` for its ``text``.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (longs), cleaned (the text without failing lines), lost (the share of
    word characters that went), base_failed (under 50 words, or over half of
    them in repeated three-word windows) and kept.  NULL text counts as
    empty: it has no words, so base_failed is true and kept is false.
    """
    @F.pandas_udf(_RESULT)
    def rules(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in _RESULT.split(",")]
        return pd.DataFrame([assess(t) for t in texts], columns=names)

    return docs.withColumn("rules", rules("text"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, each without its failing lines.
    Columns are those of ``docs``; ``n_chars``, where present, is renewed."""
    # Only what is kept leaves the Python workers, so a filter on the verdict
    # cannot make Spark apply the rules twice.
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                cleaned = [rules[5] if rules[-1] else None for rules in map(assess, part["text"].to_pylist())]
                kept = part.filter(pa.array([text is not None for text in cleaned], pa.bool_()))
                texts = pa.array([text for text in cleaned if text is not None], pa.string())
                renewed = {"text": texts, "n_chars": pc.utf8_length(texts)}
                yield pa.RecordBatch.from_arrays(
                    [renewed[field.name].cast(field.type) if field.name in renewed else kept[i]
                     for i, field in enumerate(kept.schema)], kept.schema.names)

    return docs.mapInArrow(clean, docs.schema)
