"""Finding and removing benchmark passages in training texts.

The words of all benchmark items go into one generalised suffix automaton.  It
reads each text once, word by word, and always knows the longest run of words
up to here that some item has too.  A run of ``window`` words or more is a leak,
and so is a whole item that is shorter.

An automaton takes a few hundred bytes for each word, so a large benchmark is
dealt with in blocks of bounded size, one pass over the texts for each block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import slices

# Words are runs of letters, digits and characters beyond ASCII.  In UTF-8, the
# latter have no byte below 128, so bytes split at the same places.
_LETTERS = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_OTHERS = bytes(b for b in range(128) if not _LETTERS.fullmatch(bytes([b])))
_TO_BLANK = bytes.maketrans(_OTHERS, b" " * len(_OTHERS))

# Benchmark words in one automaton, about 100 MB of them.
BLOCK_WORDS = 200_000

LEAKS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_NO_LEAKS = """named_struct('n_words', 0L, 'spans', cast(array() as array<struct<start:int,end:int>>),
                              'items', cast(array() as array<string>))"""


def normal_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with only A-Z lower-cased; none for NULL."""
    return (text or b"").lower().translate(_TO_BLANK).split()


class ItemAutomaton:
    """A suffix automaton of the words of several items.

    State 0 is the empty run.  ``size`` is a state's longest run, ``link`` the
    state of the longest shorter run that ends in more places.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The items that have each window, by the window's state.
        self.owners: dict[int, set[str]] = defaultdict(set)
        for item, words in items:
            state = 0
            for length, word in enumerate(words, 1):
                state = self.follow[state][word]
                if length >= window or length == len(words):
                    self.owners[self._suffix(state, min(length, window))].add(item)
        self.least = self._least()
        self._ends: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}

    def _state(self, size: int, follow: dict[bytes, int], link: int) -> int:
        self.size.append(size)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.size) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` with one more word."""
        if word in self.follow[last]:
            return self._exact(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, last: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is that of ``last`` and
        the word; split from a state that also has longer ones if need be."""
        found = self.follow[last][word]
        if self.size[found] == self.size[last] + 1:
            return found
        split = self._state(self.size[last] + 1, dict(self.follow[found]), self.link[found])
        self.link[found] = split
        while last >= 0 and self.follow[last].get(word) == found:
            self.follow[last][word] = split
            last = self.link[last]
        return split

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run at ``state``."""
        while self.size[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _least(self) -> list[int]:
        """The shortest run at each state that ends with a whole window."""
        least = [1 << 60] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            link = self.link[state]
            if least[link] <= self.size[link]:
                least[state] = 0
            elif state in self.owners:
                # Only the state of a full window can also have longer runs.
                least[state] = min(self.size[state], self.window)
        return least

    def _windows(self, state: int, length: int) -> tuple[int, frozenset[str]]:
        """The longest window that ends a run of ``length`` words, and the
        items of all windows that do."""
        longest, items = 0, set()
        while state > 0:
            size = min(self.size[state], self.window)
            if state in self.owners and size <= length:
                longest = max(longest, size)
                items |= self.owners[state]
            state = self.link[state]
        return longest, frozenset(items)

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` (start, end) that windows cover, in order and
        apart from each other, and the items that they come from."""
        follow, link, size, least = self.follow, self.link, self.size, self.least
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            after = follow[state].get(word)
            if after is None:
                while state and after is None:
                    state = link[state]
                    after = follow[state].get(word)
                length = size[state]
                if after is None:
                    continue
            state, length = after, length + 1
            if length >= least[state]:
                key = state, min(length, self.window)
                if key not in self._ends:
                    self._ends[key] = self._windows(*key)
                covered, found = self._ends[key]
                start = end - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
                items |= found
        return spans, items


def _blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about BLOCK_WORDS words.  Pieces of an item that
    is cut overlap, so that no window is lost."""
    block, held = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        words = normal_words(text)
        for start in range(0, max(1, len(words) - window + 1), BLOCK_WORDS):
            piece = words[start:start + BLOCK_WORDS + window - 1]
            block.append((item, piece))
            held += len(piece)
            if held >= BLOCK_WORDS:
                yield block
                block, held = [], 0
    if block:
        yield block


def _merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _as_structs(spans: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": start, "end": end} for start, end in runs] for runs in spans], _SPANS)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with a struct column ``leaks`` for its ``text``.

    Fields: n_words; spans, the runs of words (start, end from 0) that occur in
    ``benchmark`` (item_id, text) as ``window`` words or more, or as a whole item
    that has fewer; items, the sorted ids of the items with such windows.
    NULL texts have no words, nor have items without any, and a NULL item_id
    reads as empty.  Items that share an id count as one.  A column ``leaks`` is
    replaced.  Benchmarks beyond one block need a checkpoint directory.
    """
    marked = docs.withColumn("leaks", F.expr(_NO_LEAKS))
    for number, items in enumerate(_blocks(benchmark, window)):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window))

        @F.arrow_udf(LEAKS)
        def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            sizes, spans, found = [], [], []
            for part in slices(pa.RecordBatch.from_arrays([texts, earlier], ["text", "earlier"])):
                for text, before in zip(part["text"].cast(pa.binary()).to_pylist(), part["earlier"].to_pylist()):
                    words = normal_words(text)
                    new, items = automaton.value.leaks(words)
                    sizes.append(len(words))
                    spans.append(_merge([*new, *(tuple(span.values()) for span in before["spans"])]))
                    found.append(sorted(items.union(before["items"])))
            return pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), _as_structs(spans), pa.array(found, pa.list_(pa.string()))],
                ["n_words", "spans", "items"])

        if number:
            # Workers hold one block's automaton at a time.
            marked = marked.checkpoint(eager=True)
        marked = marked.withColumn("leaks", scan("text", "leaks"))
    return marked


def without_words(text: str, spans: list[dict]) -> str:
    """``text`` without the given runs of words and what lies between them."""
    raw = text.encode()
    places = [match.span() for match in _LETTERS.finditer(raw)]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, see :func:`mark_leaks`.

    Leaked runs of words are cut from the text.  A document goes as a whole if
    more than ``max_share`` of its words leaked.  Columns are those of ``docs``.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_words(text.as_py(), gone.as_py()) if len(gone) else text.as_py()
                         for text, gone in zip(texts, spans)], pa.string())

    marked = mark_leaks(docs.select(F.struct("*").alias("doc"), "text"), benchmark, window)
    share = leaked_words(F.col("leaks.spans")) / F.greatest("leaks.n_words", F.lit(1))
    cleaned = marked.select("doc", share.alias("share"), cut("text", "leaks.spans").alias("cleaned")).where(F.col("share") <= max_share)
    return cleaned.select(*[F.col("cleaned").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def leaked_words(spans: Column) -> Column:
    """How many words the ``spans`` of :func:`mark_leaks` have."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
