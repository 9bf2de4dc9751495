"""A language model that mixes bit predictors, as compressors do.

A text is its lower-cased words, each followed by a blank, and one more blank at
the end.  Its bytes are written in a prefix code of the corpus, so frequent
letters take few bits.  Every bit of the running text is predicted from several
contexts: the last bytes, across words; the word so far; and that with the word
before it.  How often a zero or a one followed each context lies in a hashed
table, counted over all training texts.  A gate, chosen by how well the two
word contexts are known, picks the weights that mix the predictions, and an
adaptive map corrects the result.

Each task learns weights and map online while it counts: it predicts a stretch
of text from what it has counted so far, learns from the errors, and then adds
the stretch to its counts.  The tasks' counts are added up and their weights
averaged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import lower_words

# How many last bytes the first predictors look at.  The next sees the word so far,
# the last one also the word before.
ORDERS = (2, 4)
PREDICTORS = len(ORDERS) + 2
# The table grows with the vocabulary of the training texts, up to what a task may
# hold (4 bytes a slot).  Beyond that, rare contexts share slots.
SLOTS_PER_WORD = 128
MOST_SLOTS = 1 << 25
# Contexts do not reach across stretches of a text.  A stretch's arrays fit a cache.
STRETCH = 1 << 13
RATE = 0.03
# At most this many words, the most frequent ones, are sent to every task.
FREQUENT = 100_000
SMOOTHING = 0.1

_END = b""
_AT_ONCE = 1 << 18
_SLICE = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_LETTERS = np.random.default_rng(42).integers(1, 1 << 63, 256, np.uint64)
# Evidence of a slot in one byte: its logit in 51 steps from -10 to 10, and how
# often the context was seen in 5 levels.
_STEPS, _LEVELS = 51, 5
_LOGITS = np.tile(np.linspace(-10, 10, _STEPS, dtype=np.float32), _LEVELS)
_CELLS = 193  # of the adaptive map, from -12 to 12
# Of 32 bits, counts of zeros and of ones have one half each.  They are halved when
# they reach 2^15, and less than 2^14 come before the next look at them.
_FULL = np.uint32(0x80008000)


def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * STRETCH + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


@dataclass
class ByteCode:
    """A prefix code of all bytes: for each byte the number of its bits and where
    they start in ``nodes`` (the branch of the code's tree) and ``bits``."""

    lengths: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> ByteCode:
        """Huffman's code for bytes that occur ``counts`` times."""
        heap = [(int(n) + 1, byte, [byte]) for byte, n in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(255):
            sides = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, _, inside) in enumerate(sides):
                for byte in inside:
                    paths[byte].append((node, bit))
            heapq.heappush(heap, (sides[0][0] + sides[1][0], 256 + node, sides[0][2] + sides[1][2]))
        lengths = np.array([len(path) for path in paths])
        steps = np.array([step for path in paths for step in reversed(path)])
        return cls(lengths, np.cumsum(lengths) - lengths, steps[:, 0].copy(), steps[:, 1].copy())


def stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The spelled bytes of all texts, some stretches at a time: the bytes, where
    each stretch starts, and the number of its text."""
    held, owners, size = [], [], 0
    for number, text in enumerate(texts):
        spelled = b" ".join([*lower_words(text.as_py()), _END, _END])
        for start in range(0, len(spelled), STRETCH):
            held.append(spelled[start:start + STRETCH])
            owners.append(number)
            size += len(held[-1])
            if size >= STRETCH:
                yield _joined(held, owners)
                held, owners, size = [], [], 0
    if held:
        yield _joined(held, owners)


def _joined(held: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, held), np.int64, len(held))
    return np.frombuffer(b"".join(held), np.uint8), np.cumsum(lengths) - lengths, np.array(owners)


def contexts(data: np.ndarray, starts: np.ndarray, slots: int) -> list[np.ndarray]:
    """For each predictor, the first of the 256 slots that belong to what it sees
    before each byte.  Contexts overlap, so all slots are used alike."""
    place = np.arange(len(data))
    first = np.repeat(starts, np.diff(starts, append=len(data)))
    begins = place == first
    begins[1:] |= data[:-1] == 32
    word = np.maximum.accumulate(np.where(begins, place, 0))
    before = np.maximum(word[np.maximum(word - 1, 0)], first)
    # Hashes of all stretches of bytes follow from running sums.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS.take(data) * _POWERS[:len(data)], out=sums[1:])
    seen = [*(np.maximum(place - order, first) for order in ORDERS), word, before]
    out = []
    for predictor, start in enumerate(seen):
        # Places are in range; "clip" only spares a second look at them.
        hashed = sums[:-1] - sums.take(start, mode="clip")
        hashed = (hashed * _INVERSES.take(start, mode="clip") + np.uint64(predictor + 1)) * _MIX
        hashed = (hashed ^ (hashed >> np.uint64(32))) * _MIX >> np.uint64(32)
        out.append((hashed * np.uint64(slots - 255) >> np.uint64(32)).view(np.int64))
    return out


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    logits = np.log((ones + np.float32(0.02)) / (zeros + np.float32(0.02)))
    step = np.round((np.clip(logits, -10, 10) + 10) * ((_STEPS - 1) / 20)).astype(np.uint8)
    seen = zeros + ones
    for least in (1, 2, 5, 33):
        step += (seen >= least).view(np.uint8) * np.uint8(_STEPS)
    return step


def _halves(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (counts & np.uint32(0xFFFF)).astype(np.float32), (counts >> np.uint32(16)).astype(np.float32)


def _level(evidence: np.ndarray) -> np.ndarray:
    """How often the context was seen, of some evidence."""
    level = np.zeros(len(evidence), np.uint8)
    for least in range(_STEPS, _STEPS * _LEVELS, _STEPS):
        level += (evidence >= least).view(np.uint8)
    return level


_UNSEEN = int(_evidence(np.zeros(1, np.float32), np.zeros(1, np.float32))[0])


def _cells(mixed: np.ndarray) -> np.ndarray:
    return ((np.clip(mixed, -12, 12) + 12) * 8 + 0.5).astype(np.int64)


@dataclass
class Mixer:
    """The code of bytes, the evidence in each slot, the weights of each gate, and
    the adaptive map: outcomes by branch and mixed prediction."""

    code: ByteCode
    table: np.ndarray
    weights: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def new(cls, code: ByteCode, table: np.ndarray) -> Mixer:
        return cls(code, table, np.full((PREDICTORS, _LEVELS * _LEVELS), 0.3, np.float32), np.zeros((2, 255, _CELLS)))

    def __post_init__(self) -> None:
        # Both the mix and the map have a say, so no bit can be ruled out.
        middle = 1 / (1 + np.exp(-(np.arange(_CELLS) / 8 - 12)))
        zeros, ones = self.outcomes + 4 * np.stack([1 - middle, middle])[:, None]
        chance = (middle + ones / (zeros + ones)) / 2
        self.costs = np.log10(np.stack([1 - chance, chance])).ravel()
        self._weigh()

    def _weigh(self) -> None:
        """What each evidence adds to the mix under each gate."""
        self.shares = (self.weights[:, :, None] * _LOGITS).reshape(PREDICTORS, -1)

    def bits_of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte that each bit belongs to, its branch and its value."""
        lengths = self.code.lengths.take(data)
        byte = np.repeat(np.arange(len(data)), lengths)
        step = np.arange(len(byte)) + np.repeat(self.code.starts.take(data) - np.cumsum(lengths) + lengths, lengths)
        return byte, self.code.nodes.take(step, mode="clip"), self.code.bits.take(step, mode="clip")

    def mix(self, evidence: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The mixed prediction of each bit, and the shares that it is made of."""
        gate = _level(evidence[-2]) * np.uint8(_LEVELS) + _level(evidence[-1])
        row = gate.astype(np.int64) * len(_LOGITS)
        cells = [row + found for found in evidence]
        mixed = np.zeros(len(gate), np.float32)
        for shares, cell in zip(self.shares, cells):
            mixed += shares.take(cell, mode="clip")
        return mixed, cells

    def log10_chances(self, texts: pa.Array) -> np.ndarray:
        """The log10 probability of each text."""
        out = np.zeros(len(texts))
        for data, starts, owners in stretches(texts):
            byte, node, value = self.bits_of(data)
            lengths = self.code.lengths.take(data)
            mixed, _ = self.mix([self.table.take(np.repeat(seen, lengths) + node, mode="clip")
                                 for seen in contexts(data, starts, len(self.table))])
            costs = self.costs.take((value * 255 + node) * _CELLS + _cells(mixed), mode="clip")
            np.add.at(out, owners, np.add.reduceat(costs, np.searchsorted(byte, starts)))
        return out

    def learn(self, node: np.ndarray, value: np.ndarray, evidence: list[np.ndarray], at_once: int = 4096) -> None:
        """Correct the weights by the errors of some bits at a time."""
        for start in range(0, len(node), at_once):
            part = slice(start, start + at_once)
            mixed, cells = self.mix([e[part] for e in evidence])
            np.add.at(self.outcomes.reshape(-1), (value[part] * 255 + node[part]) * _CELLS + _cells(mixed), 1.0)
            error = value[part] - 1 / (1 + np.exp(-mixed))
            bits, *errors = (np.bincount(cell, weight, self.shares[0].size).reshape(-1, len(_LOGITS))
                             for cell, weight in zip([cells[0], *cells], [None, *[error] * PREDICTORS]))
            # Gates take the mean over their bits; rare ones move less.
            share = RATE / (bits.sum(axis=1) + 16)
            for weights, wrong in zip(self.weights, errors):
                weights += share * (wrong @ _LOGITS.astype(np.float64))
            self._weigh()

    def count(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray, at_once: int = 4096) -> None:
        """Learn from some stretches by the ``counts`` so far, and then add their
        bits to these: zeros in the low half of a slot, ones in the high half."""
        byte, node, value = self.bits_of(data)
        lengths, evidence = self.code.lengths.take(data), []
        slots = [np.repeat(first, lengths) + node for first in contexts(data, starts, len(counts))]
        for slot in slots:
            found = counts.take(slot, mode="clip")
            evidence.append(_evidence(*_halves(found)))
            if np.bitwise_or.reduce(found) & _FULL:
                # Large counts are halved in pairs, which keeps their ratio; none gets 0.
                full = np.unique(slot[found & _FULL > 0])
                counts[full] -= counts[full] >> np.uint32(1) & ~_FULL
        self.learn(node, value, evidence, at_once)
        more = np.array([1, 1 << 16], np.uint32).take(value)
        for slot in slots:
            np.add.at(counts, slot, more)


def count_words(docs: DataFrame) -> DataFrame:
    """How often training texts have each word: word, n (0 for words that only
    other texts have).  ``docs`` has text and a boolean ``train``."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text, train in zip(batch["text"], batch["train"].to_pylist()):
                found = [*lower_words(text.as_py()), _END]
                held.update(found if train else dict.fromkeys(found, 0))
                if len(held) > _AT_ONCE:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    return docs.select("text", "train").mapInArrow(words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_bytes(vocabulary: DataFrame) -> np.ndarray:
    """How often the spelled training texts have each byte, from word counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            words, n = batch["word"].to_pylist(), batch["n"].to_numpy()
            each = np.repeat(n, np.fromiter(map(len, words), np.int64, len(words)))
            total += np.bincount(np.frombuffer(b"".join(words), np.uint8), each, 256).astype(np.int64)
            total[32] += n.sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "n"])

    counts = np.zeros(256, np.int64)
    for byte, n in vocabulary.mapInArrow(count, "byte int, n long").groupBy("byte").agg(F.sum("n")).collect():
        counts[byte] = n
    return counts


def _packed(part: np.ndarray) -> bytes:
    """Counts of a slice, in few bytes: most are small, so their high bytes are alike."""
    return pa.compress(part.view(np.uint8).reshape(-1, 2).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * _SLICE, codec="zstd"), np.uint8).reshape(2, -1)
    return planes[0] + planes[1].astype(np.uint16) * np.uint16(256)


def train(texts: DataFrame, byte_counts: np.ndarray, distinct: int) -> Mixer:
    """Learn from all ``texts`` (text), which have ``distinct`` words and the bytes
    that ``byte_counts`` tells.

    As many tables as there are cores are filled at a time, and each slice of
    them is added up on its own.
    """
    code = ByteCode.of(byte_counts)
    slots = min(MOST_SLOTS, (distinct * SLOTS_PER_WORD // _SLICE + 1) * _SLICE)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.uint32)
        model, learned = Mixer.new(code, counts), 0
        for batch in batches:
            for data, starts, _ in stretches(batch["text"]):
                # Weights that are nearly settled are corrected less often.
                model.count(data, starts, counts, 4096 if learned < 1024 else 1 << 14)
                learned += 1
        if learned:
            # Weights count by how much they have learned from.
            known = np.concatenate([[learned], learned * model.weights.ravel(), model.outcomes.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([known.tobytes()])], ["slice", "counts"])
            for at, part in enumerate(counts.reshape(-1, _SLICE)):
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([_packed(part)])], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch["slice"].to_pylist(), batch["counts"]):
                found = np.frombuffer(part.as_buffer()) if at < 0 else _unpacked(part.as_buffer())
                totals[at] = totals.get(at, np.float32(0)) + found
        for at, total in totals.items():
            made = total if at < 0 else _evidence(total[::2].astype(np.float32), total[1::2].astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([made.tobytes()])], ["slice", "counts"])

    cores = texts.sparkSession.sparkContext.defaultParallelism
    added = (texts.select("text").coalesce(cores).mapInArrow(fill, "slice int, counts binary")
             .repartition(cores, "slice").mapInArrow(add, "slice int, counts binary"))
    model = Mixer.new(code, np.full(slots, _UNSEEN, np.uint8))
    slices = model.table.reshape(-1, _SLICE)
    for at, part in added.collect():
        if at >= 0:
            slices[at] = np.frombuffer(part, np.uint8)
            continue
        learned, weights, outcomes = np.split(np.frombuffer(part), [1, 1 + model.weights.size])
        model = Mixer(code, model.table, (weights / learned).astype(np.float32).reshape(model.weights.shape),
                      outcomes.reshape(model.outcomes.shape))
    return model


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score ``docs`` (doc_id, text) by a model of those that ``is_training``
    marks.

    Returns one row for each row: doc_id, train, n_tokens (words and one end),
    n_known (those that training texts have), train_tokens (of all of them),
    base_score (log10 probability by smoothed word counts), score (by the
    mixing model) and bits_per_byte (of the latter, over words and blanks).
    NULL text counts as empty.  The session needs a checkpoint directory.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text",
                        F.coalesce(is_training, F.lit(False)).alias("train"))
    vocabulary = count_words(keyed).checkpoint(eager=True)
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(train(keyed.where("train"), count_bytes(vocabulary), distinct))

    # Few counts are shared by very many words, and the others are few.
    repeats = vocabulary.where("n > 1").groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    above = F.sum("words").over(Window.orderBy(F.col("n").desc()))
    least = repeats.select("n", above.alias("above")).where(F.col("above") <= FREQUENT).agg(F.min("n")).first()[0]
    frequent = vocabulary.where(F.col("n") >= least).collect() if least else []
    others = vocabulary.where(F.col("n") < least) if least else vocabulary
    floor = math.log10(total + SMOOTHING * (distinct + 1))
    common = context.broadcast({bytes(row["word"]): math.log10(row["n"] + SMOOTHING) - floor for row in frequent})

    kind = pa.struct({"n_tokens": pa.int64(), "n_bytes": pa.int64(), "n_known": pa.int64(), "base": pa.float64(),
                      "score": pa.float64(), "rare": pa.list_(pa.struct({"word": pa.binary(), "times": pa.int64()}))})

    @F.arrow_udf("n_tokens long, n_bytes long, n_known long, base double, score double,"
                 " rare array<struct<word binary, times long>>")
    def measure(texts: pa.Array) -> pa.Array:
        known, made = common.value, [pa.array([], kind)]
        # Rare words take far more memory in Python than in Arrow, so only those of
        # some texts are held at a time.
        for start in range(0, len(texts), 100):
            some, rows = texts.slice(start, 100), []
            for text, score in zip(some, shared.value.log10_chances(some).tolist()):
                words = [*lower_words(text.as_py()), _END]
                bases = [known[word] for word in words if word in known]
                rare = Counter(word for word in words if word not in known)
                rows.append({"n_tokens": len(words), "n_bytes": sum(map(len, words)) + len(words), "n_known": len(bases),
                             "base": math.fsum(bases), "score": score,
                             "rare": [{"word": word, "times": times} for word, times in rare.items()]})
            made.append(pa.array(rows, kind))
        return pa.concat_arrays(made)

    measured = keyed.select("doc_id", "train", "row", measure("text").alias("m")).checkpoint(eager=True)
    rare = measured.select("row", F.posexplode("m.rare").alias("place", "r")).select("row", "place", "r.*")
    # Rows that repeat another one bring the same words again, so sums are
    # divided by how often a text's first rare word came.
    times = F.sum((F.col("place") == 0).cast("long"))
    sums = rare.join(others, "word").groupBy(F.col("row").alias("_of")).agg(
        (F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) / times).cast("long").alias("known"),
        (F.sum(F.col("times") * (F.log10(F.col("n") + SMOOTHING) - floor)) / times).alias("base"))
    return measured.join(sums, F.col("row") == F.col("_of"), "left").select(
        "doc_id", "train", "m.n_tokens", (F.col("m.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("m.base") + F.coalesce(sums["base"], F.lit(0.0))).alias("base_score"), "m.score",
        (-F.col("m.score") / math.log10(2) / F.col("m.n_bytes")).alias("bits_per_byte"))
