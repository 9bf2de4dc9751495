"""Finding secrets: fixed patterns, and formats learned from what they find.

The patterns mark passwords and tokens that are assigned to a name, access
keys and long hexadecimal runs.  The strings they find are labelled examples:
for each kind, a prefix tree of all examples is folded into a probabilistic
automaton by merging states whose outgoing frequencies agree statistically.
Every other candidate string is then scored by how much likelier an automaton
makes it than a model of the corpus's ordinary strings does.  From a margin on,
it is a secret of kind ``format``.

All secrets and all texts teach the models, and all of them set the margin: for
that, each is scored by models learned from the other folds only.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "format")

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")

# A prefix has a state of its own in the tree if one in so many secrets begins with it.
BRANCHES = 400
# Kinds with fewer secrets need them all, and are judged by them too.
FEW = 25
# The margin is set in so many folds.
FOLDS = 3
# Longer beginnings of secrets have no states of their own.
DEEPEST = 256
# Scores are counted in steps of one part in so many of a bit.
STEPS = 100
# A false find among this many ordinary strings weighs as much as missing all secrets.
RARE = 100
_AT_ONCE = 1 << 18
END = ""


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, secret) of every pattern match, by start and
    then kind; positions are code points, the end exclusive."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton inferred from a prefix tree of strings."""

    def __init__(self, tree: dict[str, dict[str, int]], alpha: float = 0.05):
        """``tree`` tells how often each symbol (END included) follows a prefix.
        Where it ends before the strings do, they go on in merged states."""
        states = {prefix: state for state, prefix in enumerate(sorted(tree))}
        # Per state: how often each symbol left it, and where to.
        self.counts = [dict(sorted(tree[prefix].items())) for prefix in states]
        self.next = [{s: states[prefix + s] for s in counts if s != END and prefix + s in states}
                     for prefix, counts in zip(states, self.counts)]
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        self.weigh(self.counts)

    def _alike(self, a: int, b: int) -> bool:
        """Whether all frequencies at and below two states agree within the
        Hoeffding bound for their sample sizes."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            bound = self._bound * (n ** -0.5 + m ** -0.5)
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > bound:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for symbol, count in self.counts[b].items():
                self.counts[a][symbol] = self.counts[a].get(symbol, 0) + count
            for symbol, target in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def _merge_states(self) -> None:
        kept, edge = [0], deque((0, s) for s in sorted(self.next[0]))
        while edge:
            source, symbol = edge.popleft()
            state = self.next[source][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
                edge.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[source][symbol] = twin
                self._fold(twin, state)
                # Folding may have given kept states new ways out.
                edge.extend((k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in kept)
        order = {state: i for i, state in enumerate(kept)}
        self.counts = [self.counts[k] for k in kept]
        self.next = [{s: order[t] for s, t in self.next[k].items()} for k in kept]

    def steps(self, text: str) -> Iterator[tuple[int, str]]:
        """Each symbol of ``text``, and its end, with the state that it leaves."""
        state = 0
        for symbol in [*text, END]:
            yield state, symbol
            state = self.next[state].get(symbol, 0)

    def weigh(self, counts: list[dict[str, int]]) -> None:
        """Take the likelihood of each symbol in each state from ``counts``."""
        self.counts = counts
        # A little mass is kept for symbols never seen in a state.
        self.costs = []
        for counts in self.counts:
            n = sum(counts.values()) + 0.01 * 65
            self.costs.append(({s: -math.log2((c + 0.01) / n) for s, c in counts.items()}, -math.log2(0.01 / n)))

    def bits(self, text: str) -> float:
        """The negative log2 likelihood of ``text`` and its end."""
        state, total = 0, 0.0
        for symbol in [*text, END]:
            costs, unseen = self.costs[state]
            total += costs.get(symbol, unseen)
            state = self.next[state].get(symbol, 0)
        return total


class Background:
    """What ordinary strings look like: each symbol by the two before it, and
    by fewer where those are rare.  Blanks stand before and after a string."""

    def __init__(self, triples: dict[str, int]):
        self.counts: Counter = Counter()
        # Secrets that no pattern finds are in here too; what they add is spread thin.
        least = max(5, sum(triples.values()) / 1_000_000)
        for triple, n in triples.items():
            for part in (triple, triple[1:], triple[2]) if n > least else ():
                self.counts[part] += n
        # After each context: how many symbols came, and how many different ones.
        self.after: dict[str, tuple[int, int]] = {}
        for part, n in self.counts.items():
            total, kinds = self.after.get(part[:-1], (0, 0))
            self.after[part[:-1]] = total + n, kinds + 1
        self.costs: dict[str, float] = {}

    def _cost(self, triple: str) -> float:
        chance = 1 / 69
        for part in (triple[2], triple[1:], triple):
            total, kinds = self.after.get(part[:-1], (0, 1))
            chance = (self.counts[part] + kinds * chance) / (total + kinds)
        return -math.log2(chance)

    def bits(self, text: str) -> float:
        """The negative log2 likelihood of ``text`` and its end."""
        total = 0.0
        for triple in triples_of(text):
            if triple not in self.costs:
                self.costs[triple] = self._cost(triple)
            total += self.costs[triple]
        return total


def triples_of(word: str) -> list[str]:
    padded = f"  {word} "
    return [padded[i:i + 3] for i in range(len(word) + 1)]


class Formats:
    """Tells secrets from ordinary strings by learned automata."""

    def __init__(self, automata: list[Automaton], background: Background, margin: float = 0.0):
        self.automata, self.background, self.margin, self.known = automata, background, margin, {}

    def score(self, word: str) -> float:
        """By how many bits a symbol an automaton explains ``word`` better."""
        return (self.background.bits(word) - min((a.bits(word) for a in self.automata), default=math.inf)) / len(word)

    def step(self, word: str) -> int:
        return math.floor(self.score(word) * STEPS)

    def match(self, word: str) -> bool:
        """Whether ``word`` is a secret; plain numbers are none."""
        if word.isdigit():
            return False
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= _AT_ONCE:
                self.known.clear()
            found = self.known[word] = self.score(word) >= self.margin
        return found


def best_margin(secrets: dict[int, int], ordinary: dict[int, int]) -> float:
    """Where the share of missed secrets and ``RARE`` times that of wrongly found
    strings are least together, halfway to the next lower score.  Both are given
    as numbers of strings by step of their score."""
    labelled, others = max(1, sum(secrets.values())), max(1, sum(ordinary.values()))
    loss, best, margin, below = RARE * sum(ordinary.values()) / others, math.inf, 0.0, None
    for step in sorted(secrets.keys() | ordinary.keys()):
        if loss < best:
            best, margin = loss, step if below is None else (step + below + 1) / 2
        loss += secrets.get(step, 0) / labelled - RARE * ordinary.get(step, 0) / others
        below = step
    return max(0.0, margin / STEPS)


def ordinary_strings(docs: DataFrame) -> DataFrame:
    """All strings outside pattern matches, and how often the texts of each fold
    have them: fold, word, n.  Equal texts are in one fold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counter] = [Counter() for _ in range(FOLDS)]

        def counted() -> Iterator[pa.RecordBatch]:
            for fold, words in enumerate(held):
                yield pa.RecordBatch.from_arrays([pa.array([fold] * len(words), pa.int32()), pa.array(list(words), pa.string()),
                                                  pa.array(words.values(), pa.int64())], ["fold", "word", "n"])
                words.clear()

        for batch in batches:
            for text in batch["text"].to_pylist():
                text, at, parts = text or "", 0, []
                for start, _, end, _ in pattern_spans(text):
                    parts.append(text[at:start])
                    at = max(at, end)
                held[zlib.crc32(text.encode()) % FOLDS].update(_CANDIDATE.findall(" ".join([*parts, text[at:]])))
                if sum(map(len, held)) > _AT_ONCE:
                    yield from counted()
        yield from counted()

    return docs.select("text").mapInArrow(count, "fold int, word string, n long").groupBy("fold", "word").agg(F.sum("n").alias("n"))


def count_triples(strings: DataFrame) -> list[Counter]:
    """For each fold, how often its ``strings`` (fold, word, n) have each triple
    of symbols."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Counter = Counter()
        for batch in batches:
            for fold, word, n in zip(*(batch[c].to_pylist() for c in ("fold", "word", "n"))):
                for triple in triples_of(word):
                    items[fold, triple] += n
        yield pa.RecordBatch.from_arrays([pa.array([fold for fold, _ in items], pa.int32()), pa.array([t for _, t in items], pa.string()),
                                          pa.array(items.values(), pa.int64())], ["fold", "triple", "n"])

    counts: list[Counter] = [Counter() for _ in range(FOLDS)]
    found = strings.select("fold", "word", "n").mapInArrow(count, "fold int, triple string, n long")
    for fold, triple, n in found.groupBy("fold", "triple").agg(F.sum("n")).collect():
        counts[fold][triple] = n
    return counts


def count_scores(strings: DataFrame, models: list[Formats]) -> dict[int, int]:
    """How many of ``strings`` (fold, word, n) have each score, in steps, by the
    model of their fold."""
    @F.pandas_udf("long")
    def step(folds: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([models[fold].step(word) for fold, word in zip(folds, words)], dtype="int64")

    scored = strings.select(step("fold", "word").alias("step"), "n")
    return {row["step"]: row["n"] for row in scored.groupBy("step").agg(F.sum("n").alias("n")).collect()}


def learn_automata(secrets: DataFrame, sizes: dict[int, int]) -> dict[int, Automaton]:
    """One automaton for each group of ``secrets`` (group, secret), of which there
    are ``sizes``.  Prefixes are counted over all secrets; those that one in
    ``BRANCHES`` secrets has reach the driver.  Once states are merged, all
    secrets run through them and give the symbols their likelihood."""
    place = F.explode(F.sequence(F.lit(0), F.least(F.length("secret"), F.lit(DEEPEST)))).alias("at")
    branches = (secrets.select("group", "secret", place)
                .groupBy("group", F.substr("secret", F.lit(1), F.col("at")).alias("prefix"),
                         F.substr("secret", F.col("at") + 1, F.lit(1)).alias("symbol"))
                .agg(F.count(F.lit(1)).alias("n")).groupBy("group", "prefix")
                .agg(F.sum("n").alias("n"), F.collect_list(F.struct("symbol", "n")).alias("symbols")))
    size = F.create_map(*[F.lit(value) for pair in sizes.items() for value in pair])[F.col("group")]
    trees: dict[int, dict[str, dict[str, int]]] = {group: {} for group in sizes}
    for row in branches.where(F.col("n") * BRANCHES >= size).collect():
        trees[row.group][row.prefix] = {s.symbol: s.n for s in row.symbols}
    automata = {group: Automaton(tree) for group, tree in sorted(trees.items())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: Counter = Counter()
        for batch in batches:
            for group, secret in zip(batch["group"].to_pylist(), batch["secret"].to_pylist()):
                left.update((group, *step) for step in automata[group].steps(secret))
        rows = [{"group": group, "state": state, "symbol": symbol, "n": n} for (group, state, symbol), n in left.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    counts: dict[int, list[dict[str, int]]] = {group: [{} for _ in a.counts] for group, a in automata.items()}
    left = secrets.select("group", "secret").mapInArrow(run, "group long, state long, symbol string, n long")
    for group, state, symbol, n in left.groupBy("group", "state", "symbol").agg(F.sum("n")).collect():
        counts[group][state][symbol] = n
    for group, automaton in automata.items():
        automaton.weigh(counts[group])
    return automata


def learn_formats(docs: DataFrame) -> Formats:
    """One automaton for each pattern kind, from all distinct secrets of it in
    ``docs``, and a background from all other strings.

    The margin is set on all of these too, each scored by models that were
    learned without its fold.  Only counts reach the driver: of frequent
    prefixes, of symbols by state, of symbol triples and of scores.  Kinds
    without secrets have no automaton.
    """
    @F.pandas_udf("array<struct<kind int, secret string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "secret": s} for _, k, _, s in pattern_spans(t or "")]
                          for t in texts], dtype=object)

    found = (docs.select(F.explode(labelled("text")).alias("f")).select("f.*").distinct()
             .withColumn("fold", F.pmod(F.xxhash64("secret"), F.lit(FOLDS)).cast("int")).persist())
    strings = ordinary_strings(docs).persist(StorageLevel.DISK_ONLY)
    try:
        in_fold = {(row.kind, row.fold): row.n for row in found.groupBy("kind", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not in_fold:
            return Formats([], Background({}))
        totals: Counter = Counter()
        for (kind, _), n in in_fold.items():
            totals[kind] += n
        few = [kind for kind, n in totals.items() if n < FEW]
        # Models 0 to FOLDS - 1 lack the fold of that number, the last one lacks none.
        sizes = {model * len(KINDS) + kind: n - (0 if kind in few else in_fold.get((kind, model), 0))
                 for model in range(FOLDS + 1) for kind, n in totals.items()}
        teaches = F.filter(F.sequence(F.lit(0), F.lit(FOLDS)), lambda model: F.col("kind").isin(few) | (model != F.col("fold")))
        automata = learn_automata(found.select("kind", "secret", F.explode(teaches).alias("model")).select(
            (F.col("model") * len(KINDS) + F.col("kind")).alias("group"), "secret"), {group: n for group, n in sizes.items() if n})
        triples = count_triples(strings)
        *models, formats = [
            Formats([automaton for group, automaton in automata.items() if group // len(KINDS) == model],
                    Background(sum((counts for fold, counts in enumerate(triples) if fold != model), Counter())))
            for model in range(FOLDS + 1)]
        formats.margin = best_margin(count_scores(found.select("fold", F.col("secret").alias("word"), F.lit(1).alias("n")), models),
                                     count_scores(strings.where(~F.col("word").rlike("^[0-9]+$")), models))
        return formats
    finally:
        found.unpersist()
        strings.unpersist()


def format_spans(text: str, taken: list[tuple], formats: Formats) -> list[tuple[int, int, int, str]]:
    """Candidates outside the ``taken`` spans that match one of ``formats``."""
    if not any(map(formats.match, _CANDIDATE.findall(text))):
        return []
    return [(m.start(), 3, m.end(), m[0]) for m in _CANDIDATE.finditer(text) if formats.match(m[0])
            and not any(m.start() < end and start < m.end() for start, _, end, _ in taken)]


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def scan_text(text: str | None, formats: Formats, mask: str | None = None) -> tuple:
    """n_assign, n_access, n_hex, base_sha256, spans and, with ``mask``, the
    text with every secret replaced by it."""
    text = text or ""
    base = pattern_spans(text)
    spans = sorted(base + format_spans(text, base, formats))
    counts = np.bincount([kind for _, kind, _, _ in base], minlength=3).tolist()
    masked = None
    if mask is not None:
        parts, at = [], 0
        for start, _, end, _ in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        masked = "".join([*parts, text[at:]])
    return (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), masked)


def scan_secrets(docs: DataFrame, formats: Formats | None = None, mask: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``secrets`` for its ``text``.

    Fields: n_assign, n_access and n_hex (matches of each pattern),
    base_sha256 (of the pattern spans), spans (all of them, as
    kind:start:end joined by commas) and masked (the text with secrets
    replaced by ``mask``; NULL without it).  ``formats`` are learned from
    ``docs`` where not given.  NULL text counts as empty.
    """
    formats = learn_formats(docs) if formats is None else formats

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, masked string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(t, formats, mask) for t in texts],
                            columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "masked"])

    return docs.withColumn("secrets", scan("text"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars``,
    where present, is renewed.  No document goes."""
    scanned = scan_secrets(docs.select(F.struct("*").alias("doc"), "text"), mask=mask)
    masked = {"text": F.col("secrets.masked"), "n_chars": F.length("secrets.masked").cast("long")}
    return scanned.select(*[masked.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
