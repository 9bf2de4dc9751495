"""The text operators against plain Python versions, on small odd tables."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from starmart.llm import (credentials, fingerprints, language_model, line_rules, mixing, packing, passages, quality,
                          simhash, token_store)
from starmart.llm.text import bucket_of
from starmart.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, n_chars long, row string, place int, word string"


def prose(seed: int, words: int) -> str:
    random.seed(seed)
    return " ".join(random.choice(["tree", "house", "run", "blue", "sky", "Été", "of", "the", "a"]) + random.choice("abc")
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: empty, NULL, blank, repeated, near copies, long words and
    very long texts, with columns whose names the operators also use."""
    shared = prose(99, 40)
    texts = [None, "", " \n\t ", "one", prose(1, 300), prose(1, 300), prose(1, 300) + " end", "x" * 5000, prose(2, 40_000),
             prose(3, 60) + " " + shared, shared + " " + prose(4, 60), "same " * 200, "tab\x0bfeed\x0cnbsp\xa0word",
             "a | b | c\n" + prose(5, 80), "password: hunter2222 " + prose(6, 60), *(prose(i, 70) for i in range(10, 30))]
    table = [(i, text, None if i % 7 == 0 else f"s{i % 3}", 1, "r", 2, "w") for i, text in enumerate(texts)]
    return table + [table[4], (None, prose(1, 300), "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_fingerprints_add_up_over_paragraphs(spark):
    table = spark.createDataFrame([("b c d\na\n\nx y z w v", "a\nx y z w v", "b c d"), (None, "", ""), ("q\nq", "q", "q")],
                                  "whole string, a string, b string")
    made = table.select(*[fingerprints.fingerprint(c).alias(c) for c in table.columns])
    checked = made.select(fingerprints.add("a", "b") == F.col("whole"), fingerprints.subtract("whole", "a") == F.col("b"),
                          fingerprints.likeness("whole", "whole") == 1)
    assert all(all(row) for row in checked.collect())


def test_fingerprints_tell_like_texts_from_others(spark):
    text = prose(1, 600)
    table = spark.createDataFrame([(text, text[:2400] + prose(2, 100), " ".join(f"w{i}" for i in range(600)))], "a string, b string, c string")
    prints = table.select(*[fingerprints.fingerprint(c).alias(c) for c in table.columns])
    near, far, text_a, text_b = prints.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c"),
                                              fingerprints.as_text("a"), fingerprints.as_text("b")).first()
    assert near > 0.5 > far and text_a != text_b and len(text_a) == len(text_b)


def test_likeness_holds_for_very_many_phrases(spark):
    text = "same " * 10_000
    table = spark.createDataFrame([(text, text[:25_000], text + "\n" + text)], "a string, b string, c string")
    prints = table.select(*[fingerprints.fingerprint(c).alias(c) for c in table.columns])
    found = prints.select(fingerprints.likeness("a", "b"), fingerprints.likeness("b", "c"),
                          fingerprints.likeness("b", fingerprints.subtract("c", "a"))).first()
    assert list(found) == pytest.approx([1, 1, 1])


def test_classifier_on_held_out_texts(spark):
    texts = [(i, prose(i, 40).replace("a ", "a## " if i % 2 else "a "), i % 2) for i in range(400)] + [(400, None, None), (401, "", 1)]
    table = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = quality.learn(table, table.where("doc_id % 4 != 2 and doc_id % 4 != 3").select("doc_id", "label"), "label")
    found = table.select("doc_id", "label", quality.probability("text", model, 1).alias("p")).collect()
    assert len(found) == 402 and all(0 <= row.p <= 1 for row in found)
    held = [row for row in found if row.doc_id % 4 in (2, 3) and row.doc_id < 400]
    assert sum((row.p > 0.5) == (row.label == 1) for row in held) > 0.95 * len(held)
    for labelled, expected in (("false", 0.5), ("label = 0", 0.0)):
        model = quality.learn(table, table.where(labelled).select("doc_id", "label"), "label")
        assert {row[0] for row in table.select(quality.probability("text", model, 1)).collect()} == {expected}


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1] * 700, list(range(3000)), [5] * 1024 + [2**31]])
def test_segments_round_trip(ids):
    stored = token_store.encode_segment(np.array(ids, np.uint32))
    assert token_store.decode_segment(stored).tolist() == ids
    assert token_store.decode_segment(stored, 1, 2).tolist() == ids[1024:2048]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    encode = encoder(tokenizer_path(name))
    parts = [" ", "\n", "  ", "\t", "\xa0", "\0", "Word", "été", "ÅÉß", "e\u0301", "İ", "Σ", "日本", "'s", "'", ".", "?!", "-", "_", "42",
             "²", "a", "I", "<|endoftext|>", "<|", "×", "🙂", "\x85", "\r\n"]
    random.seed(7)
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 9)))
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_stored_tokens_equal_the_tokenizers(spark, docs, empty, rows, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(docs, f"{tmp_path}/tokens", path, end_id=2, segment_ids=5000)
    found = token_store.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    plain, texts, start = encoder(path).tokenizer, {r[0]: r[1] for r in rows}, 0
    for row in found:
        ids = np.array([*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_store.write_tokens(empty, f"{tmp_path}/none", path, end_id=2)
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_mix_meets_targets_and_reruns_agree(spark, empty):
    table = spark.createDataFrame([(i, "w " * (i % 9 + 1), [None, "a", "b", "b", "b"][i % 5]) for i in range(4000)],
                                  "doc_id long, text string, source string")
    plan = mixing.plan_mix(table).select("doc_id", "size", "source_size", "target", F.size("shards").alias("times"))
    first, again = (sorted(plan.collect()) for _ in range(2))
    assert first == again and len(first) == 4000 and max(row.times for row in first) <= 2
    taken = defaultdict(int)
    for row in first:
        taken[row.source_size, row.target] += row.size * row.times
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(row.size for row in first))
    assert all(words == pytest.approx(target, rel=0.02) for (_, target), words in taken.items())
    assert mixing.mix_sources(table).count() == sum(row.times for row in first)
    assert mixing.plan_mix(empty).count() == mixing.mix_sources(empty).count() == 0


def test_mix_keeps_odd_rows(docs, rows):
    assert mixing.plan_mix(docs).count() == len(rows)
    assert mixing.mix_sources(docs).columns == docs.columns


def test_language_model_counts_and_normalises(docs, empty, rows):
    found = language_model.score_texts(docs, bucket_of("doc_id", 10) != 0).collect()
    assert len(found) == len(rows)
    lower = {r[0]: [*split(r[1] and r[1].encode().lower().decode()), b""] for r in rows}
    trained = [r[0] for r in rows if zlib.crc32(("" if r[0] is None else str(r[0])).encode()) % 10]
    counts = Counter(word for i in trained for word in lower[i])
    total = sum(counts.values())
    for row in found:
        words = lower[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert row.score < 0 and row.bits_per_byte > 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert all(r.score < 0 for r in language_model.score_texts(docs, F.lit(False)).collect())


def test_language_model_predicts_words_from_the_words_before(spark):
    """Made-up texts in which each word has two possible successors."""
    random.seed(8)
    names = ["".join(random.choices("aeioulnrst", k=random.randint(2, 8))) for _ in range(300)]
    follow = {name: random.sample(names, 2) for name in names}

    def text(words: int) -> str:
        out = [random.choice(names)]
        while len(out) < words:
            out.append(random.choice(follow[out[-1]]))
        return " ".join(out)

    texts = [text(400) for _ in range(300)]
    shuffled = [" ".join(random.sample(t.split(), 400)) for t in texts[:30]]
    docs = spark.createDataFrame([*enumerate(texts), *((1000 + i, t) for i, t in enumerate(shuffled))], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id").between(30, 999)).collect()}
    for i in range(30):
        # Word counts cannot tell the two apart.
        assert found[i].base_score == pytest.approx(found[1000 + i].base_score)
        assert found[i].score > 0.8 * found[i].base_score > found[i].base_score
        assert found[i].score > found[1000 + i].score + 50


def test_weights_learn_from_every_training_bit(spark):
    text = prose(7, 200_000)
    spelled = np.bincount(np.frombuffer(b" ".join([*text.encode().lower().split(), b"", b""]), np.uint8), minlength=256)
    model = language_model.train(spark.createDataFrame([(text,)], "text string").coalesce(1), spelled, 40)
    assert model.outcomes.sum() == (spelled * model.code.lengths).sum()


def test_counts_of_very_frequent_contexts_keep_their_ratio():
    """Both counts of a slot share 32 bits, which very frequent contexts would overflow."""
    letters = np.where(np.random.default_rng(3).random(150_000) < 0.75, ord("a"), ord("b")).astype(np.uint8)
    data = np.stack([letters, np.full(len(letters), 32, np.uint8)], axis=1).ravel()
    model = language_model.Mixer.new(language_model.ByteCode.of(np.bincount(data, minlength=256)), np.zeros(1, np.uint8))
    counts = np.zeros(1 << 18, np.uint32)
    for start in range(0, len(data), language_model.STRETCH):
        model.count(data[start:start + language_model.STRETCH], np.array([0]), counts)
    first = np.array([ord("a")], np.uint8)
    _, node, value = model.bits_of(first)
    found = int(counts[language_model.contexts(first, np.array([0]), len(counts))[2][0] + node[-1]])
    seen = found & 0xFFFF, found >> 16
    assert sum(seen) > 1 << 14 and seen[value[-1]] / sum(seen) == pytest.approx(0.75, abs=0.02)


def test_spelled_bits_are_a_distribution():
    """The chances of all bytes that can follow a context add up to one."""
    code = language_model.ByteCode.of(np.arange(256) ** 2)
    table = np.random.default_rng(1).integers(0, 255, 1 << 18).astype(np.uint8)
    model = language_model.Mixer.new(code, table)
    total = 0.0
    for byte in range(256):
        data = np.array([104, 105, 32, byte], np.uint8)
        at, node, value = model.bits_of(data)
        mixed, _ = model.mix([table[seen[at] + node] for seen in language_model.contexts(data, np.array([0]), len(table))])
        costs = model.costs[(value * 255 + node) * language_model._CELLS + language_model._cells(mixed)]
        total += 10 ** costs[at == 3].sum()
    assert total == pytest.approx(1)


def test_packing_covers_all_ids_without_gaps(docs, empty, rows):
    path = tokenizer_path("word_bpe_49k.json")
    pieces, windows = packing.pack(docs, path, end_id=1, window=256).collect(), defaultdict(list)
    for piece in pieces:
        windows[piece.sequence_id].append((piece.offset, piece.length))
    for inside in windows.values():
        ends = [0, *np.cumsum([length for _, length in sorted(inside)]).tolist()]
        assert [offset for offset, _ in sorted(inside)] == ends[:-1] and ends[-1] <= 256
    expected = sum(len(encoder(path)(r[1])) + 1 for r in rows)
    assert sum(p.length for p in pieces) == expected
    assert {p.doc_id for p in pieces} == {r[0] for r in rows}
    assert packing.pack(empty, path, end_id=1).count() == 0


def test_best_fit_takes_the_tightest_window():
    random.seed(5)
    lengths = np.array([random.randint(1, 50) for _ in range(300)])
    where, _ = packing.best_fit(lengths, 50)
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [room for room in rooms if room >= lengths[i]]
        if fits:
            rooms[rooms.index(min(fits))] -= lengths[i]
        else:
            rooms.append(50 - lengths[i])
    assert sorted(50 - np.bincount(where, lengths).astype(int)) == sorted(rooms)


def test_line_rules(docs, empty, rows):
    found = {r.doc_id: r.rules for r in line_rules.line_first_rules(docs).collect()}
    for doc_id, text, *_ in rows:
        words, grams = split(text), Counter(zip(*(split(text)[i:] for i in range(3))))
        covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        rules = found[doc_id]
        assert (rules.n_words, rules.n_repeat_words) == (len(words), len(covered))
        assert rules.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (rules.base_failed and rules.kept)
    assert "a | b" not in found[13].cleaned
    assert line_rules.clean_documents(docs).columns == docs.columns
    assert line_rules.clean_documents(empty).count() == 0


@pytest.mark.parametrize("frequent", [passages.FREQUENT, 2])
def test_passages_of_earlier_documents_go(docs, empty, rows, frequent, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    size, first = 13, {}
    order = lambda doc_id: math.inf if doc_id is None else doc_id
    for doc_id, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, math.inf), order(doc_id))
    found = passages.remove_repeats(docs, size).collect()
    assert len(found) == len(rows)
    for row in found:
        words = split(row.text)
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < order(row.doc_id)
                for k in range(size)}
        assert row.unique.kept == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (row.unique.n_words, row.unique.n_removed) == (len(words), len(gone))
    assert passages.remove_repeats(empty).count() == 0


def test_formats_are_learned_from_patterns(spark, docs, empty):
    # Invented credentials: hexadecimal digits after a common beginning.
    random.seed(3)
    made = ["sk-" + "".join(random.choice("0123456789abcdef") for _ in range(24)) for _ in range(300)]
    table = spark.createDataFrame([(i, f"the token = {key} is here") for i, key in enumerate(made[:250])]
                                  + [(i, f"only {key} is here") for i, key in enumerate(made[250:], 250)], "doc_id long, text string")
    found = {r.doc_id: r.secrets.spans for r in credentials.scan_secrets(table).collect()}
    assert all("assign:4:" in found[i] for i in range(250))
    assert all("hex:" in found[i] or "format:" in found[i] for i in range(250, 300))
    masked = credentials.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where(F.contains("text", F.lit("hunter2222"))).count() == 0
    assert credentials.mask_secrets(empty).count() == 0


def test_bare_random_keys_are_found(spark):
    # Invented credentials: random letters and digits without a common beginning.
    random.seed(4)
    made = ["".join(random.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40)) for _ in range(300)]
    words = "ordinary sentences about gardens, windows and mountains between international neighbours".split()
    table = spark.createDataFrame([(i, " ".join(random.choices(words, k=100)) + (" token = " if i < 250 else " only ") + key)
                                   for i, key in enumerate(made)], "doc_id long, text string")
    found = {r.doc_id: r.masked for r in credentials.mask_secrets(table).selectExpr("doc_id", "text masked").collect()}
    assert sum(key in found[i] for i, key in enumerate(made)) == 0
    assert all(found[i].count("[secret]") == 1 and len(found[i].split()) >= 101 for i in found)


def test_formats_count_every_labelled_secret(spark):
    # Invented credentials of two formats, the second one rare.
    random.seed(6)
    made = ["".join(random.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=30)) if i % 50 else "zq-" + "".join(random.choices("0123456789", k=20))
            for i in range(3000)]
    table = spark.createDataFrame([(f"plain words {i} before it, token = {key} and after",) for i, key in enumerate(made)], "text string")
    automaton, = credentials.learn_formats(table).automata
    # Each string ends once.
    assert sum(counts.get(credentials.END, 0) for counts in automaton.counts) == 3000
    assert automaton.bits("zq-" + "4071" * 5) < automaton.bits("qz-" + "4071" * 5) - 5


def test_margin_and_background_come_from_all_texts(spark, monkeypatch):
    # Invented credentials.
    random.seed(7)
    rows = [(f"gardens {i} windows, token = {random.getrandbits(100):025X} between",) for i in range(200)]
    given, best = [], credentials.best_margin
    monkeypatch.setattr(credentials, "best_margin", lambda *scores: given.extend(scores) or best(*scores))
    formats = credentials.learn_formats(spark.createDataFrame(rows, "text string"))
    # Three other strings in each text.
    assert [sum(scores.values()) for scores in given] == [200, 600]
    assert formats.background.counts["ard"] == formats.background.counts["dow"] == 200


def test_covering_masks_find_every_near_pair():
    masks = simhash.covering_masks(3)
    random.seed(1)
    for _ in range(2000):
        change = sum(1 << bit for bit in random.sample(range(64), 3))
        assert any(not change & mask for mask in masks)
        assert any(not change & finer for mask in masks if not change & mask for finer in simhash.finer_masks(mask, 3))
    assert all(finer.bit_count() == 48 for mask in masks for finer in simhash.finer_masks(mask, 3))


def test_crowded_slots_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 20)
    random.seed(2)
    centres = [random.getrandbits(64) for _ in range(5)]
    prints = sorted({random.choice(centres) ^ sum(1 << bit for bit in random.sample(range(64), random.randint(0, 4)))
                     for _ in range(600)})
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fp long")
    group = {p: p for p in prints}

    def join(pairs):
        for a, b in pairs:
            if group[a] != group[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group.update({p: new for p, g in group.items() if g == old})
        return dict(group)

    found = join([(r.src % 2**64, r.dst % 2**64) for r in simhash.link_fingerprints(table, 3).collect()])
    assert found == join([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3])


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_near_duplicates_equal_all_pairs(docs, empty, rows, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)

    def plain(text):
        words = split(text and text.encode().lower().decode())
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    found = Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    kept = simhash.deduplicate(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))
    assert simhash.deduplicate(empty).count() == 0


def test_unlike_texts_stay_whatever_their_ids(spark):
    table = spark.createDataFrame([(None, prose(1, 80)), (None, "quite another text"), (None, prose(1, 80)),
                                   (5, prose(2, 80)), (5, "and one more of them"), (5, prose(2, 80))], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.deduplicate(table).collect())
    assert kept == sorted({(r.doc_id or 0, r.text) for r in table.collect()})
