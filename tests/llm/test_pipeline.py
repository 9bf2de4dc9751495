"""The corpus pipeline against plain versions of its stages, on made-up texts."""

import random
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
from starmart.llm import credentials
from starmart.llm.line_rules import assess
from starmart.llm.tokens import encoder, tokenizer_path


def test_sequences_hold_the_cleaned_texts(spark, tmp_path):
    random.seed(31)
    words = [a + b for a in ("tree", "house", "river", "cloud", "stone", "light") for b in ("", "s", "like", "less", "ward", "ish")]
    prose = lambda n: " ".join(random.choices(words, k=n)).capitalize() + "."
    texts = [prose(random.randint(60, 3000)) for _ in range(30)]
    # Made up: a menu line, a password, exact copies, and rows that the rules reject.
    texts += ["Home | News | About\n" + prose(90), "My password: hunter2222 is here. " + prose(80), texts[0], texts[0], None, "", "too short"]
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    expected = {}
    for doc_id, text, *_ in rows:
        rules = assess(text)
        if rules[-1] and rules[5] not in expected.values():
            expected[doc_id] = rules[5]
    expected = {doc_id: text.replace("password: hunter2222", "[secret]") for doc_id, text in expected.items()}
    assert len(expected) == 32

    pieces, encode = corpus_pipeline.run(spark, str(tmp_path)).collect(), encoder(tokenizer_path("word_bpe_49k.json"))
    found, rooms = defaultdict(list), Counter()
    for piece in pieces:
        assert piece.length == len(piece.ids) and piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        found[piece.doc_id].append((piece.start, piece.ids))
        rooms[piece.sequence_id] += piece.length
    assert max(rooms.values()) <= 2048 and found.keys() <= expected.keys()
    for doc_id, parts in found.items():
        # The mix takes some documents twice; every copy is there as a whole.
        copies = sum(start == 0 for start, _ in parts)
        ids = [*encode(expected[doc_id]).tolist(), 1]
        assert sorted(parts) == sorted((at, ids[at:at + 2048]) for at in range(0, len(ids), 2048) for _ in range(copies))
    assert len(found) > len(expected) / 3


def test_masks_are_learned_from_all_secrets(spark, monkeypatch):
    # Invented credentials.
    random.seed(32)
    texts = [f"line {i}, token = {random.getrandbits(120):030X} and more" for i in range(1500)]
    docs, learned, learn = spark.createDataFrame([(text,) for text in texts], "text string"), [], credentials.learn_formats
    monkeypatch.setattr(credentials, "learn_formats", lambda docs: learned.append(learn(docs)) or learned[0])
    assert corpus_pipeline.mask(spark, docs, "").where("text like '%[secret]%'").count() == 1500
    automaton, = learned[0].automata
    assert sum(counts.get(credentials.END, 0) for counts in automaton.counts) > 1100
