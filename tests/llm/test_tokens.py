"""Token ids and packing against the tokenizers library and a brute-force packing."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardline.llm import packing, word_bpe
from wardline.llm.bin_completion import best_fit, least_sequences, plan_sequences, sequences

LETTERS = "abc ABC 'sSt12\n\t<|>endoftextΣσςİıéȨ́́中   \x1c\x85😀½ßﬀ!?.,»…"


def tokenizer(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


def made_up_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 40))) for _ in range(n)] + ["".join(rng.choice("thein") for _ in range(900))]


def test_word_vocabulary_matches_the_library():
    reference, own = tokenizer(word_bpe.VOCABULARY_FILE), word_bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE))
    for text in made_up_texts(3000):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_digests_of_whole_documents(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE)
    reference = tokenizer(word_bpe.VOCABULARY_FILE)
    texts = {r.doc_id: r.text or "" for r in odd.where("doc_id IS NOT NULL").collect()}
    rows = word_bpe.encode_decode(odd, path, digests=True).where("doc_id IS NOT NULL").collect()
    whole = {r.doc_id: r for r in word_bpe.encode_decode(odd, path).where("doc_id IS NOT NULL").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode(texts[r.doc_id], add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert (bytes(whole[r.doc_id].ids), whole[r.doc_id].decoded) == (packed, decoded)
    assert word_bpe.encode_decode(empty, path).count() == 0


@pytest.mark.parametrize("capacity", [1024, 16])
def test_packed_pieces(spark, odd, capacity):
    texts = {i: text for i, text in enumerate([r.text for r in odd.collect()] + made_up_texts(400))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    rows = packing.pack(docs, path, capacity, keep_ids=True).orderBy("doc_id", "piece").collect()
    reference, total = tokenizer(packing.VOCABULARY_FILE), 0
    for i, text in texts.items():
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, packing.CLOSING_ID]
        pieces = [r for r in rows if r.doc_id == i]
        assert b"".join(bytes(r.ids) for r in pieces) == np.array(ids, "<u4").tobytes()
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == capacity for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) and len(r.ids) == 4 * r.length for r in pieces)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:n]) for n in range(len(pieces))]
        total += len(ids)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= capacity and len(filled) <= 1.05 * -(-total // capacity) + 1


def test_packing_of_nothing(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    assert packing.pack(empty, path).count() == 0


def fewest(lengths, capacity):
    """Fewest sequences, by trying every placement."""
    best = [len(lengths)]

    def place(i, used):
        if len(used) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(used)
            return
        for j in {u: j for j, u in enumerate(used)}.values():
            if used[j] + lengths[i] <= capacity:
                place(i + 1, used[:j] + [used[j] + lengths[i]] + used[j + 1 :])
        place(i + 1, [*used, lengths[i]])

    place(0, [])
    return best[0]


def test_plans_are_whole_and_as_short_as_possible():
    rng = random.Random(6)
    for _ in range(150):
        counts = Counter(rng.randint(2, 14) for _ in range(rng.randint(0, 9)))
        plan = plan_sequences(counts, 20)
        assert Counter(x for lengths, times in plan for _ in range(times) for x in lengths) == counts
        assert all(sum(lengths) <= 20 for lengths, _ in plan)
        assert sequences(plan) == fewest(sorted(counts.elements(), reverse=True), 20)


def test_bin_completion_improves_best_fit():
    rng = random.Random(1)
    better = 0
    for _ in range(300):
        counts = Counter(rng.randint(10, 60) for _ in range(24))
        found, first = sequences(plan_sequences(counts, 100)), sequences(best_fit(counts, 100))
        assert least_sequences(counts, 100) <= found <= first
        better += found < first
    assert better


def test_a_document_longer_than_a_sequence_is_an_error():
    with pytest.raises(ValueError):
        plan_sequences({21: 1}, 20)


def test_search_without_tight_fillings_ends():
    counts = {length: 4 for length in range(30, 330, 3)}
    started = time.monotonic()
    plan = plan_sequences(counts, 1024)
    assert time.monotonic() - started < 5
    packed = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        packed.update({length: n * times for length, n in Counter(lengths).items()})
    assert packed == counts
