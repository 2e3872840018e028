from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab.llm import exact_fit
from pitchlab.llm.tokens import TextEncoder, vocabulary_path


def used(patterns):
    out = Counter()
    for times, pattern in patterns:
        for length in pattern:
            out[length] += times
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plans_use_every_piece_once(lengths):
    patterns = exact_fit.plan(Counter(lengths), 24)
    assert used(patterns) == Counter(lengths)
    assert all(times > 0 and sum(pattern) <= 24 for times, pattern in patterns)


@pytest.mark.parametrize("lengths, sequences", [
    ([10, 6, 9, 7, 16], 3), ([10, 4, 2] * 5, 5), ([9, 3, 3, 1] * 4, 4), ([9] * 6, 6), ([5] * 7, 3), ([], 0)])
def test_known_plans(lengths, sequences):
    assert sum(n for n, _ in exact_fit.plan(Counter(lengths), 16)) == sequences


def test_plans_come_near_the_bound():
    rng = np.random.default_rng(4)
    lengths = np.minimum(4096, rng.lognormal(6, 1, 100_000).astype(int) + 1).tolist()
    patterns = exact_fit.plan(Counter(lengths), 4096)
    assert used(patterns) == Counter(lengths)
    assert sum(n for n, _ in patterns) <= 1.001 * sum(lengths) / 4096 + 1


def test_sequences_hold_whole_documents(odd_docs, no_docs):
    path = vocabulary_path("word_bpe_49k.json")
    rows = exact_fit.pack(odd_docs, path, capacity=512, with_ids=True).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.start == 512 * r.piece
        sequences.setdefault(r.sequence_id, []).append(r)
        documents.setdefault(r.doc_id, []).append(r)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    encoder = TextEncoder(path)
    for r in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = sorted(documents[r.doc_id], key=lambda r: r.piece)
        assert [p.length for p in own][:-1] == [512] * (len(own) - 1) or r.doc_id == 8
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), dtype="<u4").tolist()
        assert ids == (encoder._whole(r.text or "") + [1]) * (2 if r.doc_id == 8 else 1)
    narrow = exact_fit.pack(odd_docs, path, capacity=512)
    assert "ids" not in narrow.columns and narrow.count() == len(rows)
    assert exact_fit.pack(no_docs, path).count() == 0


def test_any_text_has_the_ids_of_the_tokenizer():
    encoder = TextEncoder(vocabulary_path("word_bpe_49k.json"))

    @settings(max_examples=1000, deadline=None)
    @given(st.text(max_size=30))
    def same(text):
        assert encoder.encode([text.encode()])[0].tolist() == encoder._whole(text)

    same()
    for word in ("m²", "cm³,", "footnote¹", "½x", "x₂"):
        assert encoder.encode([word.encode()])[0].tolist() == encoder._whole(word)
