import bisect
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import packing


def sequences_by_single_steps(lengths, size):
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else size
        opened += gap == size
        bisect.insort(gaps, gap - length)
    return opened


@given(st.lists(st.integers(1, 20), max_size=120))
def test_best_fit_equals_placing_one_by_one(lengths):
    held = defaultdict(list)
    for length, first, end, sequence, each, offset in packing.best_fit(Counter(lengths), 20):
        for r in range(first, end):
            held[sequence + (r - first) // each].append((offset + (r - first) % each * length, length))
    assert sorted(n for places in held.values() for _, n in places) == sorted(lengths)
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 20
    assert len(held) == sequences_by_single_steps(lengths, 20)


def test_pieces_hold_all_ids(docs, no_docs):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, size=64, keep_ids=True).collect()
    got = Counter((r.doc_id, r.piece, r.start, tuple(r.ids), r.ids_crc32) for r in rows)
    want = Counter()
    for doc in docs.collect():
        ids = [*model.encode(doc.text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            want[doc.doc_id, n, a, tuple(ids[a:b]), zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert got == want
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert packing.pack(no_docs).count() == 0


def test_end_of_text_in_a_text_is_one_token():
    folder = os.environ["TOKENIZER_DIR"]
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = packing.load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ["", "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n\n é", "<|endoftext|"]:
        assert encoding.encode(text, allowed_special="all") == model.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_and_ids_beside_null(spark):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "short"]
    ids = [2**53 + 1, 2**53 + 3, None]
    rows = packing.pack(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").coalesce(1)).collect()
    length = Counter()
    for r in rows:
        length[r.doc_id] += r.length
    assert length == {i: len(model.encode(t, add_special_tokens=False).ids) + 1 for i, t in zip(ids, texts, strict=True)}
