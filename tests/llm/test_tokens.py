"""Token files, packing and segmentations: round trips and the tokenizer library's own results."""

import os
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from touchline.llm import packing, sentence_pieces, token_files, tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(WORDS)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}


def unpacked(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_ids_after_every_letter_and_digit():
    characters = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] in "LN"]
    texts = [f"a{c}, {c}. b" for c in characters]
    tokenizer, encoder = Tokenizer.from_file(WORDS), tokens.WordEncoder(WORDS)
    for at in range(0, len(texts), 20_000):
        part = texts[at:at + 20_000]
        found, starts = encoder.encode(pa.array(part), 1)
        want = [e.ids + [1] for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        wrong = [t for t, w, a, b in zip(part, want, starts, starts[1:]) if found[a:b].tolist() != w]
        assert not wrong, wrong[:20]


def test_planes_round_trip():
    for n in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS * 2 + 3):
        values = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint64).astype(np.uint32)
        assert (token_files.from_planes(token_files.to_planes(values)) == values).all()


def test_token_files(spark, docs, ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), WORDS)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted(r.id for r in rows) and len(rows) == docs.count()
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(ids[r.id])) and unpacked(r.token_ids) == ids[r.id]
        at += r.n_tokens


def test_packing(docs, ids):
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), WORDS, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    ordered = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.length for r in ordered] == sorted(r.length for r in rows)
    for i, whole in ids.items():
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in unpacked(r.token_ids)] == whole
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.doc_tokens == len(whole) for r in pieces)


def all_paths(cutter, text):
    found = []

    def go(at, score, ids):
        if at == len(text):
            found.append((score, ids))
        for end, s, more in cutter._edges(text, at) if at < len(text) else ():
            go(end, score + s, ids + more)

    go(0, 0.0, ())
    return sorted(found, key=lambda p: -p[0])


def test_best_segmentations_match_enumeration():
    cutter = sentence_pieces.Segmenter(PIECES, 4)
    for text in ("▁the", "▁andin", "▁▁a.", "▁é①x", "▁nation"):
        found, every = cutter.segment(text), all_paths(cutter, text)
        assert np.allclose([s for s, _ in found], [s for s, _ in every[:4]])
        assert all((ids in [i for s, i in every if abs(s - score) < 1e-6]) for score, ids in found)


def test_segmentations_round_trip(docs, texts):
    decoded = sentence_pieces.decoder(PIECES)
    rows = sentence_pieces.encode(docs, PIECES, 3).withColumn("back", decoded("token_ids")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.back == (texts[r.id] or "") and r.n_tokens == len(r.token_ids) // 4
        assert [o.cost for o in r.others] == sorted(o.cost for o in r.others)


def test_empty_table(spark, empty, tmp_path):
    assert packing.pack(empty, WORDS).count() == sentence_pieces.encode(empty, PIECES).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), WORDS)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
