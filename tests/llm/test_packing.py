import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from inspectra.llm import packing

SCHEMA = "doc_id long, text string, length string, offset int"


def _rows():
    rng = random.Random(7)
    texts = [None, "", " ", "a  b \n c ", "x" * 9000, "ж日本 " * 2000, "word " * 2047, "word " * 2048, "word " * 6143]
    texts += [" ".join(rng.choices(["the", "of", "Zebra.", "é", "12"], k=rng.randint(1, 1500))) for _ in range(150)]
    texts += ["the same text"] * 300
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "no id", None, 1), (3, texts[3], None, None)]


def test_places_and_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(_rows(), SCHEMA)
    packed = packing.pack(packing.token_pieces(docs, packing.default_vocabulary(), with_ids=True)).cache()
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in _rows()}
    rows = packed.collect()
    by_sequence, covered = defaultdict(list), defaultdict(int)
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert r.ids == own and r.ids_crc32 == zlib.crc32(own)
        assert r.length <= 2048 and (r.piece == 0 or r.length == 2048)
        by_sequence[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
        covered[r.doc_id] += r.length
    assert all(covered[k] == len(v) * (2 if k == 3 else 1) for k, v in ids.items())
    for parts in by_sequence.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    least = -(-sum(covered.values()) // 2048)
    assert len(by_sequence) <= least + 2  # what best-fit decreasing needs
    for r in packing.sequences(packed).collect():
        assert r.ids == b"".join(x[2] for x in sorted(by_sequence[r.sequence_id]))


def test_configurations_hold_the_histogram():
    rng = random.Random(2)
    for high in (3, 60, 700, 2048):
        histogram = {s: rng.randint(1, 50) for s in {rng.randint(1, high) for _ in range(80)}}
        left = dict(histogram)
        for counts, times in packing.configurations(histogram):
            assert times > 0 and sum(s * k for s, k in counts.items()) <= 2048
            for s, k in counts.items():
                left[s] -= k * times
        assert not any(left.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack(packing.token_pieces(docs, packing.default_vocabulary())).count() == 0
