import hashlib
import os
import random

import numpy as np
import tiktoken

from inspectra.llm.chunk_cache import SPLIT_PATTERN, read_ranks
from inspectra.llm.rank_queue_bpe import Bitmap, RankQueueEncoder, encode_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _texts():
    rng = random.Random(1)
    texts = ["", " ", "a  b", " a b ", "a\n b", "don't  stop 's", "a" * 3001, "ab" * 777 + "aba", "日本語テキスト" * 50, "\x85 x\x1c y"]
    texts += ["".join(rng.choices("ab \n.1é", k=rng.randint(1, 60))) for _ in range(500)]
    return texts + ["".join(rng.choices("acdeilnorst", k=rng.randint(1, 3000))) for _ in range(30)]


def test_same_ids_as_the_library(spark):
    with open(VOCABULARY, "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (5, texts[5], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = encode_documents(docs, VOCABULARY, with_ids=True).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "" if r.doc_id is None else texts[r.doc_id]
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert r.ids == ids.tobytes() and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoder = RankQueueEncoder(ranks)
    assert all(encoder.decode(x) == t.encode() for x, t in zip(encoder.encode(texts), texts))
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0


def test_bitmap_gives_members_in_order():
    members = random.Random(4).sample(range(60_000), 500)
    bitmap = Bitmap()
    for x in [*members, *members]:
        bitmap.add(x)
    assert [bitmap.pop() for _ in members] == sorted(members)
    assert bitmap.pop() == -1
