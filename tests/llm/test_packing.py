import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopfloor.llm import packing
from shopfloor.llm.byte_bpe import read_ranks


def check_sequences(rows, capacity=2048):
    """Every sequence is filled from 0 without gaps; returns the share of padding."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return 1 - sum(r.length for r in rows) / (capacity * max(1, len(sequences)))


def test_pieces_are_the_published_encoding(docs, spark, tmp_path):
    peer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    peer.encode_special_tokens = True
    texts = [None, "", "one two", "one two", " <|endoftext|>\n", "naïve 日本語 " * 3000, "x" * 5000]
    docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.document_packing(spark, str(tmp_path)).collect()
    check_sequences(rows)
    for i, text in enumerate(texts):
        ids = np.array([*peer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine, at = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start), 0
        for r in mine:
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    whole = packing.packed_documents(docs(texts), read_ranks())
    assert {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in whole.collect()} == {
        (r.doc_id, r.start, r.ids_crc32) for r in rows}


def test_little_padding_and_ranks_over_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_ROWS", 50)
    rng = random.Random(6)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)] + [700] * 1500
    table = packing.written(spark.createDataFrame(list(enumerate(lengths)), "offset_of long, length long"), "t")
    rows = packing.pack(table).collect()
    assert sorted((r.offset_of, r.length) for r in rows) == list(enumerate(lengths))
    assert check_sequences(rows) < 0.02
    assert packing.pack(table.limit(0)).count() == 0


def test_plans_reach_the_bound_of_the_linear_program():
    sizes, demand = np.array([3, 5, 7]), np.array([40, 40, 40])
    plan = packing.cutting_plan(sizes, demand, 15)
    assert (sum(pattern * times for pattern, times in plan) == demand).all()
    assert all(pattern @ sizes <= 15 for pattern, _ in plan)
    assert sum(times for _, times in plan) == 40
