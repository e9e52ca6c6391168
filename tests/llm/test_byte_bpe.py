import hashlib
import os
import random
import struct

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.llm import byte_bpe

RANKS = byte_bpe.parse_ranks(byte_bpe.read_ranks())
CODEC = byte_bpe.TreeCodec(RANKS)
ENCODER = byte_bpe.TextEncoder(byte_bpe.read_ranks())
PEER = tiktoken.Encoding("peer", pat_str=byte_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})


def ids(text):
    data, = ENCODER.encode([text])
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def test_long_pieces_match_a_published_encoder():
    rng = random.Random(4)
    for letters in ("a", "ab", "aé", "theinanorst", "abcdefghijklmnopqrstuvwxyz", "ßäöü日本語", "=-", "01"):
        for size in (1, 63, 64, 65, 129, 1000, 5000):
            text = "".join(rng.choices(letters, k=size))
            assert ids(text) == PEER.encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "'s", "'re", "the", "Ab", "é",
                                 "12", "!?", "日", "́", "²", "<|endoftext|>", "\r\n", "x" * 70]),
                max_size=30))
def test_any_mix_of_pieces_matches_a_published_encoder(parts):
    text = "".join(parts)
    assert ids(text) == PEER.encode_ordinary(text)


def test_halves_join_at_any_cut():
    text = ("internationalisation" * 9 + "aaaaaaa" * 30).encode()
    whole = CODEC.merge(text)
    for cut in range(1, len(text)):
        assert CODEC.join(CODEC.merge(text[:cut]), CODEC.merge(text[cut:])) == whole


def test_round_trip_of_tables(docs, spark, tmp_path):
    texts = [None, "", " ", "Hello  world \n", "x" * 100_000, "Hello  world \n", "naïve 日本語 '"]
    docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = byte_bpe.document_token_digests(spark, str(tmp_path), os.environ["TOKENIZER_DIR"]).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        expected = PEER.encode_ordinary(text)
        assert r.n_tokens == len(expected)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(expected)}I", *expected)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.encode_texts(docs([]), byte_bpe.read_ranks()).count() == 0
