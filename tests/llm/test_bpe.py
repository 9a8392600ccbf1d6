"""The encoder against tiktoken and exact round trips; all texts are made up."""

import random

import numpy as np
import tiktoken

from rowsmith.llm import bpe


def reference_encoder():
    codec = bpe.Codec(open(bpe.default_ranks(), "rb").read())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.rank,
                             special_tokens={})


def test_ids_match_and_bytes_return(rows):
    r = random.Random(2)
    texts = ["".join(r.choice("ab eé  \n\t'slz019½\x85\xa0\x1c 漢😀_-ßthing") * r.choice([1, 1, 30])
                     for _ in range(r.randint(0, 50))) for _ in range(400)]
    texts += ["", "=" * 20_000, "thing" * 5_000, "<|endoftext|>", " ", "x\n"]
    docs = rows([*enumerate(texts), (-1, None)], "doc_id long, text string")
    plain = reference_encoder()
    separate = bpe.decode(bpe.encode(docs)).collect()
    assert bpe.encode_and_decode(docs).collect() == separate
    for row in separate:
        ids = np.frombuffer(bytes(row.token_ids), "<u4").tolist()
        assert ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_unknown_and_null_ids_decode_to_null(rows):
    packed = rows([(bytearray(b"\xff\xff\xff\x7f"),), (None,)], "token_ids binary")
    assert [x.decoded for x in bpe.decode(packed).collect()] == [None, None]
