import hashlib
import os
import random

import pytest
import tiktoken

from statframe.llm.byte_bpe import (RANKS_FILE, SPLIT_PATTERN, ByteTransducer, TextEncoder,
                                    encode_documents, read_ranks)
from tests.llm.corpus import table

PARTS = ["a", "the", "ing", " ", "  ", "\n", "é", "ß", "中", "Привет", "😀", "'s", "1", "23", "\x1c",
         "\x85", " ", "\t", "...", "$$", " ", "aaaaaaaaaa", "́", "ABC", "\x00"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = read_ranks(file.read())
    return TextEncoder(ranks), tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encodes_as_the_reference_library_and_back(reference):
    own, library = reference
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 15))) for _ in range(4000)]
    texts += ["x" * 5000, "ab" * 4000, " " * 300]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text), repr(text[:80])
        assert "".join(own.decode(ids)) == text


def test_table_digests(spark, ranks_path, reference):
    rows = encode_documents(table(spark, [(1, "Größe 中文 ok"), (1, "Größe 中文 ok"), (2, None),
                                          (3, "")]), ranks_path).collect()
    assert len(rows) == 4
    for row in rows:
        text = "Größe 中文 ok" if row.doc_id == 1 else ""
        ids = reference[1].encode_ordinary(text)
        assert (row.n_tokens, row.ids) == (len(ids), ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_tokens_come_out_after_bounded_lookahead():
    ranks = {bytes([k]): k for k in range(256)} | {b"ab": 256, b"ba": 257, b"abab": 258}
    transducer = ByteTransducer(ranks)
    read = 0

    def data():
        nonlocal read
        for byte in b"ab" * 5_000 + b"a":
            read += 1
            yield byte

    given, ids = 0, []
    for part in transducer.stream(data()):
        ids += part
        given += sum(len(transducer.tokens[token]) for token in part)
        assert read - given <= 3 * 4
    assert ids == [258] * 2_500 + [97]
