"""Token counts against the tokenizer's own encoding of whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from pricewatch.llm.token_counts import TokenCounter, count_tokens, document_token_counts

#: Made-up fragments whose meaning changes with their neighbours.
FRAGMENTS = ["a", "the", " ", "  ", "\n", " \n ", "é", "😀", "'s", "'re", "<|endoftext|>", "12", "...", "\t", " ",
             "ab" * 30, " " * 40, "x'", "\x1c", "Ωμ", "\r\n", "<|endof", "text|>", "é"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (200, 16), (1 << 15, 256)])
def test_spliced_chunks_count_like_the_whole(path, chunk, overlap):
    counter, whole, rng = TokenCounter(path, chunk, overlap), Tokenizer.from_file(path), random.Random(chunk)
    for _ in range(800):
        text = "".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 120)))
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False).ids), text


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter, whole = TokenCounter(path, 8, 2), Tokenizer.from_file(path)
    assert not counter.by_part
    assert counter.count("Some WORDS, 2 of them") == len(whole.encode("Some WORDS, 2 of them", add_special_tokens=False).ids)


def test_documents(spark, path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_token_counts(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        n = len(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


def test_odd_rows(spark, path):
    long = "word, " * 700_000  # 4 MB
    rows = [(None, None, 1), (1, "", 2), (1, "", 2), (2, "a b", 3), (3, long, 4), (4, "\n" * 200_000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(tuple(r) for r in count_tokens(df, path, limit=2).where("doc_id is not null").collect())
    blanks = len(Tokenizer.from_file(path).encode("\n" * 200_000).ids)
    assert got == [(1, 0, 0, False), (1, 0, 0, False), (2, 3, 2, False), (3, len(long), 1_400_001, True),
                   (4, 200_000, blanks, True)]
    assert count_tokens(df, path).where("doc_id is null").first()[1:] == (0, 0, False)
    assert count_tokens(df.limit(0), path).count() == 0
