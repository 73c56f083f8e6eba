import os
import random

import pytest
import tiktoken

from pricecast.llm import bpe

ODD = ["", " ", "\n\n  a", "it's  THE\tend ", "naïve café – 漢字かな 한국어 🙂👍🏽", "x" * 3000, "\x1c\x85   a", "١٢٣ ½ ²", "<unk> ▁a", "\x00�﻿"]


@pytest.fixture(scope="module")
def pieces():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS))


def test_ids_equal_those_of_a_rank_based_encoder(pieces, spark, sf0001):
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={}
    )
    rng = random.Random(1)
    noise = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0xD7FF)])) for _ in range(60)) for _ in range(300)]
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    own = bpe.ByteBPE(pieces)
    for text in ODD + noise + texts:
        ids = own.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_columns_for_null_and_odd_texts(pieces, spark):
    rows = [(i, t, 1) for i, t in enumerate([None, *ODD, ODD[4]])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, tokens int")
    found = bpe.with_decoded(bpe.with_tokens(documents, pieces), pieces).collect()
    assert [bytes(r.decoded) for r in found] == [(t or "").encode() for _, t, _ in rows]
    digests = bpe.with_round_trip(documents, pieces).select("doc_id", "tokenized.*").collect()
    assert [r.n_tokens for r in digests] == [len(r.tokens) for r in found]
    assert digests[0][1:] == digests[1][1:]
    assert bpe.with_tokens(documents.limit(0), pieces).count() == 0
