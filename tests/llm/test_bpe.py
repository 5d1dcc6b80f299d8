import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from msgflow.llm import bpe, queries
from msgflow.llm.tokenizing import library_encoder, tokenizer_path
from tests.llm.corpora import (
    sort_rows,
    edge_case_documents,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "1",
    ".",
    "Σ",
]
FRAGMENTS += [
    "İ",
    "\u0301",
    "é",
    "😀",
    "<",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    "aaaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer_file(request):
    return tokenizer_path(request.param)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("make_encoder", [bpe.text_encoder, library_encoder])
def test_chunked_encoding_matches_reference_on_full_texts(tokenizer_file, make_encoder):
    tokenizer_json = Path(tokenizer_file).read_text()
    encoder = make_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        actual = encoder(pa.array([text.encode() for text in texts]))
        assert actual.to_pylist() == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_for_random_merge_orders(seed):
    rng = random.Random(seed)
    vocabulary = {
        char: n for n, char in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in vocabulary and len(left + right) < 8:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append((left, right))
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    encoder = bpe.BacktrackingEncoder(json.loads(tokenizer.to_str())["model"])
    for length in [*range(1, 60), 5000]:
        word = "".join(rng.choices("ab", k=length))
        assert encoder.encode(word) == tokenizer.encode(word).ids


def test_round_trip_matches_reference_on_edge_cases(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "token_ids", "decoded"
    )
    actual = bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file)
    encoded = [
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text in edge_case_documents()
    ]
    expected = [
        (i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in encoded
    ]
    rows = actual.select("doc_id", "token_ids", "decoded").collect()
    assert sort_rows(rows) == sort_rows(expected)


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer_file):
    sequences = [(0, None), (1, []), (2, [None, 300, -1, 10**6, 127])]
    actual = bpe.decode(
        table(spark, sequences, "n int, token_ids array<int>"), tokenizer_file
    )
    expected_text = Tokenizer.from_file(tokenizer_file).decode([300, 127])
    assert sorted(actual.select("n", "decoded").collect()) == [
        (0, ""),
        (1, ""),
        (2, expected_text),
    ]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="must be BPE"):
        bpe.BacktrackingEncoder({"type": "BPE", "dropout": 0.1})


def test_round_trip_query_matches_reference_on_stored_documents(spark, stored_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in queries.read_corpus_table(spark, stored_dir).collect():
        ids = reference_token_ids(tokenizer, row.text)
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, stored_dir).collect()) == sorted(
        expected
    )
