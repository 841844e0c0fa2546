import hashlib
import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    generate_text,
    stored_rows,
    table,
    with_conflicting_columns,
)
from wickline.llm import bpe, queries
from wickline.llm.pair_index import MergeTable

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aAé ,.'\n\t!1Σİß語́ \u0085  　\x1c\0",
    "'ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
    "<|END",
]


@cache
def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.Vocabulary.from_file(path), Tokenizer.from_file(path)


def reference_round_trip(name, texts):
    tokenizer = both(name)[1]
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
@example(["", ""])
@example(
    [
        "a" * 5001,
        "ha" * 999 + "h",
        "!" * 77,
        "ΟΔΟΣ ΟΔΟΣ.",
        "<|startoftext|><|endoftext|>x",
    ]
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    vocabulary = both(name)[0]
    ids = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert (ids.to_pylist(), vocabulary.decode(ids)) == reference_round_trip(
        name, texts
    )


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = stored_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc, ids, text in zip(
            docs,
            *reference_round_trip(WORD_ENDS, [doc["text"] for doc in docs]),
            strict=True,
        )
    ]
    assert sorted(
        map(tuple, queries.token_digests(spark, sample_dir).collect())
    ) == sorted(expected)


def test_round_trip_is_lossless_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " Grüße,\r\n語 😀 "),
        (3, " Grüße,\r\n語 😀 "),
        (None, generate_text(1, 100_000)),
    ]
    vocabulary = both(BYTE_LEVEL)[0]
    decoded = bpe.decode(
        bpe.encode(with_conflicting_columns(make_documents(spark, rows)), vocabulary),
        vocabulary,
    ).collect()
    assert [(row.doc_id, row.decoded, row["a.b"]) for row in decoded] == [
        (doc_id, text or "", "extra") for doc_id, text in rows
    ]


def test_decode_skips_invalid_token_ids(spark):
    ids_df = table(
        spark,
        "ids array<long>",
        [(None,), ([],), ([0, None, -1, 10**12, 1],), ([127],)],
    )
    assert [
        row.decoded for row in bpe.decode(ids_df, both(BYTE_LEVEL)[0]).collect()
    ] == ["", "", '!"', "�"]


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(make_documents(spark, []), both(WORD_ENDS)[0]).collect() == []


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(5, 1, 6), (0, 1, 5)])
