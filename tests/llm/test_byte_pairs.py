"""Test byte-pair encoding against tiktoken and with encode/decode round trips."""

import random
import string
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import get_physical_plan
from tests.llm.corpora import documents, edge_case_rows
from vecmill.llm.byte_pairs import BytePairCode
from vecmill.llm.pre_tokens import SPLIT_PATTERN, split_words

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x85",
    " ",
    " ",
    "　",
    "\x1c",
    "'",
    "'ve",
    "'S",
    "the",
    "a",
    "é",
    "ß",
]
TEXT_FRAGMENTS += [
    "数",
    "あ",
    "😀",
    "́",
    "½",
    "2024",
    "...",
    "=",
    "<|endoftext|>",
    "\0",
]
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])


def varied_rows():
    rng = random.Random(0)
    return [
        *edge_case_rows(),
        *(
            (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60))))
            for doc_id in range(300)
        ),
        (300, "=" * 20_001 + " " * 999 + "ab" * 3_000),
        (301, "".join(rng.choices(string.ascii_lowercase, k=700))),
        (302, "".join(map(chr, range(0x800)))),
    ]


@pytest.fixture(scope="module")
def code(tokenizer_dir):
    return BytePairCode.from_file(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, *"'''stremvld"]) | ASSIGNED_CHARACTERS
        ).map("".join),
        max_size=4,
    )
)
def test_pre_tokenization_matches_split_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_every_vocabulary_token_encodes_to_its_own_id(spark, code):
    vocab_df = spark.createDataFrame(
        pa.table({"word": list(code.ranks), "id": list(code.ranks.values())})
    )
    encoded_rows = (
        vocab_df.repartition(4)
        .select("id", code.encode_word(col("word").cast("string")))
        .collect()
    )
    assert all(ids == [token_id] for token_id, ids in encoded_rows)


@pytest.mark.parametrize(
    ("file", "shared_words"),
    [("byte_bpe_50k", 1_000_000), ("byte_bpe_50k", 2_000), ("byte_bpe_multi_50k", 0)],
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, tokenizer_dir, file, shared_words
):
    bpe = BytePairCode.from_file(f"{tokenizer_dir}/{file}.tiktoken")
    rows = varied_rows()
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )
    encoded_df = bpe.encode(documents(spark, rows), shared_words).withColumn(
        "decoded", bpe.decode(col("ids"))
    )
    expected = [
        (
            doc_id,
            ids := reference.encode_ordinary(text or ""),
            struct.pack(f"<{len(ids)}I", *ids),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_preserves_invalid_utf8_bytes(spark, code):
    lead_byte_id = code.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [([lead_byte_id, 50_000],), ([],), (None,)], "ids array<int>"
    )
    token_bytes = next(token for token, rank in code.ranks.items() if rank == 50_000)
    assert ids_df.select(code.decode(col("ids"))).collect() == [
        (b"\xc3" + token_bytes,),
        (b"",),
        (None,),
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCode({b"a": 0})


def test_encode_handles_empty_input_and_null_text(spark, code):
    assert code.encode(documents(spark, [])).collect() == []
    assert code.encode(documents(spark, [(1, None)])).collect() == [(1, [], b"")]


def test_ranks_are_not_inlined_in_plan_or_copied_into_rows(spark, code):
    plan = get_physical_plan(code.encode(documents(spark, [(1, "some words")])))
    assert len(plan) < 100_000 and "AS pair_ranks" not in plan
