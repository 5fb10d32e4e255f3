import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerlens.llm import queries
from buyerlens.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from buyerlens.llm.token_ids import Encoder
from tests.llm.corpus import create_documents_df, make_edge_case_rows, sample
from tests.support import get_data_folder, rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_chunks(tokenizer, records, max_length):
    for doc_id, text in records:
        token_ids = [*encode_text(tokenizer, text), 0]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, zlib.crc32(
                np.array(token_ids[start : start + length], "<u4")
            ), len(token_ids)
            start += length


def test_splits_lengths_into_powers_of_two_up_to_max_length():
    doc_indices, lengths = split_into_powers_of_two(np.array([1300, 1, 3072]), 1024)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1024),
        (0, 256),
        (0, 16),
        (0, 4),
        (1, 1),
        *[(2, 1024)] * 3,
    ]


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "word",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "\xa0",
    "\u2003",
    "\x1c",
    "<",
]
TEXT_FRAGMENTS += ["<|endoftext|>"]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [encode_text(tokenizer, text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(
        str(Path(queries.tokenizer_file()).with_name("word_bpe_49k.json"))
    )
    token_ids, _ = Encoder(other_tokenizer.to_str()).encode(
        pa.array(["Two  Words, twice"])
    )
    assert token_ids.tolist() == encode_text(other_tokenizer, "Two  Words, twice")


def test_packs_edge_case_rows_without_truncation_one_chunk_per_sequence(
    spark, tokenizer
):
    chunks = pack_documents(
        create_documents_df(spark, make_edge_case_rows()),
        queries.tokenizer_file(),
        max_length=256,
    ).collect()
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == Counter(
        compute_expected_chunks(tokenizer, make_edge_case_rows(), 256)
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    assert all(
        chunk.offset == 0 and chunk.length == 2**chunk.bucket == len(chunk.ids) // 4
        for chunk in chunks
    )


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    original_rows, repartitioned_rows = (
        rows(pack_documents(df, queries.tokenizer_file()))
        for df in (docs, docs.repartition(7))
    )
    assert original_rows == repartitioned_rows


def test_written_buckets_decode_to_original_texts(spark, tokenizer, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in sample("documents", "sf0.001")}
    write_buckets(
        pack_documents(
            create_documents_df(spark, texts.items()), queries.tokenizer_file()
        ),
        str(tmp_path / "out"),
    )
    token_ids_by_doc = defaultdict(list)
    for chunk in spark.read.parquet(str(tmp_path / "out")).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == texts
    assert (tmp_path / "out" / "bucket=10").is_dir()


def test_query_returns_expected_chunks_for_sample_documents(spark, tokenizer):
    records = [(row["doc_id"], row["text"]) for row in sample("documents", "sf0.001")]
    actual = [
        chunk[:5]
        for chunk in rows(queries.packed_pieces(spark, get_data_folder("sf0.001")))
    ]
    assert sorted(actual) == sorted(compute_expected_chunks(tokenizer, records, 1024))


def test_empty_input_returns_no_chunks_and_invalid_max_length_raises(spark):
    assert pack_documents(
        create_documents_df(spark, []), queries.tokenizer_file()
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), queries.tokenizer_file(), max_length=1000
        )
