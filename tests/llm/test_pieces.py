import os
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillbook.llm import pieces, prefix_table
from tillbook.llm.blocks import TextBlock
from tillbook.llm.corpus import load_default_piece_model
from tillbook.llm.piece_model import parse_piece_model
from tillbook.llm.pieces import Encoder, decode_ids, encode_text, round_trip
from tillbook.llm.prefix_table import PrefixTable


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return Encoder(parse_piece_model(model_file))


@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.integers(0, 4), min_size=1
    ),
    st.text("abcd", max_size=25),
)
@settings(database=None, deadline=None, max_examples=500)
def test_prefix_table_matches_naive_bpe_with_tied_and_unreachable_pieces(scores, text):
    symbols = list(text)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, pos = min(merges)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert PrefixTable(scores).split(text) == symbols


@given(
    texts=st.lists(
        st.text(max_size=30) | st.text(" ▁\n=-.ae<s>", max_size=70), max_size=4
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_encoding_arbitrary_text_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(TextBlock.of(texts), False).to_pylist() == list(
        map(library.encode, texts)
    )


def test_encoding_shuffled_vocabulary_matches_sentencepiece(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(prefix_table, "_REMEMBERED_PAIRS", 20_000)
    vocabulary = [library.id_to_piece(n) for n in range(library.vocab_size())]
    Random(9).shuffle(vocabulary)
    texts = [
        "".join(vocabulary[start : start + 8]) for start in range(0, len(vocabulary), 8)
    ]
    texts += [
        f"{' ' * count}{suffix}" for count in range(70) for suffix in ("", "the", "\n")
    ]
    encoded_blocks = (
        encoder.encode(block, True).to_pylist()
        for block in TextBlock.of(texts).split(20_000)
    )
    assert sum(encoded_blocks, []) == library.encode(texts, add_eos=True)


def test_column_encoding_and_decoding_match_sentencepiece(spark, library):
    model = load_default_piece_model(spark)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s><unk><0x41>",
        " a▁b ",
        generate_prose(100_000, 1),
        "ab" * 50_000,
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", encode_text("text", model)
    )
    round_trip_columns = {
        "again": decode_ids("ids", model),
        "at_once": round_trip("text", model),
    }
    rows = collect_sorted_by_id(docs_df.withColumns(round_trip_columns))
    assert all(row.at_once == (row.ids, row.again) for row in rows)
    expected = [library.encode(text or "", add_eos=True) for text in texts]
    assert [row.ids for row in rows] == expected
    assert [row.again for row in rows] == library.decode(expected)
    assert documents(spark, []).select(encode_text("text", model)).collect() == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = Random(10)
    token_ids = [0, 1, 2, 35, 131, 172, 198, 229, 243, 259, 272, 28705, 28706]
    sequences = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(3000)]
    ids_df = spark.createDataFrame(
        [*enumerate(sequences), (3000, None)], "n int, ids array<int>"
    )
    model = load_default_piece_model(spark)
    texts = [
        text
        for _, text in collect_sorted_by_id(
            ids_df.select("n", decode_ids("ids", model))
        )
    ]
    assert texts == [*(library.decode(ids) if ids else "" for ids in sequences), ""]


def test_non_bpe_model_is_rejected(model_file):
    with pytest.raises(ValueError, match="only BPE"):
        parse_piece_model(model_file.replace(b"tok_v0\x18\x02", b"tok_v0\x18\x01"))
