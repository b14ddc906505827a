import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbline.llm.byte_bpe import (
    ByteBpe,
    read_ranks,
    run_byte_bpe,
    serialise_model,
    with_decoded_bytes,
    with_token_ids,
)
from kerbline.llm.corpus import tokenizer_path
from tests.llm.brute_force import rank_encoding, sha256
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents
from tests.support import read_pandas, collect_sorted_rows

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("  \n\t\r'stdlmé漢1٣.!\x00\x1c\x85\xa0  \u3000“§😀"), max_size=25
)


@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        rank_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_custom_vocabulary_and_pattern_match_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    pattern = r"\p{L}+ ?|\P{L}"
    token_ids = ByteBpe(read_ranks(tokenizer_path(name)), pattern).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    assert token_ids.to_pylist() == [
        rank_encoding(name, pattern).encode_ordinary(t or "") for t in EDGE_CASE_TEXTS
    ]


def test_serialised_model_scores_pieces_by_negative_rank():
    processor = SentencePieceProcessor(
        model_proto=serialise_model(SINGLE_BYTE_VOCAB | {b"ab": 256, b"bc": 258})
    )
    assert [processor.get_score(rank) for rank in (0, 97, 256, 258)] == [
        0,
        -97,
        -256,
        -258,
    ]
    assert processor.is_control(257)


def test_ties_merge_leftmost_and_exact_vocabulary_match_skips_merges():
    small_codec = ByteBpe(SINGLE_BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    assert small_codec.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="lacks 1"):
        serialise_model({b"\x00": 0})


def test_unknown_ids_decode_to_null(codec):
    token_ids = pa.array(
        [[64], None, [], [64, 50256], [-1], [None]], pa.list_(pa.int32())
    )
    assert codec.decode(token_ids).to_pylist() == [b"a", b"", b"", None, None, None]


def test_edge_case_documents_round_trip_through_spark(spark, codec):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    result = with_decoded_bytes(with_token_ids(docs_df, codec), codec)
    assert result.columns == [*docs_df.columns, "decoded"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, rank_encoding().encode_ordinary(text), text.encode())
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result, "doc_id", "token_ids", "decoded") == expected
    assert with_token_ids(documents(spark, []), codec).collect() == []


def test_sample_corpus_digests_match_tiktoken(spark, corpus):
    docs_pdf = read_pandas(corpus, "documents").sort_values("doc_id")
    token_ids = [rank_encoding().encode_ordinary(text) for text in docs_pdf.text]
    digests = [sha256(" ".join(map(str, ids))) for ids in token_ids]
    expected = zip(
        docs_pdf.doc_id, map(len, token_ids), digests, map(sha256, docs_pdf.text)
    )
    assert collect_sorted_rows(run_byte_bpe(spark, corpus)) == list(expected)
