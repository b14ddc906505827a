import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from kerbline.llm import simple8b
from kerbline.llm.corpus import tokenizer_path
from kerbline.llm.token_files import (
    TokenFile,
    read_token_files,
    run_token_files,
    write_text_tokens,
    write_token_ids,
)
from kerbline.llm.tokenizing import JsonTokenizer, PieceCache
from tests.llm import brute_force
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents, table
from tests.support import read_pandas, collect_sorted_rows

BOUNDARY_TOKEN_IDS = [
    0,
    1,
    2**15,
    2**30 - 1,
    2**30,
    2**60 - 2,
    2**60 - 1,
    2**60,
    2**63 - 1,
    -1,
    -100,
]
TOKEN_RUNS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_TOKEN_IDS) | st.integers(0, 300), st.integers(1, 300)
    ),
    max_size=8,
)


def make_token_ids_df(spark, rows):
    return table(spark, "doc_id bigint, token_ids array<bigint>, content string", rows)


@given(TOKEN_RUNS_STRATEGY, st.sampled_from([1, 7, 256, 1024]))
@settings(deadline=None)
def test_blocks_unpack_independently(runs, block_size):
    ids = np.array([value for value, count in runs for _ in range(count)], np.int64)
    words, escapes, block_words, block_escapes = simple8b.pack(ids, block_size)
    assert np.array_equal(simple8b.unpack(words, escapes), ids)
    if len(ids):
        last_block = simple8b.unpack(
            words[block_words[:-1].sum() :], escapes[block_escapes[:-1].sum() :]
        )
        assert np.array_equal(last_block, ids[(len(block_words) - 1) * block_size :])


@pytest.mark.parametrize("selector", range(15))
def test_packs_maximum_ids_per_word(selector):
    (word,) = simple8b.pack(
        np.full(
            simple8b.SELECTOR_COUNTS[selector],
            2 ** simple8b.SELECTOR_BIT_WIDTHS[selector] - 1,
        )
    ).words
    assert word >> 60 == selector


def test_packed_word_and_escape_layout():
    packed = simple8b.pack(np.array([1, 2, 2**19, -100]))
    assert packed.words.tolist() == [13 << 60 | 2**19 << 40 | 2 << 20 | 1, 2**64 - 1]
    assert packed.escapes.tolist() == [-100]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = JsonTokenizer(tokenizer_path(name))
    expected = [brute_force.json_ids(text, name) for text in EDGE_CASE_TEXTS]
    assert tokenizer.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == expected
    assert tokenizer.encode(pa.array(EDGE_CASE_TEXTS)[4:9]).to_pylist() == expected[4:9]


def test_latin_characters_match_reference_tokenizer_at_any_word_position():
    texts = [
        f"{char} a{char} {char}B É{char}'s x{char}<|endoftext|> {char}\u0301"
        for char in map(chr, range(0x180))
    ]
    ids = JsonTokenizer(tokenizer_path("word_bpe_49k.json")).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(brute_force.json_ids, texts))


def test_full_cache_evicts_unused_pieces_and_encodes_correctly():
    cache_misses = []

    def encode(pieces: list[str]) -> list[list[int]]:
        cache_misses.extend(pieces)
        return [list(piece.encode()) for piece in pieces]

    cache = PieceCache(encode, max_bytes=300)
    for number in range(100):
        assert cache.encode(pa.array([["the", str(number)], []])).to_pylist() == [
            list(f"the{number}".encode()),
            [],
        ]
    cache.encode(pa.array([["0"]]))
    assert (cache_misses.count("the"), cache_misses.count("0")) == (1, 2)


def test_sample_corpus_round_trips_through_token_files(spark, data_root):
    corpus = str(data_root / "sf0.001")
    docs = read_pandas(corpus, "documents").sort_values("doc_id")
    sequences = [[*brute_force.json_ids(text), 2] for text in docs.text]
    checksums = [zlib.crc32(np.array(sequence, "<u4")) for sequence in sequences]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert collect_sorted_rows(run_token_files(spark, corpus)) == list(expected)


def test_edge_case_rows_round_trip_across_files_in_doc_id_order(spark, tmp_path):
    rows = [
        (2**63 - 1, BOUNDARY_TOKEN_IDS),
        (-5, None),
        (3, []),
        (4, [8]),
        (4, [7]),
        (4, [7]),
        (6, [1, None]),
        (None, [9]),
    ]
    rows += [(n, list(range(n * 7))) for n in range(300, 200, -1)]
    write_token_ids(
        make_token_ids_df(spark, rows), str(tmp_path / "the tokens"), ids_per_file=5000
    )

    cleaned_rows = [
        (doc_id, [n for n in ids or [] if n is not None])
        for doc_id, ids in rows
        if doc_id is not None
    ]
    doc_ids, sequences = zip(*sorted(cleaned_rows))
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path / "the tokens")))
        == expected
    )

    files = [
        TokenFile(pa.BufferReader(path.read_bytes()))
        for path in sorted(tmp_path.glob("*/files/*"))
    ]
    assert len(files) > 20
    assert tuple(np.concatenate([file.doc_ids for file in files])) == doc_ids
    assert np.array_equal(files[5].ids(1020, 1030), files[5].ids(0, 1100)[1020:1030])


def test_task_retry_does_not_duplicate_output(spark, tmp_path):
    class FlakyTokenizer:
        def encode(self, texts: pa.Array) -> pa.Array:
            if "last" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            return pa.array([[len(text or "")] for text in texts.to_pylist()])

    rows = [(0, None), *((n, "text") for n in range(1, 40)), (40, "last")]
    write_text_tokens(
        documents(spark, rows),
        FlakyTokenizer(),
        str(tmp_path),
        end_id=2,
        ids_per_file=2,
    )
    result = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "token_ids"
    )
    assert result == [(n, 2 * n, [4 if n else 0, 2]) for n in range(41)]


def test_empty_input_round_trips_and_committed_output_is_not_overwritten(
    spark, tmp_path
):
    write_token_ids(make_token_ids_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_ids(make_token_ids_df(spark, [(1, [1])]), str(tmp_path))


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(100)))
