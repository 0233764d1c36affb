"""Test Simple-8b encoding and verify token files against the tokenizer's output."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, nulls_last
from tillstream.llm import simple8b
from tillstream.llm.byte_level import build_word_cache
from tillstream.llm.token_files import read_token_files, write_token_files

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


def reference_packed_words(values: list[int]) -> list[int]:
    words = []
    for start in range(0, len(values), simple8b.BLOCK):
        block = [
            min(value, 2**60 - 1) for value in values[start : start + simple8b.BLOCK]
        ]
        while block:
            for selector, (count, width) in enumerate(
                zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())
            ):
                if count <= len(block) and max(block[:count]) < 2**width:
                    words.append(
                        selector << 60
                        | sum(v << slot * width for slot, v in enumerate(block[:count]))
                    )
                    block = block[count:]
                    break
    return words


@settings(deadline=None, database=None)
@given(RUNS, st.randoms(use_true_random=True))
def test_packing_is_greedy_and_any_slice_round_trips(runs, rng):
    values = [
        rng.choice([2**bits - 1, rng.getrandbits(bits)])
        for bits, length in runs
        for _ in range(length)
    ]
    packed = simple8b.encode(np.array(values, np.uint64))
    assert packed.words.tolist() == reference_packed_words(values)
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert simple8b.decode(packed, 0, len(values)).tolist() == values
    assert simple8b.decode(packed, start, stop).tolist() == values[start:stop]


def test_millions_of_ids_round_trip():
    ids = np.random.default_rng(0).zipf(1.2, 2_500_000).astype(np.uint32)
    assert np.array_equal(simple8b.decode(simple8b.encode(ids), 0, len(ids)), ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_encoding_matches_tokenizer(tokenizers, name):
    tokenizer_json = (tokenizers / name).read_text()
    cache = build_word_cache(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = st.sampled_from(
        [*" \n\t\r\x1c\x85\xa0᠎ 　'.sé1", "  ", "\n\n", "'ll", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=3), max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            cache.encode(pa.array([text.encode() for text in texts])).to_pylist()
            == expected
        )

    assert_ids_match()
    code_point_texts = [
        f" a{chr(code_point)}a{chr(code_point)}" for code_point in range(0x600)
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            code_point_texts, add_special_tokens=False
        )
    ]
    assert (
        cache.encode(pa.array([text.encode() for text in code_point_texts])).to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, tokenizers, tmp_path, as_if_huge
):
    tokenizer_json = (tokenizers / "byte_bpe_50k.json").read_text()
    output_dir = tmp_path / "with space"
    write_token_files(odd_docs, str(output_dir), tokenizer_json, ids_per_file=500)
    files = list(output_dir.glob("*.s8b"))
    # Simulate an orphan file left by a task that failed before committing.
    (output_dir / "ids-000000-0000-lost.s8b").write_bytes(files[0].read_bytes())

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encode = Tokenizer.from_str(tokenizer_json).encode
    expected = Counter(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert len(files) > 1
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows)
        == expected
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=nulls_last
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_rejects_truncated_file(spark, tokenizers, tmp_path):
    write_token_files(
        make_documents(spark, ["some text"]),
        str(tmp_path),
        (tokenizers / "byte_bpe_50k.json").read_text(),
    )
    (file,) = tmp_path.glob("*.s8b")
    file.write_bytes(file.read_bytes()[:-8])
    with pytest.raises(PythonException, match="not a complete token file"):
        read_token_files(spark, str(tmp_path)).collect()
