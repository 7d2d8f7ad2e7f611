"""Tests for encoding via a distinct-chunk lookup table and for sequence packing, against whole-text tokenization."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listing_ledger.llm import parcels
from listing_ledger.llm.byte_pairs import BytePairTokenizer
from listing_ledger.llm.pack_plan import (
    find_exact_fit_combinations,
    nonnegative_least_squares,
    plan_patterns,
)
from listing_ledger.llm.packing import assemble_sequences, pack_documents
from listing_ledger.llm.sentence_pieces import SentencePieceTokenizer
from tests.llm.corpus import (
    deduplicate_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r▁\xa0\x85\x1c 　àè漢🙂a1.",
    "the",
    "'s",
    "<|endoftext|>",
    "</s>",
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(9)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 60))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return SentencePieceTokenizer(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_pairs(tokenizer_dir):
    return BytePairTokenizer(tokenizer_dir / "byte_bpe_50k.json")


@pytest.mark.parametrize(
    "rows", [with_edge_case_rows(random_texts(2_000)), [(1, None), (2, "")], []]
)
def test_sentencepiece_matches_reference_tokenizer(spark, pieces, monkeypatch, rows):
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 20_000)
    reference = SentencePieceProcessor(model_proto=pieces.model)
    encoded = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    result = (
        pieces.encode(make_documents_df(spark, rows))
        .withColumn("decoded", pieces.decode("ids"))
        .collect()
    )
    assert Counter((row.doc_id, *row.ids, row.decoded) for row in result) == Counter(
        (doc_id, *ids, reference.decode(ids)) for doc_id, ids in encoded
    )


def test_decode_handles_null_and_empty_ids(spark, pieces):
    df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [row[0] for row in df.select(pieces.decode("ids")).collect()] == [None, ""]


def test_rejects_tokenizers_incompatible_with_per_word_encoding(
    tokenizer_dir, pieces, byte_pairs, tmp_path
):
    remove_extra_whitespaces = b"\x1a\x02\x20\x01"
    (tmp_path / "model").write_bytes(pieces.model + remove_extra_whitespaces)
    (tmp_path / "json").write_text(
        json.dumps(json.loads(byte_pairs.definition) | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalises"):
        SentencePieceTokenizer(tmp_path / "model")
    for path in (tmp_path / "json", tokenizer_dir / "word_bpe_49k.json"):
        with pytest.raises(ValueError, match="each word"):
            BytePairTokenizer(path)


@pytest.mark.parametrize(
    "rows",
    [
        with_edge_case_rows(random_texts(2_000)),
        list(enumerate([random_text(random.Random(0), 23)] * 99)),
        [],
    ],
    ids=["odd", "one length", "none"],
)
def test_packing_includes_each_token_once_and_fills_sequences(spark, byte_pairs, rows):
    window = 100
    reference = Tokenizer.from_str(byte_pairs.definition)
    expected = {
        d: [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for d, text in deduplicate_by_id(rows).items()
    }
    packed = pack_documents(
        make_documents_df(spark, rows), byte_pairs, end_id=0, window=window
    )

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for segment in sorted(packed.collect(), key=lambda segment: segment.start):
        ids = np.frombuffer(segment.ids, byte_pairs.id_type).tolist()
        assert (segment.start, segment.length) == (
            len(tokens_by_doc[segment.doc_id]),
            len(ids),
        )
        assert segment.doc_tokens == len(expected[segment.doc_id])
        tokens_by_doc[segment.doc_id] += ids
        sequences[segment.sequence_id].append((segment.offset, segment.doc_id, ids))
    assert tokens_by_doc == expected
    assert sorted(sequences) == list(range(len(sequences)))

    for row in assemble_sequences(packed, 2, window, pad_id=7).collect():
        offsets, doc_ids, segments = map(list, zip(*sorted(sequences[row.sequence_id])))
        assert [*offsets, row.n_tokens] == list(
            accumulate(map(len, segments), initial=0)
        )
        assert 99 <= row.n_tokens <= window or row.sequence_id == len(sequences) - 1
        padding = [7] * (window - row.n_tokens) * (row.n_tokens.bit_count() > 1)
        assert (
            np.frombuffer(row.ids, byte_pairs.id_type).tolist()
            == sum(segments, []) + padding
        )
        assert (row.doc_ids, row.offsets) == (doc_ids, offsets)


def test_packing_does_not_depend_on_partitioning(spark, byte_pairs, settings):
    documents = make_documents_df(spark, list(enumerate(random_texts(300))))
    results = []
    for n_partitions in (2, 7):
        settings({"spark.sql.shuffle.partitions": str(n_partitions)})
        repartitioned = documents.repartition(n_partitions, col("doc_id"))
        results.append(
            sorted(
                pack_documents(repartitioned, byte_pairs, end_id=0, window=64).collect()
            )
        )
    assert results[0] == results[1]


@hypothesis_settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(0, 9) | st.integers(0, 10**12)))
def test_packing_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for lengths, repeats in plan_patterns(histogram, 24):
        assert repeats > 0 and sum(lengths) <= 24
        packed_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert packed_counts == +Counter(histogram)


@hypothesis_settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 1_000), min_size=1))
def test_nnls_solution_satisfies_kkt_conditions(histogram):
    lengths = np.array(sorted(histogram))
    columns = find_exact_fit_combinations(lengths, 30)
    target = np.array([histogram[n] for n in lengths], float)
    expected_combinations = [
        c for c in combinations_with_replacement([*lengths[::-1], 0], 3) if sum(c) == 30
    ]
    assert sorted(map(tuple, np.append(lengths, 0)[columns])) == sorted(
        expected_combinations
    )

    matrix = np.eye(len(lengths) + 1)[columns].sum(axis=1)[:, :-1].T
    solution = nonnegative_least_squares(columns, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        (solution >= 0).all()
        and (gradient < 1e-4).all()
        and (np.abs(gradient[solution > 0]) < 1e-4).all()
    )


def test_nnls_fills_nearly_all_sequences_with_at_most_three_segments():
    histogram = Counter(
        (
            np.random.default_rng(0).lognormal(5.2, 0.9, 300_000).astype(int) % 256 + 1
        ).tolist()
    )
    patterns = plan_patterns(histogram, 256)
    n_exact_fits = sum(
        repeats
        for lengths, repeats in patterns
        if sum(lengths) == 256 and len(lengths) <= 3
    )
    assert n_exact_fits > 0.99 * sum(repeats for _, repeats in patterns)
