"""Tests for the corpus jobs and pipeline on sample tables and synthetic data."""

import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from listing_ledger.llm import jobs
from tests.llm.corpus import (
    deduplicate_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support.plans import assert_sound, watching_computed_frames
from tests.support.tables import assert_same_rows


@pytest.fixture(autouse=True)
def every_plan_is_sound():
    with watching_computed_frames(assert_sound):
        yield


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def tables_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory with the sample documents and embeddings, adding two near-duplicates of some embeddings."""
    data_dir, vectors = tmp_path_factory.mktemp("corpus"), pq.read_table(
        f"{sample_dir}/embeddings.parquet"
    )
    rng = np.random.default_rng(14)
    near_duplicates = [
        row
        | {
            "vec_id": 10_000 + i,
            "embedding": row["embedding"] + rng.normal(0, 0.02, len(row["embedding"])),
        }
        for i, row in enumerate(vectors[:100].to_pylist() * 2)
    ]
    vectors = pa.concat_tables(
        [vectors, pa.Table.from_pylist(near_duplicates, vectors.schema)]
    )
    pq.write_table(vectors, data_dir / "embeddings.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), data_dir / "documents.parquet"
    )
    return str(data_dir)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["line_dedup", "minhash_dedup", "embedding_dedup", "nearest_vectors"]
)
def test_job_matches_reference_sql(spark, tables_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(Path(jobs.__file__).with_name(f"{name}.sql").read_text())
    result = getattr(jobs, name)(spark, tables_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_sentencepiece_digests(spark, sample_dir, texts, tokenizer_dir):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in zip(
            texts, tokenizer.encode(list(texts.values()), add_eos=True)
        )
    ]
    assert_same_rows(jobs.sentencepiece_round_trip(spark, sample_dir), expected)


def test_suffix_array_digests(spark, sample_dir, texts):
    seen, expected = set(), []
    for doc_id, data in zip(texts, map(str.encode, texts.values())):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if (window := data[start : start + 100]) in seen:
                removed[start : start + 100] = True
            seen.add(window)
        n_spans = np.count_nonzero(np.diff(removed, prepend=False) & removed)
        kept_bytes = np.frombuffer(data, np.uint8)[~removed]
        expected.append(
            (
                doc_id,
                len(data),
                int(removed.sum()),
                int(n_spans),
                sha256(kept_bytes.tobytes()),
            )
        )
    assert_same_rows(jobs.suffix_array_dedup(spark, sample_dir), expected)


def test_substring_dedup_leaves_no_duplicate_passages(spark, sample_dir, texts):
    result = jobs.substring_dedup(spark, sample_dir).collect()
    assert all(
        len(row.text) + row.n_removed == len(texts[row.doc_id]) for row in result
    ) and len(result) == len(texts)
    doc_words = (tuple(row.text.split()) for row in result)
    passage_hashes = [
        hash(words[start : start + 50])
        for words in doc_words
        for start in range(len(words) - 49)
    ]
    assert len(set(passage_hashes)) == len(passage_hashes)


def test_scores_separate_high_and_low_quality_documents(spark, sample_dir):
    labels = jobs.read_corpus_table(spark, sample_dir, "labels")
    predictions = (
        jobs.quality_scores(spark, sample_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    assert (
        np.mean([row.predicted == row.quality for row in predictions if row.held_out])
        > 0.97
    )

    scores = jobs.language_model_scores(spark, sample_dir).join(labels, "doc_id")
    mean_scores = dict(scores.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic documents and labels covering each stage; return the directory, inputs and expected texts."""
    rng = random.Random(15)
    clean = ["\n".join(random_text(rng, 40) for _ in range(5)) for _ in range(60)] + [
        random_text(rng, 300)
    ]
    spam = [random_text(rng, 60).upper().replace(" ", "!! ") for _ in range(30)]
    unique_texts = [random_text(rng, 30) for _ in range(3)]
    passage = " ".join(clean[60].split()[100:160])
    cases = {
        clean[0]: None,
        "\n".join([unique_texts[0], *clean[1].split("\n")[1:4]]): unique_texts[0],
        clean[60].replace(" ", " w1 ", 1): None,
        f"{unique_texts[1]} {passage} {unique_texts[2]}": f"{unique_texts[1]} {unique_texts[2]}",
    }
    input_texts = [*clean, *spam, *cases]
    expected_texts = [*clean, *[None] * len(spam), *cases.values()]
    data_dir = tmp_path_factory.mktemp("planted")
    documents = {
        "doc_id": range(len(input_texts)),
        "text": input_texts,
        "n_chars": list(map(len, input_texts)),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(30, 85), "quality": [1] * 31 + [0] * 24}),
        data_dir / "labels.parquet",
    )
    return (
        str(data_dir),
        input_texts,
        {doc_id: text for doc_id, text in enumerate(expected_texts) if text},
    )


def test_pipeline_packs_exactly_the_clean_text(spark, planted, tokenizer_dir):
    data_dir, _, expected_texts = planted
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert row.ids_crc32 == zlib.crc32(
            b"".join(int(token_id).to_bytes(4, "little") for token_id in ids)
        )
        tokens_by_doc.setdefault(row.doc_id, []).extend(ids.tolist())
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected_texts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_rows(spark, planted, name, stage):
    data_dir, input_texts, _ = planted
    rows = [
        row for row in with_edge_case_rows(input_texts) if row[0] is None or row[0] >= 0
    ]
    documents = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    result = stage(spark, documents, data_dir)
    assert result.dtypes == documents.dtypes
    actual = result.collect()
    assert (
        len({row.doc_id for row in actual} - {None})
        == len(actual)
        < len(deduplicate_by_id(rows))
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        and row.removed == "extra"
        for row in actual
    )
    assert set(enumerate(input_texts[:61])) <= {
        (row.doc_id, row.text) for row in actual
    }
    assert name == "quality_classifier" or [row.text for row in actual].count(None) == 2


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
