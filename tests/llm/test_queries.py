"""Tests for the LLM queries and the corpus pipeline on sample and empty tables."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keytally.llm import queries
from keytally.sources.scratch import materialize
from tests.helpers import assert_rows_equal, read_parquet
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    own_columns,
    generate_prose,
)

EXPECTED_SCHEMAS = {
    queries.document_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, copies bigint"
    ),
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.byte_tokens: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, n_words_left bigint, "
        "n_removed_lines bigint"
    ),
    queries.languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.secrets: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def table(sample):
    return sorted(read_parquet(sample / "documents.parquet"))


@pytest.fixture(scope="module")
def run(spark, sample, tmp_path_factory):
    """Submit all queries to a thread pool, since a single query leaves most cores idle."""
    dataset_dirs = {"sample": sample, "empty": tmp_path_factory.mktemp("empty")}
    for name in ("documents", "pages", "embeddings", "labels"):
        empty_table = pq.read_schema(sample / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, dataset_dirs["empty"] / f"{name}.parquet")

    def run_query(query, dataset):
        result_df = query(spark, str(dataset_dirs[dataset]))
        assert (
            query not in EXPECTED_SCHEMAS
            or ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
        )
        return result_df.collect()

    pool = ThreadPoolExecutor(4)
    cases = [
        (corpus_pipeline.run, "empty"),
        *((query, name) for query in EXPECTED_SCHEMAS for name in dataset_dirs),
    ]
    futures = {case: pool.submit(run_query, *case) for case in cases}
    yield lambda query, dataset="sample": futures[query, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", [*EXPECTED_SCHEMAS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(run, query):
    assert not run(query, "empty")


def test_source_mix(run, table):
    rows = run(queries.source_mix)
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row[0], len(brute_force.split_words(row[1]))) for row in table],
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.1
    )


def test_main_texts(run, sample):
    pages = {
        page_id: page for page_id, _, page in read_parquet(sample / "pages.parquet")
    }
    for row in run(queries.main_texts):
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        assert (
            row.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert not pages


def test_document_duplicates(run, table):
    assert_rows_equal(
        run(queries.document_duplicates),
        brute_force.group_duplicate_documents([r[:2] for r in table]),
    )


def test_byte_tokens(run, table):
    token_ids = brute_force.byte_encoding().encode_ordinary_batch(
        [row[1] for row in table]
    )
    digests = [
        hashlib.sha256(np.array(tokens, "<u4")).hexdigest() for tokens in token_ids
    ]
    assert [row.ids_sha256 for row in sorted(run(queries.byte_tokens))] == digests


def test_quality_verdicts(run, table):
    expected = brute_force.compute_line_verdicts(
        [(doc_id, text, source) for doc_id, text, _, source, _ in table]
    )
    assert_rows_equal(
        run(queries.quality_verdicts), [(*row[:-1], len(row[-1])) for row in expected]
    )


def test_language_accuracy_on_held_out_documents(run, table):
    pairs = list(zip(sorted(run(queries.languages)), table, strict=True))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row, _ in pairs
    )
    assert (
        np.mean(
            [row.lang_pred == document[2] for row, document in pairs if row.held_out]
        )
        > 0.98
    )


def test_secrets(run, table):
    expected = []
    for doc_id, text, *_ in table:
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in brute_force.find_plaintext_secrets(text)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(run(queries.secrets), expected)


def test_embedding_duplicates(run, sample):
    expected = brute_force.group_duplicate_vectors(
        read_parquet(sample / "embeddings.parquet")
    )
    assert_rows_equal(run(queries.embedding_duplicates), expected)


def test_stored_tokens(run, table):
    token_ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in brute_force.token_ids([row[1] for row in table])
    ]
    columns = (
        [row[0] for row in table],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
    )
    assert_rows_equal(
        run(queries.stored_tokens), zip(*columns, map(zlib.crc32, token_ids))
    )


def test_quality_classifier_recall_on_held_out_documents(run, sample):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in read_parquet(sample / "labels.parquet")
    }
    held_out = [row for row in run(queries.quality_scores) if row.held_out]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_each_pipeline_stage_produces_expected_output(spark):
    bodies = [generate_prose(seed, 60) for seed in range(12)]
    rows = [(doc_id, f"Site menu\n{body}", "odd") for doc_id, body in enumerate(bodies)]
    # The password is a dummy test value.
    rows += [
        (20, f"{bodies[0]} more", "odd"),
        (21, f"password=made-up-1 {generate_prose(21, 30)}", "rare"),
    ]
    df, stage_outputs = create_documents_df(spark, rows + EDGE_CASE_ROWS), []
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(df := materialize(stage(spark, df, ""), name))
    filtered, deduplicated, redacted, mixed = map(own_columns, stage_outputs[:-1])

    valid_edge_case_rows = [
        row for row in EDGE_CASE_ROWS if len(brute_force.split_words(row[1])) >= 20
    ]
    assert_rows_equal(
        filtered,
        [
            *((doc_id, body, "odd") for doc_id, body in enumerate(bodies)),
            *rows[12:],
            *valid_edge_case_rows,
        ],
    )
    assert_rows_equal(deduplicated, set(filtered) - {rows[12]})
    redacted_row = (21, f"[REDACTED] {generate_prose(21, 30)}", "rare")
    assert_rows_equal(redacted, set(deduplicated) - {rows[13]} | {redacted_row})
    assert set(mixed) <= set(redacted) and mixed.count(redacted_row) == 3
    decoded = [
        (row.doc_id, brute_force.byte_encoding().decode(row.ids))
        for row in df.collect()
    ]
    assert_rows_equal(decoded, [row[:2] for row in mixed])
