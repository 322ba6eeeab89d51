from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from keytally.llm.token_files import (
    read_token_files,
    build_text_encoder,
    write_token_files,
)
from keytally.llm.vocabularies import read_vocabulary
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_prose

ROWS = [
    (2 * i, generate_prose(i, 30), "web") for i in range(4000, 0, -1)
] + EDGE_CASE_ROWS
TEXT_FRAGMENTS = [
    *" \t\n\x0b\x01\x1c\x85 ́'.1aeÉßЁΣİ語😀",
    "The",
    "!#",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "set[1]"
    write_token_files(
        create_documents_df(spark, ROWS),
        str(path),
        n_shards=2,
        stripe_bytes=4096,
        index_rows=1000,
    )
    return path


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(spark, request):
    return request.param, build_text_encoder(
        read_vocabulary(spark, None, request.param)
    )


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_token_ids_match_full_text_encoding(tokenizer, texts):
    vocabulary_name, encode = tokenizer
    assert encode(pa.array(texts)).to_pylist() == brute_force.token_ids(
        texts, vocabulary_name
    )


def test_documents_round_trip_in_id_order_with_contiguous_offsets(spark, folder):
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    token_ids = brute_force.token_ids([text for _, text, _ in ROWS])
    expected = [
        (row[0], len(tokens) + 1, [*tokens, 2]) for row, tokens in zip(ROWS, token_ids)
    ]
    assert_rows_equal([(row.doc_id, row.n_tokens, row.ids) for row in actual], expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    sorted_doc_ids = sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.doc_id for row in actual] == sorted_doc_ids
    files = [orc.ORCFile(path) for path in sorted(folder.glob("tokens/*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == sorted_doc_ids


def test_stripes_use_run_length_encoding_row_indexes_and_bloom_filters(spark, folder):
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    path = apache.hadoop.fs.Path(str(min(folder.glob("tokens/*.orc"))))
    reader = apache.orc.OrcFile.createReader(path, options)
    assert len(reader.getStripes()) > 1
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    doc_id_column, token_id_column = 1, 6
    stream_kinds = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == doc_id_column
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= stream_kinds
    assert footer.getColumns(token_id_column).getKind().name() == "DIRECT_V2"


def test_stripes_are_read_in_parallel(spark, folder, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    partition_ids_df = (
        read_token_files(spark, str(folder))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() > len(list(folder.glob("tokens/*.orc")))


@pytest.mark.parametrize(
    ("doc_id", "n_found", "most_scanned"), [(500, 1, 1000), (501, 0, 0)]
)
def test_point_lookup_uses_indexes_to_skip_row_groups(
    spark, folder, configure, doc_id, n_found, most_scanned
):
    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = read_token_files(spark, str(folder)).filter(f"doc_id = {doc_id}")
    assert len(result_df.collect()) == n_found
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_scanned


def test_write_raises_if_dataset_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), str(folder))
