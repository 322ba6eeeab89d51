import random

import pytest
from pyspark.sql.functions import length

from keytally.llm.quality_rules import assess_documents, clean_documents
from keytally.operators import joins
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    own_columns,
    generate_prose,
)

MENU = "Home | News | Contact"
TERMS = generate_prose("terms", 90)
RARE = "A line that ten pages have"


def generate_corpus() -> list[tuple]:
    rng = random.Random(8)
    rows = [
        (i, f"{MENU}\n{generate_prose(i, 40)}\n---\n\n{TERMS}", "big")
        for i in range(40)
    ]
    rows += [
        (100 + i, f"{RARE}\n{generate_prose(100 + i, 30)}\n{RARE}", "big")
        for i in range(10)
    ]
    rows += [(200, f"  HOME,  news\tcontact!\r\n{generate_prose(200, 30)}", "big")]
    rows += [
        (201, f"{MENU}\n{generate_prose(201, 19)}", "big"),
        (202, f"{TERMS}\n{generate_prose(202, 29)}", "big"),
    ]
    rows += [(203, f"{MENU}\n{generate_prose(203, 30)}", "elsewhere")]
    rows += [(300 + i, generate_prose("copied", 30), "big") for i in range(20)]
    rows += [
        (400 + i, f"{generate_prose(400 + i, 30)}\nSmall print", None) for i in range(3)
    ]
    rows += [
        (500 + i, "".join(rng.choices("aab#|  \n\x0b", k=10 * i)), "noise")
        for i in range(30)
    ]
    rows += [
        (600 + i, " ".join(rng.choices("ab", k=3 * i)), "noise") for i in range(30)
    ]
    return rows + EDGE_CASE_ROWS


ROWS = generate_corpus()


@pytest.fixture(scope="module")
def expected():
    return brute_force.compute_line_verdicts(ROWS)


def test_quality_metrics_and_verdicts_match_brute_force(spark, expected):
    rows = assess_documents(create_documents_df(spark, ROWS)).collect()
    assert_rows_equal(rows, expected)
    verdicts = {
        row.doc_id: (row.base_failed, row.kept, row.removed_lines) for row in rows
    }
    assert verdicts[0] == (False, True, [0, 4])
    assert verdicts[200] == (False, True, [0])
    assert verdicts[201] == verdicts[202] == (False, False, [0])
    assert verdicts[100] == verdicts[203] == verdicts[300] == (False, True, [])
    assert verdicts[400] == (False, True, [1])
    assert verdicts[9001] == (True, False, [])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_cleaning_drops_rejected_documents_and_boilerplate_lines(
    spark, expected, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    expected_rows = []
    for (doc_id, text, source), (*_, is_kept, _, removed_lines) in zip(ROWS, expected):
        if is_kept:
            text = "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if i not in removed_lines
            )
            expected_rows.append((len(text), doc_id, text, source))
    documents_df = create_documents_df(spark, ROWS).select(
        length("text").alias("n_chars"), "*"
    )
    assert_rows_equal(own_columns(clean_documents(documents_df)), expected_rows)
