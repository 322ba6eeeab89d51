"""Test queries against hand-computed results on a corpus with ties, zeros, nulls and duplicates.

    education  politics  sports
A       1         2        2      tie for first place
B       -         -        2      one row, duplicated
C       1         2        2      same counts as A
D       -         -        -      unreadable (null text)
E       1         -        -
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest

from keytally.queries.catalog import get_all_queries
from tests import awkward
from tests.helpers import assert_rows_equal

A = "h/x/A"
B = "h/x/B"
C = "h/C"
D = "h/D"
E = "E"
EMPTY = "h/empty"
LOST = "h/lost"
EDU = "education"
POL = "politics"
SPO = "sports"
AGR = "agriculture"
EARLY = awkward.START_TIME
LATE = awkward.START_TIME + timedelta(hours=1)

TABLES = {
    "page_lines": [
        (A, 1, "Sports politics education"),
        (A, 2, "<sports> politicsports"),
        (B, 1, "a b c d transports"),
        (B, 1, "a b c d transports"),
        (C, 1, "sposportsrts politics politics education"),
        (D, 1, None),
        (E, 1, "education"),
    ],
    "page_files": [
        (doc, size, EARLY)
        for doc, size in [
            (A, 49),
            (B, 19),
            (C, 5),
            (D, 1),
            (EMPTY, 0),
            (LOST, None),
            ("h/_log", 3),
        ]
    ],
    "page_uploads": [
        (1, A, LATE, LATE, None),
        (2, A, EARLY, LATE, "sports"),
        *[(3, B, EARLY, EARLY, "education")] * 2,
        (4, B, EARLY, EARLY, "sports politics"),
        (5, "new", EARLY, EARLY, ""),
    ],
    "page_labels": [
        (A, "p"),
        (A, "z"),
        (C, "p"),
        (C, "p"),
        (B, "s"),
        (D, "s"),
        (E, None),
        ("?", "p"),
    ],
    "lexicon": [
        (1, EDU, None),
        (2, POL, "state"),
        (3, SPO, "play"),
        (4, "SPORTS", "x"),
        (5, None, "x"),
    ],
    "documents": [
        (1, "tion ent", "en", ""),
        (2, "tion ent", "en", ""),
        (3, "THAT", None, ""),
        (4, None, "de", ""),
    ],
    "pages": [
        (1, "a://H/x", "tion ent"),
        (2, "a://h?y", "ent tion"),
        (3, None, "ent tion tion"),
        (4, "b", None),
    ],
}

RARE_IDF = math.log(5 / 2)
COMMON_IDF = math.log(5 / 3)


def expected_affinities() -> list[tuple]:
    counts = np.array([[1, 2, 2], [0, 0, 2], [1, 2, 2], [1, 0, 0]])
    weights = np.eye(3)
    for _ in range(6):
        doc_scores = weights @ (counts / counts.sum(axis=0)).T
        weights = (
            doc_scores @ (counts / counts.sum(axis=1, keepdims=True)) + np.eye(3)
        ) / 2
    rows = zip((EDU, POL, SPO), doc_scores.tolist())
    return [
        (topic, doc, value)
        for topic, row in rows
        for doc, value in zip((A, B, C, E), row)
    ]


EXPECTED = {
    "rekey_by_doc": [
        *(
            (doc, entry)
            for doc in (A, C)
            for entry in ("education-1", "politics-2", "sports-2")
        ),
        *[(B, "sports-2"), (E, "education-1")],
    ],
    "winner_margins": [
        *((doc, POL, 2, SPO, 0, 0.4) for doc in (A, C)),
        *[(B, SPO, 2, None, 2, 1.0), (E, EDU, 1, None, 1, 1.0)],
    ],
    "ranking_peers": [
        (C, "politics,sports,education", 5, 1, 1, C),
        (A, "politics,sports,education", 5, 2, 1, C),
        *[(B, SPO, 2, 1, 0, B), (E, EDU, 1, 1, 0, E)],
    ],
    "consensus_ranking": [
        (SPO, 7, 1, 3),
        (EDU, 5, 2, 1),
        (POL, 4, 3, 2),
        (AGR, 0, 4, 0),
    ],
    "keyword_matrix": [
        *[
            (A, 1, 2, 2, 0, 5),
            (B, 0, 0, 2, 0, 2),
            (C, 1, 2, 2, 0, 5),
            (E, 1, 0, 0, 0, 1),
        ],
        *((doc, 0, 0, 0, 0, 0) for doc in (D, EMPTY, LOST)),
    ],
    "keyword_density": [
        *[
            (A, EDU, 1, 5, 200.0, 1 / 3),
            (C, EDU, 1, 4, 250.0, 2 / 3),
            (E, EDU, 1, 1, 1000.0, 1.0),
        ],
        *[(A, POL, 2, 5, 400.0, 0.5), (C, POL, 2, 4, 500.0, 1.0)],
        *[
            (B, SPO, 2, 10, 200.0, 1 / 3),
            (A, SPO, 2, 5, 400.0, 2 / 3),
            (C, SPO, 2, 4, 500.0, 1.0),
        ],
    ],
    "folder_rollup": [
        *[("h/", EDU, 2, 2, 0), ("h/", POL, 4, 2, 2), ("h/", SPO, 6, 3, 1)],
        *[("h/x/", EDU, 1, 1, 0), ("h/x/", POL, 2, 1, 1), ("h/x/", SPO, 4, 2, 1)],
    ],
    "top_documents": [
        *((EDU, rank, doc, 1, 1 / 3) for rank, doc in enumerate((E, C, A), 1)),
        *((POL, rank, doc, 2, 1 / 2) for rank, doc in enumerate((C, A), 1)),
        *((SPO, rank, doc, 2, 1 / 3) for rank, doc in enumerate((C, A, B), 1)),
    ],
    "distinctive_keywords": [
        *((doc, 1, POL, 2, 2 * RARE_IDF) for doc in (A, C)),
        *((doc, 2, SPO, 2, 2 * COMMON_IDF) for doc in (A, C)),
        *((doc, 3, EDU, 1, COMMON_IDF) for doc in (A, C)),
        *[(B, 1, SPO, 2, 2 * COMMON_IDF), (E, 1, EDU, 1, COMMON_IDF)],
    ],
    "dominant_theme": [
        *((doc, "play", 2, 1, 0.4) for doc in (A, C)),
        *[(B, "play", 2, 1, 1.0), (E, "none", 1, 1, 1.0)],
    ],
    "keyword_cooccurrence": [
        (EDU, POL, 2, 2 / 3, 10 / 6),
        (EDU, SPO, 2, 2 / 4, 10 / 9),
        (POL, SPO, 2, 2 / 3, 10 / 6),
    ],
    "keyword_groups": [(keyword, EDU, 3, 2) for keyword in (EDU, POL, SPO)],
    "topic_affinity": expected_affinities(),
    "corpus_load_check": [
        (B, "repeated", 2, 1, 38, 19),
        (C, "size", 1, 1, 41, 5),
        (D, "unreadable", 1, 1, 1, 1),
        (E, "unlisted", 1, 1, 10, None),
        (LOST, "missing", 0, 0, 0, None),
    ],
    "match_rule_comparison": [
        *[
            ("consuming", EDU, 3, 3, 1),
            ("consuming", POL, 4, 2, 2),
            ("consuming", SPO, 6, 3, 1),
        ],
        *[("plain", EDU, 3, 3, 1), ("plain", POL, 4, 2, 1), ("plain", SPO, 6, 3, 2)],
        *[("word", EDU, 3, 3, 1), ("word", POL, 3, 2, 1), ("word", SPO, 2, 1, 1)],
        *((rule, AGR, 0, 0, 0) for rule in ("consuming", "plain", "word")),
    ],
    "visible_text_counts": [
        *[(A, EDU, 1, 1), (A, POL, 2, 2), (A, SPO, 2, 1), (B, SPO, 2, 2)],
        *[(C, EDU, 1, 1), (C, POL, 2, 2), (C, SPO, 2, 2), (E, EDU, 1, 1)],
    ],
    "keyword_host_words": [
        (EDU, 1, EDU, 3, 3, 1.0),
        *[(POL, 1, POL, 3, 2, 3 / 4), (POL, 2, "politicsports", 1, 1, 1 / 4)],
        *[(SPO, 1, SPO, 2, 1, 2 / 6), (SPO, 2, "transports", 2, 1, 2 / 6)],
        *[
            (SPO, 3, "politicsports", 1, 1, 1 / 6),
            (SPO, 4, "sposportsrts", 1, 1, 1 / 6),
        ],
    ],
    "keyword_in_context": [
        (A, 1, 1, SPO, "Sports", "", "politics education"),
        (A, 1, 2, POL, POL, "Sports", EDU),
        (A, 1, 3, EDU, EDU, "Sports politics", ""),
        (A, 2, 1, SPO, "<sports>", "", "politicsports"),
        *(
            (A, 2, 2, keyword, "politicsports", "<sports>", "")
            for keyword in (POL, SPO)
        ),
        *[(B, 1, 5, SPO, "transports", "b c d", "")] * 2,
        (C, 1, 1, SPO, "sposportsrts", "", "politics politics education"),
        (C, 1, 2, POL, POL, "sposportsrts", "politics education"),
        (C, 1, 3, POL, POL, "sposportsrts politics", EDU),
        (C, 1, 4, EDU, EDU, "sposportsrts politics politics", ""),
        (E, 1, 1, EDU, EDU, "", ""),
    ],
    "winner_transitions": [
        *[(POL, "absent", 1), (SPO, POL, 1), ("absent", "none", 1)],
        *((unchanged, unchanged, 1) for unchanged in (POL, "none", EDU)),
    ],
    "winner_label_agreement": [
        ("p", POL, 2, 1.0, 1.0),
        ("s", SPO, 1, 0.5, 1.0),
        ("s", "none", 1, 0.5, 1.0),
    ],
    "keyword_suggestions": [("p", 1, EDU, 2, 4.0), ("p", 2, POL, 2, 4.0)],
    "language_dominant_report": [("en", "ent", 2), ("unknown", "that", 1)],
    "site_ranking_report": [("h", "ent,tion", 2), ("", "tion,ent", 1)],
}

# Synthetic archived runs, including malformed lines.
RUNS = {
    1: {
        "counts": ["a/k\t2", "a/j\t2", "b/j\t1", "b/j\t2", "c/k\t5", "broken"],
        "winners": ["j-2\tj-2", "k-05\tk-5", "j-2"],
        "dominant": ["j\t1", "k\t1", "k\t0"],
        "ranking": ["j,\t2", "k,\t1"],
    },
    2: {"counts": ["a/k\t1"], "dominant": ["k\t2"], "ranking": ["k,\t2", "k,\t2"]},
    3: {"dominant": ["k\t4"], "ranking": ["k,\t4", "j,\t12345678901"]},
    4: {"ranking": [None]},
}
TABLES |= {
    "saved_runs": [
        (run_no, stage, line)
        for run_no, run in RUNS.items()
        for stage in run
        for line in run[stage]
    ],
    "saved_counts": [(1, line) for line in RUNS[1]["counts"]],
    "saved_profiles": [(1, "a\tk-2,j-1,,"), (1, "a\tj-2,z-0"), (1, "b\tk-1,oops")],
}
EXPECTED |= {
    "saved_report_totals": [
        (1, 2, 3, 3, "reports_differ"),
        (2, 2, 2, 1, "counts_differ"),
        (3, 4, 4, None, "ok"),
        (4, None, None, None, "incomplete"),
    ],
    "saved_lost_documents": [(1, "a", "j", 2, 2, 1), (1, "b", "j", 2, 2, 1)],
    "rerank_saved_runs": [
        *(("counts", 1, signature, 1) for signature in ("j,k", "j", "k")),
        ("profiles", 1, "j,k,z", 1),
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all queries in a thread pool, since a single query leaves most cores idle."""
    tables = awkward.write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(query_name):
        return get_all_queries()[query_name](spark, tables).collect()

    pool = ThreadPoolExecutor(4)
    yield {query_name: pool.submit(run_query, query_name) for query_name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(outcomes, name):
    assert_rows_equal(outcomes[name].result(), EXPECTED[name])
