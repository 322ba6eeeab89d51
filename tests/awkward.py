"""Small test tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately malformed text.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from keytally.sources.tables import SCHEMAS
from tests.helpers import write_parquet

DOCS = [
    *(
        f"x://h/{folder}/page{page_no}"
        for folder in ("a", "a/b", "c d")
        for page_no in (1, 22, 333, 4444)
    ),
    *(
        "x://h/a/Page1",
        "x://h/a/page1 x",
        "x://h/a/page1-x",
        "x://h/a/page1/x",
        "x://h/a",
    ),
    *(
        "x://h/50% off+more",
        "x://h/%20",
        "x://h/é村🏅",
        "x://h/ｚ",
        "x://h/*[a]{b}?#",
        "x://h/a,b",
    ),
    *(
        "x://h/tab\there",
        "x://h/new\nline",
        "x://h/return\r",
        "x://h/_marker",
        "x://h/.hidden",
    ),
    *(
        "x://h/_drafts/page",
        "x://h//double///page",
        "/rooted",
        "bare",
        "",
        "x://h/folder/",
    ),
    *("x://h/page.gz", "x://h/../up", "x://h/" + "長" * 120),
]

TEXT_FRAGMENTS = [
    *(
        "education",
        "politics",
        "sports",
        "agriculture",
        "EDUCATION",
        "POLITICS",
        "Sports",
    ),
    *(
        "culture",
        "history",
        "transports",
        "politicsports",
        "sposportsrts",
        "sportsports",
    ),
    *(
        "edusportscation",
        "spoeducationrts",
        "sposportsrtsportss",
        "ssposportsrtsports",
        "sport",
    ),
    *(
        "tion",
        "that",
        "ther",
        "ent",
        "thathat",
        "than",
        "c++",
        "a.b",
        "axb",
        "Été",
        "ab",
        "abab",
    ),
    *(
        "<h2>",
        "<H2 id=x>",
        "</h2>",
        "<h2x>",
        "<a href='/sports'>",
        "<",
        ">",
        "spo<b>rts",
        "7",
        "é",
    ),
    *("\N{MATHEMATICAL BOLD SMALL A}sports", "🏅", "\N{ZERO WIDTH NO-BREAK SPACE}"),
]

SEPARATORS = [" "] * 8 + [
    "",
    "",
    "  ",
    "\t",
    "\f",
    "\v",
    "\N{NO-BREAK SPACE}",
    "\n",
    "\r\n",
    "\r",
    "-",
]

LINE_NUMBERS = [*range(1, 70), *range(65_530, 65_545), *range(2**40 - 3, 2**40 + 3)]

START_TIME = datetime(2025, 3, 10, tzinfo=UTC)
DAY = timedelta(days=1)
DELAYS = [
    timedelta(0),
    timedelta(hours=3),
    DAY,
    DAY + timedelta(microseconds=1),
    4 * DAY,
    -DAY,
]

LEXICON_ROWS = [
    *((-5, "Culture", "arts"), (0, "education", "school"), (2, "sport", "play")),
    *((3, "sports", "play"), (4, "politics", None), (7, "agriculture", "land")),
    *((8, "POLITICS", "state"), (9, None, "x"), (10, "", "x"), (11, "c++", "code")),
    *(
        (12, "a.b", "code"),
        (13, "ÉTÉ", "Season"),
        (14, "ab", "none"),
        (15, "never", "x"),
    ),
    *(
        (16, "that ther", "x"),
        (17, "🏅", "play"),
        (18, "tion", "school"),
        (19, "\v", "x"),
    ),
]

KEYWORD_LISTS = [
    *(
        ["education", "politics", "sports"],
        ["Sports", "POLITICS"],
        ["sport", "sports", "port"],
    ),
    *(
        ["a.b", "c++", ".*"],
        ["ÉTÉ", "/sports"],
        ["never"],
        None,
        [],
        ["ab", None],
        ["ab", ""],
    ),
    *(["ab", "AB"], ["a b"], ["ab\f"], ["a,b", "sports"]),
]

SAVED_KEYWORDS = ["sports", "Sports", "road-77", "c++", "été", "-", "a b"]
SAVED_NUMBERS = ["1", "1", "2", "007", "0", "10", "9" * 18, "5000000000"]
INVALID_NUMBERS = ["", "-1", "+1", "1.0", "1 ", " 1", "9" * 19, "٣", "1\n", "1e3"]
INVALID_LINES = [
    None,
    "",
    " ",
    "\t",
    "no tab",
    "a/b\t1\t2",
    "/k\t1",
    "d/\t1",
    "dk\t1",
    "\t1",
    ",\t1",
]


def text(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return None
    return "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randrange(6))
    )


def page_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (doc, line_no, text(rng))
        for i, doc in enumerate(DOCS)
        for line_no in rng.sample(LINE_NUMBERS, 80 if i < 2 else rng.randint(1, 6))
    ]
    rows += [("x://h/unreadable", 1, None), ("x://h/quiet", 1, "nothing here")]
    rows += [
        ("x://h/nested", 1, "spo" * 150 + "rts" * 150 + " " + "x" * 12_000 + "politics")
    ]
    rows += [("x://h/marked", 1, "\N{ZERO WIDTH NO-BREAK SPACE}sports")]
    return rows + rng.sample(rows, 12)


def page_uploads(rng: random.Random, n_uploads: int = 120) -> list[tuple]:
    rows = []
    for upload_id in rng.sample(range(-20, 900), n_uploads):
        doc = rng.choice([DOCS[0]] * 8 + DOCS[10:28] + ["x://h/new", "x://h/newer"])
        modified_at = START_TIME + timedelta(
            hours=6 * rng.randrange(40), seconds=rng.choice([0, 0, -1])
        )
        body = rng.choice([None, "", "\n", *(text(rng) for _ in range(9))])
        rows.append(
            (upload_id, doc, modified_at, modified_at + rng.choice(DELAYS), body)
        )
    return rows + rng.sample(rows, n_uploads // 8)


def _generate_saved_rows(rng: random.Random, build_line) -> list[tuple]:
    def random_number() -> str:
        return rng.choice(INVALID_NUMBERS if rng.random() < 0.1 else SAVED_NUMBERS)

    def random_entry() -> str:
        return f"{rng.choice([*SAVED_KEYWORDS * 3, ''])}-{random_number()}"

    lines = [
        build_line(rng.choice(DOCS[12:]), random_entry, random_number)
        for _ in range(400)
    ] + INVALID_LINES * 3
    rows = [(rng.choice([-1, 3, 4095, 4096, 10**12]), line) for line in lines]
    return rows + rng.sample(rows, 30)


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    lines = page_lines(rng)

    def random_file_size(doc: str) -> int | None:
        loaded_bytes = sum(
            len((text or "").encode()) + 1 for name, _, text in lines if name == doc
        )
        return rng.choice([loaded_bytes, loaded_bytes, loaded_bytes + 1, None])

    def build_profile_line(doc, random_entry, _):
        entries = [
            rng.choice([random_entry(), random_entry(), random_entry(), ""])
            for _ in range(rng.randrange(5))
        ]
        return f"{doc}\t{','.join(entries)}{',' * rng.randrange(3)}"

    def build_report_line(_, __, random_number):
        return f"{','.join(rng.choices([*SAVED_KEYWORDS[:3], ''], k=rng.randint(1, 3)))}\t{random_number()}"

    listed_docs = [
        *DOCS[3:],
        "x://h/unreadable",
        *(f"x://h/lost{i}" for i in range(8)),
        "x://h/_lost",
    ]
    urls = [
        None,
        "bare",
        "HTTP://Example.test",
        "a://b?c/d",
        "a://b#c",
        "a:///x",
        "?u=a://b/c://d",
    ]
    topics = ["sports", "politics", "Other", None]
    sources = ["a", "a b/c", "_x", "50%", "", None]
    rows_by_table = {
        "page_lines": lines,
        "page_files": [(doc, random_file_size(doc), START_TIME) for doc in listed_docs],
        "page_uploads": page_uploads(rng),
        "page_labels": [
            (doc, rng.choice(topics)) for doc in [*DOCS, *DOCS[::3], "x://h/unknown"]
        ],
        "lexicon": LEXICON_ROWS,
        "keyword_lists": list(enumerate(KEYWORD_LISTS, -2)),
        "saved_counts": _generate_saved_rows(
            rng,
            lambda doc, _, number: f"{doc}/{rng.choice(SAVED_KEYWORDS)}\t{number()}",
        ),
        "saved_winners": _generate_saved_rows(
            rng,
            lambda _, entry, __: rng.choice([f"{entry()}\t{entry()}", f"  {entry()} "]),
        ),
        "saved_profiles": _generate_saved_rows(rng, build_profile_line),
        "saved_reports": [
            (run_id, rng.choice(["dominant", "ranking", "ranking", "Ranking"]), line)
            for run_id, line in _generate_saved_rows(rng, build_report_line)
        ],
        "documents": [
            (
                doc_id,
                text(rng),
                rng.choice(["en", "unknown", None]),
                rng.choice(sources),
            )
            for doc_id in range(150)
        ],
        "pages": [(page_id, rng.choice(urls), text(rng)) for page_id in range(150)],
    }
    stage_rows = [
        (run_id, stage, line)
        for stage in ("counts", "winners")
        for run_id, line in rows_by_table[f"saved_{stage}"]
    ]
    single_stage_runs = [(7, "counts", "d/k\t1"), (8, "winners", None)]
    return rows_by_table | {
        "saved_runs": stage_rows + rows_by_table["saved_reports"] + single_stage_runs
    }


def write_tables(directory: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(
            directory / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(directory)
