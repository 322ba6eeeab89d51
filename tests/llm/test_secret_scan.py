import base64
import bz2
import gzip
import io
import json
import lzma
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.llm import secret_scan
from keytally.llm.encodings import Unwrapped
from keytally.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, own_columns

# All credentials in this file are dummy test values.
SECRET = "password=made-up-1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 3

ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "all url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "octal": lambda data: b"".join(b"\\%03o" % byte for byte in data),
    "deflate": lambda data: base64.b64encode(
        zlib.compress(data + b" " * 99, wbits=-15)
    ),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "mail": lambda data: base64.encodebytes(b"." * 50 + data).strip(),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    **{
        module.__name__: lambda data, module=module: base64.b64encode(
            module.compress(data + b" " * 99)
        )
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
}

TEXT_FRAGMENTS = [
    *"\"' :=\n😀",
    "TOKEN",
    "api_key",
    "toKen",
    "abc",
    "abcdef012345",
    "AKIA",
    "MADEUP00",
    "%41",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "secret=", "passwd: "]), max_size=20
    ).map("".join)
)
def test_plaintext_spans_match_brute_force(text):
    spans = secret_spans(text)
    assert [
        span[:3] for span in spans if span.via is None
    ] == brute_force.find_plaintext_secrets(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_secret_in_nested_encodings_is_detected_and_removable_by_span(encoder_names):
    data = SECRET.encode()
    for name in encoder_names:
        data = ENCODERS[name](data)
    text = f"é😀 {data.decode()} end"
    assign_spans = [span for span in secret_spans(text) if span.kind == "assign"]
    assert assign_spans and all(
        3 <= span.start < span.end <= 3 + len(data) for span in assign_spans
    )
    remaining_text = f"{text[: assign_spans[0].start]} {text[assign_spans[0].end :]}"
    assert "assign" not in [span.kind for span in secret_spans(remaining_text)]


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        ("a%20b?", "token%3Dabc%2Bdef", "&x=%31"),
        ("first\nx%2520", "secret%253Aabcdef", "%2520y\nlast"),
        ("", "ｔo​ken = abcdef", " y"),
        ("YSBiIGMg", base64.b64encode(SECRET.encode()).decode(), "IGQg"),
        ("files/", base64.b64encode(SECRET.encode()).decode(), ""),
        ("", "token&" + "amp;" * 300 + "#61;abcdef", ""),
    ],
    ids=["escapes", "twice", "look-alikes", "part of base64", "after a path", "deep"],
)
def test_spans_map_to_exact_offsets_of_encoded_secret(before, secret, after):
    spans = secret_spans(before + secret + after)
    assert [span[:3] for span in spans] == [
        ("assign", len(before), len(before + secret))
    ]


@pytest.mark.parametrize(
    "disguised",
    [
        "ｔｏｋｅｎ＝made-up",
        "𝐭𝐨𝐤𝐞𝐧=made-up",
        "to\xadken=made-up",
        "token\xa0: made-up",
        "to\u200bken=made-up",
    ],
)
@pytest.mark.parametrize(
    "wrap",
    [
        str,
        quote,
        lambda text: json.dumps(text)[1:-1],
        lambda text: base64.b64encode(text.encode()).decode(),
    ],
    ids=["plain", "url", "json", "base64"],
)
def test_normalizes_unicode_confusables_in_every_encoding_layer(disguised, wrap):
    encoded = wrap(disguised).rstrip("=")
    assert [span[:3] for span in secret_spans(f"é {encoded} end")] == [
        ("assign", 2, 2 + len(encoded))
    ]


def test_no_false_positives_on_benign_or_corrupt_encodings():
    corrupt_gzip = gzip.compress(b"nothing to see here " * 9)[:-12] + b"\xff" * 9
    texts = [
        "100% sure, %zz \\u12 &#;",
        *(encode(b"nothing to see").decode() for encode in ENCODERS.values()),
    ]
    assert not secret_spans(" ".join([*texts, base64.b64encode(corrupt_gzip).decode()]))


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def cyclic_unwrap(text, *_):
        return [
            Unwrapped(
                "base64", SECRET if text == "wrapped" else "wrapped", lambda *_: (0, 7)
            )
        ]

    monkeypatch.setattr(secret_scan, "unwrap", cyclic_unwrap)
    assert secret_spans("wrapped") == [("assign", 0, 7, "base64")]


def test_reports_decompression_bomb_and_continues_scanning():
    bomb = base64.b64encode(zstandard.compress(bytes(1 << 26))).decode()
    spans = secret_spans(f"{bomb} {base64.b64encode(SECRET.encode()).decode()}")
    assert [(span.kind, span.start) for span in spans] == [
        ("opaque", 0),
        ("assign", len(bomb) + 1),
    ]


def test_scans_and_redacts_documents_without_truncation(spark):
    padding = "x " * 600_000
    rows = [
        (1, f"😀 token: {HEX}, {ACCESS_KEY}.", "a"),
        (2, f"{padding}{quote(SECRET)} y", "a"),
    ]
    documents_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    expected_spans = [
        (1, [("assign", 2, 33, None), ("hex", 9, 33, None), ("access", 35, 55, None)]),
        (2, [("assign", len(padding), len(padding) + 20, "escapes")]),
    ]
    actual_spans = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(documents_df).collect()
    ]
    assert_rows_equal(
        actual_spans, expected_spans + [(doc_id, []) for doc_id, *_ in EDGE_CASE_ROWS]
    )
    expected_redacted = [
        (1, "😀 [REDACTED], [REDACTED].", "a"),
        (2, f"{padding}[REDACTED] y", "a"),
    ]
    assert_rows_equal(
        own_columns(redact_secrets(documents_df)), expected_redacted + EDGE_CASE_ROWS
    )


def zipped(text: str) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("readme.txt", "nothing to see " * 9)
        archive.writestr("settings.env", text)
    return base64.b64encode(buffer.getvalue()).decode()


def mailed_in_json(text: str) -> str:
    content = f"{list(range(99))} {text}".encode()
    return json.dumps(
        {"attachment": base64.encodebytes(gzip.compress(content, mtime=0)).decode()}
    )


@pytest.mark.parametrize("wrap", [quote_plus, zipped, mailed_in_json])
def test_detects_secrets_in_form_data_archives_and_attachments(wrap):
    # The password is a dummy test value.
    encoded = wrap('password = "made-up-1"')
    spans = secret_spans(f"before {encoded} after")
    assert spans and all(span.kind == "assign" and span.via for span in spans)
    assert all(7 <= span.start < span.end <= 7 + len(encoded) for span in spans)
    assert not secret_spans(wrap('greeting = "good-morning"'))
