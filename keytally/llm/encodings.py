"""Decode one layer of encodings that can obfuscate text, tracking offsets into the source.

Decoded bytes are stored as Latin-1 strings (one character per byte) so all layers can be scanned alike.
"""

import base64
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

from keytally.execution import register_module_by_value

register_module_by_value(__name__)

# Maps a span in the decoded text to the corresponding span in the source text.
OffsetMapper = Callable[[int, int], tuple[int, int]]


class Unwrapped(NamedTuple):
    """The result of decoding an encoded span. `text` is None if it exceeds the size limit."""

    encoding: str
    text: str | None
    origin: OffsetMapper


# Zero-width characters and ASCII confusables (Unicode spaces, full-width and mathematical forms).
_ZERO_WIDTH_CHARS = "\u200b\u200c\u200d\u2060\ufeff"
_CONFUSABLE_CHARS = "\u2000-\u200a\u202f\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"

# Matches percent escapes, form-encoded spaces (`+`) next to an escaped colon or equals sign, surrogate
# pairs, other backslash escapes, HTML entities, and the characters above or their UTF-8 bytes. A no-break
# space or soft hyphen only matches when surrounded by ASCII, since both are common in binary data.
_ESCAPE = re.compile(
    r"%u[0-9a-fA-F]{4}|%[0-9a-fA-F]{2}|\+(?=\+{0,15}%3[ADad])|\+(?<=%3[ADad]\+)\+*"
    r"|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\[0-3][0-7]{2}"
    r"|\\(?:u[0-9a-fA-F]{4}|u\{[0-9a-fA-F]{1,6}\}|U[0-9a-fA-F]{8}|x[0-9a-fA-F]{2}|[\\/\"'nr])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|amp|apos|colon|equals|lowbar|plus|quot|sol);"
    f"|[{_ZERO_WIDTH_CHARS}{_CONFUSABLE_CHARS}]"
    r"|\xc2[\xa0\xad]|(?:\xe2[\x80\x81]|\xe3\x80|\xef[\xbb-\xbd]|\xf0\x9d[\x90-\x9f])[\x80-\xbf]"
    r"|[\xa0\xad](?<=[ -~]{2}.)(?=[ -~])"
)
_NEWLINE_ESCAPES = {"n": "\n", "r": "\r"}
_ESCAPE_START = re.compile(
    rf"[%\\&\xa0\xad\xc2\xe2\xe3\xef\xf0{_ZERO_WIDTH_CHARS}{_CONFUSABLE_CHARS}]"
)
_UTF_16 = re.compile(r"\x00(?:[\t-~]\x00){10,}+[\t-~]?")

# Matches a run of standard or URL-safe base64. Long lines may wrap, as in MIME.
_BASE64 = re.compile(
    r"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}", re.ASCII
)
_URLSAFE_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams, and the header of a deflated zip entry.
_COMPRESSION_HEADER = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    "|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\\(\xb5/\xfd)|(?P<zip>PK\x03\x04(?s:.{4}\x08\x00.{20}))"
)

# Feed input in small chunks so that even a decompression bomb yields only tens of megabytes per chunk.
_DECOMPRESS_STEP_BYTES = 32


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] == "+":
        return " "
    if not escape.isascii():
        character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
        return (
            ""
            if character in f"\xad{_ZERO_WIDTH_CHARS}"
            else unicodedata.normalize("NFKC", character)[0]
        )
    if len(escape) == 2:
        return _NEWLINE_ESCAPES.get(escape[1], escape[1])
    if escape[0] == "\\" and escape[1].isdigit():
        return chr(int(escape[1:], 8))
    if escape.count("\\u") == 2:
        return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be")
    return chr(min(int(escape[1:].strip("uUx{}"), 16), 0x10FFFF))


def _unescape_line(text: str, start: int, end: int) -> Unwrapped:
    """Decode one level of escape sequences in a line, preserving the surrounding plain text."""
    parts = []
    decoded_offsets = [0]
    source_offsets = [start]
    length = 0
    cursor = start
    for escape in _ESCAPE.finditer(text, start, end):
        parts += [text[cursor : escape.start()], _unescape(escape[0])]
        length = length + len(parts[-2]) + len(parts[-1])
        cursor = escape.end()
        decoded_offsets.append(length)
        source_offsets.append(cursor)

    def map_offset(offset: int) -> int:
        idx = bisect_right(decoded_offsets, offset) - 1
        return source_offsets[idx] + offset - decoded_offsets[idx]

    return Unwrapped(
        "escapes",
        "".join(parts) + text[cursor:end],
        lambda a, b: (map_offset(a), map_offset(b)),
    )


def _decode_escaped_lines(text: str) -> Iterator[Unwrapped]:
    end = 0
    while candidate := _ESCAPE_START.search(text, end):
        start = text.rfind("\n", 0, candidate.start()) + 1
        end = text.find("\n", candidate.start()) % (len(text) + 1)
        if _ESCAPE.search(text, candidate.start(), end):
            yield _unescape_line(text, start, end)


def _map_utf16_offsets(first: int, start: int, end: int) -> tuple[int, int]:
    return first + 2 * start, first + 2 * end - 1


def _decode_utf16_runs(text: str) -> Iterator[Unwrapped]:
    for run in _UTF_16.finditer(text):
        run_start = abs(run.start() - 1)
        yield Unwrapped(
            "utf-16",
            text[run_start : run.end() : 2],
            partial(_map_utf16_offsets, run_start),
        )


def _map_base64_offsets(
    first: int, breaks: list[int], start: int, end: int
) -> tuple[int, int]:
    """Map a span of decoded bytes to its span in the base64 source.

    `breaks` holds the number of base64 digits preceding each CR or LF character.
    """
    start, last = start * 4 // 3, (end * 4 - 1) // 3
    return (
        first + start + bisect_right(breaks, start),
        first + last + bisect_right(breaks, last) + 1,
    )


def _decode_base64_runs(text: str) -> Iterator[Unwrapped]:
    """Decode each base64 run at all four alignments, since it may start with a prefix or a path."""
    for run in _BASE64.finditer(text):
        digits = run[0]
        if digits.isalpha() and (digits[1:].islower() or digits.isupper()):
            continue
        breaks = [
            match.start() - i for i, match in enumerate(re.finditer("[\r\n]", digits))
        ]
        digits = digits.translate(_URLSAFE_TO_STANDARD_BASE64)
        for shift in range(4):
            aligned = digits[shift : len(digits) - ((len(digits) - shift) % 4 == 1)]
            offset_mapper = partial(
                _map_base64_offsets,
                run.start() + shift,
                [pos - shift for pos in breaks],
            )
            yield Unwrapped(
                "base64",
                base64.b64decode(aligned + "==").decode("latin-1"),
                offset_mapper,
            )


def _create_decompressor(codec: str):
    if codec in ("gzip", "zlib"):
        return zlib.decompressobj(32 + zlib.MAX_WBITS)
    if codec == "zip":
        return zlib.decompressobj(-zlib.MAX_WBITS)
    if codec == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    return (
        bz2.BZ2Decompressor()
        if codec == "bzip2"
        else lzma.LZMADecompressor(memlimit=1 << 27)
    )


def _decompress_stream(text: str, header: re.Match, max_bytes: int) -> Unwrapped:
    """Decompress a stream up to its end or first error. Every decoded span maps to the whole stream."""
    decompressor, content, end = (
        _create_decompressor(header.lastgroup),
        bytearray(),
        header.start(),
    )
    if header.lastgroup == "zip":
        name_size, extra_size = struct.unpack(
            "<HH", header[0][-4:].encode("latin-1", "replace")
        )
        end = header.end() + name_size + extra_size
    while end < len(text) and len(content) <= max_bytes and not decompressor.eof:
        chunk = text[end : end + _DECOMPRESS_STEP_BYTES].encode("latin-1", "replace")
        try:
            content += decompressor.decompress(chunk)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    decoded = content.decode("latin-1") if len(content) <= max_bytes else None
    return Unwrapped(header.lastgroup, decoded, lambda *_: (header.start(), end))


def _decompress_raw_deflate(text: str, max_bytes: int) -> Iterator[Unwrapped]:
    """Decompress a raw deflate stream. It has no header to detect, so it must span the entire input."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(
            text.encode("latin-1", "replace"), max_bytes + 1
        )
    except zlib.error:
        return
    if len(content) > max_bytes or (decompressor.eof and not decompressor.unused_data):
        decoded = content.decode("latin-1") if len(content) <= max_bytes else None
        size = len(text)
        yield Unwrapped("deflate", decoded, lambda *_: (0, size))


def unwrap(text: str, is_decoded: bool, max_bytes: int) -> Iterator[Unwrapped]:
    """Yield each encoded span in `text` decoded by one layer, limiting decompression to `max_bytes`.

    Decompression is only attempted if `is_decoded`, since only decoded text can contain raw bytes.
    """
    yield from _decode_escaped_lines(text)
    yield from _decode_utf16_runs(text)
    yield from _decode_base64_runs(text)
    if is_decoded:
        yield from _decompress_raw_deflate(text, max_bytes)
    end = 0
    while is_decoded and (header := _COMPRESSION_HEADER.search(text, end)):
        stream = _decompress_stream(text, header, max_bytes)
        end = header.end() if stream.text == "" else stream.origin(0, 0)[1]
        yield stream
