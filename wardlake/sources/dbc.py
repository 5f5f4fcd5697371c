"""Decompress DBC, the health ministry's format: a dBASE header, a checksum, and PKWARE DCL "implode"-compressed records.

Neither Spark nor Python ships a codec for it. The stream is not splittable, so a single task decompresses each file,
spilling large ones to shared storage. The records are then decoded in parallel across the cluster.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame

from wardlake import storage
from wardlake.sources.files import fetch_from_storage, repartition_files

# Code length in bits of each symbol in the format's fixed Huffman codes.
LENGTH_BITS = [2, 3, 3, 3, 4, 4, 4, 5, 5, 5, 5, 6, 6, 6, 7, 7]
DISTANCE_BITS = [2] + [4] * 2 + [5] * 4 + [6] * 15 + [7] * 26 + [8] * 16
# In text mode, literals are also Huffman-coded. Unlisted bytes use 12 bits if below 128, and 13 bits otherwise.
TEXT_BITS = {
    4: b" ",
    5: b"Eaeilnorstu",
    6: b"-1ACDILNORSTbcdfghmp",
    7: b"\n\r(),.0234578=BFMPUkw",
    8: b"\t\"'*/69:GHW[_vxy",
    9: b"+>KVXY]",
    10: b"!$&qz",
    11: b"\0<?JQZ\\j{|",
    12: bytes([*range(176, 224), 225, 229, 233, 238, 242, 243, 244]),
    13: b"\x1a",
}
# For each length symbol, the number of extra bits that follow it and the base match length they are added to.
LENGTH_EXTRA_BITS = [0] * 8 + list(range(1, 9))
LENGTH_BASES = [
    3,
    2,
    *itertools.accumulate((1 << bits for bits in LENGTH_EXTRA_BITS[2:-1]), initial=4),
]
END_LENGTH = 519
CHECKSUM_BYTES = 4
WINDOW_BYTES = 4096
# Maximum number of bytes spanned by a literal or back-reference, at any bit alignment.
ITEM_BYTES = 5
CHUNK_BYTES = 2**20


def get_literal_code_lengths() -> list[int]:
    code_lengths = {byte: bits for bits, group in TEXT_BITS.items() for byte in group}
    return [code_lengths.get(byte, 12 if byte < 128 else 13) for byte in range(256)]


def build_huffman_codes(bits: Sequence[int]) -> list[int]:
    """Return each symbol's canonical Huffman code as stored in the stream: inverted and LSB-first."""
    codes = [0] * len(bits)
    next_code = 0
    max_width = max(bits)
    for symbol in sorted(range(len(bits)), key=bits.__getitem__):
        width = bits[symbol]
        inverted = ~(next_code >> (max_width - width)) & ((1 << width) - 1)
        codes[symbol] = int(f"{inverted:0{width}b}"[::-1], 2)
        next_code += 1 << (max_width - width)
    return codes


def _build_decode_table(bits: Sequence[int]) -> list[tuple[int, int]]:
    """Build a lookup table mapping the next ``max(bits)`` input bits to a symbol and its code length."""
    table = [(0, 0)] * (1 << max(bits))
    for symbol, (code, width) in enumerate(zip(build_huffman_codes(bits), bits)):
        table[code :: 1 << width] = [(symbol, width)] * (len(table) >> width)
    return table


_LENGTHS, _DISTANCES, _TEXT = map(
    _build_decode_table, (LENGTH_BITS, DISTANCE_BITS, get_literal_code_lengths())
)
_RAW_LITERAL_TABLE = [(byte, 8) for byte in range(256)]


def decompress_imploded(
    source: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Decompress an imploded stream in chunks. Raise ``ValueError`` if it is corrupt or truncated."""
    header = source.read(2)
    if len(header) < 2 or header[0] > 1 or header[1] not in (4, 5, 6):
        raise ValueError("not an imploded stream")
    literal_table = _TEXT if header[0] else _RAW_LITERAL_TABLE
    window_bits = header[1]
    compressed = b""
    bit_pos = 0
    refill_pos = 0
    output = bytearray()
    while True:
        while bit_pos >= refill_pos:
            chunk = source.read(chunk_bytes)
            if not chunk and bit_pos >= 8 * len(compressed):
                raise ValueError("the stream is cut short")
            compressed = compressed[bit_pos >> 3 :] + chunk
            bit_pos = bit_pos & 7
            refill_pos = 8 * (len(compressed) - ITEM_BYTES * bool(chunk))
        if len(output) > chunk_bytes + WINDOW_BYTES:
            yield bytes(output[:-WINDOW_BYTES])
            del output[:-WINDOW_BYTES]
        lookahead = int.from_bytes(
            compressed[bit_pos >> 3 : (bit_pos >> 3) + ITEM_BYTES], "little"
        ) >> (bit_pos & 7)
        if not lookahead & 1:
            byte, width = literal_table[(lookahead >> 1) % len(literal_table)]
            output.append(byte)
            bit_pos += 1 + width
            continue
        symbol, width = _LENGTHS[(lookahead >> 1) % len(_LENGTHS)]
        length = LENGTH_BASES[symbol] + (lookahead >> 1 + width) % (
            1 << LENGTH_EXTRA_BITS[symbol]
        )
        consumed_bits = 1 + width + LENGTH_EXTRA_BITS[symbol]
        if length == END_LENGTH:
            yield bytes(output)
            return
        symbol, width = _DISTANCES[(lookahead >> consumed_bits) % len(_DISTANCES)]
        low_bits = 2 if length == 2 else window_bits
        distance = (
            (symbol << low_bits)
            + (lookahead >> consumed_bits + width) % (1 << low_bits)
            + 1
        )
        if distance > len(output):
            raise ValueError("a copy reaches before the start")
        match_data = output[len(output) - distance : len(output) - distance + length]
        output += (match_data * (length // len(match_data) + 1))[:length]
        bit_pos += consumed_bits + width + low_bits


def _iter_dbase_chunks(source: BinaryIO) -> Iterator[bytes]:
    """Yield a DBC file's dBASE header, followed by its decompressed records in one or more chunks."""
    head = source.read(10)
    yield (head + source.read(max(int.from_bytes(head[8:], "little") - len(head), 0)))[
        :-1
    ] + b"\r"
    source.read(CHECKSUM_BYTES)
    yield from decompress_imploded(source, CHUNK_BYTES)


def decompress_dbc(files: DataFrame, scratch_dir: str) -> DataFrame:
    """Decompress DBC files to dBASE, inlining small ones as a ``payload`` and spilling others to a scratch ``location``.

    Both columns are null for files that cannot be decompressed.
    """

    def inline_or_spill(path: str, source: BinaryIO) -> tuple[str | None, bytes | None]:
        chunks = _iter_dbase_chunks(source)
        if len(first_chunks := list(itertools.islice(chunks, 3))) < 3:
            return None, b"".join(first_chunks)
        folder = storage.Folder(scratch_dir)
        name = hashlib.sha256(path.encode()).hexdigest()
        with folder.create(name) as sink:
            sink.writelines(itertools.chain(first_chunks, chunks))
        return folder.location(name), None

    def decompress_file(
        path: str, location: str | None, payload: bytes | None
    ) -> Iterator[tuple]:
        with storage.open_content(location, payload or b"") as source:
            try:
                yield path, *inline_or_spill(path, source)
            except ValueError:
                yield path, None, None

    compressed_files = repartition_files(files).select(
        "file_path", "location", "payload"
    )
    return fetch_from_storage(
        compressed_files,
        compressed_files.columns,
        decompress_file,
        "file_path string, location string, payload binary",
    )
