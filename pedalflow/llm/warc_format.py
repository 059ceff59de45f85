"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 16 << 10
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed archive member. Header names are lowercased; `error` is None only for a valid record."""

    offset: int
    headers: dict[str, str]
    payload: bytes
    error: str | None


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record as one gzip member, adding the block's length and digest to the headers."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip_member(header_text.encode() + _BLANK_LINE + block + _BLANK_LINE)


def gzip_member(data: bytes) -> bytes:
    """Compress `data` as one gzip member, omitting the timestamp so that the output is deterministic."""
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
    return compressor.compress(data) + compressor.flush()


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Stream an archive's records in order, buffering one at a time. Chunk boundaries may fall anywhere.

    A corrupt member yields a record with `error` set, and reading resumes at the next gzip header.
    """
    reader = _GzipMemberReader(chunks)
    while reader.start_next():
        offset, headers = reader.offset, {}
        try:
            if not (raw_headers := reader.read_head()):
                continue
            headers = _parse_headers(raw_headers)
            block = reader.read(int(headers["content-length"]))
            if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
                raise _CorruptRecordError(
                    "the record does not end where its Content-Length says"
                )
        except _CorruptRecordError as error:
            reader.skip()
            yield Record(offset, headers, b"", str(error))
        else:
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(_BLANK_LINE)[2] if is_http else block
            yield Record(
                offset, headers, payload, _check_digests(headers, block, payload)
            )


class _CorruptRecordError(ValueError):
    """Raised when a gzip member cannot be parsed as a single WARC record."""


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.rstrip("\r\n").split("\r\n")
    if not version.startswith("WARC/"):
        raise _CorruptRecordError("the member is not a WARC record")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise _CorruptRecordError("the record has no valid Content-Length")
    return headers


def _check_digests(headers: dict[str, str], block: bytes, payload: bytes) -> str | None:
    """Verify the declared hex or Base32 digests and return an error message, or None if they match.

    A revisit's payload digest is skipped because it describes another record.
    """
    checks = (
        {"block": block}
        if headers.get("warc-type") == "revisit"
        else {"block": block, "payload": payload}
    )
    for part, data in checks.items():
        if declared := headers.get(f"warc-{part}-digest"):
            algorithm, _, expected = (
                declared.lower().replace("sha-", "sha").rstrip("=").partition(":")
            )
            if algorithm not in _DIGESTS:
                return f"the {part} digest uses an unknown algorithm"
            digest = hashlib.new(algorithm, data).digest()
            if expected not in (
                digest.hex(),
                base64.b32encode(digest).decode().lower().rstrip("="),
            ):
                return f"the {part} digest does not match"
    return None


class _GzipMemberReader:
    """Sequential reader for a multi-member gzip stream that decompresses each member on demand."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._steps = (
            chunk[i : i + _CHUNK_BYTES]
            for chunk in chunks
            for i in range(0, len(chunk), _CHUNK_BYTES)
        )
        self._input = b""
        self._fetched = 0
        self.offset = 0
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._output = bytearray()

    def start_next(self) -> bool:
        """Advance to the next member. Return False if the input is exhausted."""
        self.offset = self._fetched - len(self._input)
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._output.clear()
        return bool(self._input) or self._fetch()

    def read_head(self) -> bytes:
        """Read up to and including the first blank line, or the whole member if it has none."""
        search_start = 0
        while (header_end := self._output.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._output) - len(_BLANK_LINE), 0)
            if search_start > MAX_HEADER_BYTES:
                raise _CorruptRecordError("the headers do not end")
            if not self._inflate():
                return self.read(len(self._output))
        return self.read(header_end + len(_BLANK_LINE))

    def read(self, size: int) -> bytes:
        """Read the next `size` decompressed bytes, or fewer at the end of the member."""
        while len(self._output) < size and self._inflate():
            pass
        data = bytes(self._output[:size])
        del self._output[:size]
        return data

    def skip(self) -> None:
        """Discard the rest of the member. If decompression fails, scan forward to the next gzip header."""
        try:
            while self._inflate():
                self._output.clear()
        except _CorruptRecordError:
            if self._fetched - len(self._input) == self.offset:
                self._input = self._input[1:]
            while (magic_offset := self._input.find(_GZIP_MAGIC)) < 0:
                self._input = self._input[1 - len(_GZIP_MAGIC) :]
                if not self._fetch():
                    self._input = b""
                    return
            self._input = self._input[magic_offset:]

    def _fetch(self) -> bool:
        chunk = next(self._steps, b"")
        self._input += chunk
        self._fetched += len(chunk)
        return bool(chunk)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        input_exhausted = not self._input and not self._fetch()
        try:
            decompressed = self._inflater.decompress(self._input, 4 * _CHUNK_BYTES)
        except zlib.error as error:
            raise _CorruptRecordError("the gzip member is corrupt") from error
        if input_exhausted and not decompressed and not self._inflater.eof:
            raise _CorruptRecordError("the archive ends inside a gzip member")
        self._output += decompressed
        self._input = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True
