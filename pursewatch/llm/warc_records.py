"""Parse and serialise individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: named header fields followed by a content block."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.get("Content-Length", 0))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("These bytes are not one whole WARC record.")
        return cls(fields, body[:length])

    def to_bytes(self) -> bytes:
        """Serialise the record with its length and block digest, omitting fields set to None."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": f"sha1:{digest(self.block)}",
            "Content-Length": len(self.block),
        }
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        return _BLANK_LINE.join(
            ["\r\n".join(["WARC/1.1", *lines]).encode(), self.block, b""]
        )

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the content block."""
        return self.block.partition(_BLANK_LINE)[2]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP response status line and headers for a page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % content_length
    )


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
