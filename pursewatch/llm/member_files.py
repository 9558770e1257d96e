"""Write multi-member gzip files to shared storage from tasks, and read members by byte range."""

import hashlib
import re
import uuid
import zlib

from pyarrow import fs

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


class Folder:
    """A directory identified by a fully qualified URI. Keeps the most recently read file open."""

    def __init__(self, uri: str):
        self.system, self.path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._name, self._file = None, None

    def __enter__(self) -> "Folder":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def member(self, filename: str, offset: int, length: int) -> bytes:
        """Fetch one gzip member with a single range read and return its decompressed content."""
        if filename != self._name:
            self.__exit__()
            self._name, self._file = filename, self.system.open_input_file(
                f"{self.path}/{filename}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


class MemberWriter:
    """Writes gzip members to a temporary file and renames it to its content hash when complete.

    A failed or retried task therefore never leaves a partial file under a final name, and never
    changes the bytes at offsets reported by another attempt.
    """

    def __init__(self, folder: Folder):
        folder.system.create_dir(folder.path)
        self._folder = folder
        self._draft = f"{folder.path}/.{uuid.uuid4().hex}.open"
        self._stream = folder.system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and compressed length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, suffix: str) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        filename = f"{self._digest.hexdigest()[:32]}{suffix}"
        self._folder.system.move(self._draft, f"{self._folder.path}/{filename}")
        return filename
