"""Find secrets in texts: credential patterns and random strings.

Three patterns find assigned credentials, access keys and long hexadecimal
strings. Further strings are found by how badly a language-model vocabulary
packs them: ordinary words and names take over two characters per token, random
ones fewer. A string counts as a whole if any stretch of it looks random. Known
digests and identifiers look random too and are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")

# Strings that the token test looks at: unbroken, with letters, and with digits or letters of both cases.
MIN_CHARS = 16
UNBROKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_CHARS},}}")
MAX_CHARS_PER_TOKEN = 2.0
# Digests (MD5 to SHA-512) and UUIDs.
DIGEST = (
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})"
)
# Digests, UUIDs and plain numbers joined by separators.
KNOWN = re.compile(rf"(?:{DIGEST}|[0-9+/_=-]+)")
KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9]){DIGEST}(?![A-Za-z0-9])")

# The split pattern that belongs to the vocabulary file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ("assign", "access", "hex", "random")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_mixed(found: str) -> bool:
    """Whether a string has letters, and digits or letters of both cases."""
    return found.lower() != found.upper() and (any(c.isdigit() for c in found) or found not in (found.lower(), found.upper()))


def _looks_random(found: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string, or any stretch of MIN_CHARS in it, has few characters per token.

    Words beside a random string, as in the path of a URL, would hide it in the
    mean over the whole string. Stretches run from token to token and hold no
    known digest or identifier.
    """
    if KNOWN.fullmatch(found) or not _is_mixed(found):
        return False
    if len(found) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(found)):
        return True
    for part in KNOWN_PART.split(found):
        edges = [0, *accumulate(map(len, encoding.decode_tokens_bytes(encoding.encode_ordinary(part))))]
        last = 0
        for first, start in enumerate(edges):
            while last < len(edges) and edges[last] - start < MIN_CHARS:
                last += 1
            if last == len(edges):
                break
            if edges[last] - start < MAX_CHARS_PER_TOKEN * (last - first) and _is_mixed(part[start : edges[last]]):
                return True
    return False


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind as in KINDS."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    spans += [("random", *m.span()) for m in UNBROKEN.finditer(text) if _looks_random(m[0], encoding)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, text_column: str = "text", spans_column: str = "secret_spans"
) -> DataFrame:
    """Replace the text column by its secrets: an array of ``kind, start, end``.

    Whole texts are scanned, with offsets in code points. Kinds may overlap each
    other; the spans of one kind don't. Null and empty texts have none. Other
    columns are kept, one named like ``spans_column`` is replaced.
    ``vocabulary_path`` names a tiktoken rank file that all workers can read, by
    default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    others = [field for field in docs.schema if field.name not in (text_column, spans_column)]
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(path)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end"), one)) for one in secret_spans(text.as_py() or "", encoding)]
                for text in batch.column(text_column)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) for field in others] + [pa.array(found, kind)], [f.name for f in others] + [spans_column]
            )

    return docs.mapInArrow(scan, T.StructType([*others, T.StructField(spans_column, T.ArrayType(span))]))
