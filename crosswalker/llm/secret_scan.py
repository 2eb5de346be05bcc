"""Finds passwords, keys and tokens in texts.

Three patterns find what looks like a secret by its form: an assignment to a telling name, an access
key id, and a long run of hexadecimal digits. Other secrets have no fixed form, but two things give
them away: they stand behind a telling word, and they say nothing new about their surroundings except
themselves. The second is measured by compression. The text around a candidate is compressed with and
without it, by a compressor that already knows common identifiers. Names, paths and words repeat
something that it has seen and add few bytes; a random string adds about as many as it has characters.

Positions count characters, not bytes. Texts are scanned whole, each on its own, so a task holds no more
than a batch of texts.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["assign", "access", "hex", "novel"]
ASSIGNED_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Words that a secret may follow, and how far behind them it may start.
TELLING_WORDS = ["auth", "bearer", "cookie", "credential", "key", "login", "pass", "private", "pwd",
                 "secret", "session", "signature", "token"]
REACH = 40
# Secrets without a form of their own: long strings that hold both letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
MIXED = re.compile(r"[0-9][^A-Za-z]*[A-Za-z]|[A-Za-z][^0-9]*[0-9]")
AROUND = 300
# New bytes per character from which a string counts as random. Random ones reach about 1.
MIN_NOVELTY = 0.9
# Names that code uses often; what repeats them is no secret.
IDENTIFIERS = """
account address amount application argument array async authorization backend base boolean buffer
callback certificate character class client command comment component config connection const
container content context controller cookie counter create credentials current database datetime
debug default define delete description development directory document domain download element email
enabled encoding endpoint environment error example exception execute export expression extension
false field filename filter format function global group handler header height hostname identifier
image import index information input instance integer interface internal iterator key language length
library license localhost logger login manager message metadata method module namespace network null
number object offset operation options output package parameter parent password path pattern
permission platform plugin position prefix private process production profile project property
protocol provider public query queue random record reference register release remote repository
request require resource response result return schedule schema script secret section select server
service session settings signature source standard start static status storage string struct success
system table target template thread timeout timestamp token transaction type undefined update upload
username value variable version virtual window workspace
""".split()


@functools.lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict("\n".join(IDENTIFIERS).encode(),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=19)
    return zstandard.ZstdCompressor(level=19, dict_data=known)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes per character that text[start:end] adds to the text around it.

    Copies of the string nearby don't count as known, as a secret may be written twice.
    """
    string = text[start:end]
    around = (text[max(0, start - AROUND):start] + text[end:end + AROUND]).replace(string, "")
    sizes = [len(_compressor().compress(data.encode())) for data in (around, around + string)]
    return (sizes[1] - sizes[0]) / (end - start)


def _holds(text: str, words: list[str]) -> bool:
    return any(word in text for word in words)


def secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything found, by start, then by the order of KINDS.

    Spans of one kind never overlap; an assigned hexadecimal string is found as both kinds. Spans of
    the kind novel overlap no other.
    """
    lowered = text.lower()
    found = [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if _holds(lowered, ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if _holds(lowered, TELLING_WORDS):
        taken = sorted((start, end) for _, start, end in found)
        passed = 0  # spans that end before the candidate
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while passed < len(taken) and taken[passed][1] <= start:
                passed += 1
            free = passed == len(taken) or taken[passed][0] >= end
            if (free and MIXED.search(m[0]) and _holds(text[max(0, start - REACH):start].lower(), TELLING_WORDS)
                    and novelty(text, start, end) >= MIN_NOVELTY):
                found.append(("novel", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                       T.StructField("end", T.LongType())])))
def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A column function: the spans that ``secrets`` finds in a text; none in a missing text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for texts in batches:
        yield pa.array([[dict(zip(("kind", "start", "end"), span)) for span in secrets(text.as_py() or "")]
                        for text in texts], kind)
