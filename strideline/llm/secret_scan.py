"""Secrets in texts: known forms, and strings that don't compress where a secret is expected.

Three patterns find assignments, access keys and long hexadecimal strings. Other
strings are judged by novelty: a string near a word such as ``token`` or ``auth``
is compressed with zstandard, primed with the surrounding text and common code
identifiers. A name or a repeated word costs a few bytes then; a random key costs
about as many as it has. Long strings are judged in pieces, as zstandard would pack
even random letters by their frequency. Words that are merely long are told from
random letters by their pairs of letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType().add("start", "long").add("end", "long").add("kind", "string"))
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_CHARS = 12
#: A text without any of these, lower-cased, has no assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "api")

SENSITIVE = re.compile(r"password|passwd|passphrase|secret|token|api[_-]?key|auth|bearer|credential|private[_-]?key", re.IGNORECASE)
#: A text without any of these, lower-cased, has no sensitive word.
SENSITIVE_WORDS = (*ASSIGN_WORDS, "passp", "auth", "bearer", "credential", "private")
#: Strings with a letter, as keys and passwords are written.
CANDIDATE = re.compile(r"(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{12,}")
DIGIT = re.compile(r"[0-9]")
#: Characters after a sensitive word in which a candidate may start.
REACH = 48
#: Characters on either side of a candidate that prime the compressor.
CONTEXT = 256
#: Compressed bytes for each byte of a candidate from which it counts as random.
NOVELTY = 0.9
#: Characters judged at once, at most: zstandard packs by letter frequency from 64 bytes on.
PIECE = 60
#: Share of a string's pairs of letters and digits that words have, from which it reads as words.
READABLE = 0.65

#: Common identifiers of code and settings, which are no secrets.
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret api_key apikey authorization authentication Bearer Basic "
    "password username user_id session_id request_id private_key public_key certificate credentials config settings "
    "environment variable os.environ getenv process.env localhost 127.0.0.1 http:// https:// example.com www. .html "
    "function return import export default const static public class string number boolean null true false undefined "
    "sha256 sha512 md5 base64 utf-8 iso-8859-1 oauth2 x509 rsa2048 aes256 version1 v1 v2 v3 test123 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2024-01-01T00:00:00Z"
)

#: Words whose pairs of letters are usual in English, German, French and Spanish.
USUAL_WORDS = (
    "the quick information between through although knowledge development government business management available "
    "experience support application understanding environment international following should would because people "
    "years which their about every system public school number always another without against example question "
    "happy little bottle major object subject family memory dollar bridge judge length strength myself below "
    "Wissenschaft Gesellschaft Entwicklung zwischen Verbindung Geschichte Sicherheit Schluessel Arbeit Zeitung durch "
    "aujourd beaucoup toujours travailler nouveau developpement gouvernement quelque peuvent premier "
    "desarrollo conocimiento trabajo siempre ciudad gobierno porque ejemplo mejor seguridad pueblo"
)


def letter_pairs(text: str) -> set[str]:
    """Neighbouring letters within the words of ``text``, lower-cased."""
    return {a + b for a, b in zip(text.lower(), text[1:].lower()) if a.isalpha() and b.isalpha()}


USUAL_PAIRS = letter_pairs(IDENTIFIERS.partition("0123456789")[0] + USUAL_WORDS)


def reads_as_words(candidate: str, around: str) -> bool:
    """Whether most neighbouring letters and digits are pairs that usual words or those ``around`` have."""
    low, known = candidate.lower(), USUAL_PAIRS | letter_pairs(around)
    pairs = [a + b for a, b in zip(low, low[1:]) if a.isalnum() and b.isalnum()]
    return sum(pair in known for pair in pairs) >= READABLE * len(pairs)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds after the identifiers and ``around``, by its length."""
    primed = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False).compress
    return (len(compress(candidate.encode())) - len(compress(b""))) / len(candidate.encode())


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` holds a piece that neither the text around it nor the pieces before it explain."""
    count = -(-(end - start) // PIECE)
    ends = [start + (end - start) * k // count for k in range(count + 1)]
    words_too = count == 1 and DIGIT.search(text, start, end)  # a short string with digits is judged by novelty alone
    before = text[max(0, start - CONTEXT) : start]
    after = " " + text[end : end + CONTEXT]
    for at, to in zip(ends, ends[1:]):
        piece, pieces_before = text[at:to], text[max(start, at - CONTEXT) : at]
        if novelty(piece, before + pieces_before + after) >= NOVELTY and (words_too or not reads_as_words(piece, before + after)):
            return True
    return False


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in characters, by start and kind. What the patterns found (nearly) whole is no novel span too."""
    low = text.lower()
    spans = [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if any(word in low for word in SENSITIVE_WORDS):
        spans += _novel_spans(text, sorted(spans))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _novel_spans(text: str, found: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    judged, k, covered = 0, 0, 0  # covered: where the pattern spans that start before the candidate's end reach to
    for word in SENSITIVE.finditer(text):
        at = max(judged, word.end())
        while (m := CANDIDATE.search(text, at, word.end() + REACH)) is not None:
            end = m.end()
            if end == word.end() + REACH:  # it may go on
                end = CANDIDATE.match(text, m.start()).end()
            covered, left = max(covered, m.start()), 0  # left: the candidate's characters outside of pattern spans
            while k < len(found) and found[k][0] < end:
                left += max(0, found[k][0] - covered)
                covered = max(covered, found[k][1])
                k += 1
            left += max(0, end - covered)
            if left >= ASSIGNED_CHARS and is_novel(text, m.start(), end):
                yield m.start(), end, "novel"
            judged = at = end


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced; overlapping spans are replaced as one."""
    pieces, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            pieces += [text[done:start], mark]
        done = max(done, end)
    return "".join(pieces) + text[done:]


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Secrets of each text, by start and kind; a null text has none."""
    return pd.Series([[dict(zip(("start", "end", "kind"), span)) for span in find_secrets(text or "")] for text in texts], dtype=object)


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each text without its secrets; null stays null."""
    return pd.Series([None if text is None else redact(text) for text in texts], dtype=object)
