"""Secrets in whole texts: known shapes, and values beside credential words that are hard to guess.

Assignments to credential names, access key ids and long hexadecimal strings are
secrets by their shape. Prose states passwords in more ways ("the passphrase is ..."),
where the next word is often no secret at all. Such a value counts only if guessing it
is costly; ordinary words, dates and placeholders are cheap.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.guess_cost import COMMON_WORDS, guess_bits

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6
# A credential word in English, German, French or Spanish, a word or sign of equality, and a value.
STATED = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|credentials?|login|passwort|kennwort
    |mot\ de\ passe|contraseña|clave)\b["']?\s{0,3}(?:=>|[:=]|\b(?:is|was|ist|lautet|est|es)\b)\s{0,3}["'`]?([^\s"'`<>]{6,})""",
    re.IGNORECASE | re.VERBOSE,
)
CLOSING_SIGNS = ".,;:!?)]}"
KINDS = ("assign", "access", "hex", "stated")
SPANS = "array<struct<kind:string,start:int,end:int,bits:double>>"


def secret_spans(text: str, ranks: dict[str, int], least_bits: float) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and guess cost of every secret in ``text``, in order."""
    found = []
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= SHORTEST_ASSIGNED:
            found.append(("assign", *match.span(), guess_bits(match[2], ranks)))
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(kind, *match.span(), guess_bits(match[0], ranks)) for match in pattern.finditer(text)]
    known = [(start, end) for _, start, end, _ in found]
    for match in STATED.finditer(text):
        value = match[1].rstrip(CLOSING_SIGNS)
        start, end = match.start(1), match.start(1) + len(value)
        if any(a < end and start < b for a, b in known):
            continue
        if (bits := guess_bits(value, ranks)) >= least_bits:
            found.append(("stated", start, end, bits))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, least_bits: float = 35.0, common_words: Sequence[str] = COMMON_WORDS) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs`` (``doc_id``, ``text``).

    ``secrets`` lists kind, start, end (code points, end exclusive) and guess cost in bits,
    in order of start. Kinds: ``assign`` (a credential name with its value), ``access`` (an
    access key id), ``hex`` (24 or more hexadecimal digits) and ``stated`` (a value that the
    text names as a credential, of at least ``least_bits``). ``common_words`` are cheap to guess,
    the first ones most.

    A NULL or empty text has no secrets. Repeated rows are scanned alike, a NULL ``doc_id`` is
    kept, other columns are ignored, an empty table gives no rows.
    """
    ranks = {word: rank for rank, word in reversed(list(enumerate(common_words, start=1)))}
    scan = F.udf(lambda text: secret_spans(text, ranks, least_bits), SPANS, useArrow=True)
    return docs.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("secrets"))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts and positions of the secrets in ``found`` (``doc_id, secrets``), without any of their text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. ``spans`` lists all secrets as
    ``kind:start:end``; ``base_sha256`` is the digest of those that count by their shape alone.
    """

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shaped = F.filter("secrets", lambda s: s["kind"] != "stated")
    return found.select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(listed(shaped), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
