"""Secrets in texts: known forms, and stretches of unusually high entropy.

Known forms are assignments to names such as ``password`` or ``api_key``, access key ids and
long lower-case hexadecimal strings. Beyond these, a window slides over every long run of key
characters; where the Shannon entropy inside it is above the limit of the run's character
class, the covered stretch is reported as ``entropy``. Runs that match the allow-list,
stretches that hold a key marked as an example, and stretches inside a known form are not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ludex.llm.parts import wider
from ludex.llm.text_arrays import slices
from ludex.session import ship_package

#: Known forms: name, expression, words of which a text must hold one (lower case), group that is measured, least length.
FORMS = (
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), ("akia",), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), (), 0, 16),
)
KINDS = (*(f[0] for f in FORMS), "entropy")

WINDOW = 20
SHORTEST = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: Character classes, narrowest first, with the entropy in bits a character from which a window is suspicious.
CLASSES = (("hex", re.compile(r"[0-9a-fA-F]+"), 3.0), ("alphanumeric", re.compile(r"[0-9A-Za-z]+"), 3.6), ("base64", re.compile(r".+"), 3.8))
#: Runs that are no secrets: numbers, letters alone, identifiers in UUID form and words joined by signs.
ALLOWED = re.compile(
    r"[0-9+/_=-]+|[A-Za-z]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z]*[0-9]{0,4}([/_=+-][A-Za-z]*[0-9]{0,4})*"
)
#: A part between signs that marks a key as an example; the plain word, as in a path, marks nothing.
EXAMPLE = re.compile(r"(?<![A-Za-z0-9])(?!(?:[A-Z]?[a-z]*|[A-Z]*)[0-9]{0,4}(?![A-Za-z0-9]))[A-Za-z0-9]*(?:EXAMPLE|example)[A-Za-z0-9]*")
_TERM = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def high_entropy(run: str) -> list[tuple[int, int]]:
    """Stretches of ``run`` covered by windows whose entropy is above the limit of its class.

    A run shorter than a window is one window, with a limit lowered as its highest entropy is.
    """
    size = min(WINDOW, len(run))
    limit = next(bits for _, form, bits in CLASSES if form.fullmatch(run)) * math.log2(size) / math.log2(WINDOW)
    counts: dict[str, int] = {}
    held, out = 0.0, []  # held: the sum of c * log2(c) over the counts in the window
    for i, new in enumerate(run):
        if i >= size:
            c = counts[run[i - size]]
            counts[run[i - size]] = c - 1
            held += _TERM[c - 1] - _TERM[c]
        c = counts[new] = counts.get(new, 0) + 1
        held += _TERM[c] - _TERM[c - 1]
        if i >= size - 1 and math.log2(size) - held / size >= limit:
            start = i - size + 1
            if out and start <= out[-1][1]:
                out[-1] = out[-1][0], i + 1
            else:
                out.append((start, i + 1))
    return out


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in ``text``, by start, then by the order of ``KINDS``."""
    low, spans = text.lower(), []
    for kind, form, words, group, least in FORMS:
        if not words or any(w in low for w in words):
            spans += [(kind, m.start(), m.end()) for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for _, start, end in spans)
    next_known, known_end = 0, 0  # known_end: the furthest end of known forms that begin before the stretch
    for m in CANDIDATE.finditer(text):
        if not ALLOWED.fullmatch(m[0]):
            examples = [e.span() for e in EXAMPLE.finditer(m[0])]
            next_example = 0
            for a, b in high_entropy(m[0]):
                while next_example < len(examples) and examples[next_example][1] <= a:
                    next_example += 1
                if next_example < len(examples) and examples[next_example][0] < b:
                    continue
                a, b = a + m.start(), b + m.start()
                while next_known < len(known) and known[next_known][0] <= a:
                    known_end = max(known_end, known[next_known][1])
                    next_known += 1
                if known_end < b:
                    spans.append(("entropy", a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` replaced by what was found in it.

    ``spans`` lists all finds as ``kind:start:end`` in code points, ends exclusive; ``n_assign``,
    ``n_access``, ``n_hex`` and ``n_entropy`` count them, and ``known_sha256`` is the SHA-256 of
    the list without ``entropy``. A null text counts as empty and has no finds.
    """
    ship_package(docs.sparkSession)
    added = "n_assign long, n_access long, n_hex long, n_entropy long, known_sha256 string, spans string"
    names = [x.split()[0] for x in added.split(", ")]
    keep = [c for c in docs.columns if c not in ("text", *names)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [find(text or "") for text in part["text"].to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            known = [hashlib.sha256(joined([s for s in spans if s[0] != "entropy"]).encode()).hexdigest() for spans in found]
            more = [*counts, pa.array(known, pa.string()), pa.array([joined(s) for s in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *more], [*keep, *names])

    docs = docs.select(*keep, "text")
    return docs.mapInArrow(search, wider(docs.drop("text").schema, added))
