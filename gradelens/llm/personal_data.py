"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Plain forms are found by pattern. A character tagger (``tagger``), trained on such spans from the
corpus and on the ways people rewrite them, adds spans that patterns miss, such as
``name [at] mail [dot] com``. It reads overlapping windows; of all spans it finds in a
document whose characters make sense for the kind and that overlap no plain form, those that
cover the most without overlapping each other are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size
from gradelens.llm.tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
#: Documents with personal data that the tagger learns from.
MOST_DOCUMENTS, MOST_CHARS = 400, 100_000
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What every sensible span holds: a digit, an @ or a rewritten one.
_SIGNS = re.compile(r"[0-9@]+|[\[(] ?at ?[\])]")
_HIDDEN = re.compile(r"[\w.%+-]+ ?[\[(] ?at ?[\])] ?[\w-]+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[\w-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(number: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _HOST.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        else:
            done = max(done, at)  # local parts hold no @, so nothing before it can be used again
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, by kind and start; ends are exclusive."""
    out = list(_emails(text))
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def _sensible(kind: str, text: str) -> bool:
    """Whether the characters of a tagged span can be data of that kind at all."""
    number = digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+ ?(@|[\[(] ?at ?[\])]) ?[\w-]+( ?(\.|[\[(] ?dot ?[\])]) ?[\w-]+)+", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts) and not re.search("[A-Za-z]", text)
    if kind == "card":
        return 16 <= len(number) <= 19 and luhn(number) and not re.search("[A-Za-z]", text)
    return 8 <= len(number) <= 15 and bool(re.fullmatch(r"(\+|00|\()[0-9 ()./-]+", text))


def _fitted(span: Span, text: str) -> list[Span]:
    """A tagged span, or the rewritten addresses that it touches, as the tagger may miss their ends by a few characters."""
    kind, start, end = span
    low = max(0, start - WINDOW)
    around = _HIDDEN.finditer(text[low : end + WINDOW]) if kind == "email" else ()
    return [(kind, low + m.start(), low + m.end()) for m in around if low + m.start() < end and start < low + m.end()] or [span]


def rewritten(kind: str, text: str, way: int) -> str:
    """One of the ways in which people write such data to hide or to format it."""
    if kind == "email":
        return (text, text.replace("@", " [at] ").replace(".", " [dot] "), text.replace("@", "(at)"))[way % 3]
    if kind == "ip":
        return (text, text.replace(".", "[.]"), text.replace(".", " . "))[way % 3]
    if kind == "card":
        return (text, ".".join(re.findall(".{1,4}", digits(text))), "/".join(re.findall(".{1,4}", digits(text))))[way % 3]
    return (text, "00" + text[1:], text.replace("-", "/"))[way % 3]


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the plain spans of ``texts``, also rewritten, and around other numbers; with their tags."""
    chars, tags = [], []
    for text in texts:
        spans = plain_spans(text)
        free = [(None, *m.span()) for m in re.finditer("[0-9]{4,}", text)
                if not any(a < m.end() and m.start() < b for _, a, b in spans)]
        for i, (kind, start, end) in enumerate(spans[:20] + free[:5]):
            for way in range(3 if kind else 1):
                inner = rewritten(kind, text[start:end], way) if kind else text[start:end]
                lead = text[max(0, start - 7 * (i % 5) - 11) : start]
                window = (lead + inner + text[end:])[:WINDOW]
                tag = np.zeros(WINDOW, np.int64)
                for other, a, b in plain_spans(window):
                    tag[a:b] = 2 * KINDS.index(other) + 2
                    tag[a] -= 1
                if kind:
                    stop = len(lead) + len(inner)
                    tag[len(lead) : stop] = 2 * KINDS.index(kind) + 2
                    tag[len(lead) : len(lead) + 1] = 2 * KINDS.index(kind) + 1
                chars.append(np.pad(char_classes(window), (0, WINDOW - len(window))))
                tags.append(tag)
    return np.array(chars, np.int64).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


def train(docs: DataFrame) -> Tagger:
    """Learn from up to ``MOST_DOCUMENTS`` documents with plain forms in their first ``MOST_CHARS`` characters, picked by hash."""
    start = F.substring("text", 1, MOST_CHARS)
    some = docs.where(start.rlike(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]{12}")).select("doc_id", F.xxhash64("text").alias("h"))
    ids = some.orderBy("h", "doc_id").limit(MOST_DOCUMENTS).distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("h"), start.alias("text")).join(F.broadcast(ids), ["doc_id", "h"])
    return Tagger(2 * len(KINDS) + 1).fit(*training_windows([r.text for r in rows.orderBy("h", "doc_id").collect()]))


def _tagged(model: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Sensible spans apart from the ``known`` ones that the tagger finds in each text, reconciled over all its windows.

    Windows without any of ``_SIGNS`` are skipped, as no span in them can be sensible.
    """
    where, windows = [], []
    for i, text in enumerate(texts):
        starts = sorted({k * STRIDE for m in _SIGNS.finditer(text) for k in range(
            max(0, (m.start() - WINDOW) // STRIDE + 1), (m.end() - 1) // STRIDE + 1)})
        where += [(i, s) for s in starts]
        windows += [np.pad(c := char_classes(text[s : s + WINDOW]), (0, WINDOW - len(c))) for s in starts]
    found: list[set[Span]] = [set() for _ in texts]
    for at in range(0, len(windows), 512):
        for (i, start), tags in zip(where[at:], model.tag(np.array(windows[at : at + 512])), strict=False):
            edges = np.flatnonzero(np.diff(np.r_[0, (tags + 1) // 2, 0]) | np.r_[tags % 2, 0])
            for a, b in zip(edges, edges[1:], strict=False):
                if tags[a]:
                    text = texts[i][start + a : start + b]
                    low = start + a + len(text) - len(text.lstrip())
                    found[i].add((KINDS[(tags[a] - 1) // 2], int(low), int(low + len(text.strip()))))
    return [_reconciled({s for span in spans for s in _fitted(span, text) if _sensible(s[0], text[s[1] : s[2]])
                         and not any(a < s[2] and s[1] < b for _, a, b in sure)})
            for text, spans, sure in zip(texts, found, known, strict=True)]


def _reconciled(spans: set[Span]) -> list[Span]:
    """The non-overlapping spans that cover most characters."""
    best: list[tuple[int, list[Span]]] = [(0, [])]
    order = sorted(spans, key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in order]
    for i, span in enumerate(order):
        before = int(np.searchsorted(ends[:i], span[1], "right"))
        size = best[before][0] + span[2] - span[1]
        best.append((size, [*best[before][1], span]) if size > best[-1][0] else best[-1])
    return best[-1][1]


def find(docs: DataFrame, model: Tagger) -> DataFrame:
    """``doc_id, plain, added`` for every row: spans ``kind, start, end`` in characters, end exclusive.

    Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, added = [], []
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(1)))
            for _, group in groups_by_size(texts):
                known = [plain_spans(t) if re.search("[0-9@]", t) else [] for t in group]
                plain += known
                added += _tagged(shared.value, group, known)
            struct = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in r] for r in rows], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), struct(plain), struct(added)], ["doc_id", "plain", "added"])

    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, plain {spans}, added {spans}")
