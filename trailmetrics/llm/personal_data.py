"""Personal data and credentials in text.

Four kinds have a fixed format and are always reported: e-mail and IP addresses, card and phone numbers.
For the rest, high-recall generators propose overlapping spans: numbers, long runs of key characters with a
digit, and whatever is assigned to a name such as ``password``. Boosted trees score each
proposal by its format and context, and a threshold calibrated on labelled proposals selects what to report.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("number", "secret")
TRAINING_DOCUMENTS = 20_000
PRECISION = 0.99

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each @ outwards, so that long runs of letters cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done:
            piece = text[max(done, start - 64):start]
            tail = _LOCAL_PART.search(piece)
            start -= len(tail.group()) if tail else 0
            if not tail or tail.start():
                break
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield Span("email", start, match.end())
            done = match.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card and phone numbers, by kind and then start."""
    spans = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            spans.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match.group())
        if len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match.group())) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


_GENERATORS = (
    ("number", re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")),
    ("secret", re.compile(r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*+[0-9])[0-9A-Za-z+/_-]{12,}+(?:={1,2}(?![0-9A-Za-z+/_=-]))?")),
)
_CONTEXT = re.compile(r"(?i)(?P<secret>passw|token|secret|api|key|auth|akia)|(?P<number>phone|tel|call|mobile|fax|card|account|iban|ssn)")
_KNOWN_SECRET = re.compile(r"AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk[-_]|xox[bp]-)[0-9A-Za-z_-]{16,}")
_ASSIGNMENT = r"(?i)(?:password|passwd|token|secret|api_?key|auth)\s{0,3}[=:]\s{0,3}[\"']?"
_ASSIGNED = re.compile(_ASSIGNMENT + r"\Z")
#: Up to a space, quote, separator or the next parameter of a URL, without closing punctuation.
_ASSIGNED_VALUE = re.compile(_ASSIGNMENT + r"((?:(?!&\w{1,40}=)[^\s\"'<>,;]){3,}[0-9A-Za-z+/_=-])")
#: Social security numbers and ten-digit national phone numbers, as they are usually written.
_NUMBER_FORMAT = re.compile(r"(?<![0-9A-Za-z.-])(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
                            r"|\([2-9][0-9]{2}\) ?[2-9][0-9]{2}[ .-][0-9]{4}|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1[0-9]{4})(?![0-9A-Za-z]|[.-][0-9])")
_NUMBER_NAMED = re.compile(r"(?i)\b(?:(?:tele)?phone|tel|mobile|cell|fax|call|ssn|social security|account|acct|iban)"
                           r"(?:\s{1,3}(?:number|no|nr))?(?:\s{1,3}is)?[\s.:=#]{1,4}\Z")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([ .-]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?![0-9])|[0-3]?[0-9]([.-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
FEATURES = 12


def proposals(text: str) -> list[Span]:
    """Overlapping spans that may be personal numbers or credentials."""
    found = {Span(kind, *match.span()): None for kind, pattern in _GENERATORS for match in pattern.finditer(text)}
    found |= {Span("number", *match.span()): None for match in _NUMBER_FORMAT.finditer(text)}
    return list(found | {Span("secret", *match.span(1)): None for match in _ASSIGNED_VALUE.finditer(text)})


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    value, before = text[span.start:span.end], text[max(0, span.start - 24):span.start]
    n = len(value)
    digits = sum(map(str.isdigit, value))
    upper = sum(map(str.isupper, value))
    counts = [value.count(c) / n for c in set(value)]
    context = _CONTEXT.search(before)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return [float(n), digits / n, upper / n, sum(map(str.islower, value)) / n, -sum(c * math.log2(c) for c in counts),
            switches / n, float(span.kind == "secret"), float(bool(context and context.lastgroup == "secret")),
            float(bool(context and context.lastgroup == "number")), float(before[-1:] in ("=", ":", '"', "'")),
            float(before[-1:] == "+" or value[:1] == "("), float(value[:4].isupper() and value[:4].isalpha())]


def _evidence(text: str, span: Span) -> int:
    """2 if a proposal's own format shows that it is right, 1 if the words before it do, else 0.

    Formats are those of known keys, social security and national phone numbers. Words are names of credentials with
    ``=`` or ``:``, and of phone or account numbers. After a colon, a bare value without a digit may be prose.
    """
    value, before = text[span.start:span.end], text[max(0, span.start - 40):span.start]
    if span.kind == "number":
        return 2 if _NUMBER_FORMAT.fullmatch(value) else int(bool(_NUMBER_NAMED.search(before)) and not _DATE.match(value))
    if _KNOWN_SECRET.fullmatch(value):
        return 2
    return int(bool(_ASSIGNED.search(before)) and (any(map(str.isdigit, value)) or before.rstrip()[-1] in "=\"'"))


def _hides(other: Span, span: Span) -> bool:
    """Whether ``span`` overlaps ``other`` and is not a credential around it, such as a long key with a card number inside."""
    around = span.kind == "secret" and span.start <= other.start and other.end <= span.end and other[1:] != span[1:]
    return span.start < other.end and other.start < span.end and not around


class Trees(NamedTuple):
    """A boosted ensemble as nested ``(feature, threshold, left, right)`` tuples with numbers for leaves."""

    roots: list[tuple]
    weights: list[float]
    threshold: float

    def score(self, values: list[float]) -> float:
        total = 0.0
        for node, weight in zip(self.roots, self.weights):
            while isinstance(node, tuple):
                node = node[2] if values[node[0]] <= node[1] else node[3]
            total += weight * node
        return 1 / (1 + math.exp(-2 * total))


def _tree(node: object) -> object:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def train(docs: DataFrame, text_col: str = "text", documents: int = TRAINING_DOCUMENTS, precision: float = PRECISION) -> Trees | None:
    """Fit the trees on the proposals of about ``documents`` texts, labelled by their format and the words before them.

    Proposals that a fixed format hides are left out, since they are never selected.
    A quarter of the proposals sets the threshold: the lowest score from which ``precision`` of them are
    right. None when the sample holds no confirmed or no refuted proposals; then only proposals with such evidence are selected.
    """
    sample = docs.select(F.col(text_col).alias("text")).where("text is not null").sample(min(1.0, documents / max(1, docs.count())), seed=3)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(features(text, span), float(_evidence(text, span) > 0)) for text in map(pa.StringScalar.as_py, batch.column("text"))
                    for fixed in [fixed_spans(text)] for span in proposals(text) if not any(_hides(f, span) for f in fixed)]
            yield pa.record_batch({"values": pa.array([r[0] for r in rows], pa.list_(pa.float64())), "label": pa.array([r[1] for r in rows], pa.float64())})

    rows = sample.mapInArrow(label, "values array<double>, label double").withColumn("held_out", F.pmod(F.xxhash64("values"), F.lit(4)) == 0)
    rows = rows.persist()
    try:
        classes = {tuple(r) for r in rows.groupBy("held_out", "label").count().select("held_out", "label").collect()}
        if not {(False, 0.0), (False, 1.0)} <= classes:
            return None
        model = GBTClassifier(maxIter=10, maxDepth=3, seed=5).fit(rows.where("not held_out").select(array_to_vector("values").alias("features"), "label"))
        trees = Trees([_tree(t.rootNode()) for t in model._java_obj.trees()], list(model.treeWeights), 0.5)
        scored = sorted(((trees.score(r.values), r.label) for r in rows.where("held_out").select("values", "label").toLocalIterator()), reverse=True)
    finally:
        rows.unpersist()
    right, threshold = 0.0, 0.5
    for n, (score, confirmed) in enumerate(scored, 1):
        right += confirmed
        if right >= precision * n:
            threshold = score
    return trees._replace(threshold=max(threshold, 0.5))


def find_spans(text: str, trees: Trees | None) -> tuple[list[Span], list[Span]]:
    """Spans of fixed formats, and the proposals that have evidence or that the trees select.

    A proposal that overlaps a better one is left out, and so is one that overlaps a fixed format without enclosing it.
    """
    fixed = fixed_spans(text)
    chosen: list[Span] = []
    scored = [(1.0 + known if (known := _evidence(text, s)) else trees.score(features(text, s)) if trees else 0.0, s) for s in proposals(text)]
    for score, span in sorted(scored, key=lambda x: (-x[0], x[1].start - x[1].end, x[1])):
        if score >= (trees.threshold if trees else 1) and not any(_hides(o, span) for o in fixed) and not any(
                span.start < o.end and o.start < span.end for o in chosen):
            chosen.append(span)
    return fixed, sorted(chosen, key=lambda s: (LEARNED_KINDS.index(s.kind), s.start))


def _write(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``doc_id``, a count for each fixed kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive; ``base_sha256`` is the digest of the same
    list without the learned kinds. Null and empty texts have none. One row per input row, repeated rows
    included; other input columns are ignored.
    """
    trees = train(docs, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "", trees) for text in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                **{f"n_{kind}": pa.array([sum(s.kind == kind for s in fixed) for fixed, _ in found], pa.int64()) for kind in FIXED_KINDS},
                "base_sha256": pa.array([hashlib.sha256(_write(fixed).encode()).hexdigest() for fixed, _ in found], pa.string()),
                "spans": pa.array([_write([*fixed, *chosen]) for fixed, chosen in found], pa.string()),
            })

    counts = ", ".join(f"n_{kind} bigint" for kind in FIXED_KINDS)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; overlapping spans are replaced together."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; null stays null and all other columns stay as they are."""
    trees = train(docs, text_col)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else redact(text, sum(find_spans(text, trees), [])) for text in map(lambda t: t.as_py(), batch.column(at))]
            yield batch.set_column(at, text_col, pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
