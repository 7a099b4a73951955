"""Personal data and credentials in running text: finding spans and redacting them.

Fixed rules find what is certain by its format.  Beyond those, generous patterns propose
candidates, gradient-boosted trees judge them by format and context, and a
threshold per kind, calibrated for precision, picks the ones to redact.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import read_columns

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, str]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
domain_at = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+").match
addresses = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
numbers = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
has_digit = re.compile("[0-9]").search


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[Span]:
    """E-mail and IPv4 addresses, payment cards and international phone numbers, by format alone."""
    spans, low, at = [], 0, text.find("@")
    while at >= 0:  # a match holds exactly one @, so each is looked at once
        start = low + len(text[low:at].rstrip(LOCAL))
        match = domain_at(text, at + 1) if start < at else None
        low = match.end() if match else at + 1
        if match:
            spans.append((start, low, "email"))
        at = text.find("@", low)
    if has_digit(text):
        spans += [(*m.span(), "ip") for m in addresses(text)
                  if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        spans += [(*m.span(), "card") for m in numbers(text) if m.end() - m.start() >= 14
                  and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        spans += [(*m.span(), "phone") for m in phones(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# Generous patterns for what the rules above miss: written-out addresses, numbers in
# local notation, and values assigned to a word for a credential.
CANDIDATES = {
    "email": re.compile(r"[\w.+-]{1,64}[ ]?[\[(]?\b(?:at|AT)\b[\])]?[ ]?[\w-]{1,63}(?:[ ]?[\[(]?\b(?:dot|DOT)\b[\])]?[ ]?[\w-]{2,63}){1,4}"),
    "phone": re.compile(r"(?<![\w.+])\(?[0-9]{2,}+(?:(?:\)[ ./-]?|[ ./-])[0-9]{2,}+){0,5}+(?!\w)"),
    "secret": re.compile(r"(?i)(?:password|passwd|pwd|token|secret|api[_-]?key|key)[\"' ]{0,2}[=:][\"' ]{0,2}(?=[^\s\"']{6})"),
}
value_at = re.compile(r"[^\s\"']+").match
CUES = {
    "email": re.compile(r"(?i)mail|contact|write|@"),
    "phone": re.compile(r"(?i)phone|tel|call|mobile|cell|fax|dial|reach"),
    "secret": re.compile(r"(?i)pass|token|secret|login|credential"),
}
OTHER_NUMBER = re.compile(r"(?i)order|invoice|version|isbn|item|page|no\.|#|id|date|year|total|[$€£]")


def candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if " dot" in text or "dot]" in text or "dot)" in text or "DOT" in text:
        yield from (("email", *m.span()) for m in CANDIDATES["email"].finditer(text))
    if has_digit(text):
        yield from (("phone", *m.span()) for m in CANDIDATES["phone"].finditer(text) if len(digits_of(m[0])) >= 7)
    if "=" in text or ":" in text:
        end = 0
        for m in CANDIDATES["secret"].finditer(text):  # a value may hold further ones, up to the same end
            end = end if m.end() < end else value_at(text, m.end()).end()
            yield "secret", m.end(), end


class Shape:
    """What a span is made of: its characters, and the lengths of its runs of digits."""

    def __init__(self, span: str = ""):
        self.chars, self.runs, self.first, self.last, self.longest = Counter(), 0, 0, 0, 0
        self.put_before(span)

    def put_before(self, part: str) -> None:
        """Extend the span to the front by ``part``, which must not end in a digit if the span begins with one."""
        self.chars.update(part)
        if runs := [len(r) for r in re.findall("[0-9]+", part)]:
            self.runs += len(runs)
            self.first, self.last, self.longest = runs[0], self.last or runs[-1], max(self.longest, *runs)


def features(kind: str, text: str, start: int, end: int, shape: Shape | None = None) -> list[float]:
    """Format of the whole span and words before it; ``shape`` is that of the span, if known."""
    shape, before, after = shape or Shape(text[start:end]), text[max(0, start - 30):start], text[end:end + 1]
    chars, size = shape.chars, end - start
    count = lambda belongs: sum(n for c, n in chars.items() if belongs(c))
    entropy = -sum(n / size * math.log2(n / size) for n in chars.values())
    return [float(x) for x in (
        KINDS.index(kind), size, count("0123456789".__contains__), count(str.isupper), count(str.islower), entropy,
        chars["-"], chars["."], chars[" "], chars["("], chars["/"], shape.runs, shape.first, shape.last, shape.longest,
        bool(CUES[kind].search(before)), bool(OTHER_NUMBER.search(before)), after in ".,;",
        text[start:min(end, start + 2)] in ("19", "20"), count("0123456789abcdef".__contains__) / size)]


class Places:
    """Spans by the stretches of text they touch, so that a span meets only those near it."""

    STRETCH = 256

    def __init__(self, spans: list[Span]):
        self.spans: list[Span] = []
        self.near: dict[int, list[Span]] = defaultdict(list)
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self.spans.append(span)
        for stretch in range(span[0] // self.STRETCH, span[1] // self.STRETCH + 1):
            self.near[stretch].append(span)

    def around(self, start: int, end: int) -> Iterator[Span]:
        for stretch in range(start // self.STRETCH, end // self.STRETCH + 1):
            yield from self.near.get(stretch, ())


def made_examples(n: int, seed: int = 7) -> list[tuple[str, str, int, int, int]]:
    """``(kind, text, start, end, label)``: invented personal data, and look-alikes that are none."""
    rng = random.Random(seed)
    d = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abdehilnorstu", k=rng.randint(2, 9)))
    mark = lambda w: rng.choice([f" {w} ", f" [{w}] ", f"({w})"])
    real = {
        "email": lambda: f"{word()}.{word()}{mark('at')}{word()}{mark('dot')}{rng.choice(['com', 'org', 'net', 'de'])}",
        "phone": lambda: rng.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"0{d(2)} {d(4)} {d(4)}",
                                     f"{d(3)}.{d(3)}.{d(4)}", f"0{d(3)}/{d(7)}"]),
        "secret": lambda: "".join(rng.choices(rng.choice(["0123456789abcdef", "abcXYZ0123456789_!"]), k=rng.randint(10, 40))),
    }
    alike = {
        "email": lambda: f"{word()} at {word()} dot {word()}",
        "phone": lambda: rng.choice([f"20{d(2)}-{d(2)}-{d(2)}", f"{d(2)}.{d(2)}.20{d(2)}", d(rng.randint(7, 13)),
                                     f"{d(3)} {d(3)} {d(3)} {d(3)}", f"978-{d(1)}-{d(4)}-{d(4)}-{d(1)}", f"{d(5)}.{d(5)}"]),
        "secret": lambda: word() + word(),
    }
    cues = {"email": ["mail", "contact", "write to"], "phone": ["call", "tel", "phone:", "mobile"], "secret": ["password", "token"]}
    rows = []
    for _ in range(n):
        kind, label = rng.choice([*real]), rng.randrange(2)
        plain = rng.choice(["", "the", "order", "invoice no.", "version", "on", "total"])
        cue = rng.choice(cues[kind]) if rng.random() < (0.6 if label else 0.1) else plain
        cue = rng.choice(cues[kind]) if kind == "secret" else cue
        lead, span = f"{word()} {word()} {cue}{'=' if kind == 'secret' else ' '}", (real if label else alike)[kind]()
        rows.append((kind, lead + span + rng.choice([" ", ".", ", "]) + word(), len(lead), len(lead) + len(span), label))
    return rows


class CandidateModel:
    """Boosted trees as plain tuples, with the threshold of each kind."""

    def __init__(self, trees: list, weights: list[float]):
        self.trees, self.weights, self.thresholds = trees, weights, dict.fromkeys(KINDS, 2.0)

    def probability(self, row: list[float]) -> float:
        total = 0.0
        for node, weight in zip(self.trees, self.weights):
            while isinstance(node, tuple):
                feature, limit, low, high = node
                node = low if row[feature] <= limit else high
            total += weight * node
        return 1 / (1 + math.exp(-2 * total))

    def judged(self, text: str) -> Iterator[tuple[float, int, int, str]]:
        """``(probability, start, end, kind)`` of each candidate.

        Those that share an end are described from the last to the first, each by what it adds to the next.
        """
        for (kind, end), group in groupby(candidate_spans(text), key=lambda c: (c[0], c[2])):
            shape, following, found = Shape(), end, []
            for _, start, _ in reversed([*group]):
                shape.put_before(text[start:following])
                following = start
                found.append((self.probability(features(kind, text, start, end, shape)), start, end, kind))
            yield from reversed(found)

    def spans(self, text: str) -> list[Span]:
        """Certain spans, and the accepted candidates that overlap neither those nor a likelier one.

        A credential is kept whole around other spans inside it, such as a run of digits like a card's.
        """
        found, kept, secret_to = [], Places(certain_spans(text)), 0
        for p, start, end, kind in self.judged(text):
            if p >= self.thresholds[kind] and (kind != "secret" or start >= secret_to):
                found.append((-p, start, end, kind))
                secret_to = end if kind == "secret" else secret_to
        for _, start, end, kind in sorted(found):
            least = 6 if kind == "secret" else end - start  # characters outside each other span
            if all(end - start - max(0, min(b, end) - max(a, start)) >= least for a, b, _ in kept.around(start, end)):
                kept.add((start, end, kind))
        return sorted(kept.spans, key=lambda s: (s[0], KINDS.index(s[2])))


def train_candidate_model(spark: SparkSession, examples: int = 6_000, precision: float = 0.98) -> CandidateModel:
    """Fit the trees on invented examples and calibrate each kind's threshold on a held-out fifth.

    The threshold is the lowest score above which at least ``precision`` of the held-out
    candidates are real; a kind that never gets there adds no spans.
    """
    rows = [(kind, features(kind, text, a, b), label) for kind, text, a, b, label in made_examples(examples)]
    cut = len(rows) * 4 // 5
    frame = spark.createDataFrame([(Vectors.dense(x), float(label)) for _, x, label in rows[:cut]], ["features", "label"])
    fitted = GBTClassifier(maxIter=15, maxDepth=4, seed=1).fit(frame.coalesce(1))

    def plain(node):
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        return node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild())

    model = CandidateModel([plain(t._java_obj.rootNode()) for t in fitted.trees], list(fitted.treeWeights))
    for kind in KINDS:
        scored = sorted(((model.probability(x), label) for k, x, label in rows[cut:] if k == kind), reverse=True)
        real = 0
        for n, (p, label) in enumerate(scored, 1):
            real += label
            if p >= 0.5 and real >= precision * n:
                model.thresholds[kind] = p
    return model


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are merged."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, describe: Callable[[str, list[Span]], dict], schema: str,
                       model: CandidateModel | None = None) -> DataFrame:
    """Apply ``describe(text, spans)`` to every row of ``docs`` and add or replace the columns it returns.

    ``docs`` needs ``text``; null counts as empty.  Other columns pass unchanged.
    """
    model = model or train_candidate_model(docs.sparkSession)
    added = [field.split()[0] for field in schema.split(",")]
    kept = docs.drop(*[c for c in added if c != "text"])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name not in added] + [schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            found = pd.DataFrame([describe(text, model.spans(text)) for text in texts], columns=added)
            rest = [n for n in batch.schema.names if n not in added]
            columns = [batch.column(n) for n in rest] + [pa.Array.from_pandas(found[c]) for c in added]
            yield pa.RecordBatch.from_arrays(columns, names=rest + added)

    return kept.mapInArrow(run, schema)


def redact(docs: DataFrame, model: CandidateModel | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` counted anew; a null text becomes empty."""
    def clean(text: str, spans: list[Span]) -> dict:
        text = redacted(text, spans)
        return {"text": text, "n_chars": len(text)}

    return find_personal_data(docs, clean, "text string, n_chars long", model).select(docs.columns)


def count_spans(text: str, spans: list[Span]) -> dict:
    certain = certain_spans(text)
    counts = Counter(kind for *_, kind in certain)
    return {**{f"n_{kind}": counts[kind] for kind in KINDS[:4]},
            "base_sha256": hashlib.sha256(spelled(certain).encode()).hexdigest(), "spans": spelled(spans)}


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return find_personal_data(docs, count_spans, schema).drop("text")
