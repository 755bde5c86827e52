"""Find personal data with fixed patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss data in unusual forms: two card numbers in a row, a phone number
repeated without its country code. The random field labels every token that
holds a digit or an ``@`` (all others cannot be such data): its potentials
join a token's form, its direct neighbours, and earlier and later tokens of the
same document with the same last digits. Loopy message passing lets evidence from
one mention reach the others, so they get the same label. The field is trained
piece by piece on the patterns' own matches in a sample of the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.linear import LogisticModel, fit_logistic

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 4000
ROUNDS = 12  # of message passing
BESIDE_AGREE, ALIKE_AGREE = 4, 200  # pairs taken to have equal labels before training
SAME_DIGITS = 7  # last digits that make numbers similar, such as one with and one without its country code

MAIL_CHARACTER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind after the first digit skips starts inside a run of digits, which cannot match either.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"[0-9@]\S*+")
NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """Personal data from ``start`` up to ``end``, in code points; ``added`` if no pattern found it."""

    kind: str
    start: int
    end: int
    added: bool = False


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_card(text: str) -> bool:
    digits = NOT_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def mails(text: str) -> Iterator[Span]:
    """Matches around each ``@``, from left to right, none overlapping the one before."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_CHARACTER:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield Span("email", start, free)
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by start and then kind."""
    found = list(mails(text))
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if is_ip(m[0])]
    found += [Span("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and is_card(m[0])]
    if "+" in text:
        found += [
            Span("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15
        ]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every run without white space that holds a digit or an ``@``."""
    found, free = [], 0
    for match in CANDIDATE.finditer(text):
        first = match.start()
        start = 1 + max(text.rfind(c, free, first) for c in " \n\t\r\x0b\x0c\xa0")
        found.append((max(start, free), match.end()))
        free = match.end()
    return found


FORMS = [
    re.compile(p)
    for p in (
        r"@",
        r"[^@\s]@[^@\s]+\.[^@\s]",
        r"^\W*\+[0-9]",
        r"^\W*\([0-9]{3}\)\W*$",
        r"^\W*[0-9]{3}-[0-9]{4}\W*$",
        r"^[^\w.]*[0-9]{1,3}(\.[0-9]{1,3}){3}\W*$",
        r"^\W*[0-9]+\W*$",
        r"[A-Za-z]",
        r"[0-9][.,:/][0-9]",
    )
]
LENGTHS = (1, 2, 3, 4, 7, 10, 14, 20)


def form(token: str) -> list[float]:
    """What a token looks like, as numbers."""
    digits = NOT_DIGITS.sub("", token)
    counts = [float(len(digits) >= n) for n in LENGTHS]
    return [float(bool(p.search(token))) for p in FORMS] + counts + [float(is_card(token))]


@dataclass
class Graph:
    """Candidate tokens of several texts with their neighbours and repetitions."""

    text: np.ndarray  # index of each token's text
    spans: list[tuple[int, int]]
    forms: np.ndarray
    beside: np.ndarray  # pairs of tokens with only white space between them
    alike: np.ndarray  # pairs of successive tokens of a text with the same address or last digits


def build_graph(texts: Sequence[str]) -> Graph:
    owner, spans, forms, beside, alike = [], [], [], [], []
    for i, text in enumerate(texts):
        last: dict[str, int] = {}
        for start, end in candidates(text):
            node, token = len(spans), text[start:end]
            if node and owner[-1] == i and start - spans[-1][1] <= 2 and text[spans[-1][1] : start].isspace():
                beside.append((node - 1, node))
            digits = NOT_DIGITS.sub("", token)
            key = token.strip(".,;:!?\"'()<>") if "@" in token else digits[-SAME_DIGITS:]
            if len(key) >= 3:
                if key in last:
                    alike.append((last[key], node))
                last[key] = node
            owner.append(i)
            spans.append((start, end))
            forms.append(form(token))
    width = len(FORMS) + len(LENGTHS) + 1
    pairs = lambda p: np.array(p, dtype=np.int64).reshape(-1, 2)
    return Graph(np.array(owner, dtype=np.int64), spans, np.array(forms).reshape(-1, width), pairs(beside), pairs(alike))


def token_labels(graph: Graph, found: Sequence[Sequence[Span]]) -> np.ndarray:
    """0 for ordinary tokens, else 1 + the kind of the span that covers most of the token."""
    labels = np.zeros(len(graph.spans), dtype=np.int64)
    at, text = 0, -1
    for node, (owner, (start, end)) in enumerate(zip(graph.text, graph.spans)):
        if owner != text:
            at, text = 0, owner
        spans = found[owner]
        while at < len(spans) and spans[at].end <= start:
            at += 1
        if at < len(spans) and spans[at].start < end:
            labels[node] = 1 + KINDS.index(spans[at].kind)
    return labels


def pair_potential(pairs: np.ndarray, agreement: int) -> np.ndarray:
    """How much likelier two labels are together than apart (log, symmetric), from pairs of labels.

    ``agreement`` is the number of pairs of each kind that are taken to agree beforehand.
    """
    n = len(KINDS) + 1
    joint = np.full((n, n), 0.5) + agreement * np.eye(n)
    np.add.at(joint, (pairs[:, 0], pairs[:, 1]), 1)
    joint = (joint + joint.T) / (joint.sum() * 2)
    share = joint.sum(axis=1)
    return np.log(joint / np.outer(share, share))


@dataclass(frozen=True)
class SkipChainField:
    """Potentials of single tokens, neighbours and repeated tokens."""

    forms: tuple[LogisticModel, ...]
    beside: np.ndarray
    alike: np.ndarray

    def label(self, graph: Graph) -> np.ndarray:
        """The likeliest label of each token after loopy message passing over all texts' graphs."""
        single = np.stack([np.log(m.predict(graph.forms) + 1e-9) for m in self.forms], axis=1)
        pairs = np.vstack([graph.beside, graph.alike])
        if not len(single) or not len(pairs):
            return single.argmax(axis=1)
        source = np.concatenate([pairs[:, 0], pairs[:, 1]])
        target = np.concatenate([pairs[:, 1], pairs[:, 0]])
        weights = np.exp(np.stack([self.beside, self.alike]))
        kind = np.tile(np.repeat([0, 1], [len(graph.beside), len(graph.alike)]), 2)
        reverse = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), single.shape[1]))
        for _ in range(ROUNDS):
            belief = single.copy()
            np.add.at(belief, target, messages)
            outgoing = belief[source] - messages[reverse]
            outgoing = np.exp(outgoing - outgoing.max(axis=1, keepdims=True))
            new = np.log(np.einsum("el,elm->em", outgoing, weights[kind]))
            new -= np.log(np.exp(new).sum(axis=1, keepdims=True))
            messages = (messages + new) / 2
        belief = single.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


EVIDENCE = "struct<forms:array<int>,labels:array<int>,beside:array<int>,alike:array<int>>"


def evidence(text: str) -> dict[str, list[int]]:
    """What training needs of a text: its tokens' forms (as bits) and labels, and the labels of linked tokens."""
    graph = build_graph([text])
    labels = token_labels(graph, [pattern_spans(text)])
    bits = graph.forms.astype(np.int64) @ (1 << np.arange(graph.forms.shape[1]))
    linked = {"beside": labels[graph.beside].ravel().tolist(), "alike": labels[graph.alike].ravel().tolist()}
    return {"forms": bits.tolist(), "labels": labels.tolist()} | linked


def fit_evidence(found: Sequence[dict[str, list[int]]]) -> SkipChainField:
    """Train each kind of potential on the patterns' matches in these texts."""
    bits, labels, beside, alike = (
        np.array([v for e in found for v in e[name]], dtype=np.int64) for name in ("forms", "labels", "beside", "alike")
    )
    forms = (bits[:, None] >> np.arange(len(FORMS) + len(LENGTHS) + 1) & 1).astype(float)
    models = tuple(fit_logistic(forms, (labels == k).astype(float)) for k in range(len(KINDS) + 1))
    return SkipChainField(models, pair_potential(beside.reshape(-1, 2), BESIDE_AGREE), pair_potential(alike.reshape(-1, 2), ALIKE_AGREE))


def fit_field(texts: Sequence[str]) -> SkipChainField:
    return fit_evidence([evidence(t) for t in texts])


def core(text: str, start: int, end: int, kind: str) -> tuple[int, int]:
    """The span without surrounding punctuation and letters that cannot be part of it."""
    if kind == "email":
        match = re.search(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*", text[start:end])
    else:
        match = re.search(r"[+(]?[0-9](?:.*[0-9])?", text[start:end], re.DOTALL)
    return (start + match.start(), start + match.end()) if match else (start, start)


def plausible(text: str, kind: str) -> bool:
    """Whether an added span can be such data at all."""
    digits = len(NOT_DIGITS.sub("", text))
    if kind == "email":
        return "@" in text
    if kind == "ip":
        return re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text) is not None and is_ip(text)
    if kind == "card":
        return re.fullmatch(r"[0-9 -]+", text) is not None and is_card(text)
    return re.fullmatch(r"[+0-9 ().-]+", text) is not None and 7 <= digits <= 15


def find_spans(field: SkipChainField, texts: Sequence[str]) -> list[list[Span]]:
    """Each text's spans: all pattern matches, and what the field finds outside them."""
    found = [pattern_spans(t) for t in texts]
    graph = build_graph(texts)
    labels = field.label(graph)
    joined = {int(b) for a, b in graph.beside if labels[a] == labels[b] == 1 + KINDS.index("phone")}
    groups: list[list[int]] = []
    for node in np.flatnonzero(labels).tolist():
        starts_number = texts[graph.text[node]][graph.spans[node][0]] == "+"
        if node in joined and groups and groups[-1][-1] == node - 1 and not starts_number:
            groups[-1].append(node)
        else:
            groups.append([node])
    added: dict[int, list[Span]] = {}
    for group in groups:
        owner, kind = int(graph.text[group[0]]), KINDS[labels[group[0]] - 1]
        start, end = core(texts[owner], graph.spans[group[0]][0], graph.spans[group[-1]][1], kind)
        if end > start and plausible(texts[owner][start:end], kind):
            added.setdefault(owner, []).append(Span(kind, start, end, True))
    for owner, spans in added.items():
        base, at = found[owner], 0
        reach = np.maximum.accumulate([s.end for s in base]) if base else np.zeros(0)
        before = np.searchsorted([s.start for s in base], [s.end for s in spans])
        free = [s for s, n in zip(spans, before) if n == 0 or reach[n - 1] <= s.start]
        found[owner] = sorted(base + free, key=lambda s: (s.start, KINDS.index(s.kind), s.end))
    return found


def redact(text: str, spans: Sequence[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], f"[{span.kind}]"]
        end = max(end, span.end)
    return "".join(parts) + text[end:]


def trained_field(documents: DataFrame) -> SkipChainField:
    """The field trained on at most SAMPLE_TEXTS whole texts, spread evenly by a hash of their ids.

    Tasks reduce each text to its evidence; only that reaches the driver.
    """

    @F.arrow_udf(EVIDENCE)
    def reduced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([(name, pa.list_(pa.int32())) for name in ("forms", "labels", "beside", "alike")])
        for batch in batches:
            yield pa.array([evidence(t) for t in batch.to_pylist()], kind)

    order = F.xxhash64("doc_id")
    ids = documents.select("doc_id").dropna().distinct().orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
    texts = documents.select("doc_id", "text").dropna().join(F.broadcast(ids), "doc_id")
    rows = texts.select(order.alias("order"), F.xxhash64("text").alias("tie"), reduced("text").alias("found"))
    return fit_evidence([r.found.asDict() for r in rows.orderBy("order", "tie").limit(SAMPLE_TEXTS).collect()])


def personal_spans(documents: DataFrame) -> Column:
    """The spans of personal data in a text column named ``text``, by start and then kind.

    Null and empty texts have none. Matches of the fixed patterns are always
    included; ``added`` marks those that only the random field found.
    """
    field = trained_field(documents)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,added:boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])
        for batch in batches:
            found = find_spans(field, [t.as_py() or "" for t in batch])
            yield pa.array([[s._asdict() for s in spans] for spans in found], pa.list_(kind))

    return spans("text")


def redacted_text(documents: DataFrame) -> Column:
    """The text with personal data replaced by its kind in brackets; null stays null."""
    field = trained_field(documents)

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            found = find_spans(field, [t or "" for t in texts])
            yield pa.array([t and redact(t, spans) for t, spans in zip(texts, found)], pa.string())

    return redacted("text")


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, separated by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    One row per row of ``documents``: doc_id, the number of pattern matches of
    each kind, base_sha256 (digest of those matches), spans (all spans, with
    those that the random field added) and n_added.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", personal_spans(documents).alias("found"))
    base = F.filter("found", lambda s: ~s["added"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["added"])).cast("long").alias("n_added"),
    )
