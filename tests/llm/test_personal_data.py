"""The addresses, numbers and cards below are made up for the tests."""

import itertools
import random
import re

import numpy as np

from zonal.llm.personal_data import (
    KINDS,
    build_graph,
    find_spans,
    fit_field,
    pattern_spans,
    personal_spans,
    redact,
    redacted_text,
    trained_field,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD, OTHER_CARD = "4111111111111111", "5500005555555559"


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return kind == "email" or 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_hand(text):
    found = [(m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found)


def test_patterns_match_plain_expressions():
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab1234567890....  --@@++()_%é") for _ in range(draw.randrange(80))) for _ in range(20000)]
    texts += [f"{CARD} or {CARD[:4]}-{CARD[4:]}", "a@b.c_d@e.f", "1" * 20_000, "a" * 20_000 + "@", f"{CARD} {OTHER_CARD}"]
    for text in texts:
        assert [(s.start, KINDS.index(s.kind), s.end) for s in pattern_spans(text)] == by_hand(text)


def training_texts():
    draw = random.Random(1)
    digits = lambda n: "".join(str(draw.randrange(10)) for _ in range(n))
    forms = [
        lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
        lambda: f"x{digits(2)}@mail.example.com",
        lambda: ".".join(str(draw.randrange(256)) for _ in range(4)),
        lambda: draw.choice([CARD, OTHER_CARD]),
        lambda: f"version {digits(1)}.{digits(1)}",
        lambda: f"in {digits(4)}",
    ]
    return [f"some words {draw.choice(forms)()} and {draw.choice(forms)()} more" for _ in range(600)]


def test_the_field_adds_what_patterns_miss_and_leaves_other_numbers():
    field = fit_field(training_texts())
    pair = f"cards {CARD} {OTHER_CARD} here"
    clean = "version 2.0 of 1999, chapter 12, 3.5 million"
    first, second = find_spans(field, [pair, clean])
    assert [pair[s.start : s.end] for s in first] == [CARD, OTHER_CARD]
    assert all(s.added and s.kind == "card" for s in first)
    assert second == []
    assert redact(pair, first) == "cards [card] [card] here"


def test_columns(documents):
    rows = documents([(i, t) for i, t in enumerate(training_texts())] + [(None, None), (5, ""), (5, f"x {CARD} " * 300)])
    found = rows.select("text", personal_spans(rows).alias("found"), redacted_text(rows).alias("out")).collect()
    for r in found:
        base = [(s.start, KINDS.index(s.kind), s.end) for s in r.found if not s.added]
        assert base == by_hand(r.text or "")
        assert (r.out is None) == (r.text is None) and not pattern_spans(r.out or "")
    empty = documents([])
    assert empty.select(personal_spans(empty)).count() == 0


def test_a_number_repeated_without_its_country_code(documents):
    field = fit_field(training_texts())
    text = "call +15558675309 today or 555-867-5309 later"
    assert [text[s.start : s.end] for s in find_spans(field, [text])[0]] == ["+15558675309", "555-867-5309"]


def test_labels_equal_full_enumeration():
    field = fit_field(training_texts())
    text = "+15558675309 555-867-5309 12 and 4111111111111111"
    graph = build_graph([text])
    single = np.stack([np.log(m.predict(graph.forms) + 1e-9) for m in field.forms], axis=1)

    def weight(labels):
        alone = sum(single[i, k] for i, k in enumerate(labels))
        pairs = [(field.beside, graph.beside), (field.alike, graph.alike)]
        return np.exp(alone + sum(table[labels[a], labels[b]] for table, found in pairs for a, b in found))

    belief = np.zeros_like(single)
    for labels in itertools.product(range(single.shape[1]), repeat=len(single)):
        belief[range(len(single)), labels] += weight(labels)
    assert field.label(graph).tolist() == belief.argmax(axis=1).tolist()


def test_training_reads_long_texts_to_their_end(documents):
    long = documents([(i, "word " * 6000 + t) for i, t in enumerate(training_texts()[:60])])
    short = fit_field(training_texts()[:60])
    assert np.allclose(trained_field(long).beside, short.beside) and np.allclose(trained_field(long).forms[4].weights, short.forms[4].weights)
