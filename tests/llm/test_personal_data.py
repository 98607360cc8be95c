"""Personal data against plain expressions, and contexts learned from made-up texts.

All names, numbers and addresses here are invented for the tests.
"""

import random
import re

import pytest

from spokeline.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def plain_search(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True, "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def find(spark, rows, **kwargs):
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), **kwargs).collect()
    return {r["doc_id"]: ([tuple(s) for s in r["strict"]], [tuple(s) for s in r["learned"]]) for r in found}


def test_strict_forms_equal_plain_expressions(spark):
    rng = random.Random(1)
    pieces = ["a.b", "é", "@", ".", "x@y.z", "1.2.3.4", "256", "001", " ", "-", "+", "(", "+1 (743) 555-3824", "4111 1111 1111 1111", "4111-1111-1111-1112", "7", "00", "\n", "%", "日本", "@a-b.c@d.e", "...", "1234567"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(1, 40)))) for i in range(3000)]
    found = find(spark, rows)
    for i, text in rows:
        assert found[i][0] == plain_search(text), text


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "@a.", "(at)", "1 ", ":", "a (at) "])
def test_long_runs_take_no_quadratic_time(unit):
    text = (unit * 400_000).encode()
    personal_data._loose_spans(text, personal_data.strict_spans(text))


def test_a_trusted_context_reveals_looser_forms(spark):
    rows = [(i, f"Some talk. Please ring me on +1 (743) 555-{3000 + i} in the évening") for i in range(12)]
    rows += [(100, "élan: Ring me on (743) 555-9999 now"), (101, "born 1970-01-02 in the town, ring the bell"), (102, "see figure 555-1234567"), (103, None), (104, "")]
    found = find(spark, rows)
    text = dict(rows)[100]
    assert [(k, text[a:b]) for k, a, b in found[100][1]] == [("phone", "(743) 555-9999")]
    assert all(found[i] == ([], []) for i in (101, 102, 103, 104))
    assert all(len(found[i][0]) == 1 and not found[i][1] for i in range(12))


def test_a_context_used_otherwise_is_not_trusted(spark):
    rows = [(i, f"it was on +1 (743) 555-{3000 + i}") for i in range(5)] + [(50 + i, "it was on the table") for i in range(40)] + [(200, "it was on 555 12345")]
    assert find(spark, rows)[200] == ([], [])


def test_found_identifiers_teach_further_contexts(spark):
    """The second context has no identifier of strict form, only ones that the first context has revealed."""
    rows = [(i, f"write to u{i}@mail.example.com") for i in range(40)]
    rows += [(100 + i, f"write to v{i} (at) example (dot) com") for i in range(15)]
    rows += [(200 + i, f"my mailbox: v{i} (at) example (dot) com") for i in range(15)]
    rows += [(60, "my mailbox: hidden (at) example.com")]
    assert find(spark, rows, rounds=1)[60] == ([], [])
    text = dict(rows)[60]
    assert [text[a:b] for _, a, b in find(spark, rows)[60][1]] == ["hidden (at) example.com"]


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "a@b.example", 5, 6), (1, "a@b.example", 5, 6), (None, "1.2.3.4", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, kind int")
    found = personal_data.find_personal_data(docs).collect()
    assert sorted((r["doc_id"] or 0, r["strict"][0]["kind"], len(r["learned"])) for r in found) == [(0, "ip", 0), (1, "email", 0), (1, "email", 0)]
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
