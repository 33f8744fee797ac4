"""Personal data against the plain expressions. All texts, names and numbers are made up for the tests."""

import random
import re

from gravida.llm.personal_data import find_personal_data, formed, luhn

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, expression in EXPRESSIONS.items():
        for m in re.finditer(expression, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_forms_match_the_plain_expressions():
    rng = random.Random(3)
    parts = ["@", ".", "a", "b-", "_", "+", "1", "25", "255", "4111111111111111", "-", " ", "(", ")", "é", "１", "+1 (017) 555-7713", "x.y@z.de", "1.2.3.4"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert formed(text) == plain(text), text
        found += len(formed(text))
    assert found > 10_000


def test_long_runs_take_little_time():
    for run in ("a", "1", "1.", "+1", "((", "a@", "1-", "1111 "):
        formed("+5" + run * 500_000)


def test_values_in_known_contexts_are_found(spark):
    texts = [f"Hello {i}, you can write to my mail ann{i}@mail.example or call." for i in range(6)]
    texts += ["You can write to My mail AB-774411, thanks.", "See license version 20041 for more.", None, "", "to my mail"]
    rows = [(None if i == 7 else i % 9, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, context string").repartition(4)
    got = [(r.doc_id, [tuple(s) for s in r.formed], [tuple(s) for s in r.context]) for r in find_personal_data(df).collect()]
    expected = [(i, formed(t or ""), [(25, 34)] if "774411" in (t or "") else []) for i, t, _ in rows]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert find_personal_data(df.limit(0)).collect() == []
