import hashlib
import random
import re
from collections import defaultdict
from statistics import mean

from coverroute.llm import jobs
from coverroute.llm.personal_data import find_personal_data, strings_in_context, trusted_strings
from tests.llm import texts

# Made-up personal data, for these tests only.
SAMPLES = [
    "mail a.b+c@x-y.example.com, or a@b.c_d@e.f and x@y", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.1 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111", "call +1 (243) 555-7962. +12 34 or +1-2",
    "9" * 5000, "1 2 " * 4000, "a." * 6000, "é😀 me@a.org 😀 4012888888881881", "+49 30 1234567-89 4 5 6 7 8 9 1"]


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def base(text):
    text = text or ""

    def find(kind, pattern, keep):
        return [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if keep(m[0])]

    only = lambda s: re.sub("[^0-9]", "", s)
    return (find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True)
            + find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255)
            + find("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(only(s)) <= 19 and luhn(only(s)))
            + find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(only(s)) <= 15))


def test_known_forms_match_plain_python(spark, tmp_path):
    data = texts.rows(extra=SAMPLES)
    got = texts.by_id(jobs.personal_data_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        want, r = base(text), got[doc_id]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text or "")[:80]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s[0] == k for s in want) for k in ("email", "ip", "card", "phone")]


def test_texts_without_digits_are_not_searched_for_strings(spark, capsys):
    docs = spark.createDataFrame([(1, "write to me@example.org"), (2, "room number 12345-b"), (3, None)], "id long, body string")
    found = strings_in_context(docs, "id", "body")
    assert [(r.id, r.string, r.pattern) for r in found.collect()] == [(2, "12345-b", "room number")]
    found.explain("formatted")
    conditions = re.findall(r"Condition : (.*)", capsys.readouterr().out)
    assert any(re.search(r"RLIKE\(.*, \[0-9\]\)", c) for c in conditions)


def test_rows_repeating_an_id_keep_their_own_known_forms(spark):
    # Made-up personal data, for this test only.
    data = [(1, "me@example.org"), (1, "no data"), (1, "from 10.0.0.1 to 10.0.0.2.3 and 1234.5.6.7"), (None, "+49 30 1234567"),
            (None, None), (2, ""), (2, "+ 4111111111111111 @")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = sorted(repr((r.doc_id, r.text, [tuple(s) for s in r.personal])) for r in find_personal_data(docs).collect())
    assert got == sorted(repr((i, text, base(text))) for i, text in data)


def test_context_reveals_unknown_identifiers(spark):
    rows = [(i, f"{texts.prose(i, 20)} please contact person{i}@mail.example.com soon") for i in range(30)]
    rows += [(100, "please contact agent-7731/x today"), (101, "room number 12345-b is free"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s for s in r.personal if s.kind == "context"] for r in find_personal_data(docs).collect()}
    assert [(s.start, s.end) for s in found.pop(100)] == [(15, 27)]
    assert not any(found.values()) and len(found) == 32
    assert find_personal_data(docs.limit(0)).count() == 0


def test_labels_that_begin_a_line_are_contexts(spark):
    # Made-up records, for this test only.
    rows = [(i, f"{texts.prose(i, 20)}\nContact: person{i}@mail.example.com\nAge: 40") for i in range(30)]
    rows += [(100, "Contact: agent-7731/x"), (101, "Some words\n\tcontact: X1234567\nend"),
             (102, "a person to contact: X7654321"), (103, "contact: \nX7654321"), (104, "-" * 90 + " X7654321")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.personal if s.kind == "context"]
             for r in find_personal_data(docs).collect()}
    assert found.pop(100) == [(9, 21)] and found.pop(101) == [(21, 29)]
    assert not any(found.values())


def test_trust_spreads_as_in_plain_python(spark):
    rng = random.Random(7)
    known = {f"id{i}": i % 3 > 0 for i in range(120)}  # made-up strings, two thirds known by their form
    rows = [(f"pattern {p}", s, known[s]) for p in range(12) for s in rng.sample(sorted(known), rng.randint(3, 60))
            if known[s] or rng.random() < p / 12]
    found = spark.createDataFrame(rows + rows[:100], "pattern string, string string, seed boolean")
    for rounds in (0, 1, 3):
        trust = {(p, s): float(seed) for p, s, seed in rows}

        def of_patterns():
            by_pattern = defaultdict(list)
            for (p, _), t in trust.items():
                by_pattern[p].append(t)
            return {p: sum(t) / (len(t) + 1) for p, t in by_pattern.items()}

        for _ in range(rounds):
            patterns, introduced = of_patterns(), defaultdict(list)
            for p, s in trust:
                introduced[s].append(patterns[p])
            trust = {(p, s): 1.0 if known[s] else mean(introduced[s]) for p, s in trust}
        good = {p for p, t in of_patterns().items() if t >= 0.8 and sum(q == p and known[s] for q, s in trust) >= 5}
        want = {(p, s) for p, s in trust if p in good and not known[s]}
        assert {tuple(r) for r in trusted_strings(found, rounds, 0.8, 5).collect()} == want and want
