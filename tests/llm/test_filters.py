"""URL rules, quality rules, benchmark passages, license notices and personal data."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from murmuration.llm import line_frequency
from murmuration.llm.decontamination import benchmark_passages, without_benchmark
from murmuration.llm.license_scan import NOTICES, find_licenses, license_templates, patience_align
from murmuration.llm.line_frequency import judge_documents, keep_good_documents
from murmuration.llm.personal_data import KINDS, build_automaton, find_personal_data, passes_luhn, personal_spans
from murmuration.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string, source string"


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/en/1", "block"), ("b.org", "", "block")], "host string, path string, verdict string")
    cases = {
        "http://x.B.org/en/12?q": ("x.b.org", "/en/12", "b.org/en/1", "block"),
        "http://b.org": ("b.org", "", "b.org", "block"),
        "ftp://ab.org/en/1#x": ("ab.org", "/en/1", "org/", "allow"),
        "http://b.org.com/": ("b.org.com", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        "http:///x": ("", "/x", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, "http://b.org"])], "page_id int, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values(), cases["http://b.org"]]))
    assert judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0
    assert judge_urls(pages.limit(0), rules).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = ["", " ", "a a a a", "a\x0bb\x0cc\rd\te", "é😀 x\n\né😀 x", "ab " * 70]
    texts += [" ".join(rng.choice("a b c d #x %".split()) + rng.choice(["", "\n"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts.append(" ".join(f"w{i % 400}" for i in range(1200)))
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)] + [(-1, None, None)], DOCS)
    found = {r.doc_id: tuple(r)[1:6] for r in judge_documents(docs).collect()}
    assert found == {-1: (0,) * 5, **{i: measures(t) for i, t in enumerate(texts)}}


def test_frequent_lines_go_and_copies_stay(spark):
    def body(i):
        return " ".join(f"{i}w{k}" for k in range(60))

    menu = "home products about us contact"
    rows = [(i, f"{body(i)}\n{menu}\n{body(i + 100)}", "shop") for i in range(12)]
    rows += [(50 + i, f"{body(500)}\n{body(501)}\n{body(502)}", "copies") for i in range(15)]
    rows += [(80 + i, "\n".join([f"x{i}y{k}" if k % 2 else " ".join(["menu"] * 3 + [f"m{k}w{j}" for j in range(30)]) for k in range(9)]), "menus") for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text"))
    verdict = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert all(verdict[i].kept and len(verdict[i].removed_lines) == 1 for i in range(12))
    assert all(verdict[50 + i].kept and not verdict[50 + i].removed_lines for i in range(15))
    assert not any(verdict[80 + i].kept for i in range(12))
    left = {r.doc_id: r for r in keep_good_documents(docs).collect()}
    assert set(left) == {*range(12), *range(50, 65)} and left[3].text == f"{body(3)}\n{body(103)}" and left[3].n_chars == len(left[3].text)
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_only_lines_above_the_limit_are_shuffled_with_their_documents(spark, monkeypatch):
    tables, store = [], line_frequency.stored
    monkeypatch.setattr(line_frequency, "stored", lambda df, name: tables.append(store(df, name)) or tables[-1])
    rows = [(i, "\n".join(["Home | About", *[f"line {k} of page {i}" for k in range(20)]]), "a.org") for i in range(12)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {len(r.removed_lines) for r in judged.collect()} == {1}
    assert [t.count() for t in tables] == [1, 12]


def test_a_block_of_lines_in_different_texts_goes_whole(spark):
    def body(i):
        return [" ".join(f"{i}w{j}w{k}" for k in range(20)) for j in range(8)]

    menu = ["home", "all products", "about us", "contact"]
    rows = [(i, "\n".join([*body(i), *menu]), "shop") for i in range(12)]
    edited = [body(99) for _ in range(40)]
    for i, lines in enumerate(edited):
        lines[i % 8] += f" edit {i}"
    rows += [(50 + i, "\n".join(lines), "near copies") for i, lines in enumerate(edited)]
    left = {r.doc_id: r.text for r in keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert left == {i: "\n".join(body(i)) if i < 12 else t for i, t, _ in rows}


def test_benchmark_passages_with_and_without_edits(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (3, 9, 15, 40, 57)]
    edited = items[3].split()
    edited[20] = "other"
    around = [" ".join(rng.choices(words, k=n)) for n in (0, 5, 38, 101)]
    rows = [(10 * i + j, f"{a} {item.upper()}\n{a}", None) for i, item in enumerate(items) for j, a in enumerate(around)]
    rows += [(100, f"{around[3]} {' '.join(edited)}", None), (101, around[3], None), (102, None, None), (103, "", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("item_id", F.lit(-1))
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, bench).collect()}
    assert found == {(10 * i + j, i) for i in range(5) for j in range(4)} | {(100, 3)}
    assert sorted(r.doc_id for r in without_benchmark(docs, bench).collect()) == [101, 102, 103]
    assert benchmark_passages(docs, bench.limit(0)).count() == 0 == benchmark_passages(docs.limit(0), bench).count()


def test_short_benchmark_items_changed_at_their_ends(spark):
    items = [[f"w{n}{k:02}" for k in range(n)] for n in (11, 12, 13, 14)]
    changed = [["other", *items[0][1:]], [*items[0][:-1], "other"], *(["other", *x[1:-1], "other"] for x in items[1:])]
    # One text for each place that an item can have between two looks at a document.
    rows = [(10 * i + at, " ".join([f"x{k}" for k in range(20 + at)] + x + ["y"] * 20), None) for i, x in enumerate(changed) for at in range(4)]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(spark.createDataFrame(rows, DOCS), bench).collect()}
    assert found == {(10 * i + at, max(i - 1, 0)) for i in range(5) for at in range(4)}


def test_license_notices(spark):
    rows = [(i, f"some words before it\n{n} And after.", None) for i, n in enumerate(NOTICES.values())]
    rows += [(20, f"{NOTICES['MIT']} {NOTICES['MIT']}", None), (21, "the license of the public is released", None), (22, None, None), (23, "", None)]
    found = [(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(found) == [*enumerate(NOTICES), (20, "MIT"), (20, "MIT")]
    assert patience_align([1, 2, 9, 3, 4], [1, 2, 3, 8, 4]) == [(0, 0), (1, 1), (3, 2), (4, 4)]


def test_full_license_texts_headers_and_other_wordings(spark):
    templates = license_templates()
    rows = [(i, f"some words before it\n{text}\nAnd after.", None) for i, (_, text) in enumerate(templates)]
    other = {"Licensed under the MIT License": "MIT", "shared under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0"}
    rows += [(1000 + i, text, None) for i, text in enumerate(other)]
    found = {}
    for r in find_licenses(spark.createDataFrame(rows, DOCS)).orderBy(F.col("end_word") - F.col("first_word")).collect():
        found[r.doc_id] = r.license
    assert found == {i: name for i, (name, _) in enumerate(templates)} | {1000 + i: name for i, name in enumerate(other.values())}


def searched(text):
    found = [(m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([ -]?[0-9])+", 14, 19), ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                found.append((m.span(), kind))
    return sorted((s, e, k) for (s, e), k in found)


def test_personal_data_is_where_a_search_finds_it():
    """Random strings made up for the test, some with a card number that passes its check."""
    rng, automaton = random.Random(1), build_automaton()
    parts = ["a", "b", "@", ".", ".", "1", "2", "0", "+", "-", " ", "(", "é", "12", "256", "4467920212765298"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 26)))
        assert sorted(s for s in personal_spans(text, automaton) if s[2] in KINDS) == searched(text), text


def test_values_of_named_identifiers():
    """All numbers and passwords are made up for the test or known examples."""
    automaton = build_automaton()
    cases = {
        "account number: <12345678>": 1, "Passport no. <X1234567>, valid": 1, "the password is <hunt3r2>.": 1, "ssn <123 45 6789>": 1,
        "IBAN: <DE89 3704 0044 0532 0130 00> AND more": 1, "iban GB82 WEST 1234 5698 7654 33": 0, 'token = "<abcd1234efgh>"': 1,
        "password required": 0, "your account is open": 0, "account no. <1234 5678 90>": 1,
    }
    for marked, n in cases.items():
        text = marked.replace("<", "").replace(">", "")
        wanted = [(marked.index("<"), marked.index(">") - 1, "account")] if n else []
        assert [s for s in personal_spans(text, automaton) if s[2] == "account"] == wanted, marked


def test_personal_data_table(spark):
    """The address and the password are made up for the test."""
    docs = spark.createDataFrame([(1, "é to a.b@c.de, password=abc12345x", None), (2, None, None)], DOCS)
    one, two = find_personal_data(docs).orderBy("doc_id").collect()
    assert one.n_email == 1 and one.spans == "email:5:13,account:24:33"
    assert two.spans == "" and two.base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
