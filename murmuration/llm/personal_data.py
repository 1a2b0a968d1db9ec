"""Find personal data in texts by anchors.

An Aho-Corasick automaton finds what such data can't do without: at-signs, plus signs, digits,
``://`` and the names of identifiers. At each anchor a small parser finds where the item begins
and ends and checks it. A parser starts at the leftmost place from which its kind can match, so
an item is found where a search from the left for the same pattern finds it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("login", "account")
"""Found besides: user names and passwords in addresses, and values of named identifiers."""

IDENTIFIERS = [
    "password", "passwd", "token", "secret", "api_key", "apikey", "access_key", "account", "iban", "ssn", "passport", "user_id", "AKIA",
]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#@:]+(:[^\s/?#@]*)?)@")
_VALUE = re.compile(r"[A-Za-z_]*[\x20]?[:=]?[\x20]?[\"']?([A-Za-z0-9+/_-]{8,})")
_LEAD = re.compile(r"[A-Za-z_]*[\"']?([\x20_]?(number|no|nr|num|code|is|was)\b\.?|[\x20]?#)*[\x20]?[:=]?[\x20]?[\"']?", re.IGNORECASE)
"""What may stand between an identifier's name and its value."""
_PLAIN = re.compile(r"[A-Za-z0-9+/_-]{8,}")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}([\x20-]?[A-Za-z0-9]){11,30}")
_GROUPED = {
    "account": re.compile(r"[0-9]([\x20-]?[0-9]){5,}(?![A-Za-z0-9])"),
    "ssn": re.compile(r"[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![A-Za-z0-9])"),
    "passport": re.compile(r"[A-Za-z]{0,3}[\x20]?[0-9]{6,9}[A-Za-z]?(?![A-Za-z0-9])"),
    "password": re.compile(r"[^\s\"'<>]{3,}[^\s\"'<>.,;:!?)]"),
}
_GROUPED["passwd"] = _GROUPED["password"]
"""Values with their own grouping and length, by the identifier's name."""
_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else int(d) * 2 for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """Where the longest account number with right check digits ends that starts here."""
    if m := _IBAN.match(text, start):
        for end in range(m.end(), start + 14, -1):
            plain = re.sub("[^A-Za-z0-9]", "", text[start:end])
            if len(plain) < 15:
                break
            if text[end - 1].isalnum() and not text[end : end + 1].isalnum() and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return end
    return None


def named_value(name: str, text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the value that follows an identifier's name, which ends at ``at``."""
    if (m := _VALUE.match(text, at)) and m.start(1) > at and any(c.isdigit() for c in m[1]):
        plain = m.span(1)
    else:
        plain = None
    start = _LEAD.match(text, at).end()
    if start == at:
        return plain
    if name in ("iban", "account") and (end := iban_end(text, start)):
        return start, end
    for form in (_GROUPED.get(name), _PLAIN):
        if form and (m := form.match(text, start)) and any(c.isdigit() for c in m[0]):
            return m.span()
    return plain


def build_automaton() -> ahocorasick.Automaton:
    """Anchors with their kind; the automaton reports where an anchor ends."""
    automaton = ahocorasick.Automaton()
    for anchor, kind in {"@": "@", "+": "+", "://": "://", **dict.fromkeys("0123456789", "0")}.items():
        automaton.add_word(anchor, (kind, 1 if len(anchor) == 1 else 3))
    for name in IDENTIFIERS:
        for form in {name, name.upper(), name.capitalize()}:
            automaton.add_word(form, ("name", len(form)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every item, end exclusive, by start and then kind."""
    after = dict.fromkeys((*KINDS, *MORE_KINDS), 0)
    found: list[tuple[int, int, str]] = []

    def take(kind: str, start: int, end: int, good: bool = True) -> None:
        after[kind] = end
        if good:
            found.append((start, end, kind))

    for last, (anchor, size) in automaton.iter(text):
        at = last - size + 1
        if anchor == "0":
            run_goes_on = at > 0 and text[at - 1] in "0123456789"
            if at >= after["ip"] and not (run_goes_on and at > after["ip"]) and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(int(p) <= 255 for p in m[0].split(".")))
            if at >= after["card"] and (m := _CARD.match(text, at)):
                digits = re.sub("[^0-9]", "", m[0])
                take("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "@":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "+":
            if at >= after["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
        elif anchor == "://":
            if at >= after["login"] and (m := _LOGIN.match(text, at)):
                take("login", m.start(1), m.end(1))
        elif at >= after["account"]:
            if m := _KEY.match(text, at):
                take("account", at, m.end())
            elif span := named_value(text[at : last + 1].lower(), text, last + 1):
                take("account", *span)
    order = {k: i for i, k in enumerate((*KINDS, *MORE_KINDS))}
    return sorted(found, key=lambda s: (s[0], order[s[2]]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data in every row of ``docs``.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``spans`` (each as
    ``kind:start:end`` in code points, end exclusive, joined by commas) and ``base_sha256``, the
    SHA-256 of the spans of these four kinds alone. ``spans`` has ``login`` and ``account`` too.
    Null and empty texts have none; repeated rows are answered alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            digests, every = [], []
            for text in batch.column(1):
                spans = personal_spans(text.as_py() or "", automaton)
                for kind, column in zip(KINDS, counts, strict=True):
                    column.append(sum(s[2] == kind for s in spans))
                told = [f"{kind}:{start}:{end}" for start, end, kind in spans]
                base = ",".join(t for t, s in zip(told, spans, strict=True) if s[2] in KINDS)
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                every.append(",".join(told))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(every, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
    return named.mapInArrow(run, f"doc_id {kind}, " + "".join(f"n_{k} bigint, " for k in KINDS) + "base_sha256 string, spans string")
