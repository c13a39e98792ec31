"""Personal data by anchor expansion: find telling characters, then parse outwards from each.

One Aho-Corasick pass finds at-signs, plus signs, digits, address schemes and words that announce an
account number. A small parser for each kind grows the span from its anchor and validates it.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources.tables import read_table

#: Kinds in the order that spans with one start follow; the last two are found through cues only.
KINDS = ("email", "ip", "card", "phone", "account", "login")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_ACCOUNT = re.compile(r"[\s:#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@[A-Za-z0-9-]")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for word, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("IBAN", "cue"), ("iban", "cue"), ("Iban", "cue")):
        found.add_word(word, kind)
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_account(code: str) -> bool:
    """The checksum of international account numbers: letters as 10 to 35, first four signs last, rest 1."""
    plain = code.replace(" ", "")
    return len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data, by start and then in the order of ``KINDS``.

    Spans of one kind do not overlap. A stretch that fails its check is dropped and not tried again.
    """
    spans = []
    free = dict.fromkeys(KINDS, 0)  # where the next span of each kind may start

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                if found := _IP.match(text, last):
                    parts = [part.lstrip("0") for part in found[0].split(".")]
                    add("ip", last, found.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
                else:
                    free["ip"] = _DIGITS.match(text, last).end()
            if last >= free["card"] and (found := _CARD.match(text, last)):
                digits = found[0].replace(" ", "").replace("-", "")
                add("card", last, found.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits))
        elif anchor == "at":
            start = last
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (found := _DOMAIN.match(text, last + 1)):
                add("email", start, found.end(), True)
        elif anchor == "plus":
            if last >= free["phone"] and (found := _PHONE.match(text, last)):
                add("phone", last, found.end(), 9 <= sum(map(str.isdigit, found[0])) <= 15)
        elif anchor == "scheme":
            if found := _LOGIN.match(text, last - 2):
                add("login", found.start(1), found.end(1), True)
        elif found := _ACCOUNT.match(text, last + 1):
            add("account", found.start(1), found.end(1), _is_account(found[1]))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def mask_personal_data(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in find_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


_RESULT = "struct<n_email:long,n_ip:long,n_card:long,n_phone:long,base_sha256:string,spans:string>"


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(text: Column) -> Column:
    """Counts of the four base kinds, a digest of their spans, and all spans as ``kind:start:end``.

    Positions are code points, ends exclusive. A null text counts as empty.
    """

    def find(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            spans = find_spans(value.as_py() or "")
            base = [s for s in spans if s[2] in BASE_KINDS]
            row = {f"n_{kind}": sum(s[2] == kind for s in base) for kind in BASE_KINDS}
            rows.append(row | {"base_sha256": hashlib.sha256(_listed(base).encode()).hexdigest(), "spans": _listed(spans)})
        counts = [(f"n_{kind}", pa.int64()) for kind in BASE_KINDS]
        return pa.array(rows, type=pa.struct([*counts, ("base_sha256", pa.string()), ("spans", pa.string())]))

    return F.arrow_udf(find, _RESULT)(text)


def masked_text(text: Column) -> Column:
    """A text column with personal data masked; null stays null."""

    def mask(column: pa.Array) -> pa.Array:
        return pa.array([None if v.as_py() is None else mask_personal_data(v.as_py()) for v in column], pa.string())

    return F.arrow_udf(mask, "string")(text)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")
