"""Secrets in texts: known shapes, and literals given to sensitive names.

Known shapes are found by pattern. Beyond them, source code and configuration
syntax is read as pairs of a name and a literal (``name = "literal"``,
``"name": literal``, ``'name' => 'literal'``, ``name := 'a' + 'b'``), also with
a type between them (``name: type = "literal"``) or with several names
(``name = other = "literal"``). A name given to another name carries its
literal along, and a literal counts as a secret when any name it reaches is a
sensitive one and the literal looks like a credential.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.memory import release_memory

ASSIGNED = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "named")
FINDINGS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
         T.StructField("end", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())]
    )
)
_FINDING = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]
)

#: How strongly a word of a name says that its value is a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.6, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "auth": 0.5, "private": 0.4, "access": 0.3, "signing": 0.4,
    "api": 0.3, "key": 0.5, "bearer": 0.8, "salt": 0.5,
}
THRESHOLD = 0.7
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|xxx|\*\*\*|<.*>")
BRACED = re.compile(r"\$?\{")
#: Characters kept of both ends of a value: more than any word of a placeholder has, less one.
_EDGE = 10

_OPERATOR = re.compile(r":=|=>|[:=]")
#: A type or a name, as it stands between two operators: ``Optional[str]``, ``&'static str``, ``string | undefined``.
_TYPE = r"[&*]*+(?:'\w++[ \t]++)?+(?:(?:mut|dyn|const)[ \t]++)?+[A-Za-z_$][\w.$]*+(?:::\w++)*+(?>[\[<][^\n=]{0,200}[\]>])?+\??+"
_BETWEEN = re.compile(rf"""[ \t]*+({_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+)(?:[ \t]++=(?![=>~])|=(?=[ \t]*+["']))""")
_LITERAL = re.compile(r'''[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;)\]}]+))''')
_PLUS = re.compile(r"[ \t]*\+")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@lru_cache(maxsize=1024)
def name_score(name: str) -> float:
    """0 to 1: how likely a value of this name is a secret."""
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in set(_WORD.findall(name))))


@lru_cache(maxsize=1024)
def _traits(value: str, quoted: bool) -> tuple[frozenset[str], bool, bool]:
    """The kinds of characters in a literal, ``quoted``, and whether it is a placeholder."""
    kinds = {"space": str.isspace, "digit": str.isdigit, "letter": str.isalpha, "<": "<".__eq__, ">": ">".__eq__}
    return frozenset(k for k, test in kinds.items() if any(map(test, value))), quoted, bool(PLACEHOLDER.search(value))


class _Value:
    """A literal, or two values joined, with links to what it is made of.

    It knows of its text only what tells a secret from other text, so a
    constant built up over thousands of assignments costs no more than its
    own parts.
    """

    __slots__ = ("span", "links", "length", "head", "tail", "has", "quoted", "dud", "mark")

    def __init__(self, length: int, head: str, tail: str, has: frozenset[str], quoted: bool, dud: bool, span=None, links=()):
        self.length, self.head, self.tail, self.has, self.quoted, self.dud = length, head, tail, has, quoted, dud
        self.span, self.links = span, links
        #: Score, order and name of the most sensitive name that the value reaches.
        self.mark: tuple[float, int, str] | None = None

    @classmethod
    def literal(cls, text: str, start: int, end: int, quoted: bool) -> _Value:
        value = text[start:end]
        return cls(len(value), value[:_EDGE], value[-_EDGE:], *_traits(value, quoted), (start, end))

    def __add__(self, other: _Value) -> _Value:
        head = self.head if self.length >= _EDGE else (self.head + other.head)[:_EDGE]
        tail = other.tail if other.length >= _EDGE else (self.tail + other.tail)[-_EDGE:]
        met = bool(PLACEHOLDER.search(self.tail + other.head)) or ("<" in self.has and ">" in other.has)
        return _Value(
            self.length + other.length, head, tail, self.has | other.has, self.quoted and other.quoted,
            self.dud or other.dud or met, links=(self, other),
        )

    def looks_secret(self) -> bool:
        """Eight characters or more of letters with digits, or a long quoted word; no placeholder."""
        if self.length < 8 or "space" in self.has or self.dud or BRACED.match(self.head):
            return False
        return {"digit", "letter"} <= self.has or (self.quoted and self.length >= 12)


def named_literals(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, name and score of each literal that reaches a sensitive name."""
    constants: dict[str, _Value] = {}
    made: list[_Value] = []
    at = 0

    def literal_value(start: int, end: int, quoted: bool) -> _Value:
        made.append(_Value.literal(text, start, end, quoted))
        return made[-1]

    while op := _OPERATOR.search(text, at):
        line = max(at, text.rfind("\n", at, op.start()) + 1)
        left = text[line : op.start()].rstrip(" \t\"'])?")
        i = len(left)
        while i and (left[i - 1].isalnum() or left[i - 1] in "_-.$"):
            i -= 1
        name, at, value = left[i:], op.end(), None
        if not name and op[0] == ":" and text[at : at + 1].isalpha():  # the mark of a symbol, whose name follows
            continue
        names, between = [name] if name else [], []
        while middle := _BETWEEN.match(text, at):
            between.append((middle.start(1), middle.end(1)))
            names.append(middle[1])
            at = middle.end()
        while literal := _LITERAL.match(text, at):
            kind = literal.lastindex
            part = constants.get(literal[3]) if kind == 3 else None
            part = part or literal_value(literal.start(kind), literal.end(kind), kind < 3)
            if value:
                made.append(value + part)
            value = made[-1] if value else part
            at = literal.end()
            if kind == 3 or not (plus := _PLUS.match(text, at)):
                break
            at = plus.end()
        if not names or not value:
            continue
        # What follows a colon is a type: it may tell of a secret, but holds no value for later.
        typed = names[1] if name and between and op[0] == ":" else None
        constants |= dict.fromkeys((n for n in names if n != typed), value)
        name, score = max(((n, name_score(n)) for n in names), key=lambda n: n[1])
        if score < THRESHOLD:
            continue
        values = [value]
        if not value.quoted:  # then a word between the operators can be the value itself
            values += [literal_value(a, b, False) for a, b in between]
        for value in values:
            if value.looks_secret():
                value.mark = max(value.mark or (0.0, 0, ""), (score, -op.start(), name))
    found: dict[tuple[int, int], tuple[float, int, str]] = {}
    # Parts are made before what they are part of: from the last value back, each passes its mark on once.
    for value in reversed(made):
        if value.mark and value.span:
            found[value.span] = max(value.mark, found.get(value.span, value.mark))
        for part in value.links if value.mark else ():
            part.mark = max(value.mark, part.mark or value.mark)
    return [(a, b, name, score) for (a, b), (score, _, name) in sorted(found.items()) if b > a]


def find_secrets(text: str) -> list[dict]:
    """All findings by place; a named literal inside a finding of known shape isn't repeated."""
    found, lowered = [], text.lower()
    if any(w in lowered for w in ("password", "passwd", "secret", "token", "api_key", "apikey")):
        found += [("assign", m.start(), m.end(), m[1], 1.0) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None, 1.0) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", m.start(), m.end(), None, 0.5) for m in HEX_RUN.finditer(text)]
    if "=" in text or ":" in text:
        known = sorted((a, b) for _, a, b, _, _ in found)
        reach = k = 0
        for a, b, name, score in named_literals(text):
            while k < len(known) and known[k][0] <= a:
                reach = max(reach, known[k][1])
                k += 1
            if b > reach:
                found.append(("named", a, b, name, score))
    found.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    return [dict(zip(("kind", "start", "end", "name", "score"), f, strict=True)) for f in found]


@F.arrow_udf(FINDINGS)
def secret_findings(texts: pa.Array) -> pa.Array:
    """Findings of each text, by start and kind; none for a null text. Places are in code points."""
    found = pa.array([find_secrets(t or "") for t in texts.to_pylist()], pa.list_(_FINDING))
    release_memory()
    return found


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array, findings: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), findings.to_pylist(), strict=True):
        if spans:
            pieces, at = [], 0
            for f in spans:
                if f["end"] > at:
                    pieces += [text[at : max(at, f["start"])], "[secret]" if f["start"] >= at else ""]
                    at = f["end"]
            text = "".join([*pieces, text[at:]])
        out.append(text)
    masked = pa.array(out, pa.string())
    out.clear()
    release_memory()
    return masked


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every finding replaced by ``[secret]``; null texts stay null."""
    return docs.withColumn(text_col, _masked(text_col, secret_findings(text_col)))
