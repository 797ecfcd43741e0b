"""Find credentials in texts, and mask them.

Each rule's regular expression is turned into a trigram query. A batch of texts is indexed
by trigram once; a rule runs only on the texts its query leaves. Rules without a fixed run
of three characters scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.llm.trigrams import TrigramIndex, compiled, trigram_query

SPANS = "array<struct<kind:string,start:int,end:int>>"
INDEX_BYTES = 4 << 20


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose ``group`` (0: the whole match) must have ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False

    @cached_property
    def regex(self):
        return compiled(self.pattern, self.ignore_case)

    @cached_property
    def query(self):
        return trigram_query(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=12, group=2, ignore_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    # The same runs as [0-9a-f]+ with 16 characters or more.
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Formats that public services document for their keys.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    SecretRule("github", r"(?:ghp|gho|ghu|ghs|ghr|github_pat)_[A-Za-z0-9_]{20,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    # Only from the beginning of a run, so that a long run is read once.
    SecretRule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
ALL_RULES = BASE_RULES + SERVICE_RULES


def find_secrets(texts: list[str], rules: tuple[SecretRule, ...]) -> list[list[tuple[int, int, int]]]:
    """(start, place of the rule, end) for each text, in that order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    at = 0
    while at < len(texts):
        batch, size, first = [], 0, at
        while at < len(texts) and (not batch or size < INDEX_BYTES):
            batch.append(texts[at].encode())
            size += len(batch[-1])
            at += 1
        index = TrigramIndex(batch, [r.query for r in rules])
        for place, rule in enumerate(rules):
            for i in index.candidates(rule.query):
                found[first + i] += [(a, place, b) for a, b in rule.spans(texts[first + i])]
    return [sorted(f) for f in found]


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = ALL_RULES) -> Column:
    """Spans in code points (end exclusive) by start, then by the rules' order. NULL and empty
    texts have none. Spans of different kinds may overlap."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = find_secrets([t or "" for t in texts.to_pylist()], rules)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in f] for f in found], pa.list_(kind))

    return spans(text)


def mask(text: str, spans: list[tuple[int, int, int]], marker: str) -> str:
    out, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            out += [text[end:start], marker]
        end = max(end, stop)
    return "".join(out) + text[end:]


def masked_text(text: Column, rules: tuple[SecretRule, ...] = ALL_RULES, marker: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``marker``; NULL stays NULL."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = find_secrets([t or "" for t in values], rules)
        return pa.array([mask(t, f, marker) if f else t for t, f in zip(values, found)], pa.string())

    return masked(text)
