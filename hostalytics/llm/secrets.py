"""Secrets in texts: a trigram index of each batch names the candidates of every rule, and the rule's expression verifies them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has at least ``least`` signs."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)
#: Different literal texts that are followed through an expression before a new one is begun.
MOST_TEXTS = 100


def _literals(nodes, open_: set[str]) -> Iterator[set[str] | None]:
    """Sets of texts of which each match holds one, in order; ``open_`` is the set being extended."""
    for kind, value in nodes:
        choices: set[str] | None = None
        if kind is op.LITERAL:
            choices = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            choices = {chr(c) for _, c in value}
        elif kind is op.SUBPATTERN:
            choices = _whole(value[3])
        elif kind is op.BRANCH:
            parts = [_whole(branch) for branch in value[1]]
            choices = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            inner = _whole(value[2])
            choices = inner if inner is None or value[0] else inner | {""}
        if choices is None or len(open_) * len(choices) > MOST_TEXTS:
            yield open_
            yield None
            open_ = {""}
        if choices is not None:
            open_ = {a + b for a, b in product(open_, choices)}
    yield open_


def _whole(nodes) -> set[str] | None:
    """All texts that an expression can match, if they are few."""
    found = list(_literals(nodes, {""}))
    return found[0] if len(found) == 1 else None


def trigram_query(pattern: str, flags: int = 0) -> list[set[frozenset[bytes]]]:
    """What a match implies, as AND over ORs of trigram sets that must all occur, in lower case; empty if nothing does."""
    query = []
    for texts in _literals(parser.parse(pattern, flags), {""}):
        if texts and all(len(t.encode()) >= 3 for t in texts):
            low = [t.encode().lower() for t in texts]
            query.append({frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in low})
    return query


class TrigramIndex:
    """Postings of the wanted trigrams over a batch of texts."""

    def __init__(self, wanted: set[bytes]) -> None:
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[[int.from_bytes(t) for t in wanted]] = True
        self.postings: dict[int, np.ndarray] = {}

    def build(self, texts: list[bytes], at_once: int = 1 << 21) -> None:
        """Index the texts, some megabytes at a time; texts are parted by zero bytes."""
        found, first, size = [], 0, 0
        for last, text in enumerate(texts):
            size += len(text) + 2
            if size >= at_once or last == len(texts) - 1:
                part = texts[first:last + 1]
                data = np.frombuffer(b"\0\0".join(part).lower(), np.uint8).astype(np.uint32)
                codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
                places = np.flatnonzero(self.wanted[codes])
                ends = np.cumsum([len(t) + 2 for t in part])
                rows = np.searchsorted(ends, places, side="right") + first
                found.append(np.unique(codes[places].astype(np.uint64) << 32 | rows.astype(np.uint64)))
                first, size = last + 1, 0
        pairs = np.concatenate(found) if found else np.zeros(0, np.uint64)
        codes, rows = pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int64)
        self.postings = {int(c): rows[codes == c] for c in np.unique(codes)}

    def candidates(self, query: list[set[frozenset[bytes]]], n: int) -> np.ndarray:
        """Rows that can match, in order; all rows for a query that asks nothing."""
        rows, none = np.arange(n), np.zeros(0, np.int64)
        for either in query:
            some = none
            for every in either:
                own = rows
                for trigram in every:
                    own = np.intersect1d(own, self.postings.get(int.from_bytes(trigram), none))
                some = np.union1d(some, own)
            rows = some
        return rows


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of secrets as an array of (kind, start, end), by start and then in the order of the rules.

    Positions count code points, ends are exclusive. Matches of one rule don't
    overlap; those of different rules may. Null and empty texts have none.
    """
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TrigramIndex({t for query in queries for either in query for every in either for t in every})
        compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
        for texts in batches:
            texts = texts.tolist()
            index.build([t.encode() for t in texts])
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for place, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
                for row in index.candidates(query, len(texts)):
                    found[row] += [(m.start(), place, m.end()) for m in expression.finditer(texts[row]) if len(m[rule.group]) >= rule.least]
            yield pd.Series([[{"kind": rules[place].kind, "start": start, "end": end} for start, place, end in sorted(spans)] for spans in found], dtype=object)

    return run(F.coalesce(text, F.lit("")))
