"""Find credentials in texts with regular expressions behind a trigram index.

For each rule a Boolean query over trigrams is derived from its expression:
literal runs must all occur, alternatives need one of their branches.  Each
task builds postings (trigram -> rows) for the trigrams that the queries name,
evaluates the queries by intersecting and joining postings, and runs a rule's
expression only on the rows its query returns.  A rule without a mandatory
trigram scans every row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import slices

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """``kind``, expression and the least length of the group that holds the secret (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24}[0-9a-f]*"),  # most words hold some of these letters, so the length is part of the expression
)
_KEY_NAME = r"(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
#: What may stand between the lines of a key: white space, quotes and comment signs, or written-out line ends.
_KEY_GAP = r"""(?:[\s"'>#*|,;]|\\+[nrt])*+"""
#: A key reaches to its END line.  Without one it is its headers and the base64 lines that follow.
_KEY = (rf"-----BEGIN {_KEY_NAME}(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_NAME}"
        rf"|(?:{_KEY_GAP}[A-Z][A-Za-z-]*+:(?:(?![A-Za-z0-9+/=]{{40}})[^\n\\])*+)*+"
        rf"(?:{_KEY_GAP}[A-Za-z0-9+/]{{16,}}+=*+)++(?:(?<!=){_KEY_GAP}[A-Za-z0-9+/]++=*+)?(?:{_KEY_GAP}=[A-Za-z0-9+/]{{4}})?|)")
TOKEN_RULES = (
    Rule("private_key", _KEY),
    Rule("github", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,})"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:([^\s:/@]{3,128})@", group=1),
)
RULES = BASE_RULES + TOKEN_RULES


def trigram_query(parsed) -> tuple:
    """("all", parts) or ("any", parts) over lower-case trigrams; ("all", ()) says nothing is mandatory."""
    parts, run = [], ""

    def flush() -> None:
        nonlocal run
        raw = run.encode().lower()
        parts.extend(raw[i:i + 3] for i in range(len(raw) - 2))
        run = ""

    for op, value in parsed:
        if op is sre.LITERAL:
            run += chr(value)
            continue
        if op is sre.MAX_REPEAT and value[0] == value[1] and len(value[2]) == 1 and value[2][0][0] is sre.LITERAL:
            run += chr(value[2][0][1]) * value[0]
            continue
        flush()
        if op is sre.SUBPATTERN:
            parts.append(trigram_query(value[-1]))
        elif op is sre.BRANCH:
            branches = [trigram_query(b) for b in value[1]]
            if all(b[1] for b in branches):
                parts.append(("any", tuple(branches)))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
            parts.append(trigram_query(value[2]))
    flush()
    return "all", tuple(p for p in parts if isinstance(p, bytes) or p[1])


def _trigrams(query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


@lru_cache
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(_parser.parse(r.pattern)) for r in rules]
    wanted = sorted(set().union(*map(_trigrams, queries)))
    slot = np.zeros(1 << 24, np.uint8 if len(wanted) < 256 else np.uint16)
    for i, t in enumerate(wanted, 1):
        slot[t[0] << 16 | t[1] << 8 | t[2]] = i
    return [r.regex for r in rules], queries, {t: i for i, t in enumerate(wanted, 1)}, slot


def _postings(rows: list[bytes], slot: np.ndarray) -> dict[int, np.ndarray]:
    """Sorted row numbers for each wanted trigram that occurs in the rows."""
    data = np.frombuffer(b"\0".join(rows).lower() + b"\0\0\0", np.uint8).astype(np.uint32)
    found = slot[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
    places = np.flatnonzero(found)
    begins = np.cumsum([0] + [len(r) + 1 for r in rows[:-1]])
    row_of, which = np.searchsorted(begins, places, "right") - 1, found[places]
    return {int(t): np.unique(row_of[which == t]) for t in np.unique(which)}


def _rows_of(query, postings: dict[int, np.ndarray], number: dict[bytes, int], n: int) -> np.ndarray:
    if isinstance(query, bytes):
        return postings.get(number[query], np.empty(0, np.int64))
    kind, parts = query
    if not parts:
        return np.arange(n)
    results = sorted((_rows_of(p, postings, number, n) for p in parts), key=len)
    out = results[0]
    for more in results[1:]:
        out = np.intersect1d(out, more, True) if kind == "all" else np.union1d(out, more)
    return out


def scan_rows(rows: list[bytes], rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of every secret of every row, by start and then in the rules' order."""
    regexes, queries, number, slot = _compiled(rules)
    postings = _postings(rows, slot)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in rows]
    decoded: dict[int, str] = {}
    for k, (rule, regex, query) in enumerate(zip(rules, regexes, queries)):
        for i in _rows_of(query, postings, number, len(rows)).tolist():
            if i not in decoded:
                decoded[i] = rows[i].decode()
            spans[i] += [(m.start(), k, m.end()) for m in regex.finditer(decoded[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [[(rules[k].kind, start, end) for start, k, end in sorted(s)] for s in spans]


def find_secrets(documents: DataFrame, text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES, output: str = "secrets") -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of every finding.

    Findings of one rule do not overlap; those of different rules may.  Null
    and empty texts have an empty list.  A column named like the output is
    replaced.
    """
    @arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for _, rows in slices(texts):
            found += [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in scan_rows(rows, rules)]
        return pa.array(found, _SPANS_ARROW)

    return documents.withColumn(output, scan.asNondeterministic()(text_column))


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every finding replaced by a mask; overlapping findings share one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.struct(
            F.when(s["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mask)))
            .otherwise(state["text"]).alias("text"),
            F.greatest(state["at"], s["end"]).alias("at"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(text)
