"""Find secrets in texts with a trigram index.

Each rule is a regular expression. The literal strings that any match must hold
are derived from the expression, and become a Boolean query: one of the strings,
and all trigrams of it. A task indexes its rows slice by slice, intersects the
postings of each rule, and runs the expression only on the rows left. A rule
without mandatory trigrams reads every row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import map_slices, texts_of

#: More alternatives than this say too little to be worth looking up.
MAX_STRINGS = 64


KEY_LAST_LINE = r"-----END [A-Z\x20]{0,20}PRIVATE KEY-----"
#: All up to the last line of a key, unless another such line or three plain words in a row come before.
KEY_REST = re.compile(r"(?:(?!-----|(?:\s[a-z\x80-\U0010ffff]+){3}\s)[\s\S])*+" + KEY_LAST_LINE)
#: What lies between the lines of a key: line ends, also escaped ones, indents, quotes and comment signs.
KEY_GAP = r"(?:\\[nrt]|(?!-----)[^A-Za-z0-9+/=]|[+/=]+(?=\s))*+"
KEY_HEADERS = re.compile(rf"(?:{KEY_GAP}[A-Za-z][A-Za-z0-9-]*:\x20[^\n\\]*)*")
#: A line of Base64, or a long run of it that other text follows.
KEY_LINE = re.compile(KEY_GAP + r"""((?:[A-Za-z0-9+/=]|\\/)++)(?:(?<=[A-Za-z0-9+/=]{40})|(?<==)|(?=[\x20\t]*(?:[\r\n"'`]|\\[nr]|\Z)))""")
KEY_END = re.compile(KEY_GAP + KEY_LAST_LINE)


def key_end(text: str, at: int) -> int:
    """Where the private key ends whose first line ends at ``at``; without a last line, after its lines of Base64."""
    if rest := KEY_REST.match(text, at):
        return rest.end()
    width, start = 0, KEY_HEADERS.match(text, at).end()
    while line := KEY_LINE.match(text, start):
        size = len(line[1].replace("\\", ""))
        if width and size > width:
            break
        at = start = line.end()
        if size < width or line[1].endswith("="):  # only the last line is shorter or padded
            break
        width = size
    last = KEY_END.match(text, start)
    return last.end() if last else at


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret of this ``kind`` where its last group, or all of it, has ``least`` characters.

    Where the pattern finds only the beginning of a secret, ``end`` tells from the
    text and the end of the match where the secret ends.
    """

    kind: str
    pattern: str
    least: int = 1
    any_case: bool = False
    end: Callable[[str, int], int] | None = None

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", end=key_end),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def alternatives(nodes) -> set[str] | None:
    """All strings that the nodes can match, or None where there are too many."""
    strings = {""}
    for op, arg in nodes:
        if op is ops.LITERAL:
            more = {chr(arg)}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            more = {chr(c) for _, c in arg}
        elif op is ops.SUBPATTERN:
            more = alternatives(arg[-1])
        elif op is ops.BRANCH:
            parts = [alternatives(branch) for branch in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and arg[1] == 1:
            more = alternatives(arg[2])
            more = more and more | ({""} if arg[0] == 0 else set())
        elif op is ops.MAX_REPEAT and arg[0] == arg[1] and (once := alternatives(arg[2])) and len(once) == 1:
            more = {once.pop() * arg[0]}
        else:
            more = None
        if more is None or len(strings) * len(more) > MAX_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def trigram_query(pattern: str) -> list[frozenset[bytes]] | None:
    """Any match holds all trigrams of one of these sets; None if the pattern has no mandatory trigrams."""
    best: set[str] | None = None
    nodes = [*parser.parse(pattern)]
    for first in range(len(nodes)):
        for last in range(len(nodes), first, -1):
            found = alternatives(nodes[first:last])
            if found and min(map(len, found)) >= 3 and (best is None or min(map(len, found)) > min(map(len, best))):
                best = found
    if best is None:
        return None
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in (b.lower().encode() for b in best)}
    return [s for s in sets if not any(other < s for other in sets)]


class TrigramIndex:
    """Which rows of a slice hold each trigram that some rule asks for."""

    def __init__(self, queries: list[list[frozenset[bytes]] | None]):
        self.numbers = {t: k + 1 for k, t in enumerate(sorted({t for q in queries if q for s in q for t in s}))}
        self.number_of_code = np.zeros(1 << 24, np.uint8 if len(self.numbers) < 256 else np.uint16)
        for trigram, number in self.numbers.items():
            self.number_of_code[int.from_bytes(trigram)] = number

    def postings(self, texts: list[str]) -> np.ndarray:
        """A row of flags for each trigram: which texts hold it, letters A to Z taken as small ones."""
        data = [t.encode().lower() for t in texts]
        ends = np.cumsum([len(d) + 1 for d in data])
        found = np.zeros((len(self.numbers) + 1, len(texts)), bool)
        codes = np.frombuffer(b"\0".join(data) + b"\0\0\0", np.uint8).astype(np.uint32)
        numbers = self.number_of_code[(codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]]
        at = np.flatnonzero(numbers)
        found[numbers[at], np.searchsorted(ends, at, "right")] = True
        return found

    def rows(self, query: list[frozenset[bytes]], postings: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.any([np.all(postings[[self.numbers[t] for t in s]], axis=0) for s in query], axis=0))


class Scanner:
    """Finds the spans of all rules in slices of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, r.compiled(), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex([q for _, _, q in self.rules])

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        postings = self.index.postings(texts)
        found: list[list[tuple]] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(self.rules):
            for row in range(len(texts)) if query is None else self.index.rows(query, postings):
                text = texts[row]
                matches = [m for m in pattern.finditer(text) if len(m[m.re.groups]) >= rule.least]
                found[row] += [(m.start(), order, rule.kind, rule.end(text, m.end()) if rule.end else m.end()) for m in matches]
        return [[(kind, start, end) for start, _, kind, end in sorted(x)] for x in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) of each secret, in characters.

    Spans of one kind don't overlap; they are ordered by start, then by the order
    of the rules. A null or empty text has none; repeated rows give repeated
    results. Columns other than ``doc_id`` and ``text`` are left out.
    """

    def start():
        scanner = Scanner(rules)
        return lambda batch: {
            "doc_id": batch.column("doc_id"),
            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in scanner.spans(texts_of(batch))],
        }

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_slices(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), start, schema, 256)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each run of overlapping spans replaced by its first kind, as in ``[access]``."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns, with secrets in ``text`` replaced by their kind; a null text stays null."""

    def start():
        scanner = Scanner(rules)

        def redact(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [t if t is None else redacted(t, s) for t, s in zip(batch.column("text").to_pylist(), scanner.spans(texts_of(batch)))]
            return dict(zip(batch.schema.names, batch.columns)) | {"text": texts}

        return redact

    return map_slices(docs, start, docs.schema, 256)
