"""Score texts for toxicity with a weighted lexicon.

The lexicon holds words and beginnings of words that labelled toxic texts use far
more often than clean ones. Some are telling wherever they occur, others, which
clean texts use now and then, only where they are frequent. Texts and terms are folded alike, so that look-alike letters,
accents and digits written for letters don't hide a term. An Aho-Corasick
automaton finds all terms in one pass. Hits inside an exception phrase don't
count, and the sum of weights is set against the length of the text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_slices, texts_of
from .near_duplicates import shingles
from .staging import staged

#: Characters that stand for a letter, each group after the letter. Digits count as letters next to letters only.
LOOK_ALIKES = {
    "a": "аαɑ@4", "b": "вβ", "c": "сϲ", "d": "ԁ", "e": "еεё3", "h": "һн", "i": "іιıl1!|ӏ", "j": "ј", "k": "кκ", "m": "м", "n": "п", "o": "оοσ0",
    "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: Everyday phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clownfish", "pond scum", "soap scum", "stupid question")

#: Lengths of the word beginnings that can become terms, beside whole words.
STEMS = (4, 5, 6, 8, 10)
#: A term can need this share of a text's words to count. So many words are added to each text, as one hit in a short text doesn't make a term frequent.
SHARES, ADDED_WORDS = (0.02, 0.014, 0.01, 0.007, 0.005, 0.0035, 0.0), 100
#: At most so many labelled texts are read to learn the lexicon.
SAMPLE_ROWS = 20_000
#: A term needs this much evidence (in nats) that it is commoner in toxic texts, and this share of toxic texts among those where it counts.
#: The weight of a hit grows with that share, so that terms below about 0.9 have to add up.
EVIDENCE, PRECISION = 25.0, 0.5
#: A text of about this many characters halves the weight of a hit against a very short one.
HALF_CHARS = 30_000
THRESHOLD = 0.7

WORDS = re.compile(r"[^\W\d_]+")


class Folding(dict):
    """A translation table: each character to its folded form, found when it first occurs."""

    def __init__(self):
        super().__init__({ord(c): letter for letter, group in LOOK_ALIKES.items() for c in group} | {ord(c): "" for c in INVISIBLE})

    def __missing__(self, code: int) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
        self[code] = "".join(self.get(ord(c), c) for c in plain) if plain != chr(code) else plain
        return self[code]


FOLDING = Folding()
DIGIT_WORD = re.compile(r"(?<![^\W_])[\d!|@$]+(?![^\W_])")


def folded(text: str) -> str:
    """The text in small letters, with look-alikes as the letters they stand for; plain numbers become spaces."""
    return DIGIT_WORD.sub(" ", text).translate(FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Folded words and word beginnings with weights, and the phrases in which they don't count.

    A whole word ends with a space. ``shares`` holds the terms that count only from
    some share of a text's words.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    automaton: object = field(default=None, compare=False)
    shares: dict[str, float] = field(default_factory=dict)

    def build(self) -> Lexicon:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(f" {folded(phrase)}", (len(phrase) + 1, None))
        for term in self.weights:
            automaton.add_word(f" {term}", (len(term) + 1, term))
        if len(automaton):
            automaton.make_automaton()
        return Lexicon(self.weights, self.exceptions, automaton, self.shares)

    def score(self, text: str) -> float:
        """0 to 1; higher means that a toxic label is likelier. A text without hits has 0."""
        if not text or not len(self.automaton):
            return 0.0
        words = WORDS.findall(folded(text))
        hits, excused = [], []
        for end, (size, term) in self.automaton.iter(f" {' '.join(words)} "):
            if term is None:
                excused.append((end - size, end))
            else:
                hits.append((end - size, term))
        excused.sort()
        starts, reach = [a for a, _ in excused], [-1, *accumulate((b for _, b in excused), max)]
        counts = Counter(term for start, term in hits if reach[bisect_right(starts, start)] <= start)
        total = sum(n * self.weights[t] for t, n in counts.items() if n / (len(words) + ADDED_WORDS) >= self.shares.get(t, 0))
        return total / (total + 1 + len(text) / HALF_CHARS)


def term_levels(words: list[str]) -> Iterator[tuple[str, int]]:
    """Each term that the words hold, with the number of the highest of ``SHARES`` that it reaches."""
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        if len(word) >= STEMS[0]:
            counts[f"{word} "] += n
            for size in STEMS:
                if len(word) >= size:
                    counts[word[:size]] += n
    for term, n in counts.items():
        yield term, next(k for k, share in enumerate(SHARES) if n / (len(words) + ADDED_WORDS) >= share)


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from texts labelled ``toxic`` 1 or 0, joined by ``doc_id``.

    It reads at most ``sample_rows`` labelled rows, chosen by a hash of their id;
    rows without a label or text are left out. Without toxic rows it is empty.
    All terms of these texts are weighed, however rare, and the result doesn't
    depend on how the rows are dealt.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")

    def start_families():
        def family(batch: pa.RecordBatch) -> dict[str, object]:
            least = [int(s[0]) >> 1 if len(s := shingles(t, 3)) else 0 for t in texts_of(batch)]
            return {name: batch.column(name) for name in ("doc_id", "text", "toxic")} | {"family": least}

        return family

    # Most near copies share the smallest hash of their shingles. The first of them counts, so that a copied text doesn't make its words telling.
    families = map_slices(texts, start_families, "doc_id long, text string, toxic int, family long").groupBy("family", "toxic")
    texts = families.agg(F.min(F.struct("doc_id", "text")).alias("first")).select("first.text", "toxic")

    def start():
        def count(batch: pa.RecordBatch) -> dict[str, list]:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist()):
                found[toxic].update(term_levels(WORDS.findall(folded(text))))
                found[toxic]["", 0] += 1
            terms = [*(found[0] | found[1])]
            return {"term": [t for t, _ in terms], "level": [k for _, k in terms], "clean": [found[0][t] for t in terms], "toxic": [found[1][t] for t in terms]}

        return count

    def reached(label: str, level: int):
        return F.sum(F.when(F.col("level") <= level, F.col(label)).otherwise(0)).alias(f"{label}{level}")

    counts = map_slices(texts, start, "term string, level int, clean long, toxic long", 1024)
    levels = range(len(SHARES))
    wide = counts.groupBy("term").agg(*(reached(label, k) for label in ("clean", "toxic") for k in levels)).where(f"toxic{levels[-1]} >= 3")
    wide = staged(wide)
    total = wide.where("term = ''").select(F.col("toxic0").alias("toxic"), F.col("clean0").alias("clean")).first()
    if total is None or not total.clean:
        return Lexicon({}, exceptions)
    base = total.toxic / (total.toxic + total.clean)

    def judged(level: int):
        """The level's counts behind their evidence, so that the least of these is the most telling; NULL if it isn't enough."""
        toxic, clean = F.col(f"toxic{level}"), F.col(f"clean{level}")
        share = toxic / (toxic + clean)
        evidence = toxic * F.ln(share / base) + F.when(clean > 0, clean * F.ln((1 - share) / (1 - base))).otherwise(0.0)
        telling = (toxic >= 3) & (toxic / total.toxic > 4 * clean / total.clean) & (share >= PRECISION)
        found = F.struct((-evidence).alias("order"), F.lit(-level).alias("level"), toxic.alias("toxic"), clean.alias("clean"))
        return F.when(telling, F.when(evidence >= EVIDENCE, found))

    best = wide.where("term != ''").select("term", F.array_min(F.array(*map(judged, levels))).alias("best")).where("best is not null")
    terms = best.select("term", "best.*").collect()  # each occurs in several of the sampled texts
    weights: dict[str, float] = {}
    shares: dict[str, float] = {}
    begun: set[str] = set()
    # Of terms that continue each other, the most telling stays, and of equal ones the longest beginning.
    for row in sorted(terms, key=lambda r: (r.order, r.term.endswith(" "), -len(r.term), r.term)):
        beginnings = [row.term[:size] for size in range(1, len(row.term) + 1)]
        if row.term not in begun and not any(start in weights for start in beginnings):
            weights[row.term] = round(math.log((row.toxic + 0.5) / (row.clean + 0.5)), 4)
            shares[row.term] = SHARES[-row.level]
            begun.update(beginnings)
    return Lexicon(weights, exceptions, shares=shares)


@cache
def built(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...], shares: tuple[tuple[str, float], ...]) -> Lexicon:
    return Lexicon(dict(weights), exceptions, shares=dict(shares)).build()


def scorer(lexicon: Lexicon) -> tuple:
    """What a task needs to rebuild the lexicon's automaton."""
    return tuple(lexicon.weights.items()), lexicon.exceptions, tuple(lexicon.shares.items())


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each whole text.

    A null or empty text has 0; repeated rows give repeated results. Columns other
    than ``doc_id`` and ``text`` are left out.
    """
    parts = scorer(lexicon)

    def start():
        own = built(*parts)
        return lambda batch: {"doc_id": batch.column("doc_id"), "score": [own.score(t) for t in texts_of(batch)]}

    return map_slices(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), start, "doc_id long, score double")


def keep_clean(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""
    parts = scorer(lexicon)

    def start():
        own = built(*parts)

        def keep(batch: pa.RecordBatch) -> dict[str, object]:
            clean = batch.filter(pa.array([own.score(t) < threshold for t in texts_of(batch)], pa.bool_()))
            return dict(zip(clean.schema.names, clean.columns))

        return keep

    return map_slices(docs, start, docs.schema)
