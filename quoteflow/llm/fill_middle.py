"""Fill-in-the-middle: move the middle of a text to its end, so that a model learns to fill gaps.

Each text is cut at two places between its tokens, a token being a word with the
white space before it. All steps work on Arrow columns of a whole slice of rows.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .batches import map_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SPACE = r"\x20\x09-\x0D"
#: A byte that no UTF-8 text holds.
CUT = b"\xff"
#: Texts handled at once; each token of theirs takes a few dozen bytes.
SLICE = 64


def remainder(value: pa.Array, by) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def token_lists(texts: pa.Array) -> pa.ListArray:
    """The tokens of each text: white space belongs to the word after it, or stands alone at the end."""
    marked = pc.replace_substring_regex(texts, pattern=f"([^{SPACE}])([{SPACE}])", replacement=rb"\1" + CUT + rb"\2")
    return pc.split_pattern(marked, pattern=CUT)


def joined(tokens: pa.Array, chosen: pa.Array, edges: pa.Array) -> pa.Array:
    """The chosen tokens of each text as one string; ``edges`` are the places where the texts' tokens begin and end."""
    counts = pc.cumulative_sum(pc.cast(chosen, pa.int64()))
    offsets = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), counts]), edges)
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, pc.filter(tokens, chosen)), pa.scalar(b"", tokens.type))


def three_parts(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Each text's number of tokens n, and its parts before, between and after the cuts ``first % (n + 1)`` and ``second % (n + 1)``."""
    lists = token_lists(texts)
    n = pc.if_else(pc.equal(pc.binary_length(texts), 0), 0, pc.cast(pc.list_value_length(lists), pa.int64()))
    places = pc.add(n, 1)
    cuts = remainder(first, places), remainder(second, places)
    tokens, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    edges = pc.subtract(pc.cast(lists.offsets, pa.int64()), lists.offsets[0].as_py())
    ordinals = pc.subtract(pa.array(range(len(tokens)), pa.int64()), pc.take(edges, parents))
    after_first = pc.greater_equal(ordinals, pc.take(pc.min_element_wise(*cuts), parents))
    after_second = pc.greater_equal(ordinals, pc.take(pc.max_element_wise(*cuts), parents))
    roles = pc.invert(after_first), pc.and_not(after_first, after_second), after_second
    return n, [joined(tokens, role, edges) for role in roles]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id``, ``text``, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    Of the texts, ``percent`` in a hundred are rearranged, and of these
    ``suffix_first_percent`` begin with the suffix (form ``spm``), the others with the
    prefix (``psm``). All draws come from a hash of ``seed`` and ``doc_id``, so a rerun
    gives the same rows. An empty text, and one that holds a marker already, stays as
    it is (``plain``), without lengths. A null text counts as empty, and a null
    ``doc_id`` draws like an empty one. Repeated rows give repeated results; other
    columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    schema = StructType([docs.schema["doc_id"]]).add("text", "string").add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")

    def rearrange(batch: pa.RecordBatch) -> dict[str, object]:
        text = pc.cast(batch.column("text"), pa.large_string())
        raw = pc.cast(text, pa.large_binary())
        first, second, third, fourth = (batch.column(f"draw{k}") for k in range(4))
        n, parts = three_parts(raw, first, second)
        prefix, middle, suffix = (pc.cast(part, pa.large_string()) for part in parts)
        marked = pc.match_substring_regex(text, pattern="|".join((PREFIX, SUFFIX, MIDDLE)))
        plain = pc.or_(pc.or_(marked, pc.equal(n, 0)), pc.greater_equal(remainder(third, 100), percent))
        suffix_first = pc.less(remainder(fourth, 100), suffix_first_percent)
        p, s, m, nothing = (pa.scalar(mark, pa.large_string()) for mark in (PREFIX, SUFFIX, MIDDLE, ""))
        by_suffix = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
        by_prefix = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)

        def unless_plain(values: pa.Array) -> pa.Array:
            return pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(values, pa.int64()))

        return {
            "doc_id": batch.column("doc_id"),
            "text": batch.column("text"),
            "n": n,
            "form": pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SUFFIX_FIRST, PREFIX_FIRST)),
            "prefix_chars": unless_plain(pc.utf8_length(prefix)),
            "middle_chars": unless_plain(pc.utf8_length(middle)),
            "output": pc.cast(pc.if_else(plain, text, pc.if_else(suffix_first, by_suffix, by_prefix)), pa.string()),
        }

    return map_slices(rows, lambda: rearrange, schema, SLICE)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text as it was before :func:`fill_in_middle`. Each marker occurs once, so the parts between them are known."""
    text = F.col(output)

    def between(start: str, stop: str) -> Column:
        return F.substring_index(F.substring_index(text, stop, 1), start, -1)

    middle = F.substring_index(text, MIDDLE, -1)
    by_prefix = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    by_suffix = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(F.col(form) == PREFIX_FIRST, by_prefix).when(F.col(form) == SUFFIX_FIRST, by_suffix).otherwise(text)
