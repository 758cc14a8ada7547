"""Fill-in-the-middle training texts.

A text is cut twice, between units (runs of letters, and single other
characters), and its middle moves to the end, so a model learns to write a
middle from what stands around it. One match of a repeated group takes in the
whole text and keeps the end of every repetition: their number is the number of
units, and both cuts are looked up among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import map_batches, read_table

# Possessive, so a match never goes back and holds no states to go back to.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, so many are rearranged, and of 100 of those, so many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
# Output is handed on in pieces of about so many characters.
PIECE_CHARS = 4_000_000

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def rearrange(text: str, cuts: tuple[int, int], wanted: str) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle, and the output, for
    two random numbers that choose the cuts and a form to use if the text allows it."""
    ends = [0, *UNITS.fullmatch(text).ends(1)] if text else [0]
    n = len(ends) - 1
    if wanted == "plain" or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = sorted(ends[cut % (n + 1)] for cut in cuts)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if wanted == "spm":
        output = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        output = f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, wanted, start, end - start, output


def _rearrange_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    rows, chars = [], 0

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for doc_id, text, first, second, form in zip(*batch.columns):
            text = text.as_py()
            rows.append((doc_id.as_py(), *rearrange(text, (first.as_py(), second.as_py()), form.as_py())))
            chars += len(text)
            if chars >= PIECE_CHARS:
                yield piece()
                rows, chars = [], 0
    if rows:
        yield piece()


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each row's text, most of them rearranged for filling in the middle.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The result
    has ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``: the text (plain), prefix, suffix, middle (psm) or suffix,
    prefix, middle (spm), each after its mark. Seed and id alone decide on cuts
    and form, so repeated rows give equal results. Null counts as an empty text.
    Empty texts, texts that hold a mark and rows without an id stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    number = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when(F.col("doc_id").isNull() | (number[2] % 100 >= rearranged), "plain")
            .when(number[3] % 100 < suffix_first, "spm").otherwise("psm"))
    asked = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(number[0], F.lit(0)).alias("first"), F.coalesce(number[1], F.lit(0)).alias("second"),
                        form.alias("form"))
    return map_batches(asked, _rearrange_batches, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output. No text that it
    rearranges holds a mark, so each mark's first place is where it was set."""
    def split(rest: Column, mark: str) -> tuple[Column, Column]:
        head = F.substring_index(rest, mark, 1)
        return head, F.substring(rest, F.length(head) + len(mark) + 1, F.length(rest))

    body = F.substring(output, len(PREFIX) + 1, F.length(output))
    prefix, rest = split(body, SUFFIX)
    suffix, middle = split(rest, MIDDLE)
    suffix_first, rest = split(body, PREFIX)
    prefix_next, middle_last = split(rest, MIDDLE)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_next, middle_last, suffix_first)).otherwise(output))


def rearrange_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' outputs and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
