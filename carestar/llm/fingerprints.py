"""Fingerprints of documents: Merkle trees over sections, paragraphs and their pieces.

A paragraph is a line.  It is cut after sentence ends, and every eighty
characters where there are none, into pieces.  A section ends with an empty
paragraph or with one in eight others, picked by their digest, so that an edit
moves no section border but its own.  Digests go up the tree: a paragraph's is
that of its text, a section's that of its paragraphs' digests, and the root's
that of the sections'.

The fingerprint is the root's digest, then for each section ``/`` and its
paragraphs, parted by ``.``, each as eight hexadecimal digits per piece.  Equal
roots mean equal texts.  Where roots differ, only sections that the other tree
lacks need a look, and of these only the paragraphs that it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.tables import text_or_empty

PIECE = r"[^.!?]{1,80}[.!?\s]*|[.!?\s]+"
ROOT_DIGITS = 64


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column of ``texts`` under the name that it maps to.

    NULL is read as the empty text, whose tree is one empty paragraph.  Texts
    of any length and script have a fingerprint; columns that are there stay.
    """
    paragraphs, ends, sections = "_{}_paragraphs", "_{}_ends", "_{}_sections"

    def cut(column: str) -> Column:
        return F.transform(F.split(text_or_empty(column), "\n"), lambda p: F.struct(
            _digest(p).alias("digest"),
            F.array_join(F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), lambda piece: F.right(F.lpad(F.hex(F.xxhash64(piece)), 16, "0"), F.lit(8))), "").alias("pieces")))

    def section_ends(out: str) -> Column:
        rows = F.col(paragraphs.format(out))
        closes = lambda i: F.get(rows, i - 1)["digest"].substr(1, 1).isin("0", "1") | (F.get(rows, i - 1)["pieces"] == "")
        return F.filter(F.sequence(F.lit(1), F.size(rows)), lambda i: (i == F.size(rows)) | closes(i))

    def sections_of(out: str) -> Column:
        rows, last = F.col(paragraphs.format(out)), F.col(ends.format(out))
        start = lambda k: F.coalesce(F.get(last, k - 1), F.lit(0))
        return F.transform(last, lambda end, k: F.slice(rows, start(k) + 1, end - start(k)))

    def written(out: str) -> Column:
        trees = F.col(sections.format(out))
        root = _digest(F.array_join(F.transform(trees, lambda s: _digest(F.array_join(s["digest"], ""))), ""))
        return F.concat(root, F.array_join(F.transform(trees, lambda s: F.concat(F.lit("/"), F.array_join(s["pieces"], "."))), ""))

    # One step at a time, so that no array is made twice.
    out = docs.withColumns({paragraphs.format(o): cut(c) for c, o in texts.items()})
    out = out.withColumns({ends.format(o): section_ends(o) for o in texts.values()})
    out = out.withColumns({sections.format(o): sections_of(o) for o in texts.values()})
    out = out.withColumns({o: written(o) for o in texts.values()})
    return out.drop(*(form.format(o) for form in (paragraphs, ends, sections) for o in texts.values()))


def _sections(fingerprint: Column) -> Column:
    return F.split(F.substring(fingerprint, ROOT_DIGITS + 2, 2**31 - 1), "/")


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts have in common: 1 if they are equal, 0 if they share no piece.

    Twice the distinct pieces that both hold over those of each, wherever they stand.
    """
    pieces = lambda f: F.array_distinct(F.regexp_extract_all(F.substring(f, ROOT_DIGITS + 1, 2**31 - 1), F.lit("[0-9A-F]{8}"), F.lit(0)))
    a, b = pieces(one), pieces(other)
    shared = 2 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    # Different texts can be made of the same pieces; they are alike, not equal.
    return F.when(F.substring(one, 1, ROOT_DIGITS) == F.substring(other, 1, ROOT_DIGITS), 1.0).otherwise(shared)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers, from 1, of the paragraphs of ``one`` that ``other`` lacks; empty if they are equal.

    Sections that both hold are passed over; a paragraph within a changed
    section counts if no changed section of ``other`` has it.
    """
    mine, others = _sections(one), _sections(other)
    lines = lambda sections: F.flatten(F.transform(sections, lambda s: F.split(s, r"\.")))
    theirs = lines(F.array_except(others, mine))
    marked = F.flatten(F.transform(mine, lambda s: F.transform(F.split(s, r"\."), lambda p: ~F.array_contains(others, s) & ~F.array_contains(theirs, p))))
    return F.filter(F.transform(marked, lambda changed, k: F.when(changed, k + 1)), lambda k: k.isNotNull())
