"""Merkle trees over the paragraphs and sections of a text, with built-in functions only.

A paragraph, which is a line, is the SHA-256 of its sentences' hashes. A section is the hash of its paragraphs, and the
root is the hash of the sections. Equal roots mean equal texts, and an edit is found by descending only into the
sections that differ. The sentences tell how much of a changed paragraph is left, even in a text of a single line.

A section ends at a blank line, or after a paragraph whose hash happens to begin with 0 or 1. Boundaries thus follow
from content, not from position, and a new paragraph changes one section instead of all later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from starloom.llm.columns import array_sum, let, empty_if_null

_DIGEST_LENGTH = 64
# Up to and including the next closing marks, with the white space that follows them.
_SENTENCE_PATTERN = r"(?s)(?=.)[^.!?。]*+[.!?。\s]*+"


def fingerprint_documents(
    docs: DataFrame, text: str = "text", tree: str = "tree"
) -> DataFrame:
    """Add the ``merkle_tree`` of a column. Every row and column stays, but for an earlier one named like the tree."""
    return docs.withColumn(tree, merkle_tree(col(text)))


def merkle_tree(text: Column) -> Column:
    """The ``root`` and the ``sections``, each with its ``hash``, its ``paragraphs`` and the number of the ``first``.

    Paragraphs count from 0 and have a ``hash`` and ``leaves``. A leaf is a sentence's digest followed by its length,
    and the last includes the line end. Null is the empty text, which has one empty paragraph.
    """

    def leaf(sentence: Column) -> Column:
        return concat(sha2(sentence, 256), length(sentence).cast("string"))

    def paragraph(line: Column) -> Column:
        leaves = transform(
            regexp_extract_all(concat(line, lit("\n")), lit(_SENTENCE_PATTERN), 0), leaf
        )
        return let(
            leaves,
            lambda own: struct(
                _parent_hash("paragraph", own).alias("hash"), own.alias("leaves")
            ),
        )

    def tree(sections: Column) -> Column:
        return struct(
            _parent_hash("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    def sections_of(lines: Column) -> Column:
        return let(
            transform(lines, paragraph),
            lambda paragraphs: _build_sections(lines, paragraphs),
        )

    return let(let(split(empty_if_null(text), "\n"), sections_of), tree)


def sentence_similarity(tree: Column, other: Column) -> Column:
    """From 0 to 1, the share of two texts' characters that lie in sentences which both have.

    It is 1 for equal roots, and also for texts that only reorder or repeat each other's paragraphs.
    """

    def characters(leaves: Column) -> Column:
        return array_sum(
            transform(
                leaves, lambda leaf: substr(leaf, lit(_DIGEST_LENGTH + 1)).cast("long")
            )
        )

    mine, theirs = (
        flatten(_flatten_paragraphs(one["sections"])["leaves"]) for one in (tree, other)
    )
    both = characters(array_distinct(mine)) + characters(array_distinct(theirs))
    return when(tree["root"] == other["root"], 1.0).otherwise(
        2 * characters(array_intersect(mine, theirs)) / both
    )


def changed_paragraphs(old: Column, new: Column) -> Column:
    """The numbers of the paragraphs of the tree ``new`` that an edit of ``old`` added or rewrote.

    With the trees swapped, it gives those of ``old`` that were rewritten or removed.
    """

    def numbers(sections: Column, kept: Column) -> Column:
        def of_section(section: Column) -> Column:
            def number(paragraph: Column, place: Column) -> Column:
                return when(
                    ~array_contains(kept, paragraph["hash"]), section["first"] + place
                )

            return array_compact(transform(section["paragraphs"], number))

        return flatten(transform(sections, of_section))

    def within(sections: Column) -> Column:
        kept = array_intersect(
            _flatten_paragraphs(sections)["hash"],
            _flatten_paragraphs(_diff_sections(old, new))["hash"],
        )
        return let(kept, lambda hashes: numbers(sections, hashes))

    return let(_diff_sections(new, old), within)


def _build_sections(lines: Column, paragraphs: Column) -> Column:
    def end_after(paragraph: Column, place: Column) -> Column:
        closes = (
            (paragraph["hash"] < "2")
            | lines[place].rlike(r"^\s*+$")
            | (place == size(lines) - 1)
        )
        return when(closes, place + 1)

    def between(ends: Column) -> Column:
        def section(end: Column, number: Column) -> Column:
            first = coalesce(get(ends, number - 1), lit(0))
            own = F.slice(paragraphs, first + 1, end - first)
            digest = _parent_hash("section", own["hash"])
            return struct(
                digest.alias("hash"), first.alias("first"), own.alias("paragraphs")
            )

        return transform(ends, section)

    return let(array_compact(transform(paragraphs, end_after)), between)


def _parent_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws("\n", lit(level), children), 256)


def _flatten_paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def _diff_sections(tree: Column, other: Column) -> Column:
    """The sections of ``tree`` that ``other`` lacks."""
    lacking = array_except(tree["sections"]["hash"], other["sections"]["hash"])
    return let(
        lacking,
        lambda hashes: F.filter(
            tree["sections"], lambda own: array_contains(hashes, own["hash"])
        ),
    )
