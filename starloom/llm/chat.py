"""Format chat records for training as a single text with delimited turns, plus a loss mask."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    concat,
    inline,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from starloom.llm.chat_layouts import LAYOUTS, TURNS_SCHEMA, ChatLayout, normalize_turns
from starloom.llm.columns import let, lengths_to_offsets


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    A delimiter inside a role or text is escaped by inserting a backslash after its ``<``, in addition to any already
    there. This prevents content from injecting a fake turn, leaves all other text unchanged, and is reversible.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(set(self._marks)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", delimiter) for delimiter in self._marks
        ):
            raise ValueError(
                "a template needs three different marks of the form <name>"
            )

    def render(self, turns: Column) -> Column:
        """Return the ``formatted`` text and its ``loss_mask``, the ``start``/``end`` spans of trained roles' texts."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self._escape(turn["role"]), lit(self.separator)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                header.alias("head"),
                self._escape(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def concat_turns(parts: Column) -> Column:
            lines = transform(
                parts, lambda part: concat(part["head"], part["body"], lit(self._tail))
            )
            turn_offsets = lengths_to_offsets(
                transform(lines, lambda line: length(line))
            )
            loss_mask = let(turn_offsets, lambda offsets: self._mask(parts, offsets))
            return struct(
                array_join(lines, "").alias("formatted"), loss_mask.alias("loss_mask")
            )

        return when(turns.isNotNull(), let(transform(turns, render_turn), concat_turns))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(line: Column) -> Column:
            parts = split(
                substr(line, lit(len(self.opening) + 1)), re.escape(self.separator)
            )
            return struct(self._unescape(parts[0]), self._unescape(parts[1]))

        return transform(
            array_remove(split(formatted, re.escape(self._tail)), ""), parse_turn
        ).cast(TURNS_SCHEMA)

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in ``loss_mask``."""

        def extract_span(chars: Column, span: Column) -> Column:
            return self._unescape(
                array_join(
                    F.slice(chars, span["start"] + 1, span["end"] - span["start"]), ""
                )
            )

        return let(
            split(formatted, ""),
            lambda chars: transform(loss_mask, lambda span: extract_span(chars, span)),
        )

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def _tail(self) -> str:
        return f"{self.closing}\n"

    @property
    def _before_mark(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(delimiter[1:]) for delimiter in self._marks)}))"

    def _escape(self, text: Column) -> Column:
        return regexp_replace(text, f"<{self._before_mark}", r"<\\")

    def _unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._before_mark}", "<")

    def _mask(self, parts: Column, offsets: Column) -> Column:
        def build_span(part: Column, index: Column) -> Column:
            start = offsets[index] + length(part["head"])
            end = offsets[index + 1] - len(self._tail)
            return when(part["trained"], struct(start.alias("start"), end.alias("end")))

        return array_compact(transform(parts, build_span))


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Add the ``normalize_turns`` columns, plus each record's ``formatted`` text and ``loss_mask`` (in code points).

    Both columns are null if no layout matches, and overwrite existing columns of the same names. No shuffle is needed.
    A conversation too long for one row can be split across records, and their formatted texts concatenated.
    """
    rendered = template.render(col("turns"))
    return normalize_turns(records.drop("formatted", "loss_mask"), layouts).select(
        "*", inline(array(rendered))
    )
