"""Reading chat records of many JSON layouts as canonical turns, with built-in functions only.

A record's fingerprint is a hash of its nested field paths. It selects a ``Layout``, which declares where the roles
and texts are, so a new source needs one more declaration and no new code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from starloom.llm.columns import empty_if_null

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


@dataclass(frozen=True)
class Fields:
    """One turn of a fixed ``role``. Its text is that of all ``fields`` that are not empty, a blank line apart.

    There is no turn if all of them are missing or null.
    """

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        """The field paths that this reads."""
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        """Its turns in a parsed record."""
        texts = [_get_variant_field(record, path) for path in self.fields]
        turn = struct(
            lit(self.role),
            concat_ws("\n\n", *(nullif(text, lit("")) for text in texts)),
        )
        return array_compact(array(when(coalesce(*texts).isNotNull(), turn))).cast(
            TURNS_SCHEMA
        )


@dataclass(frozen=True)
class Messages:
    """A turn for each object in the list at ``path``. ``aliases`` rename roles; a missing role or text is empty."""

    path: str
    role: str
    text: str
    aliases: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        """The field paths that this reads."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """Its turns in a parsed record."""

        def turn(message: Column) -> Column:
            role = given = empty_if_null(_get_variant_field(message, self.role))
            for alias, canonical in self.aliases:
                role = when(given == alias, canonical).otherwise(role)
            return struct(role, empty_if_null(_get_variant_field(message, self.text)))

        return transform(_get_variant_field(record, self.path, _LIST), turn).cast(
            TURNS_SCHEMA
        )


@dataclass(frozen=True)
class ChatLayout:
    """A shape of record: the ``parts`` that give its turns in order, and the paths that it may lack."""

    name: str
    parts: tuple[Fields | Messages, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """The field paths that this reads."""
        return {path for part in self.parts for path in part.paths()}

    def fingerprints(self) -> Iterator[str]:
        """The fingerprints of its records, with and without each optional path."""
        for count in range(len(self.optional) + 1):
            for absent in combinations(self.optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted(self.paths() - set(absent))).encode()
                ).hexdigest()


_SYSTEM_TURN = Fields("system", ("system",))

LAYOUTS = (
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            Fields("user", ("prompt",)),
            Fields("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            Fields("user", ("instruction", "input")),
            Fields("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    ChatLayout(
        "messages", (_SYSTEM_TURN, Messages("messages", "role", "content")), ("system",)
    ),
    ChatLayout(
        "speakers",
        (
            Messages(
                "conversations",
                "from",
                "value",
                (("human", "user"), ("gpt", "assistant")),
            ),
        ),
    ),
    ChatLayout("thread", (Messages("thread.posts", "author.role", "body.text"),)),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and ``turns`` (``role`` and ``text``) of the JSON in the column ``record``.

    The fingerprint covers the paths that some layout reads, so ids and other metadata do not disturb it. A record
    that is null, is not JSON or has an unknown fingerprint stays, with null layout and turns; ``field_paths`` shows
    what it holds. Every row is read on its own and keeps its columns, but for those three names.
    """
    claimed = [
        fingerprint for layout in layouts for fingerprint in layout.fingerprints()
    ]
    if len(set(claimed)) < len(claimed):
        raise ValueError("two layouts have the same field paths")
    known = sorted({path for layout in layouts for path in layout.paths()})
    depth = max(path.count(".") + path.count("[]") + 1 for path in known)

    row = struct(
        *(
            records[f"`{name}`"]
            for name in records.drop("fingerprint", "layout", "turns").columns
        )
    )
    parsed = records.select(row.alias("row"), try_parse_json("record").alias("parsed"))
    present = sort_array(array_intersect(lit(known), field_paths(col("parsed"), depth)))
    marked = parsed.withColumn("fingerprint", sha2(array_join(present, "\n"), 256))

    chosen = [
        (col("fingerprint").isin(*layout.fingerprints()), layout) for layout in layouts
    ]
    name = coalesce(*(when(matches, layout.name) for matches, layout in chosen))
    turns = coalesce(
        *(
            when(matches, concat(*(part.turns(col("parsed")) for part in one.parts)))
            for matches, one in chosen
        )
    )
    return marked.select(
        "row.*", "fingerprint", name.alias("layout"), turns.alias("turns")
    )


def field_paths(value: Column, depth: int) -> Column:
    """The distinct paths to the leaves of a variant, such as ``messages[].role``, cut after ``depth`` steps."""
    return transform(
        _nested_paths(value, depth), lambda path: regexp_replace(path, r"^\.", "")
    )


def _nested_paths(value: Column, depth: int) -> Column:
    leaf = array(lit(""))
    if depth == 0:
        return leaf

    def step(name: Column, child: Column) -> Column:
        return struct(name.alias("name"), child.alias("child"))

    def paths_through(one: Column) -> Column:
        return transform(
            _nested_paths(one["child"], depth - 1),
            lambda rest: concat(one["name"], rest),
        )

    members = map_entries(try_variant_get(value, "$", _OBJECT))
    steps = coalesce(
        transform(
            members,
            lambda member: step(concat(lit("."), member["key"]), member["value"]),
        ),
        transform(
            try_variant_get(value, "$", _LIST), lambda element: step(lit("[]"), element)
        ),
    )
    return coalesce(array_distinct(flatten(transform(steps, paths_through))), leaf)


def _get_variant_field(value: Column, path: str, kind: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", kind)
