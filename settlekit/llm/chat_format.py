r"""Chat records of many layouts as one training format.

Records are JSON texts. A record's layout is recognised by a fingerprint: the
hash of its nested field paths, without types. Each known fingerprint selects a
declared mapping that reads the record as canonical turns (role and text). The
fingerprint is taken from the record without its texts, so their length doesn't
matter.

Turns are written as ``<s>role`` + line feed + ``text</s>``. Strings that a
model may read as control marks are guarded inside texts: a backslash is put
after their first character, and one more where there are some already, so the
original text can be read back. Roles are URL-encoded. The loss mask lists the
spans of assistant texts in the formatted text.

All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What follows the first character of a control mark: <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_REST = r"(?=/?s>|/?INST\]|</?SYS>>)"
TURNS = "array<struct<role: string, text: string>>"
#: A field name with its colon, or a string value. Nothing is tried again, so long strings need no stack.
_NAME_OR_VALUE = r'(?s)"((?:[^"\\]++|\\.)*+)"(\s*+:)|"(?:[^"\\]++|\\.)*+"'
#: An object without nested ones that is repeated at once.
_REPEATED = r"(\{[^{}\[\]]*+\})(?:\s*+,\s*+\1)++"
_DAMAGED = "_damaged"
_READING = {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": _DAMAGED}


@dataclass(frozen=True)
class Layout:
    """One record layout.

    ``paths`` are its fields with their nesting. ``messages`` names an array with
    a role and a text field per turn; otherwise ``fields`` lists single fields
    with the role each speaks for, and neighbours of one role are joined.
    """

    paths: str
    messages: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)


LAYOUTS = [
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", ("messages", "role", "content")),
    Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        ("conversations", "from", "value"),
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout("OBJECT<completion, prompt>", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("OBJECT<prompt, response>", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout("OBJECT<instruction, output>", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(
        "OBJECT<input, instruction, output>",
        fields=(("instruction", "user"), ("input", "user"), ("output", "assistant")),
    ),
]


def field_paths(record: Column) -> Column:
    """The nested field names of a parsed record in alphabetical order, without the types of single values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z]+(\([0-9, ]+\))?", "")


def structure(record: Column) -> Column:
    """A JSON record with empty texts, and with one of several equal objects in a row."""
    return F.regexp_replace(F.regexp_replace(record, _NAME_OR_VALUE, '"$1"$2'), _REPEATED, "$1")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _turns(record: Column, layout: Layout) -> Column:
    if layout.messages:
        name, role, text = layout.messages
        fields = f"`{name}` array<struct<`{role}`: string, `{text}`: string>>"
        known = F.create_map(*(F.lit(x) for pair in layout.roles.items() for x in pair)) if layout.roles else None
        renamed = lambda r: F.coalesce(F.try_element_at(known, r), r) if known is not None else r
        turns = lambda read: F.transform(
            read[name], lambda m: F.struct(renamed(m[role]).alias("role"), F.coalesce(m[text], F.lit("")).alias("text"))
        )
    else:
        fields = ", ".join(f"`{name}` string" for name, _ in layout.fields)
        spoken: dict[str, list[str]] = {}
        for name, role in layout.fields:
            spoken.setdefault(role, []).append(name)
        joined = lambda read, names: F.concat_ws("\n\n", *(F.nullif(read[name], F.lit("")) for name in names))
        turns = lambda read: F.array(
            *(F.struct(F.lit(role).alias("role"), joined(read, names).alias("text")) for role, names in spoken.items())
        )
    read = F.from_json(record, f"{fields}, {_DAMAGED} string", _READING)
    return _once(read, lambda x: F.when(x[_DAMAGED].isNull(), turns(x).cast(TURNS)))


def canonical_turns(record: Column, layouts: list[Layout] | None = None) -> Column:
    """The turns of a JSON record; null where it is no JSON or no layout has its fingerprint."""

    def chosen(fingerprint: Column) -> Column:
        turns = F.when(F.lit(False), F.lit(None).cast(TURNS))
        for layout in layouts or LAYOUTS:
            turns = turns.when(fingerprint == F.xxhash64(F.lit(layout.paths)), _turns(record, layout))
            if layout.messages:
                empty = F.xxhash64(F.lit(f"OBJECT<{layout.messages[0]}: ARRAY<VOID>>"))
                turns = turns.when(fingerprint == empty, F.array().cast(TURNS))
        return turns

    return _once(F.xxhash64(field_paths(F.try_parse_json(structure(record)))), chosen)


def guarded(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unguarded(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_records(records: DataFrame, layouts: list[Layout] | None = None) -> DataFrame:
    """``records`` (any columns and ``record``) with ``formatted`` and ``loss_spans``.

    A span has the 0-based ``start`` and the ``length`` of an assistant text, in
    characters of ``formatted``. Both columns are null where the layout is
    unknown. A null role is written as an empty one, a null text as an empty text.
    """
    written = F.transform(
        canonical_turns(F.col("record"), layouts),
        lambda t: F.struct(
            F.concat(F.lit(OPEN), F.coalesce(F.url_encode(t["role"]), F.lit("")), F.lit("\n")).alias("head"),
            guarded(t["text"]).alias("body"),
            F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained"),
        ),
    )
    spans = F.aggregate(
        "_written",
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len(CLOSE)).cast("bigint").alias("at"),
            F.when(
                t["trained"],
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(t["head"])).cast("bigint").alias("start"),
                            F.length(t["body"]).cast("bigint").alias("length"),
                        )
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    pieces = F.transform("_written", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE)))
    return records.withColumn("_written", written).withColumns(
        {"formatted": F.array_join(pieces, ""), "loss_spans": spans}
    ).drop("_written")


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text, with their original roles and texts."""
    pieces = F.split(formatted, CLOSE, -1)
    turn = lambda piece: F.struct(
        F.url_decode(F.substr(F.substring_index(piece, "\n", 1), F.lit(len(OPEN) + 1))).alias("role"),
        unguarded(F.substr(piece, F.locate("\n", piece) + 1)).alias("text"),
    )
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(formatted: Column, spans: Column) -> Column:
    """All texts under the loss mask, one after the other, as they were before formatting."""
    return F.array_join(
        F.transform(spans, lambda s: unguarded(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One JSON record per ``conv_id`` with its rows as messages, by turn; ties by role and text."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.to_json(
            F.struct(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages")),
            {"ignoreNullFields": "false"},
        ).alias("record"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed per turn), ``loss_chars`` and ``loss_sha256`` of the text under the loss
    mask, and ``formatted_chars``. A conversation that can't be formatted is an error.
    """
    failed = F.raise_error(F.concat(F.lit("Can't format conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    done = format_records(conversation_records(conversations)).withColumn(
        "formatted", F.coalesce("formatted", failed.cast("string"))
    )
    turns = read_turns(F.col("formatted"))
    back = done.select("conv_id", "formatted", turns.alias("turns"), trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
