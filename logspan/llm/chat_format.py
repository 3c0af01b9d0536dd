"""Conversations as training text, with a mask of what to learn.

Turns of one conversation are collected, sorted and joined; neighbouring turns
of the same role share one header:

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|part|>there<|end|>

Strings inside a text that a tokenizer could take for control get a backslash
after their first character, which reading back removes.  The mask lists the
stretches of assistant text, without any control string.  All steps are
Spark expressions.

Defined results: NULL texts and roles count as empty; a NULL turn comes first;
turns with equal numbers are ordered by role and text; repeated rows are turns
of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"

#: What follows "<" or "[" in control strings of common chat templates:
#: <|...|>, <s>, </s>, <unk>, <pad>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"(?=\\*(?:\||/?s>|unk>|pad>|</?SYS>>|/?INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1")


def format_conversations(
    turns: DataFrame, learn: str = "assistant", key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: the key, ``formatted`` and ``learned``, the
    stretches to learn as ``start`` (from 0) and ``length`` in code points."""
    one = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = turns.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    # A run begins where the role changes.
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (F.get("turns", i - 1)["role"] != F.get("turns", i)["role"])
    )
    rows = _computed(rows, "key", "turns", F.size("turns").alias("n"), begins.alias("begins"))
    # Merge each run's turns into one text under one header.
    runs = F.transform(
        "begins",
        lambda at, i: F.struct(
            F.get("turns", at)["role"].alias("role"),
            F.transform(F.slice("turns", at + 1, F.coalesce(F.get("begins", i + 1), F.col("n")) - at), lambda t: escaped(t["text"])).alias("texts"),
        ),
    )
    rows = _computed(rows, "key", runs.alias("runs"))
    headed = F.transform(
        "runs",
        lambda run: F.struct(
            F.concat(F.lit(TURN), escaped(run["role"]), F.lit(TEXT)).alias("head"), run["texts"].alias("texts"), (run["role"] == learn).alias("learn")
        ),
    )
    rows = _computed(rows, "key", headed.alias("runs"))
    formatted = F.array_join(F.transform("runs", lambda run: F.concat(run["head"], F.array_join(run["texts"], PART), F.lit(END))), "")
    # What lies between the texts, and the texts, as lengths.
    pieces = F.flatten(
        F.transform(
            "runs",
            lambda run: F.transform(
                run["texts"],
                lambda text, i: F.struct(
                    F.when(i == 0, F.length(run["head"]) + len(END)).otherwise(len(PART)).cast("long").alias("gap"),
                    F.length(text).cast("long").alias("length"),
                    run["learn"].alias("learn"),
                ),
            ),
        )
    )
    rows = _computed(rows, "key", formatted.alias("formatted"), pieces.alias("pieces"))
    # Where each text ends, as running totals; the first run has no end mark before it.
    ends = F.aggregate(
        "pieces",
        F.array(F.lit(-len(END)).cast("long")),
        lambda ends, p: F.array_append(ends, F.element_at(ends, -1) + p["gap"] + p["length"]),
    )
    rows = _computed(rows, "key", "formatted", "pieces", ends.alias("ends"))
    stretches = F.transform("pieces", lambda p, i: F.struct((F.get("ends", i) + p["gap"]).alias("start"), p["length"], p["learn"]))
    return rows.select(
        F.col("key").alias(key),
        "formatted",
        F.transform(F.filter(stretches, lambda s: s["learn"]), lambda s: F.struct(s["start"], s["length"])).alias("learned"),
    )


def _computed(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` so that each is computed once.

    Spark merges neighbouring projections, which would compute an array anew
    for every element that a later one looks up; it does not merge them across
    a generator.
    """
    named = [F.col(c) if isinstance(c, str) else c for c in columns]
    return rows.select(F.inline(F.array(F.struct(*named))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def turns_of(formatted: Column) -> Column:
    """Read the turns back: an array of ``role`` and ``text``."""
    runs = F.filter(F.split(formatted, r"<\|end\|>"), lambda run: run != "")

    def turns(run: Column) -> Column:
        halves = F.split(F.substr(run, F.lit(len(TURN) + 1)), r"<\|text\|>", 2)
        return _once(
            F.struct(unescaped(halves[0]).alias("role"), F.split(halves[1], r"<\|part\|>").alias("texts")),
            lambda said: F.transform(said["texts"], lambda text: F.struct(said["role"].alias("role"), unescaped(text).alias("text"))),
        )

    return F.flatten(F.transform(runs, turns))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the mask, unescaped, in order.

    In UTF-32 all characters have four bytes, so a stretch is found without
    reading what precedes it.  It is decoded with the character before it, so
    that a byte-order mark at its start stays.
    """

    def stretch(wide: Column, s: Column) -> Column:
        return F.substring(F.decode(F.substring(wide, 4 * s["start"] - 3, 4 * s["length"] + 4), "UTF-32"), 2, 2**31 - 1)

    return _once(
        F.encode(formatted, "UTF-32"), lambda wide: F.array_join(F.transform(learned, lambda s: unescaped(stretch(wide, s))), "")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result."""
    rows = format_conversations(turns)
    rows = rows.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
