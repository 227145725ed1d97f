"""Format chat transcripts for training, with round-trip validation. Uses only built-in functions.

The grammar::

    transcript = "<s>" turn*
    turn       = "<<SYS>>" text "<</SYS>>"                 system
               | "[INST]" text "[/INST]"                   user
               | "[REPLY]" text "</s>"                     assistant
               | "[ROLE]" name "[SAYS]" text "[/ROLE]"     any other role

A text ends at the first control string. Within it, ``&#60;``, ``&#91;`` and ``&#38;`` are escape
sequences for ``<``, ``[`` and ``&``. Each turn is first rendered unescaped and parsed back, and the
escaping level is raised until it round-trips. Message content can therefore never open or close a
turn, and text that needs no escaping is unchanged. The concatenated turns are parsed again and
validated against the input.
"""

import re
from collections.abc import Callable, Iterable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.operators.joins import measured_join
from areascore.runtime.scratch import materialize

BOS_TOKEN = "<s>"
# Opening and closing markers for each role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    ROLE,
    SAYS,
    END_ROLE,
    *(m for pair in ROLE_MARKERS.values() for m in pair),
)
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256
# The ampersand must come last to avoid double unescaping.
ESCAPES = {"<": "&#60;", "[": "&#91;", "&": "&#38;"}


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


_CONTROL = _regex_alternation(CONTROL_STRINGS)
_TEXT = rf"(?:[^<\[]++|(?!{_CONTROL})[<\[])*+"
_OPENERS = _regex_alternation(opener for opener, _ in ROLE_MARKERS.values())
# Capture groups: the opening marker of a known role, the name of any other role, and the text.
TURN_PATTERN = (
    rf"(?:({_OPENERS})|{re.escape(ROLE)}({_TEXT}){re.escape(SAYS)})({_TEXT}){_CONTROL}"
)


def format_conversations(
    turns: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one transcript per id.

    Returns ``conv_id``, ``text``, ``loss_spans`` and ``n_escaped``. Each span holds the zero-based
    ``start`` and the ``length`` of one assistant text, in code points. Long conversations are
    rendered and validated in parallel, ``turns_per_part`` turn numbers at a time, which does not
    affect the result.

    Turns are ordered by number (nulls last), then by role and text. A null role or text is treated
    as empty. Duplicate rows become repeated turns, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_num = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    part = F.call_function("div", turn_num, F.lit(turns_per_part)).alias("part")
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.select(
        F.struct("conv_id").alias("key"), part, turn_num.alias("turn"), role, text
    )
    long_keys = materialize(keyed.filter(F.col("part") != 0).select("key").distinct())

    # Only multi-part conversations are shuffled a second time.
    long_parts = _render_validated_parts(
        measured_join(keyed, long_keys, ["key"], "left_semi")
    )
    short_parts = _render_validated_parts(
        measured_join(keyed, long_keys, ["key"], "left_anti")
    )
    aggregated = long_parts.groupBy("key").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    return aggregated.union(short_parts.select("key", F.array("part"))).select(
        "key.conv_id",
        F.concat(F.lit(BOS_TOKEN), F.array_join("parts.text", "")).alias("text"),
        _concat_loss_spans(F.col("parts")).alias("loss_spans"),
        F.aggregate("parts.n_escaped", F.lit(0).cast("long"), add).alias("n_escaped"),
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into an array of structs with ``role`` and unescaped ``text``."""
    roles = F.create_map(
        *(F.lit(x) for role, pair in ROLE_MARKERS.items() for x in (pair[0], role))
    )

    def parse_turn(rendered: Column) -> Column:
        opener, name, text = (
            F.regexp_extract(rendered, TURN_PATTERN, idx) for idx in (1, 2, 3)
        )
        return _turn_struct(
            F.coalesce(F.try_element_at(roles, opener), unescape(name)), unescape(text)
        )

    return F.transform(
        F.regexp_extract_all(transcript, F.lit(TURN_PATTERN), 0), parse_turn
    )


def extract_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the training target: the unescaped text of all loss spans, with no separator."""

    def extract_chunk_texts(spans: Column) -> Column:
        first = F.element_at(spans, 1)
        last = F.element_at(spans, -1)
        chunk_text = _substring(
            transcript, first.start, last.start + last.length - first.start
        )

        def extract_span_texts(text: Column) -> Column:
            raw_texts = F.transform(
                spans, lambda s: _substring(text, s.start - first.start, s.length)
            )
            return F.transform(raw_texts, unescape)

        return F.flatten(F.transform(F.array(chunk_text), extract_span_texts))

    # Locating a code point requires a scan from the start, so extract spans from shorter chunks.
    chunk_starts = F.sequence(F.lit(1), F.size(loss_spans), F.lit(TURNS_PER_PART))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(loss_spans, start, TURNS_PER_PART)
    )
    loss_text = F.array_join(F.flatten(F.transform(chunks, extract_chunk_texts)), "")
    return F.when(F.size(loss_spans) > 0, loss_text).otherwise("")


def unescape(text: Column) -> Column:
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def _render_validated_parts(turns: DataFrame) -> DataFrame:
    """Render and validate each ``part`` per ``key``: its number, text, spans and escape count."""
    # Render after repartitioning to avoid shuffling each text twice.
    by_part = turns.repartition("key", "part")
    rendered = by_part.withColumn(
        "rendered", _render_round_trip_safe(F.col("role"), F.col("text"))
    )

    turn_window = Window.partitionBy("key", "part").orderBy("turn", "role", "text")
    preceding_rows = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    is_escaped = F.col("rendered") != _render(F.col("role"), F.col("text"), _no_escape)
    all_turns = F.sort_array(
        F.collect_list(F.struct("start", "role", "text", "rendered"))
    )
    aggregated = (
        rendered.withColumn(
            "start", F.zeroifnull(F.sum(F.length("rendered")).over(preceding_rows))
        )
        .groupBy("key", "part")
        .agg(all_turns.alias("all"), F.count_if(is_escaped).alias("n_escaped"))
        .withColumn("text", F.array_join("all.rendered", ""))
    )
    expected = F.transform("all", lambda turn: _turn_struct(turn["role"], turn["text"]))
    error = F.raise_error(
        F.format_string("conversation %s does not parse back", "key.conv_id")
    )
    validated_text = F.when(
        parse_turns(F.col("text")) == expected, F.col("text")
    ).otherwise(error)
    spans = _loss_spans(F.col("all")).alias("loss_spans")
    part = F.struct("part", validated_text.alias("text"), spans, "n_escaped")
    return aggregated.select("key", part.alias("part"))


def _concat_loss_spans(parts: Column) -> Column:
    """Concatenate the loss spans of consecutive parts, with offsets relative to the transcript."""

    def append_part(acc: Column, part: Column) -> Column:
        shifted = F.transform(
            part.loss_spans, lambda s: s.withField("start", acc.end + s.start)
        )
        end = acc.end + F.length(part.text)
        return F.struct(end.alias("end"), F.concat(acc.spans, shifted).alias("spans"))

    empty_spans = F.array().cast("array<struct<start:long,length:long>>").alias("spans")
    initial = F.struct(F.lit(len(BOS_TOKEN)).cast("long").alias("end"), empty_spans)
    return F.aggregate(parts, initial, append_part)["spans"]


def _substring(text: Column, start: Column, length: Column) -> Column:
    return text.substr(start.cast("int") + 1, length.cast("int"))


def _no_escape(text: Column) -> Column:
    return text


def _escape_controls(text: Column) -> Column:
    return _escape_first_chars(text, CONTROL_STRINGS)


def _escape_escapes_and_controls(text: Column) -> Column:
    return _escape_controls(_escape_first_chars(text, tuple(ESCAPES.values())))


def _escape_first_chars(text: Column, reserved_tokens: tuple[str, ...]) -> Column:
    """Escape the first character of every occurrence of a reserved token."""
    for char, escape in ESCAPES.items():
        if suffixes := [token[1:] for token in reserved_tokens if token[0] == char]:
            text = F.regexp_replace(
                text, f"{re.escape(char)}(?={_regex_alternation(suffixes)})", escape
            )
    return text


def _render_round_trip_safe(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escaping level that round-trips, evaluating levels lazily."""
    escape_levels = _no_escape, _escape_controls, _escape_escapes_and_controls
    attempts = (_render(role, text, escape) for escape in escape_levels)
    expected = F.array(_turn_struct(role, text))
    return F.coalesce(
        *(F.when(parse_turns(attempt) == expected, attempt) for attempt in attempts)
    )


def _render(role: Column, text: Column, escape: Callable[[Column], Column]) -> Column:
    opener = F.concat(F.lit(ROLE), escape(role), F.lit(SAYS))
    closer = F.lit(END_ROLE)
    for name, (prefix, suffix) in ROLE_MARKERS.items():
        opener = F.when(role == name, prefix).otherwise(opener)
        closer = F.when(role == name, suffix).otherwise(closer)
    return F.concat(opener, escape(text), closer)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _loss_spans(turns: Column) -> Column:
    opener, closer = ROLE_MARKERS[TRAINED_ROLE]
    return F.transform(
        F.filter(turns, lambda turn: turn["role"] == TRAINED_ROLE),
        lambda turn: F.struct(
            (turn["start"] + len(opener)).alias("start"),
            (F.length(turn["rendered"]) - len(opener + closer))
            .cast("long")
            .alias("length"),
        ),
    )
