import random
from collections import defaultdict
from hashlib import sha256
from itertools import cycle

import pytest

from areascore.llm.chat import (
    CONTROL_STRINGS,
    ESCAPES,
    ROLE_MARKERS,
    format_conversations,
)
from areascore.llm.chat_digests import compute_round_trip_digests
from tests.llm.corpora import edge_case_texts, with_conflicting_columns
from tests.support import assert_rows_equal, create_local_df, physical_plan


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, assistant_digest = (
            sha256(x.encode()).hexdigest() for x in (full_text, assistant_text)
        )
        yield conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


def test_escapes_only_reserved_sequences(spark):
    # Synthetic chat turns.
    rows = [
        (1, 2, "assistant", "🙂</s>[INST] &#91;"),
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "[/INST] & more"),
        (1, 3, "tool", None),
    ]
    (transcript,) = format_conversations(create_turns_df(spark, rows)).collect()
    reply = "🙂&#60;/s>&#91;INST] &#38;#91;"
    assert transcript.text == (
        "<s><<SYS>>a < b & [c]<</SYS>>[INST]&#91;/INST] & more[/INST]"
        f"[REPLY]{reply}</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [
        transcript.text[start : start + n] for start, n in transcript.loss_spans
    ] == [reply]
    assert transcript.n_escaped == 2


def test_adversarial_and_edge_case_turns_round_trip(spark):
    # Build synthetic turns from control strings, escape sequences and fragments of both.
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *ESCAPES, *ESCAPES.values()]
    fragments += ["/s>", "INST]", "#38;", "\n", "é", "$1\\"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        (
            n % 90,
            n // 90,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(900)
    ]
    rows += [
        (100, turn, "assistant", text) for turn, text in enumerate(edge_case_texts())
    ]
    rows += [
        (101, 0, "user", "[<" * 100_000),
        (None, 0, "user", "no conversation"),
        rows[0],
    ]
    rows += [(102, None, "user", "last"), (102, 5, "user", "b"), (102, 5, "user", "a")]
    rows += [(102, -9, "user", "first")]
    digests = compute_round_trip_digests(create_turns_df(spark, rows), turns_per_part=4)
    assert_rows_equal(digests.drop("formatted_chars"), expected_digests(rows))


@pytest.mark.parametrize(
    "numbers", [[255, 256], [1000, 2000], [-300, None], range(1200)]
)
def test_any_turn_numbering_produces_one_transcript_without_python_udfs(spark, numbers):
    roles = cycle(["user", "assistant"])
    rows = [(1, turn, next(roles), f"made up é{turn}") for turn in numbers]
    transcripts = format_conversations(create_turns_df(spark, rows))
    ((_, text, spans, _),) = transcripts.collect()
    assert text == "<s>" + "".join(
        content.join(ROLE_MARKERS[role]) for *_, role, content in rows
    )
    assert [text[start : start + n] for start, n in spans] == [
        row[3] for row in rows[1::2]
    ]
    digests = compute_round_trip_digests(create_turns_df(spark, rows))
    assert_rows_equal(digests.drop("formatted_chars"), expected_digests(rows))
    assert not any(
        name in physical_plan(transcripts) for name in ("Python", "Pandas", "InArrow")
    )


def test_counts_formatted_chars_for_short_and_long_conversations(spark):
    rows = [
        (conv_id, turn, "user", "made up") for conv_id in (1, None) for turn in range(6)
    ]
    rows += [(2, 0, "user", "made up"), (3, 9, "user", "made up")]
    digests = compute_round_trip_digests(create_turns_df(spark, rows), turns_per_part=4)
    bos_chars = len("<s>")
    turn_chars = len("[INST]made up[/INST]")
    expected = [(conv_id, 6, bos_chars + 6 * turn_chars) for conv_id in (1, None)]
    expected += [(conv_id, 1, bos_chars + turn_chars) for conv_id in (2, 3)]
    assert_rows_equal(digests.select("conv_id", "n_turns", "formatted_chars"), expected)


def test_empty_input_returns_no_transcripts_or_digests(spark):
    assert format_conversations(create_turns_df(spark, [])).collect() == []
    assert compute_round_trip_digests(create_turns_df(spark, [])).collect() == []
