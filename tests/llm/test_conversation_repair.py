"""Test conversation repair against brute-force alignment with every valid role sequence.

All conversations are synthetic.
"""

import hashlib
import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm import queries
from tickertone.llm.conversation_repair import repair_conversations
from tickertone.llm.role_grammar import EditCosts
from tickertone.llm.tables import CONVERSATIONS_SCHEMA, Corpus

ROLE_NAMES = {"u": "user", "a": "assistant"}


def detect_faults(turns):
    for i, (role, text) in enumerate(turns):
        content = text.encode().strip()
        if not content:
            yield "blank"
        elif (role, text) in turns[:i]:
            yield "duplicate"
        else:
            yield None if content[-1] in b".!?" else "truncated"


def find_min_cost_repair(turns, faults):
    @cache
    def align(i, target_roles):
        candidates = [] if target_roles or i < len(turns) else [(0, "", ())]

        def add_candidate(cost, edit, emitted_turns, suffix):
            if suffix:
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], emitted_turns + suffix[2])
                )

        new_role = ROLE_NAMES.get(target_roles[:1])
        if new_role:
            add_candidate(3, "I", ((new_role, ""),), align(i, target_roles[1:]))
        if i < len(turns):
            (role, text), penalty = turns[i], 3 * (faults[i] == "truncated")
            add_candidate(4, "D", (), align(i + 1, target_roles))
            if target_roles and faults[i] not in ("blank", "duplicate"):
                if role[:1] == target_roles[0]:
                    add_candidate(
                        penalty, "K", ((role, text),), align(i + 1, target_roles[1:])
                    )
                if new_role:
                    add_candidate(
                        3 + penalty,
                        "R",
                        ((new_role, text),),
                        align(i + 1, target_roles[1:]),
                    )
        return min(candidates, default=None)

    valid_sequences = [
        "",
        *(prefix + "ua" * n for prefix in ("", "s") for n in range(1, len(turns) + 1)),
    ]
    return min(
        filter(None, (align(0, target_roles) for target_roles in valid_sequences))
    )


def brute_force_repair(rows):
    """Yield the expected report and repaired turns for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_ids = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        faults = list(detect_faults(turns))
        cost, audit, repaired = find_min_cost_repair(turns, faults)
        report = (
            conv_id,
            (
                min(max(turn_ids) - min(turn_ids) + 1 - len(turn_ids), 2**63 - 1)
                if turn_ids
                else 0
            ),
            *map(faults.count, ["blank", "duplicate", "truncated"]),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
        yield report, [(conv_id, i, *turn) for i, turn in enumerate(repaired)]


def assert_matches_brute_force(repaired, rows):
    reports, turns = zip(*brute_force_repair(rows))
    assert_rows_equal(repaired.report(), reports)
    assert_rows_equal(
        repaired.turns().select("conv_id", "turn", "role", "text"), sum(turns, [])
    )


def random_turns(num_conversations):
    rng = random.Random(0)
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "agent", "User", "", None]
    )
    texts = ["Hi.", "Hi.", "Why? \n", "Cut of", "", " \t", None, " ", "Done!", "Well…"]
    return [
        (conv_id, rng.choice([None, *range(-2, 14)]), rng.choice(roles), text)
        for conv_id in range(num_conversations)
        for i in range(rng.randint(1, 10))
        for text in [rng.choice([f"Line {i}.", rng.choice(texts)])]
    ]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("assistant", "Hi."),
        ("user", "So"),
    ]
    rows = [(1, 2 * i, *turn) for i, turn in enumerate(messages)]
    repaired = repair_conversations(make_df(spark, rows, CONVERSATIONS_SCHEMA))
    assert_rows_equal(
        repaired.report().drop("repaired_sha256"), [(1, 3, 0, 1, 1, 2, 11, "KIKDD")]
    )
    assert_rows_equal(
        repaired.turns().drop("conv_id"),
        [
            (0, *messages[0], "K", 0),
            (1, "user", "", "I", None),
            (2, *messages[1], "K", 2),
        ],
    )


@pytest.mark.parametrize("segment_bits", [0, 2, 8])
def test_random_conversations_match_brute_force_across_segment_sizes(
    spark, segment_bits
):
    rows = random_turns(1500)
    repaired = repair_conversations(
        make_df(spark, rows, CONVERSATIONS_SCHEMA), segment_bits=segment_bits
    )
    assert_matches_brute_force(repaired, rows)


def test_sample_conversations_match_brute_force(spark, sample_data):
    rows = Corpus(spark, sample_data).conversations.collect()
    assert_rows_equal(
        queries.repaired_conversations(spark, sample_data).drop(
            "edit", "original_turn"
        ),
        [turn for _, turns in brute_force_repair(rows) for turn in turns],
    )


def test_long_conversation_is_parsed_in_bounded_segments(spark):
    turn_id = F.col("id")
    turns_df = spark.range(20_000).select(
        F.lit(1).alias("conv_id"),
        turn_id.alias("turn"),
        F.when(turn_id % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.format_string("Line %d.", turn_id % 19_998).alias("text"),
    )
    repaired = repair_conversations(turns_df.filter("turn != 1024"))
    assert repaired.segments.agg(F.max(F.size("rows"))).first()[0] == 256
    assert_rows_equal(
        repaired.report().select("cost", "audit"),
        [(11, "K" * 1024 + "I" + "K" * 18_973 + "DD")],
    )


def test_custom_edit_costs_are_applied_and_validated(spark):
    turns_df = make_df(spark, [(1, 0, "user", "Anyone?")], CONVERSATIONS_SCHEMA)
    assert (
        repair_conversations(turns_df, EditCosts(insert=5)).report().first().audit
        == "D"
    )
    with pytest.raises(ValueError):
        repair_conversations(turns_df, EditCosts(insert=0))


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 50_000)
    rows = [
        (None, None, None, None),
        (None, 1, "user", long_text),
        (None, 1, "user", long_text),
    ]
    rows += [
        (None, 1, "user", long_text + "."),
        (1, -(2**63), "user", "A."),
        (1, 2**63 - 1, "a", "😀!"),
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows, CONVERSATIONS_SCHEMA))
    assert_matches_brute_force(repair_conversations(turns_df), rows)


def test_empty_input_returns_no_rows(spark):
    repaired = repair_conversations(make_df(spark, [], CONVERSATIONS_SCHEMA))
    assert repaired.report().collect() == repaired.turns().collect() == []
