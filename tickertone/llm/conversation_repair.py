"""Minimum-cost structural repair of chat transcripts.

Conversations are split into segments by turn number, so that very long ones are distributed across
the cluster. Each segment is parsed from every possible top-of-stack state (see ``role_grammar``).
Only the resulting transition costs are grouped by conversation to select the minimum-cost path.
The result is the same as parsing each conversation in one pass.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count, groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import role_grammar as grammar
from tickertone.llm.role_grammar import BLANK, DUPLICATE, SOUND, TRUNCATED, EditCosts
from tickertone.llm.workers import map_rows, with_text_results
from tickertone.operators.rows import with_costly

SEGMENT_BITS = 8

_SEGMENT_KEYS = ["conversation", "segment"]
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_MAX_BIGINT = 2**63 - 1
_WHITESPACE = " \t\n\v\f\r"
_CONVERSATION_TYPE = "struct<conv_id: bigint>"
_ROUTE_SCHEMA = f"""
    conversation {_CONVERSATION_TYPE}, segment bigint, entry string, exit string, is_last boolean,
    turns_before bigint
"""
_REPORT_SCHEMA = """
    conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired_sha256 string
"""


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations, stored as ``segments`` with their faults, edits and output turns."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, 0-based ``turn``, ``role``, ``text`` and lineage.

        ``edit`` is K, R or I, and ``original_turn`` is null for an inserted turn.
        """
        return self.segments.select(
            "*", F.posexplode("repaired").alias("place", "row")
        ).select(
            "conversation.conv_id",
            (F.col("turns_before") + F.col("place")).alias("turn"),
            "row.*",
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost`` and ``audit``, and checksum.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions.
        ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Partial hashes cannot
        be combined, so each conversation is streamed through the hash one segment at a time.
        """
        lines = F.transform(
            "repaired", lambda row: F.concat(row["role"], F.lit(":"), row["text"])
        )
        report_inputs = self.segments.withColumns(
            {"lines": lines, "numbers": F.array_distinct(F.array_compact("rows.turn"))}
        )
        sorted_segments = _sort_by_conversation(
            report_inputs, "numbers", "initials", "faults", "cost", "audit", "lines"
        )
        return map_rows(sorted_segments, _build_reports, _REPORT_SCHEMA)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bits: int = SEGMENT_BITS
) -> RepairResult:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Roles are matched by first letter.
    A turn is *blank* if it contains only whitespace, else a *duplicate* if its role and text
    occurred earlier, else *truncated* unless it ends in ``.``, ``!`` or ``?``. Blank turns and
    duplicates must be deleted, and inserted turns are empty. Ties on cost are broken by the
    lexicographically smallest audit string.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort first. Rows with the same turn number share a segment and are ordered by
    role and text, so a repeated row is a duplicate. Texts are compared in full regardless of
    length. Empty input produces no rows, and other columns are ignored.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError("No cost can be negative, and an insert must cost something.")
    keyed_turns = turns.select(
        F.struct("conv_id").cast(_CONVERSATION_TYPE).alias("conversation"),
        F.coalesce(F.shiftright("turn", segment_bits), F.lit(-_MAX_BIGINT - 1)).alias(
            "segment"
        ),
        F.struct(
            F.col("turn").cast("bigint").alias("turn"),
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        ).alias("row"),
    )
    segments = _with_faults(keyed_turns)
    parsed = with_text_results(
        segments.drop("rows"),
        lambda *columns: zip(
            map(partial(_compute_segment_transitions, costs), *columns)
        ),
        "passages array<struct<entry: string, exit: string, cost: bigint, turns: bigint>>",
        ["initials", "faults"],
    )
    routes = map_rows(
        _sort_by_conversation(parsed, "passages"),
        partial(_select_min_cost_routes, costs),
        _ROUTE_SCHEMA,
    )
    edited = with_text_results(
        segments.join(routes, _SEGMENT_KEYS),
        lambda *columns: map(partial(_compute_segment_edits, costs), *columns),
        "cost bigint, audit string, steps array<struct<edit: string, row: int, role: string>>",
        ["initials", "faults", "entry", "exit", "is_last"],
    )
    return RepairResult(
        edited.withColumn("repaired", F.transform("steps", _build_repaired_turn))
    )


def _with_faults(keyed_turns: DataFrame) -> DataFrame:
    """Collect each segment's sorted ``rows``, with a code per row in ``initials``/``faults``."""

    def content_hash(row: Column) -> Column:
        content = F.concat_ws(":", F.length(row["role"]), row["role"], row["text"])
        return F.unhex(F.sha2(content, 256))

    def role_initial(row: Column) -> Column:
        letter = F.substring(row["role"], 1, 1)
        return F.when(letter.isin("s", "u", "a"), letter).otherwise("?")

    def fault_code(row: Column, index: Column) -> Column:
        digest = F.col("digests")[index]
        is_duplicate = F.array_contains("said_before", digest) | (
            F.array_position("digests", digest) <= index
        )
        return (
            F.when(~row["text"].rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(
                ~F.right(F.rtrim(row["text"], F.lit(_WHITESPACE)), F.lit(1)).isin(
                    *".!?"
                ),
                TRUNCATED,
            )
            .otherwise(SOUND)
        )

    segments = F.col("segments")
    seen_digests = (
        keyed_turns.groupBy("conversation", content_hash(F.col("row")).alias("digest"))
        .agg(F.collect_set("segment").alias("segments"))
        .withColumn(
            "segment", F.explode(F.array_remove(segments, F.array_min(segments)))
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.collect_list("digest").alias("said_before"))
    )
    return (
        keyed_turns.groupBy(*_SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .join(seen_digests, _SEGMENT_KEYS, "left")
        .transform(with_costly, "digests", F.transform("rows", content_hash))
        .select(
            *_SEGMENT_KEYS,
            "rows",
            F.array_join(F.transform("rows", role_initial), "").alias("initials"),
            F.array_join(F.transform("rows", fault_code), "").alias("faults"),
        )
    )


def _sort_by_conversation(segments: DataFrame, *columns: str) -> DataFrame:
    projected = segments.select(*_SEGMENT_KEYS, *columns)
    return projected.repartition("conversation").sortWithinPartitions(*_SEGMENT_KEYS)


@lru_cache(maxsize=4096)
def _compute_segment_transitions(
    costs: EditCosts, initials: str, faults: str
) -> list[tuple]:
    """Return a segment's minimum-cost transition per entry/exit state pair, sorted by audit."""
    transitions = sorted(
        (
            branch.audit,
            entry,
            top,
            branch.cost,
            len(branch.audit) - branch.audit.count("D"),
        )
        for entry in grammar.STACK_TOP_STATES
        for top, branch in grammar.parse(entry, initials, faults, costs).items()
    )
    return [transition[1:] for transition in transitions]


def _select_min_cost_routes(
    costs: EditCosts, segments: Iterator[dict]
) -> Iterator[tuple]:
    """Select each segment's transition on the minimum-cost path, taking the first on ties."""
    terminal_costs = {
        top: grammar.complete_branch(grammar.create_branch(top), costs).cost
        for top in grammar.STACK_TOP_STATES
    }
    for conversation, group in groupby(segments, itemgetter("conversation")):
        choices, cost_to_go = [], terminal_costs
        for segment in reversed(list(group)):
            transitions = sorted(
                segment["passages"], key=lambda t: t["cost"] + cost_to_go[t["exit"]]
            )
            best_by_entry = {t["entry"]: t for t in reversed(transitions)}
            cost_to_go = {
                top: t["cost"] + cost_to_go[t["exit"]]
                for top, t in best_by_entry.items()
            }
            choices.append((segment["segment"], best_by_entry))
        top, turns_before = grammar.START_STATE, 0
        while choices:
            segment_id, best_by_entry = choices.pop()
            transition = best_by_entry[top]
            yield conversation, segment_id, top, transition[
                "exit"
            ], not choices, turns_before
            top, turns_before = transition["exit"], turns_before + transition["turns"]


@lru_cache(maxsize=4096)
def _compute_segment_edits(
    costs: EditCosts, initials: str, faults: str, entry: str, top: str, is_last: str
) -> tuple:
    """Return a transition's cost, audit and an (edit, row index, new role) step per output turn."""
    branch = grammar.parse(entry, initials, faults, costs)[top]
    if is_last == "true":
        branch = grammar.complete_branch(branch, costs)
    row_indices = count()
    steps = [
        (
            edit,
            None if edit == "I" else next(row_indices),
            None if edit in "KD" else grammar.ROLES[role],
        )
        for edit, role in zip(branch.audit, branch.roles)
    ]
    return branch.cost, branch.audit, [step for step in steps if step[0] != "D"]


def _build_repaired_turn(step: Column) -> Column:
    row = F.get("rows", step["row"])
    return F.struct(
        F.coalesce(step["role"], row["role"]).alias("role"),
        F.coalesce(row["text"], F.lit("")).alias("text"),
        step["edit"].alias("edit"),
        row["turn"].alias("original_turn"),
    )


def _build_reports(segments: Iterator[dict]) -> Iterator[tuple]:
    for conversation, group in groupby(segments, itemgetter("conversation")):
        metrics, audits, checksum = Counter(), [], hashlib.sha256()
        last_turn, last_initial, separator = [], "", ""
        for segment in group:
            turn_numbers, initials = (
                last_turn + segment["numbers"],
                last_initial + segment["initials"],
            )
            last_turn = turn_numbers[-1:]
            last_initial = initials[-1]
            metrics.update(
                segment["faults"],
                gaps=sum(
                    current - previous - 1
                    for previous, current in pairwise(turn_numbers)
                ),
                illegal=sum(
                    pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
                ),
                cost=segment["cost"],
            )
            audits.append(segment["audit"])
            for line in segment["lines"]:
                checksum.update((separator + line).encode())
                separator = "\n"
        metric_keys = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
        totals = (min(metrics[key], _MAX_BIGINT) for key in metric_keys)
        yield conversation["conv_id"], *totals, "".join(audits), checksum.hexdigest()
