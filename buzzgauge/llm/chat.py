"""Format conversations for fine-tuning using only built-in Spark functions.

A `ChatTemplate` defines each role's markers, whether its turns contribute to the loss, and a finite-state machine of
valid turn sequences. Each conversation becomes a list of text segments with loss flags.

Input rows have `conv_id`, an integer `turn`, `role` and `text`; other columns are ignored. A null role or text is
treated as an empty string, and rows with a null `conv_id` form one conversation. Rows are sorted by turn (nulls last),
then role and text. Duplicate and out-of-order rows are still formatted: the state machine only reports errors.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Size of the turn number range in each conversation part. Affects row grouping only, not the formatted text.
PART_TURNS = 256

_ESCAPE = "&"
# IDs of the absorbing error state, entered on an out-of-order turn, and the initial state.
_BROKEN, _START = 0, 1


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, and whether that text contributes to the training loss."""

    opening: str
    closing: str
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting and turn order validation rules for conversations.

    `transitions` maps each state and role to the next state; its first key is the initial state. A role missing from
    `roles` is rendered as its name in `naming` markers, followed by its text in `other` markers. With `train_closing`,
    a trained turn's closing marker also contributes to the loss, which teaches the model to stop.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    beginning: str = "<s>"
    naming: Role = Role("[ROLE]", "[/ROLE]")
    other: Role = Role("[TURN]", "[/TURN]")
    train_closing: bool = False

    def __post_init__(self) -> None:
        target_states = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if not target_states | set(self.final_states) <= set(self.transitions):
            raise ValueError("Every state needs an entry in the transitions.")
        openings = [
            role.opening for role in [*self.roles.values(), self.naming, self.other]
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own.")
        for marker in self.markers:
            if not re.fullmatch(rf"(?![\d;])[^{_ESCAPE}]+", marker):
                raise ValueError(
                    f"The marker {marker!r} is empty or could be mistaken for part of an escape."
                )
            for other in self.markers:
                if (marker != other and marker in other) or any(
                    other.startswith(marker[i:]) for i in range(1, len(marker))
                ):
                    raise ValueError(
                        f"The markers {marker!r} and {other!r} overlap, so a text could forge one."
                    )

    @property
    def markers(self) -> list[str]:
        """All distinct control strings in the template."""
        all_roles = [*self.roles.values(), self.naming, self.other]
        role_markers = [
            marker for role in all_roles for marker in [role.opening, role.closing]
        ]
        return list(dict.fromkeys([*filter(None, [self.beginning]), *role_markers]))

    def escaped(self, text: Column) -> Column:
        """Escape all markers in `text`: the n-th marker becomes `&n;`, and `&` itself becomes `&0;`."""
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), self._escapes(), text
        )

    def unescaped(self, text: Column) -> Column:
        """Restore the original text from the output of `escaped`."""
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair[::-1])),
            self._escapes()[::-1],
            text,
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (marker, f"{_ESCAPE}{index};")
            for index, marker in enumerate([_ESCAPE, *self.markers])
        ]


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", trained=True),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Format each conversation as one row, using a single shuffle. Use `format_parts` for those too long for one row.

    Returns `conv_id`, `n_turns`, `segments` (`text`, `loss`), the concatenated `text`, `first_error` (zero-based index
    of the first out-of-order turn), `valid` (no turn is out of order) and `complete` (ends in a final state).
    """
    conversations = turns.groupBy("conv_id").agg(
        _collect_sorted_turns("role", "text").alias("turns")
    )
    validated = conversations.withColumn(
        "run", _run_state_machine(F.col("turns.role"), F.lit(_START), template)
    )
    segmented = validated.withColumn(
        "segments", _build_segments(F.col("turns"), F.lit(True), template)
    )
    state = F.col("run.state")
    state_names = _state_names(template)
    return segmented.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        "segments",
        F.array_join("segments.text", "").alias("text"),
        F.when(state == _BROKEN, F.col("run.accepted")).alias("first_error"),
        (state != _BROKEN).alias("valid"),
        state.isin([state_names.index(name) for name in template.final_states]).alias(
            "complete"
        ),
    )


def format_parts(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_turns: int = PART_TURNS
) -> DataFrame:
    """Format conversations as one row per `part` of `part_turns` turn numbers, so no task needs all their segments.

    Returns `conv_id`, `part` (ascending, nulls last), `n_turns`, `segments`, the `state` after the part (null after
    any out-of-order turn) and `first_error`, if it occurs in this part.

    The state machine runs over each part from every possible state. Composing the resulting small transition tables
    gives each part's actual initial state.
    """
    # Wrap the join keys in a struct to make the join null-safe.
    parts = turns.groupBy(
        F.struct("conv_id", F.expr(f"turn DIV {part_turns:d}").alias("part")).alias(
            "key"
        )
    )
    runs = F.transform(
        F.lit(_state_names(template)),
        lambda _, state: _run_state_machine(F.col("roles"), state, template),
    )
    summaries = parts.agg(
        _collect_sorted_turns("role").role.alias("roles"), F.count("*").alias("n_turns")
    )
    conversation_window = Window.partitionBy("key.conv_id").orderBy(
        F.asc_nulls_last("key.part")
    )
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    validated = (
        summaries.select("key", "n_turns", runs.alias("runs"))
        .withColumn(
            "turns_before", F.zeroifnull(F.sum("n_turns").over(preceding_window))
        )
        .withColumn("earlier_ends", F.collect_list("runs.state").over(preceding_window))
        .withColumn(
            "entry",
            F.aggregate(
                "earlier_ends",
                F.lit(_START),
                lambda state, end_states: end_states[state],
            ),
        )
        .select(
            "key",
            "n_turns",
            "turns_before",
            "entry",
            F.col("runs")[F.col("entry")].alias("run"),
        )
    )
    has_first_error = (F.col("entry") != _BROKEN) & (F.col("run.state") == _BROKEN)
    return validated.join(
        parts.agg(_collect_sorted_turns("role", "text").alias("turns")), "key"
    ).select(
        "key.*",
        "n_turns",
        _build_segments(F.col("turns"), F.col("turns_before") == 0, template).alias(
            "segments"
        ),
        F.lit(_state_names(template))[F.col("run.state")].alias("state"),
        F.when(has_first_error, F.col("turns_before") + F.col("run.accepted")).alias(
            "first_error"
        ),
    )


def parse_turns(text: Column | str, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`), restoring the original texts."""

    def build_pattern(role: Role) -> str:
        return f"{re.escape(role.opening)}(.*?){re.escape(role.closing)}"

    fallback_pattern = build_pattern(template.naming) + build_pattern(template.other)

    def parse_turn(turn: Column) -> Column:
        name, content = (
            F.regexp_extract(turn, f"(?s)^{fallback_pattern}", group)
            for group in [1, 2]
        )
        name = template.unescaped(name)
        for role_name, role in template.roles.items():
            inner_text = F.substring(
                turn,
                len(role.opening) + 1,
                F.length(turn) - len(role.opening + role.closing),
            )
            name = F.when(turn.startswith(role.opening), role_name).otherwise(name)
            content = F.when(turn.startswith(role.opening), inner_text).otherwise(
                content
            )
        return F.struct(name.alias("role"), template.unescaped(content).alias("text"))

    turn_pattern = "|".join(
        [*map(build_pattern, template.roles.values()), fallback_pattern]
    )
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate the segments that contribute to the loss, in order and without separators, and unescape them."""
    return template.unescaped(
        F.array_join(F.filter(segments, lambda segment: segment.loss).text, "")
    )


def _collect_sorted_turns(*fields: str) -> Column:
    """Aggregate the given fields of a group's turns into a sorted array."""
    return F.sort_array(
        F.collect_list(
            F.struct(
                F.isnull("turn"),
                "turn",
                *(F.nvl(name, F.lit("")).alias(name) for name in fields),
            )
        )
    )


def _build_segments(turns: Column, add_bos: Column, template: ChatTemplate) -> Column:
    bos_segment = _make_segment(
        F.when(add_bos, template.beginning).otherwise(""), F.lit(False)
    )
    turn_segments = F.flatten(
        F.transform(turns, lambda turn: _build_turn_segments(turn, template))
    )
    return F.filter(
        F.concat(F.array(bos_segment), turn_segments),
        lambda segment: segment.text != "",
    )


def _make_segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def get_role_field(field: str, default: Column) -> Column:
        pairs = [
            F.lit(value)
            for name, role in template.roles.items()
            for value in [name, getattr(role, field)]
        ]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), turn.role), default)

    naming, fallback = template.naming, template.other
    fallback_opening = F.concat(
        F.lit(naming.opening),
        template.escaped(turn.role),
        F.lit(naming.closing + fallback.opening),
    )
    is_trained = get_role_field("trained", F.lit(fallback.trained))
    return F.array(
        _make_segment(get_role_field("opening", fallback_opening), F.lit(False)),
        _make_segment(template.escaped(turn.text), is_trained),
        _make_segment(
            get_role_field("closing", F.lit(fallback.closing)),
            is_trained & template.train_closing,
        ),
    )


def _state_names(template: ChatTemplate) -> list[str | None]:
    """Return the state names indexed by state ID."""
    return [None, *template.transitions]


def _run_state_machine(
    roles: Column, initial_state: Column, template: ChatTemplate
) -> Column:
    """Run the state machine over an array of roles, returning its end `state` and the number of `accepted` turns."""
    states = _state_names(template)
    known_roles = sorted(
        {role for edges in template.transitions.values() for role in edges}
    )
    next_states = {
        role: [
            states.index(template.transitions.get(state, {}).get(role))
            for state in states
        ]
        for role in known_roles
    }
    transition_map = F.create_map(
        *(F.lit(value) for pair in next_states.items() for value in pair)
    )

    def apply_transition(acc: Column, role: Column) -> Column:
        state = F.coalesce(
            F.try_element_at(transition_map, role)[acc.state], F.lit(_BROKEN)
        )
        return F.struct(
            state.alias("state"),
            (acc.accepted + (state != _BROKEN).cast("int")).alias("accepted"),
        )

    return F.aggregate(
        roles,
        F.struct(
            initial_state.alias("state"), F.lit(0).cast("bigint").alias("accepted")
        ),
        apply_transition,
    )
