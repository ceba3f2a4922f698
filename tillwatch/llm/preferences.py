"""Format chosen/rejected conversation pairs for preference training, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import let

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        """Return the turn header for ``role``."""
        return F.concat(F.lit(self.before_role), role, F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        rendered_turns = F.transform(
            turns, lambda turn: F.concat(self.header(turn["role"]), self._body(turn))
        )
        return F.array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Return a per-character loss mask for ``render``: 1 for a trained turn's text and end marker, otherwise 0."""

        def mask_turn(turn: Column) -> Column:
            mask_digit = F.when(turn["role"] == self.trained_role, "1").otherwise("0")
            header_mask = F.repeat(F.lit("0"), F.length(self.header(turn["role"])))
            return F.concat(
                header_mask, F.repeat(mask_digit, F.length(self._body(turn)))
            )

        return F.array_join(F.transform(turns, mask_turn), "")

    def has_markers(self, turns: Column) -> Column:
        """Check whether any role or text contains a turn delimiter, which could inject extra turns."""
        markers = [
            marker.strip()
            for marker in (self.before_role, self.end_of_turn)
            if marker.strip()
        ]

        def contains_marker(turn: Column) -> Column:
            conditions = (
                turn[field].contains(marker)
                for field in ("role", "text")
                for marker in markers
            )
            return reduce(or_, conditions, F.lit(False))

        return F.exists(turns, contains_marker)

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end_of_turn))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one preference pair per ``conv_id`` from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    ``prompt`` renders the common prefix: the first ``n_prompt_turns`` turns that match in role and text. If both sides
    continue with a trained turn, it also includes that turn's header. ``chosen`` and ``rejected`` are the completions,
    so appending either to the prompt gives its full conversation. ``chosen_mask`` and ``rejected_mask`` are their
    per-character loss masks. No pair is dropped: ``status`` is ``ok``, ``unpaired`` (a side has no turns),
    ``has_markers`` (a role or text contains template delimiters and would inject turns), ``identical``, or
    ``nothing_to_learn`` (a side has no trained turn after the prompt).

    Null text defaults to an empty string and a null role to ``unknown``. Turns are sorted by number (nulls first), then
    by role and text. Duplicate rows and rows with a null ``conv_id`` are dropped. Other columns are ignored. Text is
    never truncated.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("number"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chosen_turns, rejected_turns = (
        df.filter(F.col("conv_id").isNotNull()).select("conv_id", turn.alias(side))
        for side, df in zip(SIDES, (chosen, rejected))
    )
    turns = chosen_turns.unionByName(rejected_turns, allowMissingColumns=True)
    pairs = turns.groupBy("conv_id").agg(
        *(F.sort_array(F.collect_set(side)).alias(side) for side in SIDES)
    )

    turns_match = F.zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    n_prompt_turns = (
        F.array_position(F.array_append(turns_match, False), False) - 1
    ).cast("int")
    formatted = let(n_prompt_turns, lambda n_turns: _split_pair(n_turns, template))
    return pairs.select("conv_id", formatted.alias("pair")).select("conv_id", "pair.*")


def _split_pair(n_prompt_turns: Column, template: ChatTemplate) -> Column:
    completion_turns = [
        F.slice(side, n_prompt_turns + 1, F.size(side)) for side in SIDES
    ]
    starts_with_trained_turn = [
        F.get(turns, 0)["role"].eqNullSafe(template.trained_role)
        for turns in completion_turns
    ]
    has_trained_turn = [
        F.array_contains(turns["role"], template.trained_role)
        for turns in completion_turns
    ]
    generation_prompt = F.when(
        starts_with_trained_turn[0] & starts_with_trained_turn[1],
        template.header(F.lit(template.trained_role)),
    ).otherwise("")
    status = (
        F.when((F.size("chosen") == 0) | (F.size("rejected") == 0), "unpaired")
        .when(template.has_markers(F.concat(*SIDES)), "has_markers")
        .when(
            F.size(completion_turns[0]) + F.size(completion_turns[1]) == 0, "identical"
        )
        .when(has_trained_turn[0] & has_trained_turn[1], "ok")
        .otherwise("nothing_to_learn")
    )
    completions = (
        F.substr(render_fn(turns), F.length(generation_prompt) + 1).alias(side + suffix)
        for side, turns in zip(SIDES, completion_turns)
        for suffix, render_fn in (("", template.render), ("_mask", template.mask))
    )
    prompt = F.concat(
        template.render(F.slice("chosen", 1, n_prompt_turns)), generation_prompt
    )
    return F.struct(
        status.alias("status"),
        n_prompt_turns.alias("n_prompt_turns"),
        prompt.alias("prompt"),
        *completions,
    )
