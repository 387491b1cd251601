"""Chat template for rendering turns as training text and parsing them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``role_start``, role, ``role_end``, text, ``turn_end``.

    Roles and text are escaped to prevent delimiter injection: a backslash is inserted after the
    first character of each control string, and existing backslashes are doubled.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    # Additional strings that a model's tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for end in (self.role_end, self.turn_end):
            if any(end.startswith(end[i:]) for i in range(1, len(end))):
                raise ValueError(
                    f"{end!r} can overlap itself, so a text could shift it."
                )

    @property
    def control_strings(self) -> list[str]:
        delimiters = self.role_start, self.role_end, self.turn_end
        return [*(delimiter.strip() for delimiter in delimiters), *self.reserved]

    def escape(self, text: Column) -> Column:
        control_patterns = [
            rf"(?<=\Q{c[0]}\E)(?=\Q{c[1:]}\E)" for c in self.control_strings
        ]
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"\\$0")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        return concat(lit(self.role_start), self.escape(role), lit(self.role_end))

    def render(self, role: Column, text: Column) -> Column:
        return concat(self.heading(role), self.escape(text), lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""
        turns = F.filter(
            split(formatted, rf"\Q{self.turn_end}\E"), lambda turn: turn != ""
        )

        def parse_turn(turn: Column) -> Column:
            role_and_text = substr(turn, lit(len(self.role_start) + 1))
            role, text = (
                split(role_and_text, rf"\Q{self.role_end}\E", 2)[i] for i in range(2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(turns, parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text covered by the loss spans, joined without a separator."""
        parts = transform(
            spans, lambda s: substring(formatted, s["start"] + 1, s["length"])
        )
        return self.unescape(array_join(parts, ""))
