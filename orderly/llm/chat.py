"""Format conversations as training text with a loss mask, from a declarative template.

A template says how each role's turn is opened and closed, which roles may follow which,
and whose text is learned. Control strings inside a text are escaped, so that the output
can be read back without loss. DataFrame functions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """``turns`` by role; ``follows`` lists, by state (a role, or ``start``), the roles that
    may come next. Roles that ``turns`` lacks are written with their name between
    ``other``'s first two strings. Openings must not begin with one another."""
    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    last: tuple[str, ...] = field(default=("assistant",))

    @property
    def controls(self) -> list[str]:
        marks = {m for t in self.turns.values() for m in (t.opening, t.closing)} | set(self.other)
        return sorted(marks, key=lambda m: (-len(m), m))


INSTRUCT = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", learned=True),
    },
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCT, id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (an array of ``text`` and
    ``learned``, whose texts joined are the training text) and ``valid``, whether the roles
    follow each other as the template allows and end with one of its last roles.

    Turns are ordered by number, then role and text, so ties have a fixed order; null
    numbers come first. Null texts and roles count as empty; a null id is a conversation of
    its own. Repeated rows are repeated turns. Invalid conversations are formatted too: what
    to do with them is the caller's choice. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: _segments(t["role"], t["text"], template))).alias("segments"),
        _valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"))


def _segments(role: Column, text: Column, template: Template) -> Column:
    before, mark, after = template.other
    opening = F.concat(F.lit(before), escaped(role, template), F.lit(mark))
    closing, learned = F.lit(after), F.lit(False)
    for name, turn in template.turns.items():
        opening = F.when(role == name, turn.opening).otherwise(opening)
        closing = F.when(role == name, turn.closing).otherwise(closing)
        learned = F.when(role == name, turn.learned).otherwise(learned)
    return F.array(*(F.struct(t.alias("text"), l.alias("learned")) for t, l in
                     ((opening, F.lit(False)), (escaped(text, template), learned), (closing, F.lit(False)))))


def _valid(roles: Column, template: Template) -> Column:
    """Run the roles through the template's states; a step that none allows leads to null."""
    allowed = F.create_map(*(F.lit(x) for pair in (
        (f"{state}>{role}", role) for state, after in template.follows.items() for role in after) for x in pair))
    end = F.aggregate(roles, F.lit(START), lambda state, role: F.try_element_at(allowed, F.concat(state, F.lit(">"), role)))
    return F.coalesce(end.isin(*template.last), F.lit(False))


def _control(template: Template, slash: str) -> str:
    """A control string with ``slash`` and any backslashes after its first character."""
    first = "".join(re.escape(c) for c in sorted({m[0] for m in template.controls}))
    rest = "|".join(re.escape(m[1:]) for m in template.controls)
    return rf"([{first}]){slash}(\\*)({rest})"


def escaped(text: Column, template: Template = INSTRUCT) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, _control(template, ""), r"$1\\$2$3")


def unescaped(text: Column, template: Template = INSTRUCT) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, _control(template, r"\\"), "$1$2$3")


def parse_conversation(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Read training text back: an array of ``role`` and ``text``, one per turn."""
    closings = [t.closing for t in template.turns.values()] + [template.other[2]]
    turns = F.filter(F.split(F.regexp_replace(formatted, "(" + "|".join(map(re.escape, closings)) + ")", "$1\x01"),
                             "(?<=" + "|".join(map(re.escape, closings)) + ")\x01"), lambda t: t != "")

    def read(turn: Column) -> Column:
        before, mark, after = template.other
        role = F.substring_index(F.substring(turn, len(before) + 1, F.length(turn)), mark, 1)
        start = F.length(role) + len(before) + len(mark)
        end = F.lit(len(after))
        role = unescaped(role, template)
        for name, known in template.turns.items():
            is_it = turn.startswith(known.opening)
            role = F.when(is_it, name).otherwise(role)
            start = F.when(is_it, len(known.opening)).otherwise(start)
            end = F.when(is_it, len(known.closing)).otherwise(end)
        text = F.substring(turn, start + 1, F.length(turn) - start - end)
        return F.struct(role.alias("role"), unescaped(text, template).alias("text"))

    return F.transform(turns, read)
