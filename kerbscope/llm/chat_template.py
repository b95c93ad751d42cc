"""A chat template that delimits turns and can be parsed back losslessly for any turn content."""

from __future__ import annotations

import re
from dataclasses import dataclass

from kerbscope.functions import literals


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and a newline.

    The three delimiters and the ``reserved`` strings, which models treat as control tokens, are
    escaped in roles and texts by inserting a backslash after their first character. If backslashes
    are already there, one more is added, so removing one always restores the original text. The
    methods take and return SQL expressions.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self._controls()
        first_chars = {text[:1] for text in controls}
        other_chars = "".join(text[1:] for text in controls)
        if (
            min(map(len, controls)) < 2
            or first_chars & set(other_chars)
            or "\\" in "".join(controls)
        ):
            raise ValueError(
                "Control strings need two or more characters, no backslash, and a first character"
                " that none of them has further on."
            )
        if sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("No control string may begin with another.")

    def head(self, role: str) -> str:
        """Return the header that precedes a turn's text."""
        start = literals.text(self.turn_start)
        end = literals.text(self.role_end)
        return f"concat({start}, {self.escape(role)}, {end})"

    @property
    def tail(self) -> str:
        """The suffix that follows a turn's text, as a plain string rather than SQL."""
        return f"{self.turn_end}\n"

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._rewrite(text, "", r"\\")

    def unescape(self, text: str) -> str:
        """Reverse ``escape``, restoring the original text."""
        return self._rewrite(text, r"\\", "")

    def turns(self, formatted: str) -> str:
        """Parse formatted text into an array of structs with each turn's ``role`` and ``text``."""
        turn_sep, role_sep = (
            literals.text(re.escape(delimiter))
            for delimiter in (self.tail, self.role_end)
        )
        turns = f"filter(split({formatted}, {turn_sep}), turn -> turn != '')"
        body = f"substring(turn, {len(self.turn_start) + 1})"
        role_text_pairs = f"transform({turns}, turn -> split({body}, {role_sep}))"
        role = self.unescape("half[0]")
        text = self.unescape("half[1]")
        return f"transform({role_text_pairs}, half -> named_struct('role', {role}, 'text', {text}))"

    def _controls(self) -> list[str]:
        return [self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def _rewrite(self, text: str, search: str, replacement: str) -> str:
        pattern = "|".join(
            rf"(?<={re.escape(control[0])}){search}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls()
        )
        rewritten = f"regexp_replace({text}, {literals.text(pattern)}, {literals.text(replacement)})"
        # Most texts contain none of the first characters, which is much cheaper to check than the regex.
        first_chars = sorted(
            {literals.text(control[0]) for control in self._controls()}
        )
        may_match = " OR ".join(f"contains({text}, {char})" for char in first_chars)
        return f"IF({may_match}, {rewritten}, {text})"
