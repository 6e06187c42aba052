"""Split text into chunks that fit a sentiment model's input.

Text is treated as a sequence of tokens: runs of spaces, em dashes between words, and words, which
are also split after an inner hyphen. Each chunk is filled greedily with whole tokens, and a
whitespace token at either end is dropped.
"""

from __future__ import annotations

import re

TAB_SIZE = 8

_EM_DASH_PATTERN = re.compile(r"""--(?<=[\w!"'&.,?]--)-*(?=\w)""")
_BLANK_TOKEN_PATTERN = re.compile(r" +|[^\S ]+(?= |\Z)|")

# Em dashes are matched as runs of line feeds, a safe marker because whitespace normalization removes real ones.
_LETTER = r"[^\d\W]"
_TOKEN_BOUNDARY = (
    rf"(?:(?<= )(?! )|(?= )(?<! )|\Z|(?<=\n)(?!\n)|(?=\n)(?<!\n)"
    rf"|(?<=-)(?:(?<={_LETTER}{{2}}-)|(?<={_LETTER}-{_LETTER}-))(?={_LETTER}-?{_LETTER}))"
)


class TextSplitter:
    """Split text into the same chunks as ``textwrap.wrap(text, width)``.

    This is about 30 times faster because it skips ``width`` characters ahead and backtracks to a
    token boundary instead of scanning every word.
    """

    def __init__(self, width: int) -> None:
        if width < 1:
            raise ValueError(f"The chunk width must be positive, not {width}")
        self.width = width
        long_token = (
            rf"(?=[^ ]{{{width}}}| {{{width}}})(?:.(?!{_TOKEN_BOUNDARY})){{{width}}}"
        )
        self._fitting = re.compile(
            rf"(?>.{{1,{width}}}{_TOKEN_BOUNDARY}|)(?P<over_wide>(?={long_token}))?",
            re.DOTALL,
        )

    def __call__(self, text: str | None) -> list[str]:
        text = normalize_whitespace(text or "")
        marked_text = _mark_em_dashes(text)
        chunks, start = [], 0
        while start < len(text):
            chunk, start = self._cut(text, marked_text, start, is_first=not chunks)
            if chunk:
                chunks.append(chunk)
        return chunks

    def last_chunk_lengths(self, text: str) -> list[int]:
        """Return the last chunk's length when ``text`` is appended to a chunk of 1, 2, ... ``width`` characters.

        ``text`` must be empty, or have normalized whitespace, start with a space and end with a word.
        """
        text = "x" * self.width + text
        marked_text = _mark_em_dashes(text)
        # Splits from different start offsets converge quickly, so memoize the result for each offset.
        length_by_offset: dict[int, int] = {}
        for start in range(self.width):
            visited = []
            while start < len(text) and start not in length_by_offset:
                visited.append(start)
                chunk, start = self._cut(text, marked_text, start, is_first=False)
            length_by_offset.update(
                dict.fromkeys(visited, length_by_offset.get(start, len(chunk)))
            )
        return [
            length_by_offset[self.width - length] for length in range(1, self.width + 1)
        ]

    def _cut(
        self, text: str, marked_text: str, start: int, is_first: bool
    ) -> tuple[str, int]:
        """Return the possibly empty chunk at ``start`` and the start offset of the next chunk."""
        if not is_first and text[start].isspace():
            start = _BLANK_TOKEN_PATTERN.match(text, start).end()
        match = self._fitting.match(marked_text, start)
        chunk = text[start : match.end()]
        end = match.end()
        if match.lastgroup != "over_wide":
            return _strip_trailing_blank_token(chunk), end
        token_prefix = _truncate_at_last_hyphen(text[end : start + self.width])
        return chunk + token_prefix if token_prefix.strip() else chunk, end + len(
            token_prefix
        )


def normalize_whitespace(text: str, column: int = 0) -> str:
    """Expand tabs as if ``text`` started at ``column``, and replace line breaks with spaces."""
    if "\t" in text:
        text = (" " * column + text).expandtabs(TAB_SIZE)[column:]
    return (
        text.replace("\n", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ")
    )


def _mark_em_dashes(text: str) -> str:
    return (
        _EM_DASH_PATTERN.sub(lambda match: "\n" * len(match[0]), text)
        if "--" in text
        else text
    )


def _truncate_at_last_hyphen(fragment: str) -> str:
    head = fragment.rpartition("-")[0]
    return head + "-" if head.strip("-") else fragment


def _strip_trailing_blank_token(chunk: str) -> str:
    if chunk.endswith(" "):
        return chunk.rstrip(" ")
    head, separator, last_token = chunk.rpartition(" ")
    return head + separator if last_token.isspace() else chunk
