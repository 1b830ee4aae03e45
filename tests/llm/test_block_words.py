"""All words of a block help to judge it."""

from __future__ import annotations

from cairn.llm.html_blocks import page_blocks
from cairn.llm.main_text import PATH_SIZE, WORD_SIZE, block_vectors


def test_late_words_count_as_much_as_early_ones():
    def counted(text):
        return block_vectors(page_blocks(f"<p>{text}</p>"))[0, PATH_SIZE:PATH_SIZE + WORD_SIZE]

    late, early = counted("story " * 1999 + "advertisement"), counted("advertisement " + "story " * 1999)
    assert abs(late - early).max() < 1e-6 and (late > 0).sum() == 2
