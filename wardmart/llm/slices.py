"""Texts of Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def text_slices(batches: Iterator[pd.Series], chars: int) -> Iterator[list[str | None]]:
    """The texts of the batches in their order, about ``chars`` characters at a time; a longer text goes by itself."""
    for batch in batches:
        texts, start, held = batch.tolist(), 0, 0
        for i, text in enumerate(texts):
            size = len(text or "")
            if held and held + size > chars:
                yield texts[start:i]
                start, held = i, 0
            held += size
        yield texts[start:]
