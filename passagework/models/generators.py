"""The generator protocol and its default offline implementation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from passagework.functions.formatting import REFUSAL
from passagework.models.tokens import token_set

_SENTENCE_BOUNDARY_PATTERN = re.compile(r" (?<=[.!?] )")


@dataclass(frozen=True)
class Prompt:
    """The rendered prompt `text`, with the question and ranked passages used to build it."""

    text: str
    question: str
    passages: Sequence[str]


class Generator(Protocol):
    """Generates answers. It is pickled into every task, so load heavy state lazily."""

    def generate(self, prompt: Prompt, max_tokens: int, temperature: float) -> str:
        """Return the answer. Exceptions are recorded on the prompt's row without failing the job."""


@dataclass(frozen=True)
class ExtractiveGenerator:
    """Extracts the sentence with the most token overlap with the question, or refuses if none.

    This is an offline stand-in for a language model. If `context_words` is set, it simulates a
    context limit by raising an error when the passages' total word count exceeds it.
    """

    context_words: int | None = None

    def generate(self, prompt: Prompt, max_tokens: int, temperature: float) -> str:
        """Return the best sentence (the earliest on ties), truncated to `max_tokens` words."""
        total_words = sum(passage.count(" ") + 1 for passage in prompt.passages)
        if self.context_words is not None and total_words > self.context_words:
            raise ValueError("context_too_long")
        question_tokens = token_set(prompt.question)
        best_sentence, max_overlap = None, 0
        for passage in prompt.passages:
            for sentence in _SENTENCE_BOUNDARY_PATTERN.split(passage):
                # Substring matches are an upper bound on overlap, so most sentences skip tokenizing.
                if (
                    sum(map(sentence.lower().__contains__, question_tokens))
                    <= max_overlap
                ):
                    continue
                if (
                    overlap := len(question_tokens & token_set(sentence))
                ) > max_overlap:
                    best_sentence, max_overlap = sentence, overlap
        return (
            REFUSAL
            if best_sentence is None
            else " ".join(best_sentence.split(" ")[:max_tokens])
        )
