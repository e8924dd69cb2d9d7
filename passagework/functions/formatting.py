"""Formatting of LLM prompts and human-readable reports."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.functions.text import source_or_unknown

# The fixed refusal message and the prompt that uses it. Logged answers are compared with REFUSAL.
REFUSAL = "I don't have enough information to answer that."
GROUNDING_PROMPT = (
    "You are a helpful assistant. Answer the question using ONLY the provided context.\n"
    f'If the answer cannot be found in the context, respond with "{REFUSAL}"\n'
    "Do not make up information.\n\n"
    "Context:\n{context}\n\n"
    "Question: {question}\n\n"
    "Answer:"
)

REPORT_SEPARATOR = "-" * 60


def fill_template(template: str, **values: Column) -> Column:
    """Substitute each `{name}` placeholder in a single pass, so inserted values are never rescanned."""
    replacements = {f"{{{name}}}": value for name, value in values.items()}
    if missing := [
        placeholder for placeholder in replacements if placeholder not in template
    ]:
        raise ValueError(f"the template lacks {', '.join(missing)}")
    parts = re.split(f"({'|'.join(map(re.escape, replacements))})", template)
    return F.concat(
        *(replacements[part] if part in replacements else F.lit(part) for part in parts)
    )


def build_context(passage_texts: Column) -> Column:
    """Concatenate passages in order, untruncated and separated by blank lines."""
    return F.array_join(passage_texts, "\n\n")


def render_prompt(
    passage_texts: Column, question: Column, template: str = GROUNDING_PROMPT
) -> Column:
    """Render the prompt that asks a model to answer `question` using only the passages."""
    return fill_template(
        template, context=build_context(passage_texts), question=question
    )


def distinct_sources(sources: Column) -> Column:
    """Deduplicate an array of sources in first-seen order, treating null as 'unknown'."""
    return F.array_distinct(F.transform(sources, source_or_unknown))


def join_lines(values: Column) -> Column:
    """Join an array of strings with newlines."""
    return F.array_join(values, "\n")


def format_hit(
    score: Column, source: Column, content: Column, width: int = 200
) -> Column:
    """Format a search hit on two lines: score and source, then a preview of the passage."""
    rounded_score = F.bround(score.cast("decimal(18, 9)"), 4).cast("string")
    return F.format_string(
        "Score: %s | Source: %s\n  %s",
        rounded_score,
        source_or_unknown(source),
        F.substring(content, 1, width),
    )


def format_answer_report(question: Column, answer: Column, sources: Column) -> Column:
    """Format the question, the answer and a bulleted source list, followed by a separator line."""
    bullets = F.transform(sources, lambda source: F.format_string("  - %s\n", source))
    return F.format_string(
        f"Q: %s\n\nA: %s\n\nSources:\n%s{REPORT_SEPARATOR}",
        question,
        answer,
        F.array_join(bullets, ""),
    )
