"""Batch inference with one generator call per row."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.formatting import GROUNDING_PROMPT, render_prompt
from passagework.models.generators import ExtractiveGenerator, Generator, Prompt
from passagework.models.portions import CHUNK_BYTES, split_rows_by_bytes
from passagework.session import limit_arrow_batch_size

_GENERATION_RESULT_TYPE = pa.struct({"result": pa.string(), "error": pa.string()})


@dataclass(frozen=True)
class Generation:
    """A generator and its inference settings. `concurrency` limits in-flight calls per task."""

    generator: Generator
    template: str = GROUNDING_PROMPT
    max_tokens: int = 512
    temperature: float = 0.1
    concurrency: int = 1

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `result` and `error` (exactly one is null) to rows with `query` and `passages`.

        Every action on the output calls the generator again, so materialize it before reuse.
        """

        @F.arrow_udf("struct<result: string, error: string>")
        def generate(
            prompt_texts: pa.Array, questions: pa.Array, passages: pa.Array
        ) -> pa.Array:
            columns = (prompt_texts, questions, passages)
            outcomes = []
            with ThreadPoolExecutor(self.concurrency) as pool:
                map_fn = pool.map if self.concurrency > 1 else map
                for row_slice in split_rows_by_bytes(
                    pc.binary_length(prompt_texts), self.concurrency * CHUNK_BYTES
                ):
                    prompts = map(
                        Prompt, *(column[row_slice].to_pylist() for column in columns)
                    )
                    outcomes.append(
                        pa.array(
                            list(map_fn(self._attempt, prompts)),
                            _GENERATION_RESULT_TYPE,
                        )
                    )
            return pa.concat_arrays(outcomes)

        limit_arrow_batch_size(df.sparkSession)
        passages = F.array_compact("passages.content")
        prompt = render_prompt(passages, F.col("query"), self.template)
        outcome = generate.asNondeterministic()(prompt, "query", passages)
        return df.withColumn("outcome", outcome).select(*df.columns, "outcome.*")

    def _attempt(self, prompt: Prompt) -> tuple[str | None, str | None]:
        try:
            result = self.generator.generate(prompt, self.max_tokens, self.temperature)
        except Exception as error:
            return None, _replace_lone_surrogates(str(error) or type(error).__name__)
        if not isinstance(result, str):
            return None, f"the generator returned {type(result).__name__}, not text"
        return _replace_lone_surrogates(result), None


DEFAULT_GENERATION_CONFIG = Generation(ExtractiveGenerator())


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which can appear in decoded JSON but are invalid in UTF-8."""
    return text.encode(errors="replace").decode()
