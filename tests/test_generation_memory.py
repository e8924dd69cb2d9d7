"""Test that generator prompts are converted to Python objects in small batches."""

import gc

from passagework.operators.generation import Generation
from tests.comparing import collect_sorted_rows


def test_passages_do_not_accumulate_as_python_objects(spark):
    class CountingGenerator:
        def generate(self, prompt, max_tokens, temperature):
            if prompt.question != "0":
                return "0"
            first_items = (
                obj[0] for obj in gc.get_objects() if type(obj) is list and obj
            )
            return str(
                sum(
                    type(item) is str and item == prompt.passages[0]
                    for item in first_items
                )
            )

    passages = "array_repeat(struct(repeat('word ', 800) AS content), 8) AS passages"
    prompts = spark.range(500, numPartitions=1).selectExpr(
        "string(id) AS query", passages
    )
    object_counts = collect_sorted_rows(
        Generation(CountingGenerator()).apply(prompts), "result"
    )
    assert len(object_counts) == 500
    assert 0 < max(int(count) for (count,) in object_counts) < 50
