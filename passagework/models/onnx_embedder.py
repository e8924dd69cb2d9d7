"""Embedder for sentence-embedding models in ONNX format. Requires the `onnx` extra on executors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from typing import Any, Literal

import numpy as np

from passagework.models.matrices import unit_rows


class OnnxEmbedder:
    """Runs the `model.onnx` and `tokenizer.json` of a folder that every executor can open.

    Ship the folder with `spark-submit --archives`, or mount it. A text that exceeds the model's
    `max_tokens` is not cut off: its windows are embedded and averaged, weighted by their length.
    """

    sparse = False

    def __init__(
        self,
        folder: str,
        model_id: str,
        pooling: Literal["mean", "first"] = "mean",
        max_tokens: int = 512,
        batch_size: int = 32,
    ) -> None:
        self.folder = folder
        self.model_id = model_id
        self.pooling = pooling
        self.max_tokens = max_tokens
        self.batch_size = batch_size

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one L2-normalized embedding per text."""
        windows = [
            (row, window)
            for row, encoding in enumerate(self._tokenizer.encode_batch(list(texts)))
            for window in (encoding, *encoding.overflowing)
        ]
        # Sort windows by length to minimize padding within each batch.
        windows.sort(key=lambda item: len(item[1]))
        ids = (window.ids for _, window in windows)
        pooled = np.concatenate(
            [self._pool(batch) for batch in batched(ids, self.batch_size)]
        )
        sums = np.zeros((len(texts), pooled.shape[1]))
        np.add.at(sums, [row for row, _ in windows], pooled)
        return unit_rows(sums, np.float32)

    def __getstate__(self) -> dict[str, Any]:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def _pool(self, windows: Sequence[list[int]]) -> np.ndarray:
        """Return each window's pooled embedding, multiplied by its token count."""
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask * 1,
            "token_type_ids": ids * 0,
        }
        model_inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        hidden_states = self._session.run(None, model_inputs)[0]
        if self.pooling == "first":
            return hidden_states[:, 0] * lengths[:, None]
        return (hidden_states * mask[:, :, None]).sum(axis=1)

    @cached_property
    def _tokenizer(self) -> Any:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        return tokenizer

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)
