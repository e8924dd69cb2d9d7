"""Client for the chat-completions endpoint that most model servers expose."""

from __future__ import annotations

import json
import os
import random
import time
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from passagework.models.generators import Prompt


@dataclass(frozen=True)
class ChatEndpoint:
    """A `Generator` that posts each prompt as a single user message.

    `key_variable` names the executor environment variable that holds the bearer token, so the
    token is never serialized into a task. Rate-limit, network and server errors are retried with
    exponential backoff and jitter.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 300
    retries: int = 3
    first_pause_seconds: float = 2

    def generate(self, prompt: Prompt, max_tokens: int, temperature: float) -> str:
        """Return the text of the first choice in the model's response."""
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt.text}],
            "max_tokens": max_tokens,
            "temperature": temperature,
        }
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            token = os.environ[self.key_variable]
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(
                    self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5)
                )
        return self._send(request)

    def _send(self, request: Request) -> str:
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _is_retryable(error: OSError) -> bool:
    """Return whether the error may be transient, so that a retry could succeed."""
    if not isinstance(error, HTTPError):
        return True
    is_timeout_or_throttled = error.code in (
        HTTPStatus.REQUEST_TIMEOUT,
        HTTPStatus.TOO_MANY_REQUESTS,
    )
    return is_timeout_or_throttled or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
