"""A drafter that calls an LLM through a chat-completions HTTP API."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Any


@dataclass(frozen=True)
class ChatService:
    """Chat-completions client that retries transient errors with exponential backoff.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never
    appears in a query plan or a log.
    """

    url: str
    model: str
    key_variable: str | None = None
    attempts: int = 4
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 120.0

    def __call__(self, prompt: str, schema: Mapping[str, Any]) -> str:
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(prompt, schema)
            except (OSError, HTTPException) as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(prompt, schema)

    def _ask(self, prompt: str, schema: Mapping[str, Any]) -> str:
        json_schema = {"name": "review", "strict": True, "schema": schema}
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "response_format": {"type": "json_schema", "json_schema": json_schema},
        }
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = urllib.request.Request(
            self.url, json.dumps(body).encode("utf-8"), headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            match json.load(response):
                case {"choices": [{"message": {"content": str(text)}}, *_]}:
                    return text
        raise ValueError("The service answered without a message.")


def _is_retryable(error: OSError | HTTPException) -> bool:
    """Return whether the error is transient: a connection failure, truncated response, rate limit or server error."""
    if not isinstance(error, urllib.error.HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
